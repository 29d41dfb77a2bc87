"""Helpers for exactly-once stream processing."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from emberline.sources.scratch import materialize
from emberline.sources.tables import KeyedTable, Table


def deduplicate_stream(stream_df: DataFrame) -> DataFrame:
    """Emit each distinct row once, in the micro-batch where it first appears.

    `dropDuplicates` would shuffle every duplicate of a row to one task, whereas an aggregation
    combines duplicates map-side first. Its state holds the first and last micro-batch timestamps
    at which the row was seen, which are equal only while the row is new.
    """
    return (
        stream_df.withColumn("_seen", F.current_timestamp())
        .groupBy(*stream_df.columns)
        .agg(F.expr("min(_seen) = max(_seen) AS _is_new"))
        .filter("_is_new")
        .drop("_is_new")
    )


def is_batch_applied(table: Table, batch: int) -> bool:
    """Return whether this micro-batch, or a later one, has been committed to the table."""
    return table.version.notes.get("batch", -1) >= batch


def append_once(table: Table, rows: DataFrame, batch: int) -> None:
    """Append a micro-batch idempotently, skipping it if it was already committed."""
    if not is_batch_applied(table, batch):
        table.append(rows, batch=batch)


def apply_deltas_once(
    totals_table: KeyedTable, deltas_df: DataFrame, batch: int
) -> None:
    """Add a micro-batch of deltas to the running totals, skipping it if it was already committed.

    Every non-key column is summed. A key is deleted when all of its totals reach 0.
    """
    if is_batch_applied(totals_table, batch):
        return
    measures = [name for name in deltas_df.columns if name not in totals_table.key]
    sum_exprs = [F.sum(name).alias(name) for name in measures]
    net_deltas_df = materialize(deltas_df.groupBy(*totals_table.key).agg(*sum_exprs))
    updated_df = net_deltas_df
    if totals_table.exists():
        existing_df = totals_table.read().join(
            net_deltas_df, totals_table.key, "left_semi"
        )
        updated_df = (
            net_deltas_df.unionByName(existing_df)
            .groupBy(*totals_table.key)
            .agg(*sum_exprs)
        )
    has_nonzero_total = " OR ".join(f"{name} != 0" for name in measures)
    totals_table.upsert(
        updated_df.filter(has_nonzero_total), scope=net_deltas_df, batch=batch
    )
