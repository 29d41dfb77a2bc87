"""Streaming ingestion that updates the warehouse as files arrive, replacing the daily schedule.

Progress is tracked by the stream's checkpoint instead of a high-water mark, so late rows are
still loaded.
"""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from emberline.operators.marks import filter_since
from emberline.operators.merge import deduplicate_latest
from emberline.plans import models
from emberline.plans.deliveries import finish_records
from emberline.plans.inbox import Clock, read_batches, list_pending_deliveries
from emberline.plans.load import (
    CONTROL_FIELDS,
    missing_key_reason,
    load_batch,
    set_aside,
)
from emberline.plans.warehouse import Warehouse
from emberline.schema import LOADED_AT, RAW_KEY, RAW_TYPES
from emberline.session import run_in_parallel
from emberline.sources.files import Location
from emberline.sources.scratch import materialize
from emberline.sources.tables import KeyedTable
from emberline.streaming.landing import EXTRACT_TYPES, Landing

_ARRIVAL_ORDER = [LOADED_AT, "row_id"]


def ingest_source_files(
    landing: Landing, warehouse: Warehouse, clock: Clock = Location.modified_at
) -> None:
    """Upsert source CSV deliveries as they arrive, parsing each with its own header.

    A micro-batch loads the deliveries containing its files plus any earlier pending ones, so they
    load in `clock` order regardless of micro-batch boundaries. Each delivery is recorded in the
    load journal and loaded only once.
    """
    warehouse.raw.create(RAW_TYPES)

    def process_batch(files: list[Location], batch_id: int) -> None:
        new_uris = {file.uri for file in files}
        pending = list_pending_deliveries(
            warehouse, landing.folder, clock, done=warehouse.loads
        )
        while pending and new_uris.isdisjoint(file.uri for file in pending[-1].files):
            pending.pop()
        for delivery in read_batches(warehouse, pending, strict=False):
            load_batch(warehouse, delivery, mark_column=None)

    landing.consume_files(warehouse.folder / "source_files", process_batch)


def ingest_extracts(
    landing: Landing, warehouse: Warehouse, refresh_star: bool = False
) -> None:
    """Upsert numbered extracts into the raw table and optionally refresh the star schema.

    Adds a `row_id` column to the raw table. Together with the load timestamp, it determines whether
    an incoming row is newer than the stored one. Files may therefore arrive in any order, and
    replaying a micro-batch is idempotent.
    """
    raw = warehouse.raw
    raw.create(RAW_TYPES)
    raw.add_columns({"row_id": "bigint"})
    if refresh_star and raw.version.parts and not warehouse.star.fact.exists():
        warehouse.star.build(raw.read())

    def upsert(valid_df: DataFrame) -> None:
        latest_df = _filter_newer_records(valid_df, raw)
        updates_df = finish_records(latest_df, list(EXTRACT_TYPES)).select(
            *RAW_TYPES, "row_id"
        )
        if refresh_star:
            # Write the raw table last: until it commits, a replay computes the same updates.
            updates_df = materialize(updates_df)
            staging_df = models.raw_to_staging(updates_df)
            warehouse.star.refresh_keys(staging_df, scope=staging_df)
        raw.upsert(updates_df, keys_are_sound=True)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        validated_df = batch_df.withColumn("reason", missing_key_reason())
        tasks = [
            partial(
                set_aside,
                warehouse.rejected,
                validated_df,
                "row_id",
                f"stream-{batch_id}",
            ),
            partial(upsert, validated_df.filter("reason IS NULL")),
        ]
        run_in_parallel(warehouse.spark, tasks)

    landing.consume_extracts(warehouse.folder, CONTROL_FIELDS, process_batch)


def _filter_newer_records(df: DataFrame, raw: KeyedTable) -> DataFrame:
    """Return the latest row per key, unless `raw` has a streamed row that is at least as recent."""
    arrival_order = F.struct(*_ARRIVAL_ORDER)
    # Rows loaded before the earliest incoming row cannot be newer, so the scan skips most files.
    min_drop_at = df.agg(F.min("drop_at")).first()[0]
    stored_df = filter_since(raw.read_matching(df), LOADED_AT, min_drop_at).filter(
        "row_id IS NOT NULL"
    )
    return (
        deduplicate_latest(
            df.withColumnRenamed("drop_at", LOADED_AT), RAW_KEY, _ARRIVAL_ORDER
        )
        .join(
            stored_df.select(*RAW_KEY, arrival_order.alias("stored")), RAW_KEY, "left"
        )
        .filter(F.isnull("stored") | (arrival_order > F.col("stored")))
    )
