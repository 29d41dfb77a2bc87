"""Skew-resistant running totals and sessionization for groups of any size.

A standard window processes an entire group in one task. These operators instead range-partition
the rows into blocks of roughly equal size, so a group containing a third of the table is spread
over a third of the tasks.
"""

from collections.abc import Mapping, Sequence
from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from emberline.functions.times import time_bucket
from emberline.operators.skew import AggregateSpec
from emberline.sources.scratch import materialize

# Functions that merge two partial aggregates, either of which may be null.
_COMBINERS = {
    F.sum: lambda left, right: F.zeroifnull(left) + F.zeroifnull(right),
    F.max: F.greatest,
    F.min: F.least,
}


def with_running_totals(
    df: DataFrame,
    group_cols: Sequence[str],
    order_cols: Sequence[str],
    aggs: Mapping[str, AggregateSpec],
) -> DataFrame:
    """Add running aggregates over the preceding rows in each group, excluding the current row.

    For a group's first row, a sum is 0 and a minimum or maximum is null. `group_cols` must not be
    null. Rows that tie on `order_cols` are ordered arbitrarily and stay in one block, so end
    `order_cols` with a tiebreaker column.
    """
    partitioned_df = df.repartitionByRange(*group_cols, *order_cols)
    blocks_df = materialize(partitioned_df.withColumn("_block", F.spark_partition_id()))
    preceding_rows = (
        Window.partitionBy("_block", *group_cols)
        .orderBy(*order_cols)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    block_aggs = {
        name: agg_fn(col).over(preceding_rows) for name, (agg_fn, col) in aggs.items()
    }
    combined_aggs = {
        name: _COMBINERS[agg_fn](name, f"_carried_{name}")
        for name, (agg_fn, _) in aggs.items()
    }
    # Each block is one file and gets its own task. Hash partitioning would put several in one task.
    return (
        blocks_df.repartitionById(max(len(blocks_df.inputFiles()), 1), "_block")
        .withColumns(block_aggs)
        .join(
            F.broadcast(_block_carry_totals(blocks_df, group_cols, aggs)),
            ["_block", *group_cols],
            "left",
        )
        .withColumns(combined_aggs)
        .select(*df.columns, *aggs)
    )


def _block_carry_totals(
    blocks_df: DataFrame, group_cols: Sequence[str], aggs: Mapping[str, AggregateSpec]
) -> DataFrame:
    """Compute the aggregates that each group carries over from preceding blocks.

    Only the first group in a block can have started in an earlier one, so both the result and the
    list of first groups have at most one row per block, regardless of input size.
    """
    first_groups_df = blocks_df.groupBy("_block").agg(
        F.min(F.struct(*group_cols)).alias("first")
    )
    preceding_blocks = (
        Window.partitionBy(*group_cols)
        .orderBy("_block")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        blocks_df.join(
            F.broadcast(first_groups_df.select("first.*")),
            list(group_cols),
            "left_semi",
        )
        .groupBy("_block", *group_cols)
        .agg(*(agg_fn(col).alias(name) for name, (agg_fn, col) in aggs.items()))
        .select(
            "_block",
            *group_cols,
            F.count("*").over(preceding_blocks).alias("_earlier_blocks"),
            *(
                agg_fn(name).over(preceding_blocks).alias(f"_carried_{name}")
                for name, (agg_fn, _) in aggs.items()
            ),
        )
        .filter("_earlier_blocks > 0")
    )


def sessionize(
    df: DataFrame, group_cols: Sequence[str], time_col: str, gap: timedelta
) -> DataFrame:
    """Add `session_start`, starting a new session in a group after inactivity longer than `gap`.

    With time buckets of width `gap`, only the first event in a bucket can start a session, and
    whether it does depends only on the previous bucket. Session starts can therefore be found by
    aggregation, without sorting.
    """
    event_time = F.col(time_col)
    bucket = time_bucket(F.col(time_col), gap)
    starts_df = (
        df.select(
            *group_cols,
            time_col,
            F.posexplode(F.array(bucket, bucket + 1)).alias("_ahead", "_slot"),
        )
        .groupBy(*group_cols, "_slot")
        .agg(
            F.min(F.when(F.col("_ahead") == 0, event_time)).alias("_start"),
            F.max(F.when(F.col("_ahead") == 1, event_time + gap)).alias("_reached"),
        )
        .filter("_start IS NOT NULL AND (_reached IS NULL OR _start > _reached)")
        .select(*group_cols, F.col("_start").alias(time_col), "_start")
    )
    combined_df = df.unionByName(starts_df, allowMissingColumns=True).withColumns(
        {"_is_row": F.isnull("_start"), "_spread": F.xxhash64(*df.columns)}
    )
    order_cols = [time_col, "_is_row", "_spread"]
    sessions_df = with_running_totals(
        combined_df, group_cols, order_cols, {"session_start": (F.max, "_start")}
    )
    return sessions_df.filter("_is_row").select(*df.columns, "session_start")
