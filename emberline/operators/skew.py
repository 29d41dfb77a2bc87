"""Helpers for handling data skew, where one key or one file holds most of the rows."""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# An aggregate that can be applied to its own partial results (sum, min or max), and its input.
AggregateSpec = tuple[Callable[[Column | str], Column], Column | str]

BROADCAST_LIMIT_BYTES = 4 * 2**20

# The range of compressed input bytes per task in which `spread` is worth the shuffle.
_LEAST_TASK_BYTES = 256 * 2**10
_MOST_TASK_BYTES = 16 * 2**20

# The size Spark reports for a source without statistics.
_UNKNOWN_SIZE = 2**63 - 1


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Add a broadcast hint to a lookup table only if its entire source files are small.

    Larger tables fall back to a shuffle join, where adaptive query execution handles skewed keys.
    """
    return F.broadcast(df) if _is_small(df) else df


def coalesce_if_small(df: DataFrame) -> DataFrame:
    """Coalesce a small lookup table to one partition so that operations on it need no shuffle."""
    return df.coalesce(1) if _is_small(df) else df


def _is_small(df: DataFrame) -> bool:
    # Spark's estimate alone would treat a narrow projection of a large compressed table as small.
    plan_bytes = _estimated_bytes(df._jdf.queryExecution().optimizedPlan())
    return max(plan_bytes, max_source_bytes(df)) <= BROADCAST_LIMIT_BYTES


def spread(df: DataFrame) -> DataFrame:
    """Repartition a medium-sized input across the cores before expensive per-row work.

    Spark cannot split a Parquet row group, so one well-compressed file may keep a single task busy
    for minutes. Inputs that are tiny, or have enough bytes or files for all cores, are unchanged.
    """
    size_bytes = max_source_bytes(df)
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    num_partitions = min(size_bytes // _LEAST_TASK_BYTES, num_cores)
    if size_bytes > num_cores * _MOST_TASK_BYTES or num_partitions <= max(
        len(df.inputFiles()), 1
    ):
        return df
    return df.repartition(num_partitions)


def max_source_bytes(df: DataFrame) -> int:
    """Return the size in bytes of the largest source of `df`, ignoring those of unknown size."""
    sources = df._jdf.queryExecution().optimizedPlan().collectLeaves()
    sizes = (_estimated_bytes(sources.apply(i)) for i in range(sources.size()))
    return max((size for size in sizes if size < _UNKNOWN_SIZE), default=0)


def _estimated_bytes(plan) -> int:
    return int(str(plan.stats().sizeInBytes()))


def semi_join(left: DataFrame, right: DataFrame, join_keys: Sequence[str]) -> DataFrame:
    """Return `left` rows with a match in `right`, whose keys are deduplicated to avoid skew."""
    return left.join(right.select(*join_keys).distinct(), list(join_keys), "left_semi")


def anti_join(left: DataFrame, right: DataFrame, join_keys: Sequence[str]) -> DataFrame:
    """Return `left` rows with no match in `right`; the complement of `semi_join`."""
    return left.join(right.select(*join_keys).distinct(), list(join_keys), "left_anti")


def with_group_totals(
    df: DataFrame, group_by: Sequence[str], aggregates: Mapping[str, AggregateSpec]
) -> DataFrame:
    """Add group-level aggregates to each row without shuffling a whole group into one task.

    The salt is a hash of the row, which is deterministic under task retries but only spreads rows
    that differ. The window runs over the per-salt partial aggregates only, and the result is joined
    back on group and salt. Rows with a null in any `group_by` column are dropped.
    """
    num_salts = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    salted_df = df.withColumn(
        "_salt", F.pmod(F.xxhash64(*df.columns), F.lit(num_salts))
    )
    partial_df = salted_df.groupBy(*group_by, "_salt").agg(
        *(
            agg_func(column).alias(name)
            for name, (agg_func, column) in aggregates.items()
        )
    )
    group_window = Window.partitionBy(*group_by)
    totals_df = partial_df.withColumns(
        {
            name: agg_func(name).over(group_window)
            for name, (agg_func, _) in aggregates.items()
        }
    )
    return salted_df.join(totals_df, [*group_by, "_salt"]).select(
        *df.columns, *aggregates
    )
