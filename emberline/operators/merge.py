"""Deduplication, upserts and SCD Type 2 history for keyed rows."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from emberline.functions.text import quoted


def deduplicate_latest(
    df: DataFrame, key: Sequence[str], order_cols: Sequence[str]
) -> DataFrame:
    """Return the latest full row for each key by `order_cols`. Nulls are treated as oldest.

    Spark runs this as a partial window group limit: each task keeps one row per key before the
    shuffle, so a key with many versions shuffles only one row per task.
    """
    latest_first = Window.partitionBy(*key).orderBy(*map(F.desc_nulls_last, order_cols))
    ranked_df = df.withColumn("_place", F.row_number().over(latest_first))
    return ranked_df.filter("_place = 1").drop("_place")


def replace_by_key(
    target_df: DataFrame, batch_df: DataFrame, key: Sequence[str]
) -> DataFrame:
    """Return the target with the batch inserted, replacing any rows with matching keys."""
    unmatched_df = target_df.join(batch_df.select(*key), list(key), "left_anti")
    return unmatched_df.unionByName(batch_df).select(target_df.columns)


def fill_missing_columns(
    batch_df: DataFrame, target_df: DataFrame, key: Sequence[str]
) -> DataFrame:
    """Align a batch to the target's columns, filling missing ones with stored values or null.

    The target only needs to contain the batch's keys, and is read only if a column is missing.
    """
    unknown_cols = sorted(set(batch_df.columns) - set(target_df.columns))
    if unknown_cols:
        raise ValueError(f"The target has no column {', '.join(unknown_cols)}")
    missing_cols = [name for name in target_df.columns if name not in batch_df.columns]
    if missing_cols:
        batch_df = batch_df.join(
            target_df.select(*key, *missing_cols), list(key), "left"
        )
    return batch_df.select(target_df.columns)


def upsert_by_key(
    target_df: DataFrame, batch_df: DataFrame, key: Sequence[str]
) -> DataFrame:
    """Upsert a batch with one row per key, updating only the columns present in the batch."""
    matched_df = target_df.join(batch_df.select(*key), list(key), "left_semi")
    return replace_by_key(
        target_df, fill_missing_columns(batch_df, matched_df, key), key
    )


def differing_fields(old_col: str, new_col: str, names: Sequence[str]) -> Column:
    """Return the sorted names of the fields that differ between two struct columns (null-safe)."""
    diff_exprs = (
        f"if({old_col}.{quoted(name)} <=> {new_col}.{quoted(name)}, NULL, {name!r})"
        for name in sorted(names)
    )
    return F.array_compact(F.expr(f"array({', '.join(diff_exprs)})"))


def versions(
    snapshots_df: DataFrame,
    key: Sequence[str],
    time_col: str,
    tracked_cols: Sequence[str],
) -> DataFrame:
    """Build an SCD Type 2 history of `tracked_cols` from snapshots, one per key and time.

    A snapshot starts a new version if it is the first for its key or differs from the previous one.
    Each key has at most one snapshot per load, which bounds the window partition size.
    """
    window = Window.partitionBy(*key).orderBy(time_col)
    values = F.struct(*tracked_cols)
    flagged_df = snapshots_df.withColumn(
        "_opens", ~values.eqNullSafe(F.lag(values).over(window))
    )
    valid_to = F.lead(time_col).over(window)
    return flagged_df.filter("_opens").select(
        *key,
        F.row_number().over(window).alias("version"),
        F.col(time_col).alias("valid_from"),
        valid_to.alias("valid_to"),
        valid_to.isNull().alias("is_current"),
        *tracked_cols,
    )
