"""High-water mark lookups and filters for incremental loads."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from emberline.functions.times import to_literal


def get_watermark(df: DataFrame | None, column: str) -> object | None:
    """Return a column's maximum, or None if the table or column is missing or has no values."""
    if df is None or column not in df.columns:
        return None
    return df.agg(F.max(column)).first()[0]


def is_newer_than(column: str, watermark: object | None) -> Column:
    """Return a non-null predicate for `column > watermark`, always true without a watermark."""
    if watermark is None:
        return F.lit(True)
    return F.isnotnull(column) & (F.col(column) > to_literal(watermark))


def filter_after_watermark(
    df: DataFrame, column: str, watermark: object | None
) -> DataFrame:
    """Keep rows strictly after the watermark, or all rows if it or the column is missing."""
    return df.filter(is_newer_than(column, watermark)) if column in df.columns else df


def filter_since(df: DataFrame, column: str, lower_bound: object | None) -> DataFrame:
    """Keep rows on or after `lower_bound`, or all rows if it is None.

    The bound is a literal, so the predicate is pushed down to the file scan.
    """
    return (
        df
        if lower_bound is None
        else df.filter(F.col(column) >= to_literal(lower_bound))
    )
