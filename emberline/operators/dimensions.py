"""Build dimension tables from observed values and look up their surrogate keys."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from emberline.functions import calendar
from emberline.functions.keys import surrogate_key
from emberline.operators.skew import broadcast_if_small


def distinct_members(df: DataFrame, column: str) -> DataFrame:
    """Return the distinct non-null values of a column, using exact comparison."""
    return df.select(column).filter(F.isnotnull(column)).distinct()


def build_hashed_dimension(df: DataFrame, column: str, key_col: str) -> DataFrame:
    """Build one row per distinct value, with a hashed surrogate key stable across rebuilds."""
    return distinct_members(df, column).select(
        surrogate_key(F.col(column)).alias(key_col), column
    )


def build_junk_dimension(
    df: DataFrame, columns: Sequence[str], key_col: str
) -> DataFrame:
    """Build one row per combination of nullable `columns`, with a hash key and `records` count."""
    return df.groupBy(*columns).agg(
        surrogate_key(*map(F.col, columns)).alias(key_col),
        F.count("*").alias("records"),
    )


def build_date_dimension(
    df: DataFrame, column: str, real_weekdays: bool = False
) -> DataFrame:
    """Build one row per distinct date in a column, with its calendar attributes.

    Existing dashboards expect `is_weekday` to be true on every date; `real_weekdays` limits it to
    Monday to Friday. `week_of_year` is the ISO week, although `year` is the calendar year.
    """
    day = F.col(column)
    return distinct_members(df, column).select(
        calendar.date_key(day).alias("time_key"),
        day.alias("date_day"),
        F.year(day).alias("year"),
        F.month(day).alias("month"),
        F.dayofmonth(day).alias("day"),
        calendar.day_of_week(day).alias("day_of_week"),
        F.dayofyear(day).alias("day_of_year"),
        F.weekofyear(day).alias("week_of_year"),
        F.quarter(day).alias("quarter"),
        (calendar.is_weekday(day) if real_weekdays else F.lit(True)).alias(
            "is_weekday"
        ),
        calendar.day_name(day).alias("day_name"),
    )


def lookup_dimension_key(
    df: DataFrame, column: str, dimension_df: DataFrame, member_col: str, key_col: str
) -> DataFrame:
    """Add the dimension key by joining `column` to `member_col`. Unmatched rows are dropped."""
    lookup_df = dimension_df.select(F.col(member_col).alias(column), key_col)
    return df.join(broadcast_if_small(lookup_df), column)
