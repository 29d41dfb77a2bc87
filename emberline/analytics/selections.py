"""Filters on the raw table shared by the analyses and models."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from emberline.functions import geo
from emberline.functions.keys import all_not_null
from emberline.functions.times import seconds_between
from emberline.operators.filters import where_computed
from emberline.plans.models import RAW_MEMBER_COLUMNS


def is_fire() -> Column:
    """Return whether the situation code starts with 1 (fire), or null if the situation is null."""
    return F.col("primarysituation").startswith("1")


def select_primary_incidents(raw: DataFrame, *required_columns: str) -> DataFrame:
    """Return primary incident records (exposure 0) with no nulls in `required_columns`."""
    primary_df = raw.filter("exposurenumber = 0")
    return (
        primary_df.filter(all_not_null(required_columns))
        if required_columns
        else primary_df
    )


def select_response_times(raw: DataFrame, *required_columns: str) -> DataFrame:
    """Return primary incidents with the whole `seconds` from alarm to first arrival.

    Rows where either timestamp is null or the arrival precedes the alarm are dropped.
    """
    seconds = seconds_between(F.col("alarmdttm"), F.col("arrivaldttm"))
    valid_df = select_primary_incidents(raw, *required_columns).filter(
        "arrivaldttm >= alarmdttm"
    )
    return valid_df.withColumn("seconds", seconds)


def select_geolocated(df: DataFrame) -> DataFrame:
    """Parse `point` into `lon` and `lat`, keeping only rows with valid coordinates."""
    lon, lat = geo.coordinates(F.col("point"))
    parsed_df = df.withColumns({"lon": lon, "lat": lat})
    return where_computed(parsed_df, geo.is_position(F.col("lon"), F.col("lat")))


def select_reportable(raw: DataFrame) -> DataFrame:
    """Return rows eligible for the fact table, adding `year`, `district_name` and `battalion_name`."""
    return raw.filter(all_not_null(RAW_MEMBER_COLUMNS)).selectExpr(
        "*",
        "year(incidentdate) AS year",
        "supervisordistrict AS district_name",
        "battalion AS battalion_name",
    )
