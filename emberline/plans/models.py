"""DataFrame transformations that build the dimensional model.

raw -> base -> staging -> dim_time, dim_district, dim_battalion -> fact
"""

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from emberline.functions.times import parse_timestamp
from emberline.operators.checks import Check, not_null, relationship, unique
from emberline.operators.cleaning import clean_text, fail_if_unparsed
from emberline.operators.dimensions import (
    build_date_dimension,
    build_hashed_dimension,
    lookup_dimension_key,
)
from emberline.operators.skew import broadcast_if_small, coalesce_if_small
from emberline.schema import FACT_KEY, FIELDS
from emberline.sources.scratch import materialize

BASE_VIEW = "base_incidents"

# The natural keys used to look up the three dimensions, as named in the raw table and in staging.
RAW_MEMBER_COLUMNS = ["incidentdate", "supervisordistrict", "battalion"]
MEMBER_COLUMNS = ["incident_date", "district_name", "battalion_name"]

DIMENSION_KEYS = ["incident_time_key", "district_key", "battalion_key"]

# The staging model's columns, selected from the base model.
STAGING_COLUMNS = (
    "incident_number",
    "exposure_number",
    "original_id AS incident_id",
    "incident_date",
    "alarm_dttm",
    "arrival_dttm",
    "close_dttm",
    "city_name",
    "zipcode",
    "battalion_name",
    "station_area",
    "supervisor_district AS district_name",
    "neighborhood_district AS neighborhood_district_name",
    "geo_point",
    "data_as_of_dttm",
    "data_loaded_at_dttm",
    "suppression_units",
    "ems_units",
    "number_of_alarms",
    "primary_situation",
    "property_use",
)

# The columns of the fact table, in their stored order.
FACT_COLUMNS = (
    "incident_number",
    "exposure_number",
    "incident_time_key",
    "district_key",
    "battalion_key",
    "number_of_alarms",
    "primary_situation",
    "property_use",
    "suppression_units",
    "ems_units",
    "station_area",
    "zipcode",
    "city_name",
    "geo_point",
    "incident_date",
    "alarm_dttm",
    "arrival_dttm",
    "close_dttm",
    "data_as_of_dttm",
    "data_loaded_at_dttm",
)


class Dimensions(NamedTuple):
    """DataFrames for the three dimension tables."""

    dim_time: DataFrame
    dim_district: DataFrame
    dim_battalion: DataFrame


class Star(NamedTuple):
    """DataFrames for the fact table and its dimensions."""

    fact: DataFrame
    dim_time: DataFrame
    dim_district: DataFrame
    dim_battalion: DataFrame


def build_base_model(raw: DataFrame, strict: bool = False) -> DataFrame:
    """Rename raw fields to their model names and drop the ingestion timestamp.

    `data_loaded_at_dttm` is the source's publication time. Unparseable values become null, or
    fail the job if `strict` is set.
    """
    raw_columns = set(raw.columns)
    renamed_df = raw.selectExpr(
        *(f"{f.name} AS {f.model_name}" for f in FIELDS if f.name in raw_columns)
    )
    column = "data_loaded_at_dttm"
    text = F.col(column)
    published_at = (
        fail_if_unparsed(parse_timestamp(text), text, "a time")
        if strict
        else parse_timestamp(text)
    )
    return renamed_df.withColumn(column, clean_text(text)).withColumn(
        column, published_at
    )


def publish_base_view(
    raw: DataFrame, name: str = BASE_VIEW, strict: bool = False
) -> DataFrame:
    """Register the base model as a temporary view and return it. No data is materialized."""
    base_df = build_base_model(raw, strict)
    base_df.createOrReplaceTempView(name)
    return base_df


def build_staging_model(base_df: DataFrame) -> DataFrame:
    """Select the 21 base model columns used by the star schema and most analyses."""
    return base_df.selectExpr(*STAGING_COLUMNS)


def raw_to_staging(raw: DataFrame) -> DataFrame:
    """Apply the base and staging models to raw rows."""
    return build_staging_model(build_base_model(raw))


def build_dimensions(staging_df: DataFrame, real_weekdays: bool = False) -> Dimensions:
    """Build all dimensions in a single scan, including members of rows excluded from the fact."""
    grouped = staging_df.groupingSets(
        [[name] for name in MEMBER_COLUMNS], *MEMBER_COLUMNS
    )
    members_df = coalesce_if_small(materialize(grouped.count().drop("count")))
    return Dimensions(
        build_date_dimension(members_df, "incident_date", real_weekdays),
        build_hashed_dimension(members_df, "district_name", "district_key"),
        build_hashed_dimension(members_df, "battalion_name", "battalion_key"),
    )


def build_fact(staging_df: DataFrame, dimensions: Dimensions) -> DataFrame:
    """Build the fact from rows whose date, district and battalion all resolve to a dimension key."""
    dim_time, dim_district, dim_battalion = dimensions
    df = lookup_dimension_key(
        staging_df, "incident_date", dim_time, "date_day", "time_key"
    )
    df = lookup_dimension_key(
        df, "district_name", dim_district, "district_name", "district_key"
    )
    df = lookup_dimension_key(
        df, "battalion_name", dim_battalion, "battalion_name", "battalion_key"
    )
    return df.withColumnRenamed("time_key", "incident_time_key").select(*FACT_COLUMNS)


def compute_star(raw: DataFrame) -> Star:
    """Compute the star schema that a full rebuild would produce, without writing its tables."""
    staging_df = raw_to_staging(raw)
    dimensions = build_dimensions(staging_df)
    return Star(build_fact(staging_df, dimensions), *dimensions)


def denormalize(star: Star) -> DataFrame:
    """Join the fact table to all three dimensions, keeping all of their attributes."""
    dim_time = star.dim_time.withColumnRenamed("time_key", "incident_time_key")
    return (
        star.fact.join(broadcast_if_small(dim_time), "incident_time_key")
        .join(broadcast_if_small(star.dim_district), "district_key")
        .join(broadcast_if_small(star.dim_battalion), "battalion_key")
    )


def build_star_checks(prefix: str = "") -> list[Check]:
    """Return the 18 data quality checks for tables named `prefix` plus each `Star` field name."""
    fact, time, district, battalion = (prefix + name for name in Star._fields)
    foreign_keys = {
        "incident_time_key": (time, "time_key"),
        "district_key": (district, "district_key"),
        "battalion_key": (battalion, "battalion_key"),
    }
    unique_keys = [*foreign_keys.values(), (time, "date_day")]
    return [
        *(
            rule(*unique_key)
            for unique_key in unique_keys
            for rule in (not_null, unique)
        ),
        not_null(district, "district_name"),
        not_null(battalion, "battalion_name"),
        *(not_null(fact, column) for column in (*FACT_KEY, *foreign_keys)),
        *(
            relationship(fact, column, *parent)
            for column, parent in foreign_keys.items()
        ),
    ]
