"""Domain-specific data quality checks for incident records."""

from datetime import datetime, timedelta
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from emberline.functions import geo
from emberline.functions.numbers import INTEGER_TYPES
from emberline.functions.times import timestamp_ntz_literal
from emberline.operators.checks import count_key_violations
from emberline.operators.cleaning import TypeMap, inspect_values
from emberline.operators.skew import broadcast_if_small
from emberline.plans.load import clean_extract
from emberline.plans.models import RAW_MEMBER_COLUMNS
from emberline.schema import UPDATED_AT, FIELD_TYPES, LOADED_AT, RAW_KEY, TIMESTAMP
from emberline.session import run_in_parallel
from emberline.sources.files import Location
from emberline.sources.scratch import create_local_df, materialize
from emberline.sources.tables import Table


def find_cast_failures(extract: DataFrame, row_id: str) -> DataFrame:
    """Return each extract value that cannot be cast, and whether it would fail a strict load."""
    cast_types = {
        name: type_name
        for name, type_name in FIELD_TYPES.items()
        if type_name != "string"
    }
    integer_columns = [
        name for name, type_name in cast_types.items() if type_name in INTEGER_TYPES
    ]
    column_name = F.col("column_name")
    is_fatal = (column_name == "data_loaded_at") | (
        column_name.isin(integer_columns) & F.expr("reason != 'not_a_number'")
    )
    return (
        inspect_values(
            extract, [row_id], TypeMap(cast_types | {"data_loaded_at": TIMESTAMP})
        )
        .filter("fault IS NOT NULL")
        .select(row_id, column_name, "raw_value", F.col("fault").alias("reason"))
        .withColumn("stops_strict_load", is_fatal)
    )


def store_drops_with_valid_keys(feed: DataFrame, folder: Location) -> DataFrame:
    """Clean each feed drop and write it to its own table, unless it has null or duplicate keys.

    Returns the validation result and stored row count for each drop.
    """
    keys_df = clean_extract(feed.select("drop_at", *RAW_KEY))
    validation_df = materialize(count_key_violations(keys_df, RAW_KEY, by=["drop_at"]))

    def write_drop(drop_at: datetime) -> tuple[datetime, int]:
        table = Table(folder / f"{drop_at:%Y%m%dT%H%M%S%f}", [RAW_KEY])
        table.replace(
            clean_extract(
                feed.filter(F.col("drop_at") == timestamp_ntz_literal(drop_at))
            )
        )
        return drop_at, table.read().count()

    accepted_drops = validation_df.filter("accepted").collect()
    row_counts = run_in_parallel(
        folder.spark, (partial(write_drop, drop.drop_at) for drop in accepted_drops)
    )
    row_counts_df = create_local_df(
        folder.spark, row_counts, f"drop_at {TIMESTAMP}, rows_stored bigint"
    )
    return validation_df.join(row_counts_df, "drop_at", "left").fillna(
        0, ["rows_stored"]
    )


def _value_rules() -> dict[str, Column]:
    point = F.col("point")
    return {
        "arrival_before_alarm": F.expr("arrivaldttm < alarmdttm"),
        "close_before_arrival": F.expr("closedttm < arrivaldttm"),
        "date_mismatch": F.expr("incidentdate != date(alarmdttm)"),
        "negative_units": F.expr("least(suppressionunits, emsunits, otherunits) < 0"),
        "negative_loss": F.expr(
            "least(estimatedpropertyloss, estimatedcontentsloss) < 0"
        ),
        "bad_point": point.isNotNull() & ~geo.is_position(*geo.coordinates(point)),
    }


def find_value_rule_violations(raw: DataFrame) -> DataFrame:
    """Return one row per record and violated rule, covering timestamps, amounts and coordinates."""
    violations = F.array(
        *(F.when(is_violated, name) for name, is_violated in _value_rules().items())
    )
    return raw.select(*RAW_KEY, F.explode(violations).alias("rule_name")).filter(
        "rule_name IS NOT NULL"
    )


def find_inconsistent_exposures(raw: DataFrame) -> DataFrame:
    """Return incidents with exposure number gaps or conflicting dates, districts or battalions."""
    member_columns = dict(zip(("dates", "districts", "battalions"), RAW_MEMBER_COLUMNS))
    has_gaps = F.expr("first_exposure != 0 OR last_exposure != exposures - 1")
    conflict_expr = " OR ".join(
        f"min({column}) != max({column})" for column in member_columns.values()
    )
    inconsistent_df = materialize(
        raw.groupBy("incidentnumber")
        .agg(
            F.count("*").alias("exposures"),
            F.min("exposurenumber").alias("first_exposure"),
            F.max("exposurenumber").alias("last_exposure"),
            F.expr(conflict_expr).alias("disagree"),
        )
        .withColumn("numbering_broken", has_gaps)
        .filter("numbering_broken OR disagree")
        .drop("disagree")
    )
    # Three distinct counts triple the shuffled rows, so compute them only for flagged incidents.
    distinct_counts_df = (
        raw.join(broadcast_if_small(inconsistent_df), "incidentnumber", "left_semi")
        .groupBy("incidentnumber")
        .agg(
            *(
                F.count_distinct(column).alias(name)
                for name, column in member_columns.items()
            )
        )
    )
    return inconsistent_df.join(distinct_counts_df, "incidentnumber")


def compute_source_freshness(
    raw: DataFrame,
    source_col: str = "stationarea",
    checked_at: datetime | None = None,
    max_lag: timedelta = timedelta(days=1),
) -> DataFrame:
    """Compute each source's load lag relative to `checked_at` (default: the latest load overall)."""
    reference_time = (
        timestamp_ntz_literal(checked_at)
        if checked_at
        else raw.agg(F.max(LOADED_AT)).scalar()
    )
    lag_seconds = F.floor(
        (reference_time - F.col("last_loaded_at")).cast("decimal(24,6)")
    ).cast("bigint")
    return (
        raw.groupBy(source_col)
        .agg(
            F.count("*").alias("records"),
            F.max(LOADED_AT).alias("last_loaded_at"),
            F.max(UPDATED_AT).alias("last_data_as_of"),
        )
        .withColumn("seconds_behind", lag_seconds)
        .withColumn("is_stale", F.col("seconds_behind") > max_lag.total_seconds())
    )
