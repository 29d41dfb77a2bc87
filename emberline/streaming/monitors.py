"""Streaming monitors for deliveries. Each job stores its table and checkpoint in its own folder."""

from datetime import timedelta
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from emberline.functions.keys import all_not_null
from emberline.operators.skew import broadcast_if_small, semi_join
from emberline.plans.models import RAW_MEMBER_COLUMNS, Dimensions
from emberline.schema import CORE_FIELDS, UPDATED_AT, RAW_KEY, TIMESTAMP
from emberline.sources.files import Location
from emberline.sources.scratch import materialize
from emberline.sources.tables import KeyedTable, Table
from emberline.streaming.increments import (
    append_once,
    deduplicate_stream,
    is_batch_applied,
)
from emberline.streaming.landing import Landing


def monitor_quality(
    landing: Landing, folder: Location, late_after: timedelta = timedelta(hours=24)
) -> DataFrame:
    """Maintain per-drop counts of late rows and rows with missing keys or dimension values."""
    table = KeyedTable(folder / "drop_quality", ["drop_at"])
    updated_at = F.col(UPDATED_AT)
    drop_at = F.col("drop_at")
    metrics = {
        "rows_read": F.lit(True),
        "keyless": ~all_not_null(RAW_KEY),
        "no_dimension": ~all_not_null(RAW_MEMBER_COLUMNS),
        "unstamped": updated_at.isNull(),
        "late": updated_at < drop_at - late_after,
        "ahead": updated_at > drop_at,
    }
    freshness_col = "newest_data_as_of"
    table.create(
        {
            "drop_at": TIMESTAMP,
            **dict.fromkeys(metrics, "bigint"),
            freshness_col: TIMESTAMP,
        }
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        if is_batch_applied(table, batch_id):
            return
        counts = (
            F.count_if(condition).alias(name) for name, condition in metrics.items()
        )
        stats_df = materialize(
            batch_df.groupBy("drop_at").agg(
                *counts, F.max(updated_at).alias(freshness_col)
            )
        )
        grouped = stats_df.unionByName(
            semi_join(table.read(), stats_df, table.key)
        ).groupBy("drop_at")
        totals = (F.sum(name).alias(name) for name in metrics)
        table.upsert(
            grouped.agg(*totals, F.max(freshness_col).alias(freshness_col)),
            batch=batch_id,
        )

    landing.consume_extracts(
        folder, [*RAW_KEY, *RAW_MEMBER_COLUMNS, UPDATED_AT], process_batch
    )
    return table.read()


def deduplicate_versions(landing: Landing, folder: Location) -> DataFrame:
    """Append each distinct record version once, no matter how late a duplicate arrives."""
    return _append_distinct(
        landing, landing.changes().select(*CORE_FIELDS), folder, "versions"
    )


def alert_unknown_members(
    landing: Landing, folder: Location, dimensions: Dimensions
) -> DataFrame:
    """Append an alert for each unknown battalion or district that a change references."""
    battalions_df = dimensions.dim_battalion.select(
        F.lit("battalion"), "battalion_name"
    )
    districts_df = dimensions.dim_district.select(F.lit("district"), "district_name")
    known_members_df = materialize(
        battalions_df.union(districts_df).toDF("dimension", "member")
    )
    member_map = F.expr("map('battalion', battalion, 'district', supervisordistrict)")
    alerts_df = (
        landing.changes()
        .select("*", F.explode(member_map).alias("dimension", "member"))
        .filter("member IS NOT NULL")
        .join(
            broadcast_if_small(known_members_df), ["dimension", "member"], "left_anti"
        )
        .select("change_id", "dimension", "member", "batch_at", *RAW_KEY)
    )
    return _append_distinct(landing, alerts_df, folder, "alerts")


def _append_distinct(
    landing: Landing, stream_df: DataFrame, folder: Location, table_name: str
) -> DataFrame:
    table = Table(folder / table_name)
    table.create(dict(stream_df.dtypes))
    landing.consume(deduplicate_stream(stream_df), folder, partial(append_once, table))
    return table.read()
