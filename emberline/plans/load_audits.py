"""Dry-run audits that compute the effect of loads on the raw table without writing to it."""

from datetime import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from emberline.functions.keys import all_not_null
from emberline.functions.text import as_text
from emberline.operators.marks import get_watermark
from emberline.operators.merge import deduplicate_latest, replace_by_key, versions
from emberline.operators.skew import broadcast_if_small, semi_join, anti_join
from emberline.plans.load import (
    FEED_ORDER,
    clean_extract,
    get_latest_changes,
    get_supplied_fields,
)
from emberline.schema import UPDATED_AT, FIELD_TYPES, LOADED_AT, RAW_KEY
from emberline.sources.scratch import create_local_df, materialize

# The fields used in reports. Changes to other fields do not create a new version.
TRACKED_FIELDS = (
    "incidentdate",
    "battalion",
    "supervisordistrict",
    "primarysituation",
    "suppressionunits",
    "numberofalarms",
)


def classify_feed_rows(raw: DataFrame, feed: DataFrame) -> DataFrame:
    """Return each feed row's key, update time, run watermark (`mark`) and load status (`fate`).

    The status is keyless, skipped or accepted. Each watermark depends on the preceding runs, so
    watermarks are computed sequentially from one summary row per run.
    """
    feed_df = materialize(clean_extract(feed.select(*FEED_ORDER, *RAW_KEY, UPDATED_AT)))
    has_key = all_not_null(RAW_KEY)
    keyed_updated_at = F.when(has_key, F.col(UPDATED_AT))
    runs_df = feed_df.groupBy("drop_at").agg(
        F.bool_or(has_key), F.max(keyed_updated_at)
    )
    watermarks = {}
    watermark = get_watermark(raw, LOADED_AT)
    for drop_at, has_keyed_rows, max_updated_at in sorted(runs_df.collect()):
        watermarks[drop_at] = watermark
        accepts_rows = (
            has_keyed_rows
            if watermark is None
            else max_updated_at and max_updated_at > watermark
        )
        if not accepts_rows:
            continue
        if watermark and drop_at < watermark:
            # The run predates the watermark, which holds until all rows at that time are overwritten.
            overwritten_df = _add_load_status(feed_df, watermarks).filter(
                "fate = 'accepted'"
            )
            remaining_watermark = get_watermark(
                anti_join(raw, overwritten_df, RAW_KEY), LOADED_AT
            )
            watermark = max(drop_at, remaining_watermark or drop_at)
        else:
            watermark = drop_at
    return _add_load_status(feed_df, watermarks)


def _add_load_status(
    df: DataFrame, watermarks: dict[datetime, datetime | None]
) -> DataFrame:
    runs_df = create_local_df(
        df.sparkSession, watermarks.items(), "drop_at timestamp_ntz, mark timestamp_ntz"
    )
    load_status = (
        F.when(~all_not_null(RAW_KEY), "keyless")
        .when(F.expr(f"mark IS NULL OR {UPDATED_AT} > mark"), "accepted")
        .otherwise("skipped")
    )
    return df.join(broadcast_if_small(runs_df), "drop_at").withColumn(
        "fate", load_status
    )


def build_run_log(raw: DataFrame, feed: DataFrame) -> DataFrame:
    """Return one row per run with its watermark, row counts by status and resulting table size."""
    classified_df = classify_feed_rows(raw, feed)
    status_counts_df = classified_df.groupBy("drop_at", "mark").agg(
        F.count("*").alias("rows_read"),
        *(
            F.count_if(F.col("fate") == status).alias(f"rows_{status}")
            for status in ("keyless", "skipped", "accepted")
        ),
    )
    written_df = materialize(
        classified_df.filter("fate = 'accepted'").select(*RAW_KEY, "drop_at").distinct()
    )
    existing_df = semi_join(raw, written_df, RAW_KEY)
    is_first_write = F.col("drop_at") == F.min("drop_at").over(
        Window.partitionBy(*RAW_KEY)
    )
    key_counts_df = (
        written_df.join(
            existing_df.selectExpr(*RAW_KEY, "true AS was_stored"), RAW_KEY, "left"
        )
        .withColumn("is_new", is_first_write & F.isnull("was_stored"))
        .groupBy("drop_at")
        .agg(
            F.count_if("is_new").alias("keys_inserted"),
            F.count_if(~F.col("is_new")).alias("keys_updated"),
        )
    )
    # An unpartitioned window is safe here because there is only one row per run.
    cumulative_inserts = F.sum("keys_inserted").over(Window.orderBy("drop_at"))
    return (
        status_counts_df.join(key_counts_df, "drop_at", "left")
        .fillna(0)
        .withColumn("raw_rows", cumulative_inserts + raw.count())
        .withColumn("rebuild_star", F.expr("rows_accepted > 0"))
    )


def find_missed_late_rows(raw: DataFrame, feed: DataFrame) -> DataFrame:
    """Return skipped rows whose key is missing from the final table or has an older version there."""
    classified_df = classify_feed_rows(raw, feed)
    skipped_df = classified_df.filter("fate = 'skipped'")
    loaded_df = deduplicate_latest(
        classified_df.filter("fate = 'accepted'"), RAW_KEY, FEED_ORDER
    )
    columns = [*RAW_KEY, f"{UPDATED_AT} AS stored_data_as_of", "true AS is_stored"]
    existing_df = semi_join(raw, skipped_df, RAW_KEY).selectExpr(*columns)
    final_df = materialize(
        replace_by_key(existing_df, loaded_df.selectExpr(*columns), RAW_KEY)
    )
    is_newer = F.coalesce(
        F.col(UPDATED_AT) > F.col("stored_data_as_of"), F.isnotnull(UPDATED_AT)
    )
    reason = F.when(F.isnull("is_stored"), "key_absent").when(is_newer, "newer_version")
    return (
        skipped_df.join(broadcast_if_small(final_df), RAW_KEY, "left")
        .withColumn("reason", reason)
        .filter("reason IS NOT NULL")
        .select(
            "row_id", "drop_at", *RAW_KEY, UPDATED_AT, "stored_data_as_of", "reason"
        )
    )


def find_changed_fields(raw: DataFrame, changes: DataFrame) -> DataFrame:
    """Return one row per field that differs between a stored record and its latest change."""
    fields = [name for name in get_supplied_fields(changes) if name not in RAW_KEY]
    values = F.struct(*fields)
    old_df = semi_join(raw, changes, RAW_KEY).select(*RAW_KEY, values.alias("old"))
    new_df = get_latest_changes(changes).select(
        *RAW_KEY, "change_id", values.alias("new")
    )
    diff_exprs = ", ".join(
        f"""if(old.{name} <=> new.{name}, NULL, struct(
            '{name}' AS column_name,
            {as_text(f"old.{name}", FIELD_TYPES[name])} AS old_value,
            {as_text(f"new.{name}", FIELD_TYPES[name])} AS new_value))"""
        for name in fields
    )
    return (
        old_df.join(new_df, RAW_KEY)
        .selectExpr(*RAW_KEY, f"inline(array({diff_exprs}))", "change_id")
        .filter("column_name IS NOT NULL")
    )


def build_incident_history(raw: DataFrame, changes: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history of the tracked fields, with a validity period per version.

    Most records never change, so they get a single version and skip the sort.
    """
    existing_df = raw.selectExpr(*RAW_KEY, *TRACKED_FIELDS, f"{LOADED_AT} AS batch_at")
    changed_df = changes.select(*RAW_KEY, *TRACKED_FIELDS, "batch_at", "change_id")
    states_df = changed_df.unionByName(
        semi_join(existing_df, changes, RAW_KEY), allowMissingColumns=True
    )
    deduplicated_df = deduplicate_latest(
        states_df, [*RAW_KEY, "batch_at"], ["change_id"]
    )
    unchanged_df = (
        anti_join(existing_df, changes, RAW_KEY)
        .withColumnRenamed("batch_at", "valid_from")
        .withColumns({"version": F.lit(1), "is_current": F.lit(True)})
    )
    history_df = versions(deduplicated_df, RAW_KEY, "batch_at", TRACKED_FIELDS)
    return history_df.unionByName(unchanged_df, allowMissingColumns=True)
