"""Incremental sessionization of alarms by address, with support for arbitrarily late alarms.

A session is stored as the interval between its first and last alarm, so the cost of adding an alarm
does not depend on the session's size. To count distinct incidents, the `sightings` table stores one
alarm per incident per session.
"""

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from emberline.functions.keys import all_not_null
from emberline.operators.running import with_running_totals
from emberline.operators.skew import semi_join
from emberline.schema import TIMESTAMP
from emberline.sources.files import Location
from emberline.sources.scratch import materialize
from emberline.sources.tables import KeyedTable
from emberline.streaming.increments import is_batch_applied
from emberline.streaming.landing import Landing

SESSION_KEY = ["address", "first_alarm"]
INCIDENT_KEY = ["address", "incidentnumber"]
ALARM_KEY = [*INCIDENT_KEY, "alarmdttm"]


def track_address_sessions(
    landing: Landing, folder: Location, gap: timedelta = timedelta(minutes=30)
) -> DataFrame:
    """Maintain sessions that end after inactivity longer than `gap`. Late alarms may merge them."""
    sessions = KeyedTable(folder / "sessions", SESSION_KEY)
    sightings = KeyedTable(folder / "sightings", ALARM_KEY)
    stream_df = landing.changes().filter(all_not_null(ALARM_KEY)).select(ALARM_KEY)
    sightings.create({**dict(stream_df.dtypes), "seen_elsewhere": "boolean"})
    sessions.create(
        {
            "address": "string",
            "first_alarm": TIMESTAMP,
            "last_alarm": TIMESTAMP,
            "incidents": "bigint",
        }
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        if is_batch_applied(sightings, batch_id):
            return
        intervals_df = materialize(
            _build_intervals(batch_df, sessions.read(), sightings.read(), gap)
        )
        merged_df = materialize(_merge_intervals(intervals_df, gap))
        if not is_batch_applied(sessions, batch_id):
            changed_df = materialize(_aggregate_changed_sessions(merged_df))
            changed_keys_df = changed_df.selectExpr("address", "first_alarm AS session")
            replaced_df = merged_df.filter("kind = 'session'").join(
                changed_keys_df, ["address", "session"]
            )
            sessions.upsert(
                changed_df, scope=replaced_df.select(SESSION_KEY), batch=batch_id
            )
        sightings.upsert(_get_new_session_incidents(merged_df), batch=batch_id)

    landing.consume(stream_df, folder, process_batch)
    return sessions.read()


def _build_intervals(
    batch_df: DataFrame, sessions_df: DataFrame, sightings_df: DataFrame, gap: timedelta
) -> DataFrame:
    """Union new alarms, the sessions they may affect and sightings that could be double-counted."""
    bounds_df = batch_df.groupBy("address").agg(
        (F.min("alarmdttm") - gap).alias("since"),
        (F.max("alarmdttm") + gap).alias("until"),
    )
    affected_df = sessions_df.join(bounds_df, "address").filter(
        "last_alarm >= since AND first_alarm <= until"
    )
    merge_candidates_df = affected_df.groupBy("address").count().filter("count > 1")
    recurring_df = semi_join(
        sightings_df.filter("seen_elsewhere"), merge_candidates_df, ["address"]
    )
    matched_sightings_df = semi_join(
        sightings_df,
        batch_df.select(INCIDENT_KEY).union(recurring_df.select(INCIDENT_KEY)),
        INCIDENT_KEY,
    )
    intervals_df = affected_df.select(
        *sessions_df.columns, F.lit("session").alias("kind")
    )
    for kind, alarms_df in (
        ("sighting", matched_sightings_df),
        ("arrival", batch_df.distinct()),
    ):
        alarm_intervals_df = alarms_df.selectExpr(
            *INCIDENT_KEY,
            "alarmdttm AS first_alarm",
            "alarmdttm AS last_alarm",
            f"'{kind}' AS kind",
        )
        intervals_df = intervals_df.unionByName(
            alarm_intervals_df, allowMissingColumns=True
        )
    return intervals_df


def _merge_intervals(intervals_df: DataFrame, gap: timedelta) -> DataFrame:
    """Assign each interval its merged `session`, and each sighting its `old_session`."""
    order_by = ["first_alarm", "kind", "incidentnumber"]
    old_start = F.when(F.col("kind") == "session", F.col("first_alarm"))
    running_aggs = {"reached": (F.max, "last_alarm"), "old_session": (F.max, old_start)}
    is_session_start = F.isnull("reached") | (
        F.col("first_alarm") > F.col("reached") + gap
    )
    running_df = with_running_totals(intervals_df, ["address"], order_by, running_aggs)
    starts_df = materialize(
        running_df.withColumn("start", F.when(is_session_start, F.col("first_alarm")))
    )
    labelled_df = with_running_totals(
        starts_df, ["address"], order_by, {"last_start": (F.max, "start")}
    )
    return labelled_df.select(
        *intervals_df.columns,
        "old_session",
        F.coalesce("start", "last_start").alias("session"),
    )


def _aggregate_changed_sessions(merged_df: DataFrame) -> DataFrame:
    """Aggregate sessions with new alarms, counting each incident once across merged sessions."""
    old_session_count = F.count_distinct(
        F.when(F.col("kind") == "sighting", F.col("old_session"))
    )
    return (
        merged_df.groupBy(*INCIDENT_KEY, "session")
        .agg(
            F.max("last_alarm").alias("last_alarm"),
            F.coalesce(F.sum("incidents"), 1 - old_session_count).alias("incidents"),
            F.expr("bool_or(kind = 'arrival') AS is_changed"),
        )
        .groupBy("address", F.col("session").alias("first_alarm"))
        .agg(
            F.max("last_alarm").alias("last_alarm"),
            F.sum("incidents").alias("incidents"),
            F.bool_or("is_changed").alias("is_changed"),
        )
        .filter("is_changed")
        .drop("is_changed")
    )


def _get_new_session_incidents(merged_df: DataFrame) -> DataFrame:
    """Return the earliest alarm of each incident that is new to a session."""
    return (
        merged_df.filter("kind != 'session'")
        .groupBy(*INCIDENT_KEY, "session")
        .agg(
            F.min("first_alarm").alias("alarmdttm"),
            F.expr("bool_and(kind = 'arrival') AS is_new"),
        )
        .withColumn(
            "seen_elsewhere", F.count("*").over(Window.partitionBy(INCIDENT_KEY)) > 1
        )
        .filter("is_new")
        .select(*ALARM_KEY, "seen_elsewhere")
    )
