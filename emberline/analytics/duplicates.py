"""Detect events that were reported as multiple incidents."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from emberline.analytics.selections import select_reportable
from emberline.operators.components import connected_components, build_group_edges
from emberline.operators.running import sessionize
from emberline.operators.skew import with_group_totals
from emberline.schema import RAW_KEY
from emberline.sources.scratch import materialize


def group_linked_incidents(
    raw: DataFrame, session_gap: timedelta = timedelta(minutes=15)
) -> DataFrame:
    """Return each incident with the ID and size of its connected component.

    Incidents are linked if they share a call number or an alarm session at the same address.
    """
    alarms_df = raw.select("address", "alarmdttm", *RAW_KEY).dropna()
    sessions_df = materialize(
        sessionize(alarms_df, ["address"], "alarmdttm", session_gap)
    )
    session_edges_df = build_group_edges(
        sessions_df, ["address", "session_start"], "incidentnumber"
    )
    calls_df = raw.select("callnumber", *RAW_KEY)
    call_edges_df = build_group_edges(calls_df, ["callnumber"], "incidentnumber")
    components_df = materialize(
        connected_components(session_edges_df.union(call_edges_df))
    )
    aggregations = {"group_id": (F.min, "node"), "group_size": (F.sum, F.lit(1))}
    linked_df = with_group_totals(components_df, ["component"], aggregations)
    return (
        raw.select("incidentnumber")
        .distinct()
        .join(
            linked_df.withColumnRenamed("node", "incidentnumber"),
            "incidentnumber",
            "left",
        )
        .selectExpr(
            "incidentnumber",
            "coalesce(group_id, incidentnumber) AS group_id",
            "coalesce(group_size, 1) AS group_size",
        )
    )


def count_events_per_year(raw: DataFrame) -> DataFrame:
    """Count reportable records, distinct incidents and deduplicated events per year."""
    incident_counts_df = (
        select_reportable(raw).groupBy("incidentnumber", "year").count()
    )
    return (
        incident_counts_df.join(group_linked_incidents(raw), "incidentnumber")
        .groupBy("year")
        .agg(
            F.sum("count").alias("records"),
            F.count("*").alias("incidents"),
            F.count_distinct("group_id").alias("events"),
        )
    )
