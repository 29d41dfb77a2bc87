"""Workload metrics for battalions and addresses over time.

Overlapping incidents are counted with a sweep line instead of a self-join: each incident
increments a running total and later decrements it, and each alarm reads the current value.
"""

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from emberline.analytics.selections import select_primary_incidents
from emberline.functions.times import seconds_since_year_one
from emberline.operators.running import with_running_totals

HOUR = 3600
HOURS_PER_WEEK = 7 * 24
SECONDS_PER_WEEK = HOURS_PER_WEEK * HOUR

# Tie-breakers (`turn`) for events with the same timestamp: sort before, with or after the probe
# events that read the running totals.
BEFORE, READING, AFTER = -1, 0, 1
_EVENT_ORDER = ["time", "turn", "incidentnumber"]


def _event_struct(event_time: Column, tie_breaker: int, **extra_fields: int) -> Column:
    fields = {"time": event_time, "turn": tie_breaker, **extra_fields}
    return F.struct(*(F.lit(value).alias(name) for name, value in fields.items()))


def units_committed_at_alarm(raw: DataFrame) -> DataFrame:
    """Return the battalion's open incidents and committed units at each incident's alarm time."""
    alarm_time = F.col("alarmdttm")
    close_time = F.col("closedttm")
    probe_event = _event_struct(alarm_time, READING, step=0)
    interval_events = F.array(
        probe_event,
        _event_struct(alarm_time, AFTER, step=1),
        _event_struct(close_time, BEFORE, step=-1),
    )
    events_df = select_primary_incidents(raw, "battalion", "alarmdttm").select(
        "incidentnumber",
        "battalion",
        F.col("suppressionunits").cast("bigint").alias("units"),
        F.inline(
            F.when(close_time > alarm_time, interval_events).otherwise(
                F.array(probe_event)
            )
        ),
    )
    aggregations = {
        "open_incidents": (F.sum, "step"),
        "units_out": (F.sum, F.expr("step * units")),
    }
    return (
        with_running_totals(events_df, ["battalion"], _EVENT_ORDER, aggregations)
        .filter(F.col("turn") == READING)
        .selectExpr("incidentnumber", "battalion", "time AS alarmdttm", *aggregations)
    )


def repeat_address_history(
    raw: DataFrame, lookback_days: tuple[int, ...] = (30, 365)
) -> DataFrame:
    """Return the previous alarm time and trailing call counts at each incident's address."""
    alarm_time = F.col("alarmdttm")
    expiry_events = (
        _event_struct(alarm_time + timedelta(days), AFTER, leaves=days)
        for days in lookback_days
    )
    alarm_events = _event_struct(alarm_time, READING, leaves=0), _event_struct(
        alarm_time, AFTER, leaves=0
    )
    events_df = select_primary_incidents(raw, "address", "alarmdttm").select(
        "incidentnumber", "address", F.inline(F.array(*alarm_events, *expiry_events))
    )
    is_call = f"turn = {AFTER} AND leaves = 0"
    aggregations = {"previous_alarm": (F.max, F.expr(f"if({is_call}, time, NULL)"))}
    for days in lookback_days:
        aggregations[f"calls_{days}d"] = (
            F.sum,
            F.expr(f"int({is_call}) - int(leaves = {days})"),
        )
    return (
        with_running_totals(events_df, ["address"], _EVENT_ORDER, aggregations)
        .filter(F.col("turn") == READING)
        .selectExpr("incidentnumber", "address", "time AS alarmdttm", *aggregations)
    )


def unit_time_by_weekday_hour(raw: DataFrame) -> DataFrame:
    """Aggregate each battalion's unit-seconds by day of week and hour of day.

    An incident yields at most one row per hour of the week, however many weeks it lasts.
    """

    def cumulative_seconds_sql(end_column: str) -> str:
        """Return SQL for the seconds in `week_hour`, summed over all weeks up to `end_column`."""
        partial_week_seconds = f"least({HOUR}, greatest(0, {end_column} % {SECONDS_PER_WEEK} - week_hour * {HOUR}))"
        return (
            f"({end_column} DIV {SECONDS_PER_WEEK} * {HOUR} + {partial_week_seconds})"
        )

    max_hour_offset = (
        f"least((stop - 1) DIV {HOUR} - start DIV {HOUR}, {HOURS_PER_WEEK - 1})"
    )
    overlap_seconds = F.expr(
        f"{cumulative_seconds_sql('stop')} - {cumulative_seconds_sql('start')}"
    )
    return (
        select_primary_incidents(raw, "battalion")
        .withColumns(
            {
                "start": seconds_since_year_one(F.col("alarmdttm")),
                "stop": seconds_since_year_one(F.col("closedttm")),
            }
        )
        .filter("suppressionunits > 0 AND stop > start")
        .withColumn("step", F.expr(f"explode(sequence(0, {max_hour_offset}))"))
        .withColumn(
            "week_hour", F.expr(f"int((start DIV {HOUR} + step) % {HOURS_PER_WEEK})")
        )
        .groupBy(
            "battalion",
            # `week_hour` counts from Monday, but the warehouse's `day_of_week` starts on Sunday.
            F.expr("int((week_hour DIV 24 + 1) % 7) AS day_of_week"),
            F.expr("week_hour % 24 AS hour_of_day"),
        )
        .agg(
            F.expr("count_if(step = 0) AS alarms"),
            F.sum(overlap_seconds * F.col("suppressionunits")).alias("unit_seconds"),
        )
    )
