"""Forecast daily incident counts per battalion.

    forecast = recent battalion level x month factor x weekday factor

Seasonal factors are pooled across battalions because a single battalion's daily counts are too
noisy. The full history is used, with weights that decay exponentially with age.
"""

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from emberline.analytics.selections import select_primary_incidents
from emberline.operators.marks import get_watermark
from emberline.sources.scratch import materialize

# Pseudo-count that shrinks seasonal factors toward 1 when they are based on few incidents.
PRIOR_INCIDENTS = 20


def backtest_demand(raw: DataFrame, horizon_days: int = 182) -> DataFrame:
    """Forecast the last `horizon_days` from earlier data and return forecasts with actuals."""
    daily_df = materialize(
        select_primary_incidents(raw, "battalion", "incidentdate")
        .groupBy("battalion", F.col("incidentdate").alias("date_day"))
        .agg(F.count("*").alias("actual"))
    )
    start = (get_watermark(daily_df, "date_day") or date.today()) - timedelta(
        horizon_days - 1
    )
    forecast_df = forecast_demand(
        daily_df.filter(F.col("date_day") < start), start, horizon_days
    )
    return forecast_df.join(daily_df, ["battalion", "date_day"], "left").select(
        "battalion", "date_day", F.zeroifnull("actual").alias("actual"), "forecast"
    )


def forecast_demand(
    history_df: DataFrame,
    start: date,
    horizon_days: int,
    level_half_life: float = 364,
    season_half_life: float = 4 * 364,
) -> DataFrame:
    """Forecast demand from `start`, given the `actual` count per `battalion` and `date_day`."""
    factors_df = materialize(
        _seasonal_factors(history_df, start, horizon_days, season_half_life)
    )
    weight = _decay_weight(start, level_half_life)
    weighted_days_df = factors_df.filter("is_past").agg(F.sum(weight * F.col("factor")))
    horizon_df = factors_df.filter("NOT is_past").agg(
        F.collect_list(F.struct("date_day", "factor"))
    )
    return (
        history_df.groupBy("battalion")
        .agg(F.sum(weight * F.col("actual")).alias("calls"))
        .withColumns(
            {
                "level": F.col("calls") / weighted_days_df.scalar(),
                "days": horizon_df.scalar(),
            }
        )
        .select("battalion", "level", F.inline("days"))
        .selectExpr("battalion", "date_day", "level * factor AS forecast")
    )


def _decay_weight(start: date, half_life: float) -> Column:
    return F.pow(F.lit(0.5), F.datediff(F.lit(start), "date_day") / half_life)


def _seasonal_factors(
    history_df: DataFrame, start: date, horizon_days: int, half_life: float
) -> DataFrame:
    """Return the seasonal `factor` for each day in the history and the forecast horizon."""
    first_day = history_df.agg(F.min("date_day")).first()[0] or start
    offsets_df = history_df.sparkSession.range(
        (first_day - start).days, horizon_days, numPartitions=1
    )
    calendar_df = offsets_df.select(
        F.date_add(F.lit(start), F.col("id").cast("int")).alias("date_day"),
        F.expr("id < 0 AS is_past"),
    )
    totals_df = history_df.groupBy("date_day").agg(F.sum("actual").alias("actual"))
    weight = F.when(F.col("is_past"), _decay_weight(start, half_life)).otherwise(0)
    daily_df = calendar_df.join(totals_df, "date_day", "left").fillna(0)
    weighted_calls = weight * F.col("actual")
    daily_mean = F.zeroifnull(
        daily_df.agg(F.try_divide(F.sum(weighted_calls), F.sum(weight))).scalar()
    )

    def period_factor(period: Column) -> Column:
        window = Window.partitionBy(period)
        expected = F.sum(weight).over(window) * daily_mean
        return (F.sum(weighted_calls).over(window) + PRIOR_INCIDENTS) / (
            expected + PRIOR_INCIDENTS
        )

    seasonal_factor = period_factor(F.month("date_day")) * period_factor(
        F.dayofweek("date_day")
    )
    return daily_df.select("date_day", "is_past", seasonal_factor.alias("factor"))
