"""Daily and monthly incident time series. All window functions run on pre-aggregated counts."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from emberline.analytics.selections import select_reportable
from emberline.functions import calendar
from emberline.functions.keys import all_not_null
from emberline.plans.models import RAW_MEMBER_COLUMNS


def build_daily_series(raw: DataFrame) -> DataFrame:
    """Return zero-filled daily record and fact row counts from the first incident to the last."""
    daily_counts_df = raw.groupBy(F.col("incidentdate").alias("date_day")).agg(
        F.count("*").alias("records"),
        F.count_if(all_not_null(RAW_MEMBER_COLUMNS)).alias("fact_rows"),
    )
    # Generate dates per year to keep the arrays small even if a mistyped year is centuries off.
    date_spine_df = (
        raw.selectExpr("min(incidentdate) AS first", "max(incidentdate) AS last")
        .withColumn("year", F.expr("explode(sequence(year(first), year(last)))"))
        .selectExpr(
            "explode(sequence(greatest(first, make_date(year, 1, 1)),"
            " least(last, make_date(year, 12, 31)))) AS date_day"
        )
    )
    day = F.col("date_day")
    return date_spine_df.join(daily_counts_df, "date_day", "left").select(
        day,
        calendar.date_key(day).alias("time_key"),
        F.year(day).alias("year"),
        F.extract(F.lit("YEAROFWEEK"), day).alias("iso_year"),
        F.weekofyear(day).alias("week_of_year"),
        calendar.day_of_week(day).alias("day_of_week"),
        calendar.is_weekday(day).alias("is_weekday"),
        F.zeroifnull("records").alias("records"),
        F.zeroifnull("fact_rows").alias("fact_rows"),
    )


def monthly_trend(raw: DataFrame) -> DataFrame:
    """Return gap-filled monthly counts per district, with YTD totals and year-over-year growth."""
    month_window = Window.partitionBy("district_name").orderBy("month_start")
    ytd_window = Window.partitionBy("district_name", F.year("month_start")).orderBy(
        "month_start"
    )
    fill_end_month = F.coalesce(
        F.add_months(F.lead("month_start").over(month_window), -1), "month_start"
    )
    return (
        select_reportable(raw)
        .groupBy("district_name", F.trunc("incidentdate", "month").alias("month_start"))
        .count()
        .withColumn("up_to", fill_end_month)
        .selectExpr(
            "district_name",
            "count",
            "posexplode(sequence(month_start, up_to, INTERVAL 1 MONTH)) AS (step, month_start)",
        )
        .selectExpr(
            "district_name", "month_start", "if(step = 0, count, 0) AS total_incidents"
        )
        .withColumn("year_to_date", F.sum("total_incidents").over(ytd_window))
        .withColumn("year_before", F.lag("total_incidents", 12).over(month_window))
        .withColumn(
            "growth", F.expr("try_divide(total_incidents - year_before, year_before)")
        )
    )


def detect_daily_surges(
    raw: DataFrame, baseline_days: int = 28, z_threshold: int = 3, min_records: int = 3
) -> DataFrame:
    """Return days on which a battalion's record count has a rolling z-score above `z_threshold`.

    The comparison uses integer arithmetic, scaled by the baseline length, so that rounding errors
    cannot affect days right at the threshold.
    """
    day_window = Window.partitionBy("battalion").orderBy(F.unix_date("incidentdate"))
    baseline_window = day_window.rangeBetween(-baseline_days, -1)
    record_count = F.col("records").cast("decimal(18,0)")
    baseline_sum = F.zeroifnull(F.sum(record_count).over(baseline_window))
    sum_of_squares = F.zeroifnull(
        F.sum(record_count * record_count).over(baseline_window)
    )
    return (
        raw.filter(all_not_null(["battalion", "incidentdate"]))
        .groupBy("battalion", "incidentdate")
        .agg(F.count("*").alias("records"))
        .withColumns(
            {
                "age": F.datediff(
                    "incidentdate", F.min("incidentdate").over(day_window)
                ),
                "total": baseline_sum,
                "excess": baseline_days * record_count - baseline_sum,
                "spread": baseline_days * sum_of_squares - baseline_sum * baseline_sum,
            }
        )
        .filter(f"age >= {baseline_days} AND records >= {min_records}")
        .filter(f"excess > 0 AND excess * excess > {z_threshold**2} * spread")
        .selectExpr(
            "battalion",
            "incidentdate",
            "records",
            f"double(total) / {baseline_days} AS baseline_mean",
            f"sqrt(spread) / {baseline_days} AS baseline_stddev",
        )
    )
