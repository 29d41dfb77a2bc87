"""Exact incident aggregates for dashboards and reviews."""

from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from emberline.analytics.selections import (
    is_fire,
    select_reportable,
    select_response_times,
)
from emberline.operators.itemsets import frequent_itemsets
from emberline.schema import DECIMAL

LOSS_COLUMNS = ("estimatedpropertyloss", "estimatedcontentsloss")
INJURY_COLUMNS = ("fireinjuries", "civilianinjuries")
FATALITY_COLUMNS = ("firefatalities", "civilianfatalities")

# Columns taken from the record with an incident's lowest exposure number.
PRIMARY_EXPOSURE_FIELDS = (
    "incidentdate",
    "battalion",
    "supervisordistrict",
    "primarysituation",
    "suppressionunits",
)

# Columns describing where and how a fire started.
IGNITION_FIELDS = (
    "areaoffireorigin",
    "ignitioncause",
    "ignitionfactorprimary",
    "heatsource",
    "itemfirstignited",
    "humanfactorsassociatedwithignition",
    "structuretype",
    "propertyuse",
)


def _sum_counts(*columns: str) -> Column:
    """Sum the given integer columns over a group, treating nulls as 0."""
    return F.expr(" + ".join(f"coalesce(sum({column}), 0)" for column in columns))


def _total_loss() -> Column:
    """Return the exact sum of property and contents losses over a group, treating nulls as 0."""
    # Cast to precision 37 first: adding two decimal(38,9) values would reduce the scale to 8.
    sums = (
        f"CAST(coalesce(sum({column}), 0) AS decimal(37,9))" for column in LOSS_COLUMNS
    )
    return F.expr(" + ".join(sums)).cast(DECIMAL)


def incident_rollup(raw: DataFrame) -> DataFrame:
    """Return one row per incident, with its lowest exposure's attributes and overall totals."""
    return raw.groupBy("incidentnumber").agg(
        F.count("*").alias("exposures"),
        *(
            F.min_by(name, "exposurenumber").alias(name)
            for name in PRIMARY_EXPOSURE_FIELDS
        ),
        F.min("alarmdttm").alias("first_alarm"),
        F.max("closedttm").alias("last_close"),
        F.max("numberofalarms").alias("max_alarms"),
        _total_loss().alias("total_loss"),
        _sum_counts(*INJURY_COLUMNS, *FATALITY_COLUMNS).alias("casualties"),
    )


def incident_cube(raw: DataFrame) -> DataFrame:
    """Aggregate measures by year, district and battalion, with all subtotals.

    An exact distinct count over the cube would shuffle each incident eight times. Nearly all
    incidents have every exposure in a single cell, so their counts are additive. Only incidents
    that span multiple cells keep their incident number for the distinct count.
    """
    dimensions = ["year", "district_name", "battalion_name"]
    measures = {
        "records": "1",
        "suppression_units": "coalesce(suppressionunits, 0)",
        "ems_units": "coalesce(emsunits, 0)",
        "with_units": "int(suppressionunits IS NOT NULL)",
    }
    sums = [F.sum(name).alias(name) for name in (*measures, "confined")]
    is_single_cell = F.count("*").over(Window.partitionBy("incidentnumber")) == 1
    return (
        select_reportable(raw)
        .groupBy("incidentnumber", *dimensions)
        .agg(
            *(
                F.expr(f"sum({expression}) AS {name}")
                for name, expression in measures.items()
            )
        )
        .withColumn("confined", is_single_cell.cast("int"))
        .groupBy(
            *dimensions, F.expr("if(confined = 1, NULL, incidentnumber) AS scattered")
        )
        .agg(*sums)
        .cube(*dimensions)
        .agg(*sums, F.count_distinct("scattered").alias("scattered"))
        .selectExpr(
            *dimensions,
            "records",
            "confined + scattered AS incidents",
            "suppression_units",
            "ems_units",
            "try_divide(suppression_units, with_units) AS average_suppression_units",
        )
    )


def top_situations(raw: DataFrame, top_n: int = 5) -> DataFrame:
    """Return the `top_n` situations per year and district, with their share of the group total."""
    group_keys = ["year", "district_name"]
    counts_df = (
        select_reportable(raw)
        .filter("primarysituation IS NOT NULL")
        .groupBy(*group_keys, F.col("primarysituation").alias("primary_situation"))
        .agg(F.count("*").alias("total_incidents"))
    )
    # Compute totals outside the window so that each task only shuffles its local top N rows.
    totals_df = counts_df.groupBy(*group_keys).agg(
        F.sum("total_incidents").alias("in_area")
    )
    rank_window = Window.partitionBy(*group_keys).orderBy(
        F.desc("total_incidents"), "primary_situation"
    )
    share = F.expr("total_incidents / in_area AS share")
    return (
        counts_df.withColumn("place", F.row_number().over(rank_window))
        .filter(F.col("place") <= top_n)
        .join(totals_df, group_keys)
        .select(*group_keys, "place", "primary_situation", "total_incidents", share)
    )


def response_time_percentiles(raw: DataFrame) -> DataFrame:
    """Compute the exact median and 90th percentile response time per battalion and year.

    Percentiles come from a histogram with one row per distinct duration in seconds, so no task
    has to sort all the incidents of a high-volume battalion.
    """
    group_window = Window.partitionBy("battalion", "year")

    def percentile(percent: int) -> Column:
        return F.expr(
            f"min(if(100 * at_or_below >= {percent} * incidents, seconds, NULL))"
        )

    return (
        select_response_times(raw, "battalion")
        .groupBy("battalion", F.year("alarmdttm").alias("year"), "seconds")
        .count()
        .withColumn("at_or_below", F.sum("count").over(group_window.orderBy("seconds")))
        .withColumn("incidents", F.sum("count").over(group_window))
        .groupBy("battalion", "year", "incidents")
        .agg(
            F.expr("sum(double(seconds) * count) / incidents AS mean_seconds"),
            percentile(50).alias("median_seconds"),
            percentile(90).alias("p90_seconds"),
            F.max("seconds").alias("max_seconds"),
        )
    )


def losses_by_property_use(raw: DataFrame) -> DataFrame:
    """Aggregate fire losses and casualties by property use and detector presence."""
    known_loss_count = F.count(F.coalesce(*LOSS_COLUMNS))
    total_loss = F.when(known_loss_count > 0, _total_loss())
    return (
        raw.filter(is_fire())
        .groupBy("propertyuse", "detectorspresent")
        .agg(
            F.count("*").alias("fires"),
            known_loss_count.alias("fires_with_loss"),
            total_loss.alias("total_loss"),
            F.try_divide(total_loss.cast("double"), known_loss_count).alias(
                "mean_loss"
            ),
            _sum_counts(*INJURY_COLUMNS).alias("injuries"),
            _sum_counts(*FATALITY_COLUMNS).alias("fatalities"),
        )
    )


def ignition_patterns(
    raw: DataFrame, min_support: Fraction = Fraction(1, 100)
) -> DataFrame:
    """Return the itemsets of ignition attributes that occur in at least `min_support` of fires."""
    return frequent_itemsets(raw.filter(is_fire()), IGNITION_FIELDS, min_support)
