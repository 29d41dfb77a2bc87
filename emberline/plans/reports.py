"""Build the three standard reports and export them to CSV.

Each report pre-aggregates the fact table by its dimension key before joining. This keeps both
sides of the join small and avoids skew from hot keys.
"""

from functools import partial
from uuid import uuid4

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from emberline.plans.models import Star
from emberline.session import run_in_parallel
from emberline.sources.csv_records import STANDARD_CSV_OPTIONS
from emberline.sources.files import Location
from emberline.sources.scratch import scratch_folder


def incidents_per_year(fact: DataFrame, dim_time: DataFrame) -> DataFrame:
    """Count incident records per year. Each exposure is counted separately."""
    return _count_by_year(fact, dim_time).orderBy(F.asc_nulls_last("year"))


def incidents_by_situation_year(fact: DataFrame, dim_time: DataFrame) -> DataFrame:
    """Count incident records per year and non-null situation, most frequent first in each year."""
    with_situation_df = fact.filter("primary_situation IS NOT NULL")
    return _count_by_year(with_situation_df, dim_time, "primary_situation").orderBy(
        F.asc_nulls_last("year"), F.desc("total_incidents"), "primary_situation"
    )


def _count_by_year(fact: DataFrame, dim_time: DataFrame, *group_cols: str) -> DataFrame:
    daily_df = fact.groupBy("incident_time_key", *group_cols).agg(
        F.count("incident_number").alias("records")
    )
    return (
        daily_df.join(dim_time, F.col("incident_time_key") == F.col("time_key"))
        .groupBy(F.year("date_day").alias("year"), *group_cols)
        .agg(F.sum("records").alias("total_incidents"))
    )


def avg_units_per_battalion(fact: DataFrame, dim_battalion: DataFrame) -> DataFrame:
    """Return the average number of suppression units dispatched per battalion, highest first."""
    return (
        fact.filter("suppression_units IS NOT NULL")
        .groupBy("battalion_key")
        .agg(F.sum("suppression_units").alias("units"), F.count("*").alias("records"))
        .join(dim_battalion, "battalion_key")
        .groupBy("battalion_name")
        .agg((F.sum("units") / F.sum("records")).alias("average_suppression_units"))
        .orderBy(
            F.desc("average_suppression_units"), F.asc_nulls_last("battalion_name")
        )
    )


def build_standard_reports(star: Star) -> dict[str, DataFrame]:
    """Return the three standard reports, keyed by name."""
    return {
        "incidents_per_year": incidents_per_year(star.fact, star.dim_time),
        "incidents_by_situation_year": incidents_by_situation_year(
            star.fact, star.dim_time
        ),
        "avg_units_per_battalion": avg_units_per_battalion(
            star.fact, star.dim_battalion
        ),
    }


def export_reports(star: Star, folder: str) -> dict[str, DataFrame]:
    """Write each report to `<folder>/<name>.csv` and return the DataFrames read back from there."""
    spark = star.fact.sparkSession
    reports = build_standard_reports(star)
    files = {name: Location(spark, folder) / f"{name}.csv" for name in reports}
    run_in_parallel(
        spark, (partial(export_report, reports[name], files[name]) for name in reports)
    )
    return {name: read_report(files[name], df.schema) for name, df in reports.items()}


def export_report(report: DataFrame, file: Location) -> None:
    """Write a sorted report to a single CSV file with a header, overwriting any previous export.

    Tasks write part files, which are concatenated into a temporary file and then renamed. That
    step has a single writer, so use this only for aggregates and store large outputs as a `Table`.
    """
    parts_dir = scratch_folder(report.sparkSession, "report")
    report.write.options(**STANDARD_CSV_OPTIONS).csv(
        parts_dir.path, mode="append", compression="none"
    )
    file.write_joined(",".join(report.columns) + "\n", parts_dir.children())
    parts_dir.remove()


def read_report(file: Location, schema: StructType) -> DataFrame:
    """Read an exported report and add `line_number`, keeping nulls distinct from empty strings."""
    # With the default null value, a quoted empty field would be read as null too.
    reader = file.spark.read.options(**STANDARD_CSV_OPTIONS, nullValue=uuid4().hex)
    df = reader.csv(file.pattern, schema, header=True)
    # A multi-line CSV file is read as a single partition, so the IDs are consecutive.
    return df.select((F.monotonically_increasing_id() + 1).alias("line_number"), "*")
