"""Queries for the three standard reports."""

from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from emberline.plans import models, reports
from emberline.queries.dataset import Dataset
from emberline.sources.scratch import scratch_folder


def incidents_per_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count incident records per year in the archived star schema."""
    dataset = Dataset(spark, data_dir)
    return reports.incidents_per_year(
        dataset.archive("fact"), dataset.archive("dim_time")
    )


def incidents_by_situation_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count incident records per year and situation in the archived star schema."""
    dataset = Dataset(spark, data_dir)
    return reports.incidents_by_situation_year(
        dataset.archive("fact"), dataset.archive("dim_time")
    )


def avg_units_per_battalion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute average suppression units per battalion in the archived star schema."""
    dataset = Dataset(spark, data_dir)
    return reports.avg_units_per_battalion(
        dataset.archive("fact"), dataset.archive("dim_battalion")
    )


def export_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the three reports from the store's star schema and read their rows back."""
    star = models.compute_star(Dataset(spark, data_dir).store())
    report_dfs = reports.export_reports(star, scratch_folder(spark, "reports").path)
    labeled_dfs = (
        df.withColumn("report", F.lit(name)) for name, df in report_dfs.items()
    )
    return reduce(
        partial(DataFrame.unionByName, allowMissingColumns=True), labeled_dfs
    ).select(
        "report",
        "line_number",
        "year",
        "primary_situation",
        "battalion_name",
        "total_incidents",
        "average_suppression_units",
    )
