"""Data quality and profiling queries."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from emberline.operators import checks, cleaning, profiling
from emberline.operators.skew import spread
from emberline.plans import models, quality
from emberline.plans.load import INCIDENT_TYPES
from emberline.queries.dataset import ARCHIVE_PREFIX, Dataset
from emberline.schema import FACT_KEY
from emberline.sources.scratch import scratch_folder


def quality_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the failures for each of the 18 declared checks on the archived star schema."""
    tables = Dataset(spark, data_dir).archived_star()
    return checks.summarize_checks(models.build_star_checks(ARCHIVE_PREFIX), tables)


def _get_checks_by_name(name: str) -> list[checks.Check]:
    return [
        check
        for check in models.build_star_checks(ARCHIVE_PREFIX)
        if check.name == name
    ]


def check_not_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return archived fact rows with null keys, once per null key column."""
    key_columns = [*FACT_KEY, *models.DIMENSION_KEYS]
    fact_df = Dataset(spark, data_dir).archive("fact")
    return checks.null_rows(
        fact_df.select(*key_columns, "incident_date", "alarm_dttm"), key_columns
    )


def check_unique(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return duplicate keys in the archived dimensions and duplicate record IDs in the store."""
    dataset = Dataset(spark, data_dir)
    failure_dfs = (
        checks.find_duplicate_values(
            dataset.table(check.relation), check.column
        ).select(
            F.lit(check.relation).alias("relation"),
            F.lit(check.column).alias("column_name"),
            F.col(check.column).cast("string").alias("repeated_value"),
            "occurrences",
        )
        for check in (
            checks.unique("incident_store", "id"),
            *_get_checks_by_name("unique"),
        )
    )
    return reduce(DataFrame.union, failure_dfs)


def check_relationships(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return orphaned archived fact rows, once per foreign key with no matching dimension row."""
    tables = Dataset(spark, data_dir).archived_star()
    failure_dfs = (
        checks.find_orphan_rows(
            tables[check.relation],
            check.column,
            tables[check.parent],
            check.parent_column,
        ).select(
            F.lit(check.column).alias("column_name"),
            F.col(check.column).cast("string").alias("missing_key"),
            *FACT_KEY,
        )
        for check in _get_checks_by_name("relationships")
    )
    return reduce(DataFrame.union, failure_dfs)


def check_composite_unique(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return duplicate (incident, exposure) keys in the archived fact table."""
    duplicates_df = checks.repeated_keys(
        Dataset(spark, data_dir).archive("fact"), FACT_KEY
    )
    return duplicates_df.withColumnRenamed("occurrences", "num_occurrences")


def enforce_key_constraint(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each feed drop satisfies the primary key constraint and can be stored."""
    folder = scratch_folder(spark, "drops")
    return quality.store_drops_with_valid_keys(Dataset(spark, data_dir).feed(), folder)


def strict_cast_failures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every feed value that cannot be cast to its target type."""
    return quality.find_cast_failures(spread(Dataset(spark, data_dir).feed()), "row_id")


def cleaning_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count missing, unparseable and padded values per drop and field to detect format changes."""
    feed_df = spread(Dataset(spark, data_dir).feed())
    return cleaning.cleaning_profile(feed_df, ["drop_at"], INCIDENT_TYPES)


def source_freshness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute how far each station's records lag behind the latest load."""
    return quality.compute_source_freshness(Dataset(spark, data_dir).store())


def check_value_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return stored records with invalid timestamps, amounts or coordinates."""
    return quality.find_value_rule_violations(Dataset(spark, data_dir).store())


def check_exposure_consistency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return stored incidents with missing or inconsistent exposures."""
    return quality.find_inconsistent_exposures(Dataset(spark, data_dir).store())


def member_spelling_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return spelling variants of the same dimension member, each with its canonical spelling."""
    columns = [
        "battalion",
        "city",
        "neighborhood_district",
        "primarysituation",
        "address",
    ]
    return profiling.find_spelling_variants(Dataset(spark, data_dir).store(), columns)


def column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each store column for null count, cardinality, skew and maximum string length."""
    return profiling.profile_columns(spread(Dataset(spark, data_dir).store()))
