"""Queries that build, maintain and audit the star schema."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from emberline.functions.text import name_value_pairs
from emberline.operators.dimensions import (
    build_date_dimension,
    build_junk_dimension,
    build_hashed_dimension,
)
from emberline.operators.skew import spread
from emberline.plans import daily, load, models, star_audits
from emberline.plans.transform import (
    DEFAULT_STAR_OPTIONS,
    StarOptions,
    StoredDimensions,
    StoredStar,
    YearPartitionedStar,
    build_star,
)
from emberline.plans.warehouse import Warehouse
from emberline.queries.dataset import Dataset
from emberline.schema import CORE_FIELDS, FACT_KEY, FIELDS
from emberline.sources.scratch import scratch_folder


def base_projection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the store as a view with the base model's column names and types."""
    base_df = models.publish_base_view(Dataset(spark, data_dir).table("incident_store"))
    core_columns = [field.model_name for field in FIELDS if field.name in CORE_FIELDS]
    return base_df.select(
        *core_columns,
        name_value_pairs(set(base_df.columns) - set(core_columns)).alias(
            "other_fields"
        ),
    )


def staging_projection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the 21 staging columns used to build the star schema."""
    return models.raw_to_staging(Dataset(spark, data_dir).store())


def dim_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the date dimension from the distinct incident dates."""
    table = StoredDimensions(scratch_folder(spark, "star")).time
    table.replace(
        build_date_dimension(staging_projection(spark, data_dir), "incident_date")
    )
    return table.read()


def dim_district(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the supervisor district dimension."""
    table = StoredDimensions(scratch_folder(spark, "star")).district
    staging_df = staging_projection(spark, data_dir)
    table.replace(build_hashed_dimension(staging_df, "district_name", "district_key"))
    return table.read()


def dim_battalion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the battalion dimension."""
    table = StoredDimensions(scratch_folder(spark, "star")).battalion
    staging_df = staging_projection(spark, data_dir)
    table.replace(build_hashed_dimension(staging_df, "battalion_name", "battalion_key"))
    return table.read()


def surrogate_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Generate a stable surrogate key per (battalion, station, district), including nulls."""
    area_columns = ["battalion", "stationarea", "supervisordistrict"]
    return build_junk_dimension(
        Dataset(spark, data_dir).store(), area_columns, "area_key"
    )


def fact_full(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fully rebuild the fact table from the store."""
    return _build_stored_star(Dataset(spark, data_dir).store()).fact.read()


def _build_stored_star(
    raw: DataFrame, options: StarOptions = DEFAULT_STAR_OPTIONS
) -> StoredStar:
    star = StoredStar(scratch_folder(raw.sparkSession, "star"), options)
    star.build(spread(raw))
    return star


def star_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run and validate the initial transform, then join the stored fact and dimension tables."""
    folder = scratch_folder(spark, "star")
    build_star(spread(Dataset(spark, data_dir).store()), folder.path).require()
    return models.denormalize(StoredStar(folder).read()).select(
        *FACT_KEY,
        *models.DIMENSION_KEYS,
        "date_day",
        "year",
        "quarter",
        "month",
        "day_name",
        "district_name",
        "battalion_name",
        "number_of_alarms",
        "primary_situation",
        "property_use",
        "suppression_units",
        "ems_units",
    )


def fact_incremental(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the changes to the raw rows and return the fact table after one incremental run."""
    return _refresh_fact_after_changes(Dataset(spark, data_dir), DEFAULT_STAR_OPTIONS)


def fact_incremental_lookback(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh the fact table incrementally with a 30-day lookback to capture recent corrections."""
    return _refresh_fact_after_changes(
        Dataset(spark, data_dir), StarOptions(lookback_days=30)
    )


def _refresh_fact_after_changes(dataset: Dataset, options: StarOptions) -> DataFrame:
    store_df = dataset.store()
    star = _build_stored_star(store_df, options)
    star.build(star_audits.apply_changes(store_df, dataset.changes()))
    return star.fact.read()


def elt_restart_after_stop(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the fact table after restarting a daily job interrupted between load and transform."""
    dataset = Dataset(spark, data_dir)
    batches = load.build_change_batches(dataset.changes())
    warehouse = dataset.warehouse()
    midpoint = len(batches) // 2
    daily.run_batches(warehouse, batches[:midpoint], mark_column=None)
    if batches:
        load.load_batch(warehouse, batches[midpoint], mark_column=None)

    restarted_warehouse = Warehouse(spark, warehouse.folder)
    daily.run_batches(restarted_warehouse, batches, mark_column=None)
    return restarted_warehouse.star.fact.read()


def fact_merge_changed_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge every changed key into a year-partitioned fact table, regardless of incident date."""
    dataset = Dataset(spark, data_dir)
    star = YearPartitionedStar(scratch_folder(spark, "star"))
    star.build(dataset.store())
    star.merge(load.get_latest_changes(dataset.changes()))
    return star.fact.read()


def fact_backfill_range(
    spark: SparkSession,
    data_dir: str,
    start_date: date = date(2025, 1, 1),
    end_date: date = date(2025, 6, 30),
) -> DataFrame:
    """Return the fact table after backfilling a date range from the updated raw rows."""
    dataset = Dataset(spark, data_dir)
    star = _build_stored_star(dataset.store())
    star.backfill(
        star_audits.apply_changes(dataset.store(), dataset.changes()),
        start_date,
        end_date,
    )
    return star.fact.read()


def fact_drift_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the keys where an incremental run after the changes differs from a full rebuild."""
    dataset = Dataset(spark, data_dir)
    return star_audits.compute_drift_after_changes(dataset.store(), dataset.changes())


def orphans_after_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return dimension members added or removed by the changes, with their fact row counts."""
    dataset = Dataset(spark, data_dir)
    store_df = dataset.store()
    return star_audits.find_member_changes(
        store_df, star_audits.apply_changes(store_df, dataset.changes())
    )


def fact_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile raw and fact row counts per year, breaking down excluded rows by reason."""
    return star_audits.reconcile_raw_to_fact(Dataset(spark, data_dir).store())


def report_restatements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute how each change batch restates previously published yearly counts."""
    dataset = Dataset(spark, data_dir)
    return star_audits.compute_restatements(dataset.store(), dataset.changes())


def lookback_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows recomputed and the changes captured or missed for each lookback window."""
    dataset = Dataset(spark, data_dir)
    return star_audits.compute_lookback_coverage(dataset.store(), dataset.changes())
