"""Queries for maintenance jobs: full extracts, history, conformed dimensions and migration."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from emberline.operators.skew import spread
from emberline.plans import full_extract, models
from emberline.plans.conforming import ConformedStar
from emberline.plans.history import RawHistory
from emberline.plans.migration import MergedStar
from emberline.queries.dataset import Dataset, collapse_sparse_fields
from emberline.schema import FACT_KEY, LOADED_AT, RAW_KEY
from emberline.sources.scratch import scratch_folder


def source_deletions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return stored records that are missing from the full extract."""
    dataset = Dataset(spark, data_dir)
    return full_extract.find_source_deletions(
        dataset.store(), dataset.table("full_extract")
    )


def full_extract_sync(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sync with the full extract and return the raw and deleted rows with their `outcome`."""
    dataset = Dataset(spark, data_dir)
    warehouse = dataset.warehouse()
    outcomes_df, check_result = full_extract.sync_full_extract(
        warehouse, spread(dataset.table("full_extract"))
    )
    check_result.require()
    all_rows_df = warehouse.raw.read().unionByName(
        warehouse.deleted.read().drop("deleted_at")
    )
    result_df = all_rows_df.join(outcomes_df, RAW_KEY, "left").fillna(
        "unchanged", "outcome"
    )
    return collapse_sparse_fields(result_df, after=[LOADED_AT], last=["outcome"])


def raw_as_of(
    spark: SparkSession, data_dir: str, as_of: datetime = datetime(2026, 1, 1, 4)
) -> DataFrame:
    """Return a point-in-time snapshot of the raw table from a history of all change batches."""
    dataset = Dataset(spark, data_dir)
    history = RawHistory(scratch_folder(spark, "history"))
    history.begin(dataset.location("incident_store"))
    history.record(dataset.changes())
    return collapse_sparse_fields(
        history.as_of(as_of), after=[LOADED_AT], last=["superseded_at"]
    )


def conformed_dimensions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return fact rows with their conformed dimension names and original source spellings."""
    store_df = Dataset(spark, data_dir).store()
    conformed = ConformedStar(scratch_folder(spark, "star"))
    conformed.build(store_df).require()
    source_df = store_df.select(*RAW_KEY, "supervisordistrict", "battalion")
    spellings_df = source_df.toDF(*FACT_KEY, "source_district", "source_battalion")
    return (
        models.denormalize(conformed.star.read())
        .join(spellings_df, FACT_KEY)
        .select(
            *FACT_KEY,
            *models.DIMENSION_KEYS,
            *("district_name", "battalion_name", "source_district", "source_battalion"),
            *("incident_date", "number_of_alarms", "primary_situation", "property_use"),
            *("suppression_units", "ems_units"),
        )
    )


def archive_migration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the current and archived fact tables, using the current surrogate keys."""
    dataset = Dataset(spark, data_dir)
    merged = MergedStar(scratch_folder(spark, "star"))
    merged.build(
        dataset.store(), models.Star(*dataset.archived_star().values())
    ).require()
    return merged.star.fact.read()
