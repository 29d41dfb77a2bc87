"""Queries that clean extracts and merge them into the raw table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from emberline.functions.times import timestamp_ntz_literal
from emberline.operators import marks
from emberline.operators.skew import spread
from emberline.plans import load, load_audits
from emberline.queries.dataset import Dataset, collapse_sparse_fields, raw_rows
from emberline.schema import CORE_FIELDS, UPDATED_AT, LOADED_AT, RAW_KEY
from emberline.sources.scratch import scratch_folder
from emberline.sources.tables import Table


def coerce_by_type_map(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every feed row with its fields cleaned and cast to their declared types."""
    return collapse_sparse_fields(
        load.clean_extract(spread(Dataset(spark, data_dir).feed())), before=["row_id"]
    )


def filter_newer_than_mark(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the feed rows updated after the store's watermark (its latest update time)."""
    dataset = Dataset(spark, data_dir)
    watermark = marks.get_watermark(dataset.store(), UPDATED_AT)
    cleaned_df = load.clean_extract(
        dataset.feed().select("row_id", "drop_at", *RAW_KEY, UPDATED_AT)
    )
    return marks.filter_after_watermark(cleaned_df, UPDATED_AT, watermark).withColumn(
        "mark", timestamp_ntz_literal(watermark)
    )


def initial_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the whole feed into an empty warehouse as one batch and return the raw table."""
    dataset = Dataset(spark, data_dir)
    feed_df = dataset.feed()
    warehouse = dataset.empty_warehouse()
    loaded_at = marks.get_watermark(feed_df, "drop_at")
    load.load_batch(
        warehouse,
        load.build_extract_batch("initial", loaded_at, feed_df, load.FEED_ORDER),
    )
    return raw_rows(warehouse)


def incremental_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load each feed batch in order on top of the store and return the raw table."""
    return _load_drops(Dataset(spark, data_dir), mark_column=LOADED_AT)


def load_by_edit_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load incrementally, using each key's stored update time as its watermark to keep late rows."""
    return _load_drops(Dataset(spark, data_dir), mark_column=UPDATED_AT)


def _load_drops(dataset: Dataset, mark_column: str) -> DataFrame:
    warehouse = dataset.warehouse()
    for batch in load.build_feed_batches(dataset.feed()):
        load.load_batch(warehouse, batch, mark_column)
    return raw_rows(warehouse)


def last_write_wins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest change per key and the number of `versions` delivered for that key."""
    changes_df = Dataset(spark, data_dir).changes()
    version_counts_df = changes_df.groupBy(*RAW_KEY).agg(
        F.count_distinct("change_id").alias("versions")
    )
    latest_df = load.get_latest_changes(changes_df).join(version_counts_df, RAW_KEY)
    return latest_df.select(*CORE_FIELDS, "change_id", "batch_at", "versions")


def upsert_by_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert all changes, overwriting the fields they supply, and return the raw table."""
    dataset = Dataset(spark, data_dir)
    warehouse = dataset.warehouse()
    load.merge_changes(warehouse.raw, dataset.changes())
    return raw_rows(warehouse)


def upsert_newest_wins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge changes by update time and return the raw table with each key's `outcome`."""
    dataset = Dataset(spark, data_dir)
    raw_table = dataset.warehouse().raw
    outcomes_df = load.merge_by_edit_time(raw_table, dataset.changes())
    merged_df = raw_table.read().join(outcomes_df, RAW_KEY, "left")
    return merged_df.selectExpr(
        *CORE_FIELDS, LOADED_AT, "coalesce(outcome, 'untouched') AS outcome"
    )


def load_run_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each batch's watermark, accepted and skipped row counts, and star schema refresh flag."""
    dataset = Dataset(spark, data_dir)
    return load_audits.build_run_log(dataset.store(), dataset.feed())


def rows_lost_to_mark(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find late-arriving feed rows that the watermark skips and that the raw table lacks."""
    dataset = Dataset(spark, data_dir)
    return load_audits.find_missed_late_rows(dataset.store(), dataset.feed())


def change_capture(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the old and new value of every stored field that the changes overwrite."""
    dataset = Dataset(spark, data_dir)
    return load_audits.find_changed_fields(dataset.store(), dataset.changes())


def incident_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the history table: each version of a record with its validity interval."""
    dataset = Dataset(spark, data_dir)
    history_table = Table(scratch_folder(spark, "history"))
    history_table.replace(
        load_audits.build_incident_history(dataset.store(), dataset.changes())
    )
    return history_table.read()
