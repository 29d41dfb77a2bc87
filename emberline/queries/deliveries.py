"""Queries over delivered CSV files, from parsing to the end-to-end daily job."""

from dataclasses import asdict

from pyspark.sql import DataFrame, SparkSession

from emberline.functions.text import to_ddl
from emberline.plans import daily, deliveries, models
from emberline.plans.warehouse import Warehouse
from emberline.queries.dataset import Dataset, collapse_sparse_fields, raw_rows
from emberline.sources.csv_records import read_csv_text
from emberline.sources.replay import ReplayedInbox, restore_archived_file_ids
from emberline.sources.scratch import create_local_df, scratch_folder
from emberline.sources.tables import Table

_RUN_STATUS_TYPES = {
    "file_id": "bigint",
    "file_name": "string",
    "status": "string",
    **dict.fromkeys(("records_read", "records_rejected", "records_skipped"), "bigint"),
    **dict.fromkeys(("records_accepted", "raw_rows", "fact_rows"), "bigint"),
    "failed_checks": "int",
    "run_failed": "boolean",
}


def elt_end_to_end(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the fact table after the daily job loads, transforms and validates every file."""
    warehouse, _ = _run_daily_job(Dataset(spark, data_dir))
    if not warehouse.star.fact.exists():
        # No file had rows to load, so the job never built the star schema.
        return models.compute_star(warehouse.raw.read()).fact
    return warehouse.star.fact.read()


def elt_run_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the run status that the daily job recorded for each delivered file."""
    warehouse, inbox = _run_daily_job(Dataset(spark, data_dir))
    runs = (
        inbox.files[run.delivery].asDict() | asdict(run)
        for run in daily.get_run_history(warehouse)
    )
    rows = [[run[name] for name in _RUN_STATUS_TYPES] for run in runs]
    return create_local_df(spark, rows, to_ddl(_RUN_STATUS_TYPES))


def _run_daily_job(dataset: Dataset) -> tuple[Warehouse, ReplayedInbox]:
    inbox = _populate_inbox(dataset)
    warehouse_dir = scratch_folder(dataset.spark, "warehouse").path
    daily.run_daily(dataset.spark, inbox.folder.path, warehouse_dir, inbox.received_at)
    return Warehouse(dataset.spark, warehouse_dir), inbox


def _populate_inbox(dataset: Dataset) -> ReplayedInbox:
    inbox = ReplayedInbox(scratch_folder(dataset.spark, "inbox"))
    inbox.deliver(dataset.deliveries())
    return inbox


def csv_load_raw(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run only the load job on every delivered file and return the raw table."""
    dataset = Dataset(spark, data_dir)
    inbox = _populate_inbox(dataset)
    warehouse = dataset.empty_warehouse()
    daily.load_deliveries(
        spark, inbox.folder.path, warehouse.folder.path, inbox.received_at
    )
    return raw_rows(warehouse)


def csv_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return well-formed records from loadable files as strings aligned to the 66-field schema."""
    inbox = _populate_inbox(Dataset(spark, data_dir))
    csv = restore_archived_file_ids(read_csv_text(inbox.folder), inbox.files)
    return collapse_sparse_fields(
        deliveries.select_valid_text_rows(csv), before=["file_id"]
    )


def csv_rejected_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the quarantine table of rejected records, with raw text and reason."""
    quarantine_table = Table(scratch_folder(spark, "quarantine"))
    quarantine_table.replace(
        deliveries.rejected_records(Dataset(spark, data_dir).deliveries())
    )
    return quarantine_table.read()


def create_typed_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer a raw table schema per header and create an empty table from the first usable one."""
    files_df = Dataset(spark, data_dir).table("csv_files")
    raw_table = Table(scratch_folder(spark, "raw"))
    deliveries.create_table_from_header(
        raw_table, files_df, order=["received_at", "file_id"]
    )
    return deliveries.infer_table_definitions(files_df)


def header_drift_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each file's schema drift from the raw table and whether the file is loadable."""
    drift_columns = ["unknown_columns", "missing_columns", "repeated_columns"]
    drift_df = deliveries.report_header_drift(Dataset(spark, data_dir).deliveries())
    return drift_df.select(
        "file_id", "file_name", "loadable", *drift_columns, "records"
    )


def redelivered_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each file's records that duplicate earlier files, to detect a stalled export."""
    return deliveries.count_redelivered_records(Dataset(spark, data_dir).deliveries())
