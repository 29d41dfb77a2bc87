"""Queries that replay archived deliveries through the streaming jobs.

The deliveries land as files in two batches. The job stops after the first and resumes from its
checkpoint for the second, as it does between scheduled runs.
"""

from collections.abc import Callable
from functools import partial
from typing import TypeVar

from pyspark.sql import DataFrame, SparkSession

from emberline.operators.skew import spread
from emberline.plans import models
from emberline.plans.warehouse import Warehouse
from emberline.queries.dataset import Dataset, raw_rows
from emberline.sources.files import Location
from emberline.sources.replay import ReplayedInbox, split_at_time_midpoint
from emberline.sources.scratch import scratch_folder
from emberline.streaming import live_reports, monitors, sessions
from emberline.streaming.ingest import ingest_extracts, ingest_source_files
from emberline.streaming.landing import Landing

T = TypeVar("T")
Job = Callable[[Landing, Location], T]


def _replay_feed(dataset: Dataset, job: Job[T]) -> T:
    return _replay(spread(dataset.feed()), "drop_at", Landing.deliver_extracts, job)


def _replay_changes(dataset: Dataset, job: Job[T]) -> T:
    return _replay(dataset.changes(), "batch_at", Landing.deliver_changes, job)


def _replay(
    df: DataFrame,
    timestamp_col: str,
    deliver: Callable[[Landing, DataFrame], None],
    job: Job[T],
) -> T:
    landing = Landing(scratch_folder(df.sparkSession, "landing"))
    folder = scratch_folder(df.sparkSession, "stream")
    for batch_df in split_at_time_midpoint(df, timestamp_col):
        deliver(landing, batch_df)
        result = job(landing, folder)
    return result


def stream_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the streamed feed into the store and return the raw table."""
    dataset = Dataset(spark, data_dir)

    def ingest(landing: Landing, folder: Location) -> Warehouse:
        warehouse = Warehouse(spark, folder)
        warehouse.raw.adopt(dataset.location("incident_store"))
        ingest_extracts(landing, warehouse)
        return warehouse

    return raw_rows(_replay_feed(dataset, ingest))


def stream_source_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the source CSV files into the store and return the raw table."""
    dataset = Dataset(spark, data_dir)
    archive = dataset.deliveries()
    warehouse = dataset.warehouse()
    inbox = ReplayedInbox(scratch_folder(spark, "landing"))
    for files_df in split_at_time_midpoint(archive.files, "received_at"):
        inbox.deliver(archive._replace(files=files_df))
        ingest_source_files(
            Landing(inbox.folder), Warehouse(spark, warehouse.folder), inbox.received_at
        )
    return raw_rows(warehouse)


def stream_star_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the feed into an empty warehouse and return the fact table."""

    def ingest(landing: Landing, folder: Location) -> Warehouse:
        warehouse = Warehouse(spark, folder)
        ingest_extracts(landing, warehouse, refresh_star=True)
        return warehouse

    return _replay_feed(Dataset(spark, data_dir), ingest).star.fact.read()


def stream_quality_monitor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows in each feed drop that lack a key, arrive late or are not fact-eligible."""
    return _replay_feed(Dataset(spark, data_dir), monitors.monitor_quality)


def stream_deduplicate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the change stream, emitting each distinct record version once."""
    return _replay_changes(Dataset(spark, data_dir), monitors.deduplicate_versions)


def stream_unknown_members(spark: SparkSession, data_dir: str) -> DataFrame:
    """Emit an alert for each change whose battalion or district is missing from the store."""
    dataset = Dataset(spark, data_dir)
    dimensions = models.build_dimensions(models.raw_to_staging(dataset.store()))
    return _replay_changes(
        dataset, partial(monitors.alert_unknown_members, dimensions=dimensions)
    )


def stream_hourly_incidents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count distinct incidents in the change stream per battalion and alarm hour."""
    return _replay_changes(
        Dataset(spark, data_dir), live_reports.count_hourly_incidents
    )


def stream_running_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return average suppression units per battalion after upserting all changes into the store."""
    dataset = Dataset(spark, data_dir)
    return _replay_changes(
        dataset, partial(live_reports.average_units, raw=dataset.store())
    )


def stream_address_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize the alarms in the change stream by address."""
    return _replay_changes(Dataset(spark, data_dir), sessions.track_address_sessions)


def stream_open_to_closed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the records that arrived open, each with the change that closed it, if any."""
    return _replay_changes(Dataset(spark, data_dir), live_reports.track_open_records)
