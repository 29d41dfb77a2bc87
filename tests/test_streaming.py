"""Check that streams match batch results despite shuffled input and a crash before each write."""

import os
import random
from datetime import datetime, timedelta
from functools import partial

import pyarrow.parquet as pq
import pytest

from emberline.plans import models
from emberline.plans.warehouse import Warehouse
from emberline.queries import streams_sql
from emberline.queries.common_sql import CLEAN_FEED, HAS_KEY
from emberline.queries.dataset import Dataset, raw_rows
from emberline.sources.files import Location
from emberline.streaming import live_reports, monitors, sessions
from emberline.streaming.ingest import ingest_extracts
from emberline.streaming.landing import Landing
from tests.odd_tables import TABLE_TYPES, EdgeCaseTableGenerator, write_tables
from tests.support import (
    Crashes,
    assert_matches_sql,
    create_df,
    run_checks_concurrently,
)

TABLES = EdgeCaseTableGenerator(seed=2).build()


class RoughRun:
    """Holds a job's landing and output folders and the reference tables used to verify it."""

    def __init__(self, folder: Location, data_dir, fault_injector: Crashes):
        self.landing = Landing(folder / "landing")
        self.output = folder / "output"
        self.data = Dataset(folder.spark, data_dir)
        self.data_dir = data_dir
        self.crashes = fault_injector

    def stream(self, table_name: str, job):
        """Run the job on a table split into three random batches, injecting crashes in the second."""
        is_feed = table_name == "incident_feed"
        deliver = (
            self.landing.deliver_extracts if is_feed else self.landing.deliver_changes
        )
        shuffled_rows = random.Random(5).sample(
            TABLES[table_name], len(TABLES[table_name])
        )
        run_job = partial(job, self.landing, self.output)
        for batch_index in range(3):
            deliver(
                create_df(
                    self.data.spark,
                    TABLE_TYPES[table_name],
                    shuffled_rows[batch_index::3],
                ).coalesce(2)
            )
            if batch_index == 1:
                assert self.crashes.outlast(run_job, self.output) > 0
            else:
                result = run_job()
        return result

    def expect(self, result, sql: str) -> None:
        assert_matches_sql(result, sql, self.data_dir)


def ingest(landing: Landing, folder: Location, refresh_star: bool = False) -> Warehouse:
    warehouse = Warehouse(folder.spark, folder)
    ingest_extracts(landing, warehouse, refresh_star)
    return warehouse


def star(run: RoughRun):
    warehouse = run.stream("incident_feed", partial(ingest, refresh_star=True))
    run.expect(warehouse.star.fact.read(), streams_sql.STREAM_STAR_REFRESH)
    assert warehouse.star.check().passed


def raw_table_and_keyless_rows(run: RoughRun):
    Warehouse(run.data.spark, run.output).raw.adopt(run.data.location("incident_store"))
    warehouse = run.stream("incident_feed", ingest)
    run.expect(raw_rows(warehouse), streams_sql.STREAM_UPSERT)
    missing_key_sql = f"SELECT row_id AS position FROM {CLEAN_FEED} WHERE NOT {HAS_KEY}"
    run.expect(warehouse.rejected.read().select("position"), missing_key_sql)
    assert ingest(run.landing, run.output).raw.version == warehouse.raw.version


def address_sessions(run: RoughRun):
    sessions_df = run.stream("incident_changes", sessions.track_address_sessions)
    run.expect(sessions_df, streams_sql.STREAM_ADDRESS_SESSIONS)


def running_report(run: RoughRun):
    job = partial(live_reports.average_units, raw=run.data.store())
    run.expect(run.stream("incident_changes", job), streams_sql.STREAM_RUNNING_REPORT)


def open_records(run: RoughRun):
    status_df = run.stream("incident_changes", live_reports.track_open_records)
    run.expect(status_df, streams_sql.STREAM_OPEN_TO_CLOSED)


def hourly_incidents(run: RoughRun):
    counts_df = run.stream("incident_changes", live_reports.count_hourly_incidents)
    run.expect(counts_df, streams_sql.STREAM_HOURLY_INCIDENTS)


def quality_monitor(run: RoughRun):
    counts_df = run.stream("incident_feed", monitors.monitor_quality)
    run.expect(counts_df, streams_sql.STREAM_QUALITY_MONITOR)


def distinct_versions(run: RoughRun):
    versions_df = run.stream("incident_changes", monitors.deduplicate_versions)
    run.expect(versions_df, streams_sql.STREAM_DEDUPLICATE)


def unknown_members(run: RoughRun):
    dimensions = models.build_dimensions(models.raw_to_staging(run.data.store()))
    job = partial(monitors.alert_unknown_members, dimensions=dimensions)
    run.expect(run.stream("incident_changes", job), streams_sql.STREAM_UNKNOWN_MEMBERS)


@pytest.fixture(scope="module")
def outcomes(request, spark, crashes, tmp_path_factory):
    root = tmp_path_factory.mktemp("streams")
    write_tables(root, TABLES)

    def check(scenario) -> None:
        scenario(RoughRun(Location(spark, root) / scenario.__name__, root, crashes))

    yield from run_checks_concurrently(request, check)


@pytest.mark.parametrize(
    "scenario",
    [
        star,
        raw_table_and_keyless_rows,
        address_sessions,
        running_report,
        open_records,
        hourly_incidents,
        quality_monitor,
        distinct_versions,
        unknown_members,
    ],
)
def test_stream(outcomes, scenario):
    outcomes[(scenario,)].result()


def test_late_file_with_old_modification_time_is_processed(spark, tmp_path, folder):
    landing = Landing(folder / "landing", files_per_batch=1)
    for number, age_in_days in enumerate((0, 1000)):
        files_before = set(tmp_path.glob("landing/*"))
        change = {
            "change_id": number,
            "incidentnumber": str(number),
            "exposurenumber": 0,
        }
        landing.deliver_changes(
            create_df(spark, TABLE_TYPES["incident_changes"], [change])
        )
        for file in set(tmp_path.glob("landing/*")) - files_before:
            os.utime(file, (0, file.stat().st_mtime - age_in_days * 86400))
        assert (
            monitors.deduplicate_versions(landing, folder / "job").count() == number + 1
        )


def test_alarm_merging_two_large_sessions_writes_few_rows(spark, tmp_path, folder):
    start = datetime(2025, 1, 1)
    landing = Landing(folder / "landing")

    def process_alarms(minutes_by_incident: list[tuple[int, int]]) -> list:
        rows = (
            {
                "address": "A",
                "incidentnumber": str(n),
                "alarmdttm": start + timedelta(minutes=minute),
            }
            for n, minute in minutes_by_incident
        )
        landing.deliver_changes(create_df(spark, TABLE_TYPES["incident_changes"], rows))
        return sessions.track_address_sessions(landing, folder / "job").collect()

    # Incident 0 has an alarm in both sessions.
    alarms = [(n, n + 50 * (n >= 10_000)) for n in range(20_000)] + [(0, 15_000)]
    assert sorted(session.incidents for session in process_alarms(alarms)) == [
        10_000,
        10_001,
    ]
    files_before = set(tmp_path.glob("job/**/*.parquet"))

    assert process_alarms([(-1, 10_025)]) == [
        ("A", start, start + timedelta(minutes=20_049), 20_001)
    ]

    new_files = set(tmp_path.glob("job/**/*.parquet")) - files_before
    assert sum(pq.read_metadata(file).num_rows for file in new_files) == 3
