"""End-to-end tests of the load, transform, check and report jobs on small handwritten CSV files."""

import json
import os
from dataclasses import astuple
from datetime import date, datetime
from pathlib import Path

import pytest
from pyspark.errors import SparkRuntimeException

from emberline import cli
from emberline.plans import daily, load, reports
from emberline.plans.models import RAW_MEMBER_COLUMNS
from emberline.plans.warehouse import Warehouse
from emberline.schema import UPDATED_AT, RAW_TYPES
from emberline.streaming.landing import Landing
from tests.odd_tables import TABLE_TYPES
from tests.support import create_df, collect_sorted_rows

HEADER = (
    "Incident Number,Exposure Number,Incident Date,Supervisor District,Battalion,"
    "Suppression Units,data_as_of"
)
FIRST_LOAD = [
    "1,0,2023/01/01,3,B01,2,2023/01/02 10:00:00 AM",
    "1,1,2023/01/01,3,B01,3,2023/01/02 10:00:00 AM",
    "2,0,2023/01/02,6,B02,,2023/01/02 10:00:00 AM",
    "3,0,2023/01/02,,B02,5,",
]
SECOND_LOAD = [
    "1,0,2023/01/01,3,B01,9,2023/01/04 10:00:00 AM",
    "2,0,2023/01/02,6,B02,4,2023/01/04 10:00:00 AM",
    "4,0,2023/01/04,6,B02,2,2023/01/04 10:00:00 AM",
    "5,0,2023/01/02,6,B02,1,2023/01/03 12:00:00 AM",
    "6,0,2023/01/04,6,B02,1,",
    ",0,2023/01/04,6,B02,1,",
]


class PipelineHarness:
    """Runs pipeline jobs against a temporary inbox directory and warehouse."""

    def __init__(self, spark, root: Path):
        self.spark = spark
        self.inbox = root / "inbox"
        self.folder = root / "warehouse"
        self.inbox.mkdir()

    def deliver(
        self, day: int, lines: list[str], header: str = HEADER, name: str = ""
    ) -> None:
        file = self.inbox / (name or f"day{day}.csv")
        file.write_text(
            "".join(f"{line}\n" for line in (header, *lines)) if header else ""
        )
        os.utime(file, (datetime(2023, 1, day).timestamp(),) * 2)

    def run(self, **options) -> daily.JobResult:
        return daily.run_daily(self.spark, str(self.inbox), str(self.folder), **options)

    def load(self, **options) -> list[int]:
        outcomes = daily.load_deliveries(
            self.spark, str(self.inbox), str(self.folder), **options
        )
        return [outcome.rows_accepted for outcome in outcomes]

    def command(self, *arguments: object) -> int:
        return cli.main([str(argument) for argument in arguments], self.spark)

    @property
    def warehouse(self) -> Warehouse:
        return Warehouse(self.spark, self.folder)

    def mean_units(self) -> list[tuple]:
        star = self.warehouse.star.read()
        return reports.avg_units_per_battalion(star.fact, star.dim_battalion).collect()

    def files(self, pattern: str = "**/*") -> dict[Path, int]:
        return {file: file.stat().st_mtime_ns for file in self.folder.glob(pattern)}


@pytest.fixture
def site(spark, tmp_path) -> PipelineHarness:
    return PipelineHarness(spark, tmp_path)


def test_incremental_loads_idempotent_rerun_and_full_refresh(site):
    site.deliver(3, FIRST_LOAD)
    assert site.run().passed
    assert site.mean_units() == [("B01", 2.5)]

    site.deliver(5, SECOND_LOAD)
    (outcome,) = site.run().loads
    assert outcome == load.LoadOutcome(outcome.run, "2023-01-03 00:00:00", 6, 1, 3)
    assert site.warehouse.raw.read().dtypes == list(RAW_TYPES.items())
    assert [df.count() for df in site.warehouse.star.read()] == [4, 3, 2, 2]
    assert site.mean_units() == [("B02", 3.0), ("B01", 2.5)]

    all_mtimes = site.files()
    assert site.run() == daily.JobResult()
    assert site.files() == all_mtimes

    star_mtimes = site.files("[df]*/**/*")
    site.deliver(6, SECOND_LOAD)
    assert site.run().builds == {}
    assert site.files("[df]*/**/*") == star_mtimes

    assert site.command("transform", site.folder, "--full-refresh") == 0
    assert site.mean_units() == [("B01", 6.0), ("B02", 3.0)]

    raw_rows = collect_sorted_rows(site.warehouse.raw.read())
    site.command("compact", site.folder)
    assert (
        len(site.warehouse.raw.version.parts),
        collect_sorted_rows(site.warehouse.raw.read()),
    ) == (1, raw_rows)


def test_crash_before_any_commit_causes_no_data_loss_or_duplicates(site, crashes):
    site.deliver(3, FIRST_LOAD)
    site.run()
    site.deliver(5, SECOND_LOAD)

    assert crashes.outlast(site.run, site.folder) == 9

    assert site.mean_units() == [("B02", 3.0), ("B01", 2.5)]
    assert site.warehouse.raw.read().count() == 5
    rejected = collect_sorted_rows(
        site.warehouse.rejected.read(), "position", "reason", "record_text"
    )
    assert rejected == [(6, "missing_key", SECOND_LOAD[-1])]
    assert [astuple(run)[2:] for run in daily.get_run_history(site.warehouse)] == [
        ("loaded", None, 4, 0, 0, 4, 4, 3, 0, False),
        ("loaded", None, 6, 1, 2, 3, 5, 4, 0, False),
    ]


def test_failed_quality_check_fails_run_but_keeps_built_tables(site, capsys):
    site.deliver(3, FIRST_LOAD)
    # Both B01 rows move to B09, but they are too old for the incremental fact build to update.
    site.deliver(
        5, [f"1,{n},2023/01/01,3,B09,2,2023/01/04 10:00:00 AM" for n in (0, 1)]
    )

    assert site.command("daily", site.inbox, site.folder) == 1

    _, second_build = json.loads(capsys.readouterr().out)["builds"].values()
    assert second_build["failures"] == {"relationships(fact.battalion_key)": 2}
    assert site.warehouse.star.fact.read().count() == 3
    assert site.command("check", site.folder) == 1
    site.command("backfill", site.folder, date(2023, 1, 1), date(2023, 1, 1))
    assert site.command("check", site.folder) == 0


def test_lookback_window_applies_late_corrections_to_fact_table(site):
    site.deliver(3, FIRST_LOAD)
    site.deliver(5, SECOND_LOAD)
    site.command(
        "daily", site.inbox, site.folder, "--lookback-days", 1, "--real-weekdays"
    )
    assert site.mean_units() == [("B01", 6.0), ("B02", 3.0)]
    weekend_df = site.warehouse.star.read().dim_time.filter("NOT is_weekday")
    assert collect_sorted_rows(weekend_df, "time_key") == [(20230101,)]


def test_reports_overwrite_previous_output(site, tmp_path, capsys):
    site.deliver(3, FIRST_LOAD)
    site.run()
    (tmp_path / "incidents_per_year.csv").write_text(
        "an older and much longer report\n" * 9
    )

    site.command("report", site.folder, tmp_path)

    assert (
        tmp_path / "incidents_per_year.csv"
    ).read_text() == "year,total_incidents\n2023,3\n"
    statement = (
        "SELECT max(day_name) FROM fact JOIN dim_time ON incident_time_key = time_key"
    )
    site.command("sql", site.folder, statement)
    assert "|Sunday" in capsys.readouterr().out


def test_tolerates_files_without_loadable_rows_but_raises_on_missing_inbox(site):
    site.deliver(1, [], header="")
    site.deliver(2, [])
    site.deliver(3, ["1,0,x"], header="Incident Number,Exposure Number,Some Other Col")
    assert site.load() == [0, 0, 0]
    assert site.warehouse.raw.read().count() == 0
    assert collect_sorted_rows(site.warehouse.rejected.read(), "reason") == [
        ("file_refused",)
    ]
    with pytest.raises(FileNotFoundError):
        daily.run_daily(site.spark, str(site.inbox / "nowhere"), str(site.folder))


def test_overwritten_file_is_loaded_as_new_delivery(site):
    site.deliver(3, FIRST_LOAD, name="extract.csv")
    assert site.load() == [4]
    site.deliver(5, SECOND_LOAD, name="extract.csv")
    assert site.load() == [3]


def test_rejected_file_fails_job_but_later_files_still_load(site, capsys):
    site.deliver(1, [" "], header=" ")
    site.deliver(2, ["1,0,x"], header="Incident Number,Exposure Number,Some Other Col")
    site.deliver(3, FIRST_LOAD)
    site.deliver(4, [])

    assert site.command("daily", site.inbox, site.folder) == 1

    capsys.readouterr()
    site.command("status", site.folder)
    runs = json.loads(capsys.readouterr().out)
    assert [(run["status"], run["raw_rows"], run["run_failed"]) for run in runs] == [
        ("empty", 0, False),
        ("refused", 0, True),
        ("loaded", 4, False),
        ("nothing_new", 4, False),
    ]
    assert "someothercol" in runs[1]["reason"]
    site.deliver(5, ["1,0"], header=" ")
    assert site.command("load", site.inbox, site.folder) == 1


def test_unclosed_quote_rejects_only_one_line(site):
    lines = [f"{number},0,2023/01/01,3,B01,2," for number in range(400)]
    site.deliver(3, [*lines[:100], '999,0,"2023/01/01', *lines[100:]])
    assert site.load() == [400]
    assert collect_sorted_rows(
        site.warehouse.rejected.read(), "position", "reason"
    ) == [(101, "malformed")]


def test_late_part_file_loads_on_next_run_without_overwriting_newer_updates(site):
    (site.inbox / "parts").mkdir()
    site.deliver(3, SECOND_LOAD[:1], name="parts/a.csv")
    assert site.load() == [1]
    site.deliver(3, FIRST_LOAD, name="parts/b.csv")
    assert (site.load(), site.load()) == ([3], [])
    units = collect_sorted_rows(
        site.warehouse.raw.read(),
        "incidentnumber",
        "exposurenumber",
        "suppressionunits",
    )
    assert units == [("1", 0, 9), ("1", 1, 3), ("2", 0, None), ("3", 0, 5)]


def test_update_times_are_compared_per_key_so_future_timestamp_does_not_block_other_keys(
    site,
):
    site.deliver(3, [*FIRST_LOAD, "4,0,2023/01/04,6,B02,7,2099/01/01 10:00:00 AM"])
    site.deliver(5, [*SECOND_LOAD, "1,1,2023/01/01,3,B01,8,2023/01/01 10:00:00 AM"])
    assert site.load(mark_column=UPDATED_AT) == [5, 5]
    raw_df = site.warehouse.raw.read().orderBy("incidentnumber", "exposurenumber")
    assert [row.suppressionunits for row in raw_df.collect()] == [9, 3, 4, 5, 2, 1, 1]


def test_streaming_source_files_matches_batch_load_without_watermark(site, tmp_path):
    site.deliver(3, FIRST_LOAD, name="z 1%.csv")
    site.deliver(4, ["x"], header="Surplus")
    site.deliver(5, SECOND_LOAD, name="a.csv")
    site.deliver(6, ['"New\nTown",0,1'], header="City,exposure-number,INCIDENT NUMBER")
    site.load(mark_column=None)

    for _ in range(2):
        site.command(
            "stream",
            site.inbox,
            tmp_path / "live",
            "--source-files",
            "--files-per-batch",
            3,
        )

    streamed = Warehouse(site.spark, tmp_path / "live")
    assert streamed.raw.read().count() == 7
    assert collect_sorted_rows(streamed.raw.read()) == collect_sorted_rows(
        site.warehouse.raw.read()
    )
    assert collect_sorted_rows(streamed.rejected.read()) == collect_sorted_rows(
        site.warehouse.rejected.read()
    )


def test_failed_strict_load_writes_no_rows_and_can_be_retried(site):
    site.deliver(3, [*FIRST_LOAD, "9,0,2023/01/01,3,B01,2.5,"])
    with pytest.raises(SparkRuntimeException, match="'2.5' cannot be read as int"):
        site.load(strict=True)
    assert site.warehouse.raw.read().count() == 0
    assert site.load() == [5]


def test_loads_arbitrary_dataframe_of_string_columns(site):
    schema = dict.fromkeys(["Incident Number", "Exposure Number", "City"], "string") | {
        "n": "int"
    }
    values = [(" NA ", "0.0", "new ", 2), ("NA\t", "0", "old", 1)]
    rows = [dict(zip(schema, row)) for row in values]
    extract_df = create_df(site.spark, schema, rows)
    warehouse = site.warehouse
    load.load_batch(
        warehouse,
        load.build_extract_batch("api", datetime(2023, 1, 1), extract_df, ["n"]),
    )
    assert collect_sorted_rows(warehouse.raw.read(), "incidentnumber", "city") == [
        ("NA", "new")
    ]
    with pytest.raises(ValueError, match="no column n"):
        load.build_extract_batch("api", datetime(2023, 1, 1), extract_df, ["city"])


def test_stream_and_query_commands(site, folder, data_root):
    values = dict(
        zip(
            ["incidentnumber", "exposurenumber", *RAW_MEMBER_COLUMNS],
            FIRST_LOAD[0].split(","),
        )
    )
    feed = [
        values | {"row_id": 1, "drop_at": datetime(2023, 1, 3), "suppressionunits": "2"}
    ]
    landing = Landing(folder / "landing")
    landing.deliver_extracts(create_df(site.spark, TABLE_TYPES["incident_feed"], feed))
    site.command("stream", landing.folder, site.folder)
    assert site.mean_units() == [("B01", 2.0)]

    site.command(
        "query", "quality_summary", data_root / "sf0.001", "--output", folder / "out"
    )
    assert site.spark.read.parquet(str(folder / "out")).count() == 18
