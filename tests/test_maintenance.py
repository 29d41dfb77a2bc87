"""Tests for full-extract sync, history, conformed dimensions and migration on hand-built cases."""

from datetime import date, datetime

from emberline import cli
from emberline.plans.conforming import ConformedStar
from emberline.plans.full_extract import find_source_deletions, sync_full_extract
from emberline.plans.history import RawHistory
from emberline.plans.migration import MergedStar
from emberline.plans.warehouse import Warehouse
from emberline.schema import RAW_TYPES
from tests.odd_tables import TABLE_TYPES, write_tables
from tests.support import create_df, record, collect_sorted_rows

DAY = date(2023, 1, 1)
CLOCK = datetime(2023, 2, 1)


def extract(spark, *rows: tuple):
    common_fields = {
        "drop_at": CLOCK,
        "exposurenumber": "0.0",
        "incidentdate": "2023/1/1",
    }
    records = (
        record(number, None, row_id=row_id, battalion=battalion) | common_fields
        for row_id, (number, battalion) in enumerate(rows)
    )
    return create_df(spark, TABLE_TYPES["full_extract"], records)


def test_sync_recovers_from_crashes_and_is_idempotent(spark, tmp_path, folder, crashes):
    Warehouse(spark, folder).raw.replace(
        create_df(spark, RAW_TYPES, [record(n, DAY) for n in "123"])
    )
    extract_df = extract(
        spark, ("1", "B09"), (" 1", "B01"), ("2", "B02"), ("4", "B02"), (None, "B09")
    )

    assert (
        crashes.outlast(
            lambda: sync_full_extract(Warehouse(spark, folder), extract_df), folder
        )
        > 5
    )

    warehouse = Warehouse(spark, folder)
    stored = collect_sorted_rows(
        warehouse.raw.read(), "incidentnumber", "battalion", "data_loaded_at_dttm"
    )
    assert stored == [("1", "B01", None), ("2", "B02", CLOCK), ("4", "B02", CLOCK)]
    assert collect_sorted_rows(
        warehouse.deleted.read(), "incidentnumber", "deleted_at"
    ) == [("3", CLOCK)]
    assert collect_sorted_rows(warehouse.rejected.read(), "position") == [(4,)]
    assert collect_sorted_rows(warehouse.star.fact.read(), "incident_number") == [
        ("1",),
        ("2",),
        ("4",),
    ]
    files_before = set(tmp_path.rglob("*"))
    outcomes_df, check_result = sync_full_extract(warehouse, extract_df)
    assert (outcomes_df.count(), check_result.passed, set(tmp_path.rglob("*"))) == (
        0,
        True,
        files_before,
    )


def test_extract_without_keys_deletes_nothing(spark, folder):
    warehouse = Warehouse(spark, folder)
    missing_key_df = extract(spark, (None, "B01"))
    warehouse.raw.replace(create_df(spark, RAW_TYPES, [record("1", DAY)]))
    assert find_source_deletions(warehouse.raw.read(), missing_key_df).count() == 0
    assert sync_full_extract(warehouse, missing_key_df)[0].count() == 0
    assert warehouse.raw.read().count() == 1


def test_history_returns_point_in_time_snapshots_and_reports(spark, folder):
    create_df(spark, RAW_TYPES, [record("1", DAY, box="kept")]).write.parquet(
        str(folder / "start")
    )
    changes = [
        record("1", date(2020, 1, 1), batch_at=CLOCK),
        record("2", DAY, batch_at=datetime(2024, 1, 1)),
    ]
    for _ in range(2):
        history = RawHistory(folder / "history")
        history.begin(folder / "start")
        history.record(create_df(spark, TABLE_TYPES["incident_changes"], changes))

    def get_snapshot(*as_of: datetime) -> list[tuple]:
        return collect_sorted_rows(
            history.as_of(*as_of),
            "incidentnumber",
            "incidentdate",
            "box",
            "superseded_at",
        )

    assert get_snapshot(datetime(2023, 1, 31)) == [("1", DAY, "kept", CLOCK)]
    assert get_snapshot(CLOCK) == [("1", date(2020, 1, 1), "kept", None)]
    assert get_snapshot() == [*get_snapshot(CLOCK), ("2", DAY, None, None)]
    assert history.reports_as_of(CLOCK)["incidents_per_year"].collect() == [(2020, 1)]
    assert history.loads.read().count() == 2


def test_conform_merges_spelling_variants_without_losing_fact_rows(spark, folder):
    spellings = [
        ("07", "B-1"),
        ("7", "Ｂ1"),
        (" 7", "Ｂ1"),
        ("00", "B01"),
        ("0", None),
        ("70", "--"),
    ]
    raw_records = [
        record(str(n), DAY, supervisordistrict=district, battalion=battalion)
        for n, (district, battalion) in enumerate(spellings)
    ]
    Warehouse(spark, folder).raw.replace(create_df(spark, RAW_TYPES, raw_records))

    assert cli.main(["conform", str(folder), str(folder / "star")], spark) == 0

    conformed = ConformedStar(folder / "star")
    remapped_df = conformed.spellings.read().filter("spelling != member")
    assert dict(collect_sorted_rows(remapped_df, "spelling", "member")) == {
        "07": " 7",
        "7": " 7",
        "00": "0",
        "B-1": "Ｂ1",
    }
    assert [table.count() for table in conformed.star.read()] == [5, 1, 3, 3]


def test_archived_rows_are_migrated_or_quarantined_with_reason(spark, tmp_path, folder):
    def make_archived_fact(incident_number: str | None, **fields) -> dict:
        dimension_keys = {
            "incident_time_key": 1,
            "district_key": "d",
            "battalion_key": "b",
        }
        return {
            "incident_number": incident_number,
            "exposure_number": 0,
            **dimension_keys,
            **fields,
        }

    newer = make_archived_fact("new", data_as_of_dttm=CLOCK)
    facts = [
        newer,
        newer,
        make_archived_fact("new"),
        make_archived_fact("1"),
        make_archived_fact(None),
        make_archived_fact("x", district_key="two"),
    ]
    districts = [("d", "3"), ("d", None), ("two", "North"), ("two", "South")]
    archive_tables = {
        "archive_fact": [
            *facts,
            make_archived_fact("tie", ems_units=1),
            make_archived_fact("tie", ems_units=2),
        ],
        "archive_dim_time": [{"time_key": 1, "date_day": date(2012, 3, 4)}] * 2,
        "archive_dim_district": [
            {"district_key": key, "district_name": name} for key, name in districts
        ],
        "archive_dim_battalion": [{"battalion_key": "b", "battalion_name": "Old"}],
    }
    write_tables(tmp_path, archive_tables)
    Warehouse(spark, folder).raw.replace(
        create_df(spark, RAW_TYPES, [record("1", DAY)])
    )

    for _ in range(2):
        assert (
            cli.main(
                ["migrate", str(folder), str(tmp_path), str(folder / "star")], spark
            )
            == 0
        )

    merged = MergedStar(folder / "star")
    star = merged.star.read()
    rows = collect_sorted_rows(
        star.fact, "incident_number", "incident_time_key", "origin"
    )
    assert rows == [("1", 20230101, "current"), ("new", 20120304, "archive")]
    assert collect_sorted_rows(star.dim_district, "district_name") == [
        ("3",),
        ("North",),
        ("South",),
    ]
    assert collect_sorted_rows(
        merged.quarantine.read(), "incident_number", "reason"
    ) == [
        (None, "missing_key"),
        ("1", "key_in_current_fact"),
        ("new", "superseded"),
        ("tie", "tied_versions"),
        ("tie", "tied_versions"),
        ("x", "unresolved"),
    ]
