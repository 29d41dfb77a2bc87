from datetime import date, datetime, timedelta

import pytest
from pyspark.errors import SparkRuntimeException

from emberline.operators.dimensions import build_date_dimension
from emberline.plans import load, load_audits, models, quality, star_audits
from emberline.plans.transform import StarOptions, StoredStar, YearPartitionedStar
from emberline.plans.warehouse import Warehouse
from emberline.schema import RAW_TYPES
from emberline.sources.scratch import materialize
from emberline.sources.tables import Table
from emberline.streaming.landing import CHANGE_TYPES
from tests.odd_tables import TABLE_TYPES
from tests.support import create_df, get_physical_plan, record, collect_sorted_rows


def test_date_dimension_conventions(spark):
    dates = [date(2023, 1, 1), date(2024, 12, 30), None]
    dates_df = create_df(spark, {"day": "date"}, ({"day": day} for day in dates))
    assert collect_sorted_rows(build_date_dimension(dates_df, "day")) == [
        (20230101, date(2023, 1, 1), 2023, 1, 1, 0, 1, 52, 1, True, "Sunday   "),
        (20241230, date(2024, 12, 30), 2024, 12, 30, 1, 365, 1, 4, True, "Monday   "),
    ]
    weekday_flags = collect_sorted_rows(
        build_date_dimension(dates_df, "day", real_weekdays=True),
        "time_key",
        "is_weekday",
    )
    assert weekday_flags == [(20230101, False), (20241230, True)]


def test_strict_base_view_fails_only_on_unparseable_loaded_at(spark):
    def parse_loaded_at(text: str) -> list[tuple]:
        raw_df = create_df(spark, RAW_TYPES, [record("1", None, data_loaded_at=text)])
        models.publish_base_view(raw_df, "strict_base", strict=True)
        return spark.sql("SELECT data_loaded_at_dttm FROM strict_base").collect()

    assert parse_loaded_at(" 2023/03/12 02:30:00 AM ") == [
        (datetime(2023, 3, 12, 2, 30),)
    ]
    assert parse_loaded_at(" nan ") == [(None,)]
    with pytest.raises(SparkRuntimeException, match="'soon' cannot be read"):
        parse_loaded_at("soon")


def test_fact_build_uses_broadcast_joins_and_prunes_columns(spark, data_root):
    raw_df = spark.read.parquet(str(data_root / "sf0.001" / "incident_store.parquet"))
    plan = get_physical_plan(models.compute_star(raw_df).fact)
    assert plan.count("BroadcastHashJoin") == 3
    assert "address" not in plan and "SortMergeJoin" not in plan


def test_star_build_is_idempotent(spark, folder):
    raw_df = create_df(
        spark, RAW_TYPES, [record("1", date(2023, 1, 1)), record("2", date(2023, 1, 2))]
    )
    builds = []
    for _ in range(2):
        StoredStar(folder).build(raw_df)
        builds.append(
            [collect_sorted_rows(table) for table in StoredStar(folder).read()]
        )
    assert builds[0] == builds[1]
    assert builds[0][3] == [("23a6b509f8c9523a8ae3772ee4f4302b", "B01")]


def test_partitioned_fact_applies_moves_and_deletes_without_rewriting_other_years(
    spark, folder
):
    star = YearPartitionedStar(folder)
    star.build(
        create_df(
            spark,
            RAW_TYPES,
            [record(str(y), date(y, 6, 1)) for y in (2020, 2021, 2022)],
        )
    )
    untouched_files = star.fact.read_partitions([2020]).inputFiles()
    changes = [record("2021", date(2024, 1, 1), battalion="B02"), record("2022", None)]
    for _ in range(2):
        star.merge(create_df(spark, CHANGE_TYPES, changes))
        years = collect_sorted_rows(
            star.fact.read(), "incident_number", "incident_year"
        )
        assert years == [("2020", 2020), ("2021", 2024)]
    assert star.fact.read_partitions([2020]).inputFiles() == untouched_files


def test_run_log_matches_actual_loads_when_load_time_is_behind_watermark(spark, folder):
    start = datetime(2023, 1, 1)
    future_records = [
        record(str(n), None, data_loaded_at_dttm=start + timedelta(10 * n))
        for n in (1, 2)
    ]
    updates = [
        ("3", "01/25"),
        ("2", "01/25"),
        ("4", "01/15"),
        ("1", "01/12"),
        ("5", "01/06"),
    ]
    feed_records = [
        {
            "row_id": n,
            "drop_at": start + timedelta(n),
            "incidentnumber": number,
            "exposurenumber": "0",
            "data_as_of": f"2023/{day} 01:00:00 AM",
        }
        for n, (number, day) in enumerate(updates)
    ]
    raw_df = create_df(spark, RAW_TYPES, future_records)
    feed_df = materialize(create_df(spark, TABLE_TYPES["incident_feed"], feed_records))
    warehouse = Warehouse(spark, folder)
    warehouse.raw.replace(raw_df)

    load_results = [
        load.load_batch(warehouse, batch) for batch in load.build_feed_batches(feed_df)
    ]

    run_log = load_audits.build_run_log(raw_df, feed_df).orderBy("drop_at").collect()
    assert [run.mark.day for run in run_log] == [21, 21, 11, 11, 4]
    assert [(str(run.mark), run.rows_accepted) for run in run_log] == [
        (r.mark, 1) for r in load_results
    ]
    assert run_log[-1].raw_rows == warehouse.raw.read().count() == 5


def test_merging_empty_changes_writes_nothing(spark, folder):
    warehouse = Warehouse(spark, folder)
    load.merge_changes(warehouse.raw, create_df(spark, CHANGE_TYPES, []))
    assert not warehouse.raw.exists()


def test_lookback_coverage_matches_actual_run_and_drift_audit(spark, folder):
    old = date(2022, 1, 1)
    recent = date(2023, 1, 1)
    latest = date(2023, 1, 20)
    incident_dates = {
        "copy": old,
        "edit": old,
        "recent": recent,
        "undated": latest,
        "untouched": latest,
    }
    raw_df = create_df(
        spark, RAW_TYPES, [record(name, day) for name, day in incident_dates.items()]
    )
    change_records = [
        record("copy", old),
        record("edit", old, emsunits=1),
        record("undated", None),
    ]
    change_records += [
        record("recent", recent, emsunits=1),
        record("new", date(2023, 2, 1)),
    ]
    changes_df = create_df(spark, CHANGE_TYPES, change_records)

    coverage_df = star_audits.compute_lookback_coverage(
        raw_df, changes_df, choices=[0, 30]
    )

    assert sorted(coverage_df.collect()) == [(0, 2, 1, 3), (30, 3, 2, 2)]
    assert star_audits.compute_drift_after_changes(raw_df, changes_df).count() == 3
    star = StoredStar(folder, StarOptions(lookback_days=30))
    star.build(raw_df)
    star.build(star_audits.apply_changes(raw_df, changes_df))
    assert (
        spark.read.parquet(
            str(star.fact.folder / star.fact.version.parts[-1].path)
        ).count()
        == 3
    )


def test_each_drop_with_valid_keys_is_stored_as_separate_table(spark, folder):
    drops = [(1, "7"), (2, "7"), (2, "8"), (3, "9"), (3, " 9")]
    rows = [
        {
            "drop_at": datetime(2023, 1, day),
            "incidentnumber": number,
            "exposurenumber": "0",
        }
        for day, number in drops
    ]
    quality.store_drops_with_valid_keys(
        create_df(spark, TABLE_TYPES["incident_feed"], rows), folder
    )
    assert [Table(table_dir).read().count() for table_dir in folder.children()] == [
        1,
        2,
    ]
