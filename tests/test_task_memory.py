"""Check that loads limit task memory: no redundant sorts and no broadcast of a large batch's keys."""

import re
from datetime import datetime
from unittest.mock import patch

import pytest
from pyspark.sql import DataFrame, DataFrameWriter

from emberline.operators.checks import guarding_keys
from emberline.plans import load
from emberline.plans.warehouse import Warehouse
from emberline.schema import UPDATED_AT, LOADED_AT, RAW_KEY, RAW_TYPES
from emberline.sources.scratch import materialize
from emberline.streaming.ingest import _filter_newer_records
from tests.support import get_physical_plan


def records(spark, start_id: int, count: int, day: int) -> DataFrame:
    """Generate wide synthetic raw rows, updated and loaded on the given day of January 2026."""
    date_literal = f"'2026-01-{day:02d}'"
    values = {
        "incidentnumber": "id",
        "exposurenumber": 0,
        UPDATED_AT: date_literal,
        LOADED_AT: date_literal,
    }
    values |= {"emsunits": day, "otherunits": day, "address": "sha2(string(id), 512)"}
    columns = (
        f"cast({values.get(name, 'NULL')} AS {type_name}) AS {name}"
        for name, type_name in RAW_TYPES.items()
    )
    return materialize(
        spark.range(start_id, start_id + count, 1, 1).selectExpr(*columns)
    )


def get_key_lookup_join_types(df: DataFrame) -> set[str]:
    """Return the physical join types of the left semi joins used to look up stored keys."""
    return set(re.findall(r"(\w+Join) .*LeftSemi", get_physical_plan(df)))


def units(df: DataFrame) -> list[tuple]:
    return sorted(df.groupBy("emsunits", "otherunits").count().fillna(0).collect())


@pytest.fixture
def warehouse(spark, configure, folder) -> Warehouse:
    configure({"spark.sql.autoBroadcastJoinThreshold": "50k"})
    warehouse = Warehouse(spark, folder)
    warehouse.raw.replace(records(spark, 0, 2000, day=2))
    return warehouse


def test_large_partial_upsert_fills_missing_columns_with_shuffled_hash_join(
    spark, warehouse
):
    raw_table = warehouse.raw
    with patch.object(raw_table, "_write", wraps=raw_table._write) as write_spy:
        raw_table.upsert(records(spark, 1400, 1000, day=3).select(*RAW_KEY, "emsunits"))
    assert get_key_lookup_join_types(write_spy.call_args.args[0]) == {
        "ShuffledHashJoin"
    }
    assert units(raw_table.read()) == [(2, 2, 1400), (3, 0, 400), (3, 2, 600)]


def test_small_joined_batch_lookup_does_not_shuffle_table(spark, configure, warehouse):
    configure({"spark.sql.shuffle.partitions": 20})
    incidents_df = spark.range(1990, 2010, 1, 1).selectExpr(
        "id", "string(id) AS incidentnumber"
    )
    exposures_df = spark.range(0, 3000, 1, 1).selectExpr("id", "0 AS exposurenumber")
    matched_df = warehouse.raw.read_matching(
        materialize(incidents_df).join(materialize(exposures_df), "id")
    )
    assert "Bucketed: true" in get_physical_plan(matched_df)
    assert sorted(int(row.incidentnumber) for row in matched_df.collect()) == list(
        range(1990, 2000)
    )


def test_large_deltas_are_sorted_once_within_buckets(spark, warehouse):
    raw_table = warehouse.raw
    raw_table.upsert(records(spark, 1400, 700, day=3))
    raw_table.upsert(
        records(spark, 1800, 700, day=4), scope=records(spark, 1300, 200, day=4)
    )
    plan = get_physical_plan(raw_table.read())
    assert len(re.findall(r"Sort .*_version", plan)) == 1
    assert re.search(
        rf"Sort .*_version.*\n.*, {raw_table.version.parts[0].buckets}\), REPARTITION",
        plan,
    )
    assert units(raw_table.read()) == [(2, 2, 1300), (3, 3, 300), (4, 4, 700)]


def test_key_validation_adds_no_sort_after_sort_merge_join(spark):
    joined_df = spark.range(9).join(spark.range(5).hint("merge"), "id")
    with guarding_keys(joined_df, [["id"]]) as validated_df:
        assert get_physical_plan(validated_df).count("Sort ") == get_physical_plan(
            joined_df
        ).count("Sort ")
        assert validated_df.count() == 5


@pytest.mark.parametrize("days", [6, 20])
def test_partitioned_materialize_uses_concurrent_writers_instead_of_sort(spark, days):
    config_key = "spark.sql.maxConcurrentOutputFileWriters"
    writer_limits = []
    original_parquet = DataFrameWriter.parquet

    def parquet_spy(*args, **kwargs):
        writer_limits.append(int(spark.conf.get(config_key)))
        original_parquet(*args, **kwargs)

    df = spark.range(0, 100, 1, 1).selectExpr("id", f"id % {days} AS day")
    with patch.object(DataFrameWriter, "parquet", parquet_spy):
        staged_df = materialize(df, partition_by="day")
    assert writer_limits == [16] and spark.conf.get(config_key) == "0"
    assert sorted(staged_df.collect()) == [
        (number, number % days) for number in range(100)
    ]


def test_large_batch_looks_up_update_times_with_shuffled_hash_join(spark, warehouse):
    batch_df = records(spark, 0, 1000, day=1).union(records(spark, 1400, 1000, day=3))
    batch = load.Batch(
        "run", datetime(2026, 1, 4), load.flag_missing_keys(batch_df), [UPDATED_AT]
    )
    with patch(
        "emberline.plans.load.materialize", wraps=materialize
    ) as materialize_spy:
        load.load_batch(warehouse, batch, UPDATED_AT)
    assert get_key_lookup_join_types(materialize_spy.call_args.args[0]) == {
        "ShuffledHashJoin"
    }
    assert units(warehouse.raw.read()) == [(2, 2, 1400), (3, 3, 1000)]


def test_large_micro_batch_looks_up_arrival_times_with_shuffled_hash_join(
    spark, warehouse
):
    raw_table = warehouse.raw
    raw_table.add_columns({"row_id": "bigint"})
    raw_table.upsert(records(spark, 1400, 100, day=4).selectExpr("*", "1L AS row_id"))
    incoming_df = records(spark, 1400, 1000, day=3).withColumnRenamed(
        LOADED_AT, "drop_at"
    )
    newer_df = _filter_newer_records(
        incoming_df.selectExpr("*", "2L AS row_id"), raw_table
    )
    assert get_key_lookup_join_types(newer_df) == {"ShuffledHashJoin"}
    assert units(newer_df) == [(3, 3, 900)]
