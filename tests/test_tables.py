import random
import shutil
from unittest.mock import patch

import pytest
from pyspark.errors import SparkRuntimeException
from pyspark.sql import functions as F

from emberline.operators.checks import KeyViolation
from emberline.operators.merge import deduplicate_latest
from emberline.sources.bucketing import get_bucket_count, write_bucketed
from emberline.sources.scratch import create_local_df, materialize
from emberline.sources.tables import KeyedTable, PartitionedTable, Table
from tests.support import get_physical_plan, collect_sorted_rows


@pytest.fixture
def pairs(spark):
    return lambda *rows: create_local_df(spark, rows, "k int, v int")


@pytest.fixture
def no_broadcasts(configure, monkeypatch):
    configure({"spark.sql.autoBroadcastJoinThreshold": -1})
    monkeypatch.setattr("emberline.operators.skew.BROADCAST_LIMIT_BYTES", 0)


def test_failed_write_leaves_table_unchanged(folder, pairs):
    table = Table(folder)
    table.replace(pairs((1, 1)))
    failing_df = table.read().withColumn(
        "v", F.raise_error("made-up failure").cast("int")
    )
    with pytest.raises(SparkRuntimeException):
        table.replace(failing_df)
    assert collect_sorted_rows(Table(folder).read()) == [(1, 1)]
    assert table.unused_folders() == []


def test_reader_keeps_snapshot_when_table_is_overwritten_from_itself(folder, pairs):
    table = Table(folder)
    table.replace(pairs((1, 1)))
    snapshot_df = table.read()
    table.replace(snapshot_df.withColumn("v", snapshot_df.v + 1), run="second")
    assert (collect_sorted_rows(snapshot_df), collect_sorted_rows(table.read())) == (
        [(1, 1)],
        [(1, 2)],
    )
    assert Table(folder).version.notes == {"run": "second"}
    assert len(table.unused_folders()) == 1


def test_write_from_stale_version_is_rejected(folder, pairs):
    stale_writer = Table(folder)
    concurrent_writer = Table(folder)
    assert not stale_writer.exists()
    concurrent_writer.append(pairs((1, 1)))
    with pytest.raises(FileExistsError):
        stale_writer.append(pairs((2, 2)))
    assert collect_sorted_rows(Table(folder).read()) == [(1, 1)]


def test_create_is_noop_if_table_exists(folder):
    table = Table(folder)
    with pytest.raises(FileNotFoundError):
        table.read()
    table.create({"k": "int"})
    table.create({"other": "string"})
    assert (table.read().dtypes, table.read().count()) == ([("k", "int")], 0)


def test_table_can_be_copied_to_another_location(tmp_path, folder, pairs):
    Table(folder / "here").replace(pairs((1, 1)))
    shutil.copytree(tmp_path / "here", tmp_path / "there [2]")
    copied_df = Table(folder / "there [2]").read()
    assert collect_sorted_rows(copied_df) == [(1, 1)]
    assert all("/there" in path for path in copied_df.inputFiles())


@pytest.mark.parametrize("rows", [[(None, 1)], [(2, 1), (2, 1)]])
def test_null_or_duplicate_key_fails_entire_upsert(folder, pairs, rows):
    table = KeyedTable(folder, ["k"])
    table.upsert(pairs((1, 1)))
    with pytest.raises(KeyViolation):
        table.upsert(pairs((1, 9), *rows))
    assert collect_sorted_rows(KeyedTable(folder, ["k"]).read()) == [(1, 1)]


def test_upsert_overwrites_only_supplied_columns(spark, folder, pairs):
    table = KeyedTable(folder, ["k"])
    table.replace(
        create_local_df(spark, [(1, 1, "a"), (2, 2, "b")], "k int, v int, w string")
    )
    table.upsert(pairs((1, None), (3, 3)))
    assert collect_sorted_rows(table.read()) == [
        (1, None, "a"),
        (2, 2, "b"),
        (3, 3, None),
    ]
    with pytest.raises(ValueError, match="no column x"):
        table.upsert(pairs((1, 1)).withColumnRenamed("v", "x"))
    with pytest.raises(ValueError, match="differ"):
        table.upsert(pairs((1, 1)).withColumnRenamed("v", "w"))


def test_upserts_and_deletes_match_reference_dict(folder, pairs):
    rng = random.Random(3)
    expected = {key: rng.randrange(1000) for key in range(5000)}
    table = KeyedTable(folder, ["k"])
    table.MAX_EDIT_PARTS = 3
    table.replace(pairs(*expected.items()))
    part_counts = []
    for max_value in range(9000, 1000, -1500):
        updates = {key: max_value - key for key in (0, *rng.sample(range(12), 4))}
        scope_keys = rng.sample(range(12), 4)
        table.upsert(
            pairs(*updates.items()), scope=pairs(*((key, 0) for key in scope_keys))
        )
        expected = {
            key: value for key, value in expected.items() if key not in scope_keys
        } | updates
        assert sorted(table.read().collect()) == sorted(expected.items())
        assert table.greatest("v") == max(expected.values())
        part_counts.append(len(table.version.parts))
    assert max(part_counts) == 4


def test_small_upserts_keep_base_part_and_large_deltas_trigger_compaction(
    folder, pairs
):
    table = KeyedTable(folder, ["k"])
    table.replace(pairs(*((key, 0) for key in range(100))))
    (base_part,) = table.version.parts
    for key in range(40):
        table.upsert(pairs((key, 1)))
        assert table.version.parts[0] == base_part and len(table.version.parts) <= 17
    table.NEGLIGIBLE_BYTES = 0
    table.upsert(pairs((40, 1)))
    assert base_part not in table.version.parts and len(table.version.parts) == 2
    assert sorted(table.read().collect()) == [(key, key <= 40) for key in range(100)]


def test_empty_upsert_leaves_no_new_files(tmp_path, folder, pairs):
    table = KeyedTable(folder, ["k"])
    table.upsert(pairs((1, 1)))
    files_before = set(tmp_path.rglob("*"))
    table.upsert(pairs())
    assert set(tmp_path.rglob("*")) == files_before


def test_greatest_returns_none_for_missing_table_or_column(folder, pairs):
    table = KeyedTable(folder, ["k"])
    assert table.greatest("v") is None
    table.replace(pairs((1, None)))
    assert (table.greatest("v"), table.greatest("other"), table.greatest("k")) == (
        None,
        None,
        1,
    )


def test_adopted_files_are_not_modified(tmp_path, folder, pairs):
    pairs((1, 1), (2, 2)).write.parquet(str(tmp_path / "old"))
    original_contents = {
        file: file.read_bytes() for file in (tmp_path / "old").iterdir()
    }
    table = KeyedTable(folder / "table", ["k"])
    table.adopt(folder / "old")
    table.upsert(pairs((2, 5)))
    table.compact()
    assert collect_sorted_rows(table.read()) == [(1, 1), (2, 5)]
    assert {
        file: file.read_bytes() for file in (tmp_path / "old").iterdir()
    } == original_contents


@pytest.mark.parametrize("is_adopted", [False, True])
def test_large_base_part_is_not_shuffled_when_deltas_cannot_be_broadcast(
    spark, no_broadcasts, folder, pairs, is_adopted
):
    table = KeyedTable(folder / "a table", ["k"], sort_by=["v"])
    base_df = pairs(*((key, -key) for key in range(1000)))
    if is_adopted:
        base_df.write.parquet(str(folder / "old"))
        table.adopt(folder / "old")
    else:
        table.replace(base_df)
    table.upsert(pairs((7, 7), (1000, 0)))

    result = KeyedTable(folder / "a table", ["k"]).read()

    plan = get_physical_plan(result)
    assert "Bucketed: true" in plan and plan.count("Exchange") == 1
    assert dict(result.collect()) == {key: -key for key in range(1000)} | {
        7: 7,
        1000: 0,
    }
    assert result.count() == 1001
    assert not [entry for entry in spark.catalog.listTables() if not entry.isTemporary]


@pytest.mark.parametrize(
    ("edited", "join"),
    [(10, "BroadcastHashJoin"), (400, "ShuffledHashJoin"), (1200, "SortMergeJoin")],
)
def test_keys_of_wide_deltas_are_broadcast_only_if_deltas_are_small(
    spark, configure, folder, edited, join
):
    def make_wide_df(start_id: int, count: int, value: int):
        hash_columns = (
            f"sha2(string(id * 10 + {number}), 256) AS f{number}"
            for number in range(10)
        )
        return spark.range(start_id, start_id + count, 1, 1).selectExpr(
            "id", f"{value} AS v", *hash_columns
        )

    configure({"spark.sql.autoBroadcastJoinThreshold": "100k"})
    table = KeyedTable(folder, ["id"])
    table.replace(materialize(make_wide_df(0, 800, 0)))
    table.upsert(make_wide_df(600, edited, 1))

    result = table.read()

    plan = get_physical_plan(result)
    assert join in plan and plan.count("Exchange") == 1
    expected = dict.fromkeys(range(800), 0) | dict.fromkeys(range(600, 600 + edited), 1)
    assert sorted(result.select("id", "v").collect()) == sorted(expected.items())


@pytest.mark.parametrize("megabytes", [45, 140, 450, 2700, 1_000_000])
def test_bucket_size_stays_bounded_as_table_grows(spark, megabytes):
    assert megabytes / get_bucket_count(spark, megabytes * 2**20) <= 16


def test_large_base_part_is_not_sorted_before_bucketed_write(
    no_broadcasts, folder, pairs
):
    with patch(
        "emberline.sources.tables.write_bucketed", wraps=write_bucketed
    ) as write_spy:
        KeyedTable(folder, ["k"], sort_by=["v"]).replace(pairs((1, 2), (2, 1)))
    assert "Sort" not in get_physical_plan(write_spy.call_args.args[0])


@pytest.mark.parametrize("rows", [[(None, 1)], [(2, 1), (2, 1)]])
def test_null_or_duplicate_key_fails_bucketed_replace(
    no_broadcasts, folder, pairs, rows
):
    table = KeyedTable(folder, ["k"])
    table.replace(pairs((1, 1)))
    with pytest.raises(KeyViolation):
        table.replace(pairs((1, 9), *rows))
    assert collect_sorted_rows(KeyedTable(folder, ["k"]).read()) == [(1, 1)]
    assert table.version.parts[0].buckets and table.unused_folders() == []


def test_partial_upserts_with_shuffle_joins_override_default_union_partitioning(
    spark, configure, no_broadcasts, many_partitions, folder
):
    configure({"spark.sql.unionOutputPartitioning": True})
    table = KeyedTable(folder, ["k"])
    assert spark.conf.get("spark.sql.unionOutputPartitioning") == "false"
    table.MAX_EDIT_PARTS = 3
    table.replace(spark.range(20_000).selectExpr("id AS k", "0L AS v", "-id AS w"))
    for run in range(1, 5):
        versions_df = materialize(
            spark.range(60).selectExpr("id % 30 AS k", f"{run} * id AS v")
        )
        table.upsert(deduplicate_latest(versions_df, ["k"], ["v"]))
    expected = [(k, 4 * (k + 30) if k < 30 else 0, -k) for k in range(20_000)]
    assert sorted(table.read().collect()) == expected


def test_replace_partitions_preserves_others_and_can_empty_a_partition(folder, pairs):
    table = PartitionedTable(folder, "v")
    table.replace(pairs((1, 2021), (2, 2022), (3, 2023)))
    untouched_files = table.read_partitions([2021]).inputFiles()
    table.replace_partitions([2022, 2023], pairs((2, 2023), (3, 2023)))
    assert collect_sorted_rows(table.read()) == [(1, 2021), (2, 2023), (3, 2023)]
    assert table.read_partitions([2021]).inputFiles() == untouched_files
    assert table.read_partitions([2022]).count() == 0
