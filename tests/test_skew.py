"""Check that skew-handling operators match brute-force results and balance rows across tasks."""

import random
from collections import Counter
from datetime import datetime, timedelta

import pytest
from pyspark.sql import functions as F

from emberline.operators.components import connected_components
from emberline.operators.merge import deduplicate_latest
from emberline.operators.running import with_running_totals, sessionize
from emberline.operators.skew import broadcast_if_small, spread, with_group_totals
from emberline.sources.scratch import create_local_df
from tests import brute_force
from tests.support import assert_same_rows, get_physical_plan

pytestmark = pytest.mark.usefixtures("many_partitions")


def max_partition_fraction(df) -> float:
    """Return the fraction of rows in the largest partition."""
    partition_sizes = Counter(
        row.task for row in df.withColumn("task", F.spark_partition_id()).collect()
    )
    return max(partition_sizes.values()) / partition_sizes.total()


def test_running_totals_accumulate_across_partitions(spark):
    rng = random.Random(1)
    groups = ["hot"] * 20 + list("abcdefghijklmnopqrst")
    values = [None] * 100 + list(range(-99, 999))
    rows = [
        (rng.choice(groups), position, rng.choice(values)) for position in range(800)
    ]
    aggregations = {"sum": (F.sum, "x"), "max": (F.max, "x"), "min": (F.min, "x")}

    result = with_running_totals(
        create_local_df(spark, rows, "g string, n int, x int"),
        ["g"],
        ["n"],
        aggregations,
    )

    expected = []
    for group, position, value in rows:
        preceding = [
            x for g, n, x in rows if g == group and n < position and x is not None
        ]
        extremes = max(preceding, default=None), min(preceding, default=None)
        expected.append((group, position, value, sum(preceding), *extremes))
    assert_same_rows(result, expected)
    assert max_partition_fraction(result) < 0.25


def test_sessionize_splits_only_when_gap_is_exceeded(spark):
    rng, gap = random.Random(2), timedelta(minutes=30)
    intervals = [timedelta(0), gap / 7, gap, gap + timedelta(microseconds=1), 3 * gap]
    expected = []
    for group, choices in (
        ("one long session", intervals[:3]),
        ("many sessions", intervals),
    ):
        session_start = event_time = datetime(2023, 3, 11, 20)
        for event_id in range(300):
            expected.append((group, event_time, event_id, session_start))
            interval = rng.choice(choices)
            event_time += interval
            session_start = event_time if interval > gap else session_start
    events_df = create_local_df(
        spark, [row[:3] for row in expected], "g string, t timestamp_ntz, n int"
    )
    assert_same_rows(sessionize(events_df, ["g"], "t", gap), expected)


def test_connected_components_on_chain_star_and_random_graphs(spark):
    rng = random.Random(3)
    edges = [
        *((n, n + 1) for n in range(300)),
        *((1000, n) for n in range(1001, 1300)),
        *(tuple(rng.sample(range(2000, 2300), 2)) for _ in range(150)),
    ]
    components_df = connected_components(
        create_local_df(spark, edges, "node int, other int")
    )
    groups = components_df.groupBy("component").agg(F.collect_list("node")).collect()
    expected = brute_force.components({node for edge in edges for node in edge}, edges)
    assert sorted(sorted(nodes) for _, nodes in groups) == sorted(
        map(sorted, set(map(frozenset, expected.values())))
    )


def test_group_totals_distribute_hot_key_across_partitions(spark, configure):
    configure(
        {"spark.sql.autoBroadcastJoinThreshold": -1, "spark.sql.shuffle.partitions": 32}
    )
    df = spark.range(3000).selectExpr("id", "least(id, 1000) AS g")
    result = with_group_totals(df, ["g"], {"size": (F.sum, F.lit(1))})
    assert_same_rows(
        result, [(n, min(n, 1000), 1 if n < 1000 else 2000) for n in range(3000)]
    )
    assert max_partition_fraction(result) < 0.2


def test_deduplicate_latest_applies_partial_limit_before_shuffle(spark):
    df = spark.range(99).selectExpr("id", "least(id, 1) AS k")
    plan = get_physical_plan(deduplicate_latest(df, ["k"], ["id"]))
    assert "row_number(), 1, Partial" in plan.partition("Exchange")[2]


def test_only_small_join_side_is_broadcast(spark, configure):
    configure({"spark.sql.autoBroadcastJoinThreshold": -1})
    large_df = spark.range(10**9)
    assert "Broadcast" in get_physical_plan(
        large_df.join(broadcast_if_small(spark.range(10)), "id")
    )
    assert "Broadcast" not in get_physical_plan(
        large_df.join(broadcast_if_small(large_df), "id")
    )


def test_spread_repartitions_only_medium_input_with_few_files(spark, data_root):
    medium_df, tiny_df = (
        spark.read.parquet(str(data_root / scale / "incident_feed.parquet"))
        for scale in ("sf0.1", "sf0.001")
    )
    huge_df = spark.range(10**12)
    assert spread(tiny_df) is tiny_df and spread(huge_df) is huge_df
    assert spread(medium_df).rdd.getNumPartitions() >= min(
        4, spark.sparkContext.defaultParallelism
    )
