"""Tests comparing the skew-resistant operators with their naive equivalents."""

import random
from collections import Counter
from datetime import date
from pathlib import Path

import pytest
from pyspark.sql.functions import col, lit, spark_partition_id, when

from tests.support import assert_same_rows, create_df, collect_rows
from tillhouse.functions.draws import draw
from tillhouse.operators import clustering, components, frames, joins, periods


@pytest.fixture
def shuffling(spark):
    """Return a session with auto-broadcast joins and partition coalescing disabled, to mimic full-scale data."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    session.conf.set("spark.sql.shuffle.partitions", "16")
    return session


def get_largest_share(df):
    partition_sizes = Counter(collect_rows(df.select(spark_partition_id())))
    return max(partition_sizes.values()) / partition_sizes.total()


@pytest.mark.parametrize("how", ["inner", "left"])
def test_lookup_matches_standard_join(spark, how):
    rng = random.Random(3)
    keys = [
        rng.choice(["hot", "hot but missing", None, f"k{rng.randrange(40)}"])
        for _ in range(600)
    ]
    facts = create_df(
        spark, "key string, fact int", [(key, rng.randrange(50)) for key in keys]
    )
    dimension = create_df(
        spark,
        "key string, label string",
        [(key, f"{key}!") for key in ["hot", None, "k1", "k2", "x"]],
    )
    assert_same_rows(
        joins.lookup(facts, dimension, ["key"], how, rows_per_slice=10),
        facts.join(dimension, "key", how),
    )


def test_lookup_distributes_hot_key_across_partitions(shuffling):
    facts = shuffling.range(30_000).withColumn(
        "key", when(col("id") < 15_000, 0).otherwise(col("id"))
    )
    dimension = shuffling.range(30_000).select(
        (col("id") * 1).alias("key"), lit("x").alias("label")
    )
    assert get_largest_share(facts.join(dimension, "key")) > 0.5
    assert (
        get_largest_share(
            joins.lookup(facts, dimension, ["key"], "inner", rows_per_slice=200)
        )
        < 0.15
    )


def test_lookup_balances_partitions_with_thousands_of_hot_keys(shuffling):
    key = when(col("id") < 60_000, -1 - col("id") % 3).otherwise(col("id") % 3000)
    facts = shuffling.range(120_000).withColumn("key", key)
    dimension = shuffling.range(-3, 3000).select(
        (col("id") * 1).alias("key"), lit("x").alias("label")
    )
    joined = joins.lookup(facts, dimension, ["key"], "inner", rows_per_slice=5)
    assert joined.count() == 120_000
    assert get_largest_share(joined) < 1.6 / 16


def test_connected_components_keeps_only_final_checkpoint(spark):
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    existing_checkpoints = set(checkpoint_dir.glob("components-*"))
    assert (
        components.connected_components(
            spark.range(8).select("id", col("id") + 1).toDF("a", "b")
        ).count()
        == 8
    )
    assert len(set(checkpoint_dir.glob("components-*")) - existing_checkpoints) == 1


@pytest.mark.parametrize("rows_per_slice", [1, 100])
def test_as_of_join_uses_latest_version_at_or_before_event_time(spark, rows_per_slice):
    dimension = create_df(
        spark,
        "key string, __start_at int, level string",
        [("a", 2, "x"), ("a", 4, None), ("a", 6, "z")],
    )
    facts = create_df(
        spark,
        "key string, at int",
        [("a", 1), ("a", 2), ("a", 2), ("a", 3), ("a", 5), ("a", 9), ("b", 9)],
    )
    joined = joins.as_of_join(
        facts,
        dimension,
        ["key"],
        "at",
        ["level"],
        long=False,
        rows_per_slice=rows_per_slice,
    )
    assert [level for _, _, level in collect_rows(joined.orderBy("key", "at"))] == [
        None,
        "x",
        "x",
        "x",
        None,
        "z",
        None,
    ]


def test_as_of_join_distributes_hot_key_across_partitions(shuffling):
    facts = shuffling.range(30_000).select(
        lit("guest").alias("key"), col("id").alias("at")
    )
    history = facts.filter("at < 100").select(
        "key", (col("at") * 300).alias("__start_at"), col("at").alias("level")
    )
    joined = joins.as_of_join(
        facts, history, ["key"], "at", ["level"], long=False, rows_per_slice=10
    )
    assert sorted(collect_rows(joined, "at", "level")) == [
        (at, at // 300) for at in range(30_000)
    ]
    assert get_largest_share(joined.filter("level IS NOT NULL")) < 0.15


def test_cluster_by_range_sorts_rows_and_splits_hot_key(shuffling):
    df = shuffling.range(0, 9000, 1, 12).select(
        when(col("id") % 2 == 0, 5).otherwise(col("id")).alias("value")
    )
    clustered = clustering.cluster_by_range(df, ["value"], 8)
    values = collect_rows(clustered)
    assert values == sorted(values)
    assert get_largest_share(clustered) < 0.25


def test_rebalance_scan_shuffles_only_scans_with_few_partitions(shuffling):
    assert get_largest_share(frames.rebalance_scan(shuffling.range(0, 800, 1, 1))) < 0.2
    well_partitioned_df = shuffling.range(0, 800, 1, 64)
    assert frames.rebalance_scan(well_partitioned_df) is well_partitioned_df


def test_missing_series_and_periods_are_filled_with_zeros(spark):
    january, february, march = (date(2025, month, 1) for month in (1, 2, 3))
    totals = create_df(
        spark,
        "month date, kind string, n long",
        [(january, "a", 5), (march, "b", 7), (march, "other", 9)],
    )
    filled = periods.fill_missing_series(totals, "month", "kind", ["a", "b"])
    assert sorted(
        collect_rows(
            periods.fill_missing_periods(filled, "month", unit="month", series=["kind"])
        )
    ) == [
        (january, "a", 5),
        (january, "b", 0),
        (february, "a", 0),
        (february, "b", 0),
        (march, "a", 0),
        (march, "b", 7),
    ]


@pytest.mark.parametrize("rows_per_slice", [50, 5000])
def test_connected_components_matches_brute_force(spark, rows_per_slice):
    rng = random.Random(5)
    shuffled_nodes = rng.sample(range(1000, 1200), 200)
    edges = [(n, n + 1) for n in range(150)] + list(
        zip(shuffled_nodes, shuffled_nodes[1:], strict=False)
    )
    edges += [(2999, n) for n in range(2000, 2300)] + [(5000, 5000), (1, 0)]
    edges += [
        (rng.randrange(3000, 3300), rng.randrange(3000, 3300)) for _ in range(170)
    ]
    groups = {node: {node} for edge in edges for node in edge}
    for src, dst in edges:
        groups.update(dict.fromkeys(merged := groups[src] | groups[dst], merged))
    actual = components.connected_components(
        create_df(spark, "a int, b int", edges), rows_per_slice
    )
    assert sorted(collect_rows(actual)) == sorted(
        (node, min(group)) for node, group in groups.items() if node != min(group)
    )
