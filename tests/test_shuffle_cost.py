"""Tests for the shuffle volume of loads, upserts and corrections, on synthetic data with auto-broadcast disabled."""

from itertools import pairwise
from urllib.parse import unquote, urlparse

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, concat, lit, nullif, when, xxhash64

from tests.support import (
    bronze,
    measure_shuffle_records,
    collect_rows,
    get_run_timestamp,
    capture_stages,
)
from tillhouse.domain import LINE_ITEMS
from tillhouse.operators import scd, sieve
from tillhouse.plans.refresh import backfill, propagate
from tillhouse.plans.rollback import roll_back_runs
from tillhouse.plans.warehouse import Warehouse
from tillhouse.session import with_settings
from tillhouse.sources import file_stream, tables
from tillhouse.sources.tables import Table
from tillhouse.streaming.queries import line_items_current

ROW_COUNT = 40_000


@pytest.fixture
def session(spark):
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    return with_settings(spark, settings)


def create_versioned_df(session, start, end, version, step=1):
    return session.range(start, end, step).select(
        col("id").alias("key"), lit(version).alias("version")
    )


def create_line_records(session):
    """Create line item records for two ingest runs, with 1% of the rows in the later run."""
    column_overrides = {
        "line_item_id": concat(lit("L"), "id"),
        "order_id": F.hex(xxhash64("id")),
        "_ingested_at": when(col("id") % 100 == 0, get_run_timestamp(1)).otherwise(
            get_run_timestamp(0)
        ),
    }
    return (
        session.range(ROW_COUNT)
        .crossJoin(broadcast(bronze(session, LINE_ITEMS, {})))
        .withColumns(column_overrides)
        .drop("id")
    )


def assert_clustered(table, expected_count):
    paths = [unquote(urlparse(path).path) for path in table.read().inputFiles()]
    order_ids_per_file = sorted(
        pq.read_table(path)["order_id"].to_pylist() for path in paths
    )
    order_ids = [value for values in order_ids_per_file for value in values]
    assert len(order_ids_per_file) > 1
    assert len(order_ids) == expected_count
    assert all(previous <= current for previous, current in pairwise(order_ids))


@pytest.mark.parametrize("words", [1, 2**20], ids=["full", "sparse"])
def test_bloom_anti_join_matches_left_anti_join(session, monkeypatch, words):
    monkeypatch.setattr(sieve, "_WORDS", words)
    df = session.range(3000).select("id", nullif(col("id") % 1000, lit(7)).alias("key"))
    keys = df.filter("id % 7 = 0").select(col("key").cast("int"))
    expected = df.join(keys, "key", "left_anti").select(df.columns)
    assert sorted(collect_rows(sieve.bloom_anti_join(df, keys))) == sorted(
        collect_rows(expected)
    )


def test_reading_patched_table_shuffles_only_replaced_keys(
    session, tmp_path, monkeypatch
):
    monkeypatch.setattr(tables, "MAX_UNSIEVED_BYTES", 0)
    table = Table(session, str(tmp_path), ["key"])
    table.overwrite(create_versioned_df(session, 0, ROW_COUNT, 0))
    table.replace(
        create_versioned_df(session, 0, 2, 0).select("key"),
        create_versioned_df(session, 0, 0, 0),
    )
    changes = create_versioned_df(session, ROW_COUNT - 100, ROW_COUNT + 5000, 1).union(
        create_versioned_df(session, 1, 2, 1)
    )
    table.merge(changes, ["key"], lambda df: scd.latest(df, ["key"], ["version"]))
    actual = []
    assert (
        measure_shuffle_records(
            session, lambda: actual.extend(collect_rows(table.read()))
        )
        < 1000
    )
    assert sorted(actual) == [
        (key, int(key == 1 or key >= ROW_COUNT - 100))
        for key in range(1, ROW_COUNT + 5000)
    ]


def test_silver_preserves_bronze_clustering_without_shuffle(session):
    warehouse = Warehouse.scratch(session)
    backfill(warehouse, {LINE_ITEMS: create_line_records(session)})
    # The keyed table needs one shuffle by key and one for clustering.
    assert (
        measure_shuffle_records(session, lambda: propagate(warehouse, LINE_ITEMS))
        == 2 * ROW_COUNT
    )
    assert_clustered(warehouse.silver.records(LINE_ITEMS), ROW_COUNT)


def test_rollback_shuffles_only_affected_keys(session):
    warehouse = Warehouse.scratch(session)
    outcomes = []
    backfill(warehouse, {LINE_ITEMS: create_line_records(session)})
    propagate(warehouse, LINE_ITEMS)

    def roll_back():
        outcomes.extend(
            collect_rows(
                roll_back_runs(warehouse, get_run_timestamp(1), get_run_timestamp(2)),
                "outcome",
            )
        )

    assert measure_shuffle_records(session, roll_back) < ROW_COUNT / 4
    assert outcomes == [("removed",)] * (ROW_COUNT // 100)
    for layer in (warehouse.bronze, warehouse.silver):
        assert_clustered(layer.records(LINE_ITEMS), ROW_COUNT - len(outcomes))
        assert session.table(
            layer.records(LINE_ITEMS).catalog_name
        ).count() == ROW_COUNT - len(outcomes)


def test_scattered_key_lookup_avoids_full_table_shuffle(session, tmp_path):
    table = Table(session, str(tmp_path), ["key"])
    matched_rows = []
    table.overwrite(create_versioned_df(session, 0, ROW_COUNT, 0))
    changes = create_versioned_df(session, 0, ROW_COUNT, 1, step=20)
    assert (
        measure_shuffle_records(
            session,
            lambda: matched_rows.extend(collect_rows(table.matching(changes, ["key"]))),
        )
        < ROW_COUNT / 2
    )
    assert sorted(matched_rows) == [(key, 0) for key in range(0, ROW_COUNT, 20)]


def test_large_batch_increases_shuffle_read_and_write_parallelism(
    session, tmp_path, monkeypatch
):
    monkeypatch.setattr(file_stream, "MAX_PARQUET_SPLIT_BYTES", 2**16)
    create_line_records(session).repartition(20).write.parquet(
        str(tmp_path / "line_item_records.parquet")
    )
    original_conf, results = session.conf.getAll, []
    stages = capture_stages(
        session, lambda: results.append(line_items_current(session, str(tmp_path)))
    )
    records_per_task = [
        max(stage.shuffleWriteRecords(), stage.shuffleReadRecords()) / stage.numTasks()
        for stage in stages
    ]
    assert 0 < max(records_per_task) <= ROW_COUNT / 20
    assert results[0].count() == ROW_COUNT
    assert session.conf.getAll == original_conf
