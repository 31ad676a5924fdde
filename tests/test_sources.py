"""Tests for landing zone ingestion, extracts and scratch directories."""

import os
import time
from datetime import UTC, datetime, timedelta
from types import SimpleNamespace

import pytest

from tests.support import assert_same_rows, create_df, collect_rows, get_run_timestamp
from tillhouse.domain import ORDERS
from tillhouse.plans.warehouse import BronzeLayer
from tillhouse.scratch import scratch_folder
from tillhouse.sources.extract import LANDING_LINE_SCHEMA, Extract
from tillhouse.sources.landing import LandingZone
from tillhouse.streaming.appends import ingest


def test_ingests_files_once_with_lineage_regardless_of_age(spark, tmp_path):
    landing = LandingZone(spark, str(tmp_path))
    table = BronzeLayer.scratch(spark).records(ORDERS)
    ingest(landing.stream_lines(ORDERS), ORDERS, table)
    assert table.read().count() == 0

    start_time = datetime.now(UTC) - timedelta(seconds=1)
    first_file = tmp_path / "orders/first.json"
    late_file = tmp_path / "orders/late.json"
    first_file.write_bytes(b'{"order_id":"O1"}\r\n\r\n')
    ingest(landing.stream_lines(ORDERS), ORDERS, table)
    late_file.write_text('{"order_id":"O2","coupon":"A"}')
    month_ago = int(time.time()) - 30 * 86_400
    os.utime(late_file, (month_ago, month_ago))
    ingest(landing.stream_lines(ORDERS), ORDERS, table)

    first_row, late_row = table.read().orderBy("order_id").toArrow().to_pylist()
    assert (first_row["coupon"], first_row["_file_size_bytes"], late_row["coupon"]) == (
        None,
        21,
        "A",
    )
    assert first_row["_source_file"].endswith("/orders/first.json")
    assert start_time <= first_row["_ingested_at"] < late_row["_ingested_at"]
    assert late_row["_file_modified_at"] == datetime.fromtimestamp(month_ago, UTC)


def test_archived_deliveries_preserve_file_names_and_timestamps(spark, tmp_path):
    file_names = [
        "a.json",
        "",
        "_hidden",
        ".dot",
        "a/b=c d%20+~*?é\U0001f600",
        "x._COPYING_",
        "__HIVE_DEFAULT_PARTITION__",
    ]
    lines = [
        (name, get_run_timestamp(0), f"line {n}") for n, name in enumerate(file_names)
    ]
    lines.append(
        (
            "a.json",
            datetime(1969, 1, 1, 0, 0, 0, 1, tzinfo=UTC),
            "same name, other delivery",
        )
    )
    landing = LandingZone(spark, str(tmp_path))
    table = BronzeLayer.scratch(spark).records(ORDERS)
    landing.land_lines(ORDERS, create_df(spark, LANDING_LINE_SCHEMA, lines))
    ingest(landing.stream_lines(ORDERS), ORDERS, table)
    assert sorted(collect_rows(table.read(), "_source_file", "_ingested_at")) == sorted(
        line[:2] for line in lines
    )


def test_extract_reads_multi_file_parquet_table(spark, small_extract, tmp_path):
    records_df = Extract(spark, small_extract).records(ORDERS)
    records_df.repartition(3).write.parquet(str(tmp_path / "order_records.parquet"))
    assert_same_rows(Extract(spark, str(tmp_path)).records(ORDERS), records_df)


def test_scratch_folders_are_unique_and_under_checkpoint_dir(spark):
    folders = {scratch_folder(spark, "work") for _ in range(2)}
    assert len(folders) == 2
    assert all(
        folder.startswith(spark.conf.get("spark.checkpoint.dir") + "/")
        for folder in folders
    )


def test_scratch_folder_requires_checkpoint_dir_outside_local_mode():
    def create_mock_session(master):
        context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
        return SimpleNamespace(conf={}, sparkContext=context)

    assert scratch_folder(create_mock_session("local[2]"), "work").startswith("file:")
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        scratch_folder(create_mock_session("yarn"), "work")
