"""Tests for streaming jobs against reference SQL, with out-of-order batches and a restart after each write."""

import random
from collections import Counter
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from tests.support import collect_rows, get_run_timestamp, silver
from tillhouse.domain import CUSTOMERS, ENTITIES, LINE_ITEMS, ORDERS
from tillhouse.sources.extract import RECORD_TABLES, Extract
from tillhouse.sources.filesystem import FileSystem
from tillhouse.sources.tables import Batch, Table
from tillhouse.streaming import alerts, appends, live_totals, upserts

NUM_BATCHES = 3


def keyed(upsert_fn, entity, *args):
    def job(source, _, table):
        upsert_fn(
            source.silver_stream(entity), table, [entity.key], entity.precedence, *args
        )

    return job


# Each job takes the incrementally loaded source extract, the full extract and the target table.
JOBS = {
    "silver_orders": lambda source, _, table: appends.append_stream(
        source.silver_stream(ORDERS), table
    ),
    "orders_current": keyed(upserts.maintain_current, ORDERS),
    "line_items_current": keyed(upserts.maintain_current, LINE_ITEMS),
    "dim_customers": keyed(upserts.maintain_history, CUSTOMERS),
    "dim_customers_tracked": keyed(
        upserts.maintain_tracked_history, CUSTOMERS, ["membership_level", "region"]
    ),
    "stream_daily_sales": lambda source, _, table: live_totals.maintain_daily_sales(
        source.silver_stream(ORDERS), table
    ),
    "stream_membership_revenue": lambda source, _, table: live_totals.maintain_membership_revenue(
        source.silver_stream(CUSTOMERS), source.silver_stream(ORDERS), table
    ),
    "stream_order_enrichment": lambda source, full_extract, table: appends.enrich_orders(
        source.silver_stream(ORDERS), full_extract.customer_history(), table
    ),
    "stream_order_line_match": lambda source, _, table: alerts.maintain_order_line_match(
        source.silver_stream(ORDERS), source.silver_stream(LINE_ITEMS), table
    ),
    "stream_ingest_monitor": lambda source, _, table: alerts.maintain_ingest_monitor(
        {entity: source.record_stream(entity) for entity in ENTITIES}, table
    ),
    "stream_status_regressions": lambda source, _, table: alerts.maintain_status_regressions(
        source.silver_stream(ORDERS), table
    ),
}


def deliver_batch(extract, source_dir, batch_id):
    """Copy a random subset of each record table to the stream source directory, ignoring timestamp order."""
    for name in RECORD_TABLES.values():
        records = pq.read_table(Path(extract, f"{name}.parquet"))
        shuffled_indices = random.Random(name).sample(range(len(records)), len(records))
        (source_dir / f"{name}.parquet").mkdir(parents=True, exist_ok=True)
        pq.write_table(
            records.take(shuffled_indices[batch_id::NUM_BATCHES]),
            source_dir / f"{name}.parquet/{batch_id}.parquet",
        )


def run_with_restart_after_each_commit(run_job, monkeypatch):
    """Inject one post-commit failure per table and restart the job until it completes."""
    original_move_marker = FileSystem.move_marker
    call_counts = Counter()

    def fail_once(fs, folder, name):
        call_counts[folder] += 1
        if call_counts[folder] == 1:
            raise InterruptedError("stopped by the test")
        original_move_marker(fs, folder, name)

    with monkeypatch.context() as patch:
        patch.setattr(FileSystem, "move_marker", fail_once)
        while True:
            try:
                run_job()
            except StreamingQueryException as error:
                assert "stopped by the test" in str(error)
            else:
                break
    assert call_counts


def test_stream_to_existing_table_fails_if_checkpoint_is_missing(
    spark, small_extract, tmp_path
):
    table = Table(spark, str(tmp_path))
    table.append(silver(spark, ORDERS, {}), Batch("stream", 0))
    with pytest.raises(FileNotFoundError, match="_checkpoint"):
        appends.append_stream(
            Extract(spark, small_extract).silver_stream(ORDERS), table
        )


def test_membership_revenue_handles_late_arriving_and_updated_customers(
    spark, tmp_path
):
    customers, orders, totals = (
        Table(spark, str(tmp_path / name)) for name in ("customers", "orders", "totals")
    )

    def process_batch(batch_id, customer_changes, order_changes):
        customers.append(
            silver(spark, CUSTOMERS, *customer_changes), Batch("test", batch_id)
        )
        orders.append(silver(spark, ORDERS, *order_changes), Batch("test", batch_id))
        live_totals.maintain_membership_revenue(
            customers.read_stream(), orders.read_stream(), totals
        )
        return collect_rows(totals.read())

    assert process_batch(0, [], [{"order_id": "O1"}, {"order_id": "O2"}]) == []
    assert process_batch(1, [{}], []) == [("Gold", "West", 1, 2, 60)]
    assert process_batch(
        2, [{"region": "Midwest", "_ingested_at": get_run_timestamp(1)}], []
    ) == [("Gold", "Midwest", 1, 2, 60)]
