"""End-to-end tests for warehouse jobs, comparing each stored table with its reference SQL."""

from datetime import date

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from tests.expectations import control_totals
from tests.support import (
    assert_same_rows,
    bronze,
    run_reference_query,
    create_df,
    collect_rows,
    get_run_timestamp,
    silver,
)
from tillhouse.defaults import REPORT_DATE
from tillhouse.domain import ENTITIES, LINE_ITEMS, ORDERS
from tillhouse.plans import audit, dashboard, queries, recovery_drill
from tillhouse.plans.compaction import compact_warehouse
from tillhouse.plans.refresh import backfill, rebuild_gold, refresh, refresh_aggregates
from tillhouse.plans.warehouse import GoldLayer, Warehouse
from tillhouse.sources.extract import Extract
from tillhouse.sources.file_stream import BatchSize
from tillhouse.sources.landing import LandingZone
from tillhouse.sources.namespaces import Namespace
from tillhouse.sources.tables import Table


def test_audit_counts_missing_duplicated_and_changed_rows(spark):
    schema = "a string, b string"
    expected = create_df(
        spark,
        schema,
        [("kept", ""), ("kept", ""), ("lost", ""), ("doubled", ""), ("moved", None)],
    )
    actual = create_df(
        spark,
        schema,
        [("kept", ""), ("kept", ""), *[("doubled", "")] * 3, (None, "moved")],
    )
    assert collect_rows(audit.compare_rows(actual, expected)) == [(6, 2, 3)]


def test_refresh_is_exactly_once_when_each_layer_fails_between_batches(
    spark, awkward_extract
):
    landing = Extract(spark, awkward_extract).land([ORDERS])
    warehouse = Warehouse.scratch(spark)
    interrupted_tables = recovery_drill.refresh_orders_with_failures(
        landing, warehouse, BatchSize(max_files=4)
    )
    assert interrupted_tables == ["bronze_orders", "silver_orders", "orders_current"]
    assert_same_rows(
        recovery_drill.orders_by_layer(warehouse),
        run_reference_query(awkward_extract, "warehouse_refresh_restart"),
    )


@pytest.mark.parametrize("stopped_table", ["daily_sales_summary", "orders_current"])
def test_refresh_recomputes_only_affected_days_after_failure(
    spark, monkeypatch, stopped_table
):
    landing = LandingZone.scratch(spark)
    warehouse = Warehouse.scratch(spark)
    orders = [
        {"order_id": f"O{n}", "order_date": date(2025, 6, n % 20 + 1)}
        for n in range(100)
    ]
    backfill(
        warehouse,
        {
            entity: bronze(spark, entity, *(orders if entity is ORDERS else [{}]))
            for entity in ENTITIES
        },
    )
    refresh(landing, warehouse)
    redated_order = {
        "order_id": "O2",
        "order_date": date(2025, 6, 9),
        "_ingested_at": get_run_timestamp(1),
    }
    backfill(warehouse, {ORDERS: bronze(spark, ORDERS, redated_order)}, 1)

    def inject_failure(table):
        if table.name == stopped_table:
            raise InterruptedError

    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(Table, "register", inject_failure)
        refresh(landing, warehouse)
    refresh(landing, warehouse)
    summary = warehouse.gold.daily_sales_summary()
    _, patch_dir = summary.pointer().folders
    daily_counts = collect_rows(
        spark.read.parquet(f"{summary.folder}/{patch_dir}"),
        "order_date",
        "total_orders",
    )
    assert sorted(daily_counts) == [(date(2025, 6, 3), 4), (date(2025, 6, 9), 6)]
    assert set(
        collect_rows(audit.audit_warehouse(warehouse), "missing_rows", "surplus_rows")
    ) == {(0, 0)}


def test_dashboard_is_not_published_with_inconsistent_totals(spark):
    gold = GoldLayer.scratch(spark)

    def get_published_revenue():
        return (
            spark.table(f"{gold.namespace.name}.report_kpi_summary")
            .first()
            .total_revenue
        )

    rebuild_gold(gold, {entity: silver(spark, entity, {}) for entity in ENTITIES})
    dashboard.refresh_dashboard(gold, REPORT_DATE)
    gold.keyed(ORDERS).overwrite(silver(spark, ORDERS, {"total_amount": 30.01}))
    with pytest.raises(dashboard.InconsistentDashboardError, match="not in step"):
        dashboard.refresh_dashboard(gold, REPORT_DATE)
    assert get_published_revenue() == 30.0
    stale_summary = gold.daily_sales_summary().read()
    refresh_aggregates(gold)
    dashboard.refresh_dashboard(gold, REPORT_DATE)
    gold.daily_sales_summary().overwrite(stale_summary)
    with pytest.raises(dashboard.InconsistentDashboardError, match="daily_trend"):
        dashboard.refresh_dashboard(gold, REPORT_DATE)
    assert get_published_revenue() == 30.01


def test_dashboard_is_not_published_when_gold_changes_between_reads(spark, monkeypatch):
    gold = GoldLayer.scratch(spark)
    original_read = Table.read_with_pointer
    rebuild_gold(gold, {entity: silver(spark, entity, {}) for entity in ENTITIES})

    def refresh_then_read(table):
        if table.name == "line_items_current":
            monkeypatch.undo()
            rebuild_gold(
                gold, {LINE_ITEMS: silver(spark, LINE_ITEMS, {"product_name": "Vase"})}
            )
        return original_read(table)

    monkeypatch.setattr(Table, "read_with_pointer", refresh_then_read)
    with pytest.raises(dashboard.InconsistentDashboardError, match="not in step"):
        dashboard.refresh_dashboard(gold, REPORT_DATE)
    assert not spark.catalog.listTables(gold.namespace.name, "report*")
