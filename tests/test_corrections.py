"""Test ingest run rollback and customer PII erasure in a populated warehouse. All personal data is synthetic."""

import json
import shutil
from pathlib import Path
from urllib.parse import urlparse

import pyarrow.parquet as pq
import pytest

from tests.support import bronze, collect_rows, get_run_timestamp
from tillhouse.domain import CUSTOMERS, ENTITIES, ORDERS
from tillhouse.plans.audit import audit_warehouse
from tillhouse.plans.compaction import compact_warehouse
from tillhouse.plans.erasure import customer_tables, erase_inactive_customers
from tillhouse.plans.refresh import (
    backfill,
    drain_downstream_streams,
    propagate,
    refresh,
)
from tillhouse.plans.rollback import roll_back_runs
from tillhouse.plans.warehouse import Warehouse
from tillhouse.sources import tables
from tillhouse.sources.landing import LandingZone
from tillhouse.sources.namespaces import Namespace


@pytest.fixture
def warehouse(spark):
    return Warehouse(*[Namespace.scratch(spark)] * 3)


def add_ingest_run(warehouse, run_number, overrides_by_entity):
    def create_bronze_df(entity):
        return bronze(
            warehouse.spark,
            entity,
            *(
                row | {"_ingested_at": get_run_timestamp(run_number)}
                for row in overrides_by_entity[entity]
            ),
        )

    backfill(
        warehouse,
        {entity: create_bronze_df(entity) for entity in overrides_by_entity},
        run_number,
    )


def get_table_versions(warehouse):
    return [table.version() for table in warehouse.tables()]


def to_local_path(uri):
    return Path(urlparse(uri).path)


def dump_parquet_contents(warehouse):
    files = to_local_path(warehouse.gold.namespace.folder).rglob("part-*.parquet")
    return repr([pq.read_table(file).to_pylist() for file in files])


def make_customer(customer_id, name, **overrides):
    return {
        "customer_id": customer_id,
        "name": name,
        "email": f"{name}@shop.example",
    } | overrides


def test_rollback_removes_run_and_preserves_later_runs(spark, warehouse):
    def make_records(*keys):
        return {entity: [{entity.key: key} for key in keys] for entity in ENTITIES}

    bad_run = make_records("restored", "kept", "removed", "removed")
    bad_run[ORDERS] = [
        row | {"order_date": get_run_timestamp(9).date()} for row in bad_run[ORDERS]
    ]
    bad_run[ORDERS].append({"order_id": "invalid", "total_amount": -1.0})
    landing = LandingZone.scratch(spark)
    add_ingest_run(warehouse, 0, make_records("untouched", "restored", "kept"))
    add_ingest_run(warehouse, 1, bad_run)
    refresh(landing, warehouse)
    # This run has only reached bronze and starts exactly at the exclusive end of the rollback range.
    add_ingest_run(warehouse, 2, make_records("kept"))

    expected_outcomes = [
        ("restored", 1, 1, "restored", get_run_timestamp(0), "a.json"),
        ("kept", 1, 2, "kept", get_run_timestamp(2), "a.json"),
        ("removed", 2, 0, "removed", None, None),
    ]
    report_df = roll_back_runs(warehouse, get_run_timestamp(1), get_run_timestamp(2))
    assert sorted(collect_rows(report_df)) == sorted(
        (entity.name, *row) for entity in ENTITIES for row in expected_outcomes
    )
    assert warehouse.bronze.records(ORDERS).obsolete_folders() == ["append-00000002"]

    versions_before = get_table_versions(warehouse)
    assert roll_back_runs(
        warehouse, get_run_timestamp(1), get_run_timestamp(2)
    ).isEmpty()
    refresh(landing, warehouse)
    assert get_table_versions(warehouse) == versions_before
    assert set(
        collect_rows(
            warehouse.gold.keyed(CUSTOMERS).read(),
            "customer_id",
            "__start_at",
            "__end_at",
        )
    ) == {
        ("untouched", get_run_timestamp(0), None),
        ("restored", get_run_timestamp(0), None),
        ("kept", get_run_timestamp(0), get_run_timestamp(2)),
        ("kept", get_run_timestamp(2), None),
    }
    assert collect_rows(
        warehouse.gold.daily_sales_summary().read(), "order_date", "total_orders"
    ) == [(get_run_timestamp(0).date(), 3)]
    assert warehouse.silver.quarantine(ORDERS).read().isEmpty()

    add_ingest_run(warehouse, 3, make_records("removed"))
    refresh(landing, warehouse)
    assert [warehouse.bronze.records(entity).read().count() for entity in ENTITIES] == [
        5,
        5,
        5,
    ]
    assert set(
        collect_rows(audit_warehouse(warehouse), "missing_rows", "surplus_rows")
    ) == {(0, 0)}


def test_interrupted_rollback_completes_on_retry(warehouse, monkeypatch):
    def raise_interrupted(*_):
        raise InterruptedError

    for run_number, status in enumerate(["Pending", "Shipped"]):
        add_ingest_run(warehouse, run_number, {ORDERS: [{"status": status}]})
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(tables.Table, "revise", raise_interrupted)
        roll_back_runs(warehouse, get_run_timestamp(1), get_run_timestamp(2))
    assert collect_rows(
        roll_back_runs(warehouse, get_run_timestamp(1), get_run_timestamp(2)), "outcome"
    ) == [("restored",)]
    for table in (
        warehouse.bronze.records(ORDERS),
        warehouse.silver.records(ORDERS),
        warehouse.gold.keyed(ORDERS),
    ):
        assert collect_rows(table.read(), "status") == [("Pending",)]


def test_rollback_fails_on_empty_range_or_missing_tables(warehouse):
    with pytest.raises(ValueError, match="is empty"):
        roll_back_runs(warehouse, get_run_timestamp(1), get_run_timestamp(1))
    with pytest.raises(FileNotFoundError):
        roll_back_runs(warehouse, get_run_timestamp(1), get_run_timestamp(2))


def test_erasure_purges_pii_from_all_files_and_refresh_does_not_restore_it(
    spark, warehouse, tmp_path
):
    rescued = {"_rescued_data": '{"Email":"secret-rescued@shop.example"}'}
    initial_customers = [
        make_customer("idle", "secret-one"),
        make_customer("buyer", "bea"),
        make_customer("BUYER", "secret-case"),
        make_customer("back", "bo"),
    ]
    add_ingest_run(
        warehouse,
        0,
        {
            CUSTOMERS: [
                *initial_customers,
                make_customer(None, "secret-no-id"),
                make_customer("idle", None, **rescued),
            ]
        },
    )
    propagate(warehouse, CUSTOMERS)
    add_ingest_run(warehouse, 1, {CUSTOMERS: [make_customer("idle", "secret-two")]})
    compact_warehouse(warehouse)
    recent_customers = [
        make_customer("back", "bo", membership_level="Tin"),
        make_customer(None, "nia"),
    ]
    add_ingest_run(
        warehouse,
        2,
        {
            CUSTOMERS: recent_customers,
            ORDERS: [{"customer_id": "buyer", "total_amount": None}],
        },
    )
    assert "secret" in dump_parquet_contents(warehouse)

    assert erase_inactive_customers(warehouse, get_run_timestamp(2)) == []
    assert "secret" not in dump_parquet_contents(warehouse)
    records = collect_rows(
        warehouse.bronze.records(CUSTOMERS).read(), "name", "_rescued_data"
    )
    assert set(records) == {
        ("", None),
        (None, "{}"),
        ("bea", None),
        ("bo", None),
        ("nia", None),
    }
    versions_before = get_table_versions(warehouse)
    erase_inactive_customers(warehouse, get_run_timestamp(2))
    assert get_table_versions(warehouse) == versions_before

    (tmp_path / "customers").mkdir()
    returning_customer = make_customer(
        "idle", "ida", membership_level="Gold", region="West"
    )
    (tmp_path / "customers" / "new.json").write_text(json.dumps(returning_customer))
    refresh(LandingZone(spark, str(tmp_path)), warehouse, entities=[CUSTOMERS])
    assert [
        spark.table(table.catalog_name).count() for table in customer_tables(warehouse)
    ] == [10, 6, 6]
    assert "secret" not in dump_parquet_contents(warehouse)


def test_erasure_reports_but_does_not_delete_folders_from_other_processes(
    warehouse, monkeypatch
):
    add_ingest_run(
        warehouse, 0, {CUSTOMERS: [make_customer("idle", "secret")], ORDERS: [{}]}
    )
    propagate(warehouse, CUSTOMERS)
    monkeypatch.setattr(tables, "_OWN_FOLDERS", set())

    remaining_folders = erase_inactive_customers(warehouse, get_run_timestamp(1))
    assert len(remaining_folders) == 3
    assert (
        erase_inactive_customers(warehouse, get_run_timestamp(1)) == remaining_folders
    )
    for folder in remaining_folders:
        assert "secret" in dump_parquet_contents(warehouse)
        shutil.rmtree(to_local_path(folder))
    drain_downstream_streams(warehouse, CUSTOMERS)
    assert "secret" not in dump_parquet_contents(warehouse)
    assert [
        collect_rows(table.read(), "name", "email")
        for table in customer_tables(warehouse)
    ] == [[("", "")]] * 3


def test_erasure_aborts_when_orders_table_is_missing(warehouse):
    add_ingest_run(warehouse, 0, {CUSTOMERS: [make_customer("buyer", "bea")]})
    with pytest.raises(FileNotFoundError, match="bronze_orders"):
        erase_inactive_customers(warehouse, get_run_timestamp(1))
    assert collect_rows(warehouse.bronze.records(CUSTOMERS).read(), "name") == [
        ("bea",)
    ]
