"""End-to-end warehouse jobs that run on the extract in `data_dir`. Each builds its tables in scratch storage."""

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, lit

from tillhouse.defaults import (
    ERASURE_CUTOFF,
    ROLLBACK_WINDOW,
    PREVIOUS_REFRESH,
    REPORT_DATE,
    SEED,
)
from tillhouse.domain import CUSTOMERS, ENTITIES, LINEAGE_COLUMNS, ORDERS
from tillhouse.functions.measures import revenue
from tillhouse.operators.clustering import file_layout
from tillhouse.operators.frames import union_all
from tillhouse.operators.parsing import RESCUED_DATA
from tillhouse.plans import audit, dashboard, erasure, recovery_drill, rollback
from tillhouse.plans.refresh import backfill, propagate, rebuild_gold, refresh
from tillhouse.plans.warehouse import GoldLayer, Warehouse
from tillhouse.sources.extract import Extract
from tillhouse.sources.landing import LandingZone
from tillhouse.sources.namespaces import Namespace
from tillhouse.sources.tables import Batch


def warehouse_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land the source files, refresh an empty warehouse, and return row counts and control totals for its 11 tables."""
    warehouse = Warehouse.scratch(spark)
    refresh(Extract(spark, data_dir).land(), warehouse)
    return warehouse.control_totals()


def warehouse_incremental_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill a warehouse from bronze records and compare table totals before and after ingesting the source files."""
    extract = Extract(spark, data_dir)
    landing = LandingZone.scratch(spark)
    warehouse = Warehouse.scratch(spark)

    def refresh_and_get_totals(suffix: str) -> DataFrame:
        refresh(landing, warehouse)
        return (
            warehouse.control_totals()
            .drop("layer")
            .toDF("dataset", f"rows_{suffix}", f"total_{suffix}")
        )

    backfill(warehouse, {entity: extract.records(entity) for entity in ENTITIES})
    before = refresh_and_get_totals("before")
    extract.land(into=landing)
    after = refresh_and_get_totals("after")
    return before.join(after, "dataset").select(
        "dataset", "rows_before", "rows_after", "total_before", "total_after"
    )


def warehouse_refresh_restart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Interrupt and restart an orders refresh in each layer, then return daily order counts by layer."""
    warehouse = Warehouse.scratch(spark)
    recovery_drill.refresh_orders_with_failures(
        Extract(spark, data_dir).land([ORDERS]), warehouse
    )
    return recovery_drill.orders_by_layer(warehouse)


def warehouse_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh a warehouse from the source files and reconcile each silver and gold table against its inputs."""
    warehouse = Warehouse.scratch(spark)
    refresh(Extract(spark, data_dir).land(), warehouse)
    return audit.audit_warehouse(warehouse)


def ingest_rollback(
    spark: SparkSession,
    data_dir: str,
    period: tuple[datetime, datetime] = ROLLBACK_WINDOW,
) -> DataFrame:
    """Backfill a warehouse, roll back the ingestion runs in `period`, and return the outcome for each affected key."""
    extract = Extract(spark, data_dir)
    warehouse = Warehouse.scratch(spark)
    backfill(warehouse, {entity: extract.records(entity) for entity in ENTITIES})
    refresh(LandingZone.scratch(spark), warehouse)
    return rollback.roll_back_runs(warehouse, *period)


def customer_erasure(
    spark: SparkSession, data_dir: str, cutoff: datetime = ERASURE_CUTOFF
) -> DataFrame:
    """Build the three customer tables, erase the PII of customers inactive since `cutoff`, and return all rows."""
    extract = Extract(spark, data_dir)
    warehouse = Warehouse.scratch(spark)
    backfill(
        warehouse, {entity: extract.records(entity) for entity in (CUSTOMERS, ORDERS)}
    )
    propagate(warehouse, CUSTOMERS)
    erasure.erase_inactive_customers(warehouse, cutoff)
    customer_dfs = (
        table.read().withColumn("dataset", lit(table.name))
        for table in erasure.customer_tables(warehouse)
    )
    return union_all(customer_dfs, fill_missing=True).select(
        "dataset", *CUSTOMERS.fields, RESCUED_DATA, *LINEAGE_COLUMNS
    )


def dashboard_refresh(
    spark: SparkSession, data_dir: str, report_date: date = REPORT_DATE
) -> DataFrame:
    """Build the gold layer, publish the nine dashboard datasets, and return their row counts and revenue totals."""
    extract = Extract(spark, data_dir)
    gold = GoldLayer.scratch(spark)
    rebuild_gold(gold, {entity: extract.silver(entity) for entity in ENTITIES})
    return dashboard.dataset_totals(dashboard.refresh_dashboard(gold, report_date))


def clustered_write(
    spark: SparkSession, data_dir: str, files: int | None = None
) -> DataFrame:
    """Write the current orders clustered by date and status, and return the file layout for each combination.

    By default, writes one file per shuffle partition, with a minimum of two.
    """
    cluster_columns = ["order_date", "status"]
    table = Namespace.scratch(spark).table(
        "orders_clustered",
        cluster_by=[*cluster_columns, ORDERS.key],
        comment="Current orders by date and status.",
        files_per_write=files
        or max(2, int(spark.conf.get("spark.sql.shuffle.partitions"))),
    )
    table.overwrite(Extract(spark, data_dir).current(ORDERS))
    return file_layout(
        table.read(), cluster_columns, {"row_count": count("*"), "revenue": revenue()}
    )
