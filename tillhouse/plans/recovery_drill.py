"""Fault injection drill to verify worst-case refresh recovery on your own cluster and file system."""

from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from tillhouse.domain import ORDERS
from tillhouse.functions.measures import revenue
from tillhouse.functions.numbers import coalesce_zero
from tillhouse.operators.frames import union_all
from tillhouse.plans.refresh import refresh
from tillhouse.plans.warehouse import Warehouse
from tillhouse.sources.file_stream import UNLIMITED_BATCH_SIZE, BatchSize
from tillhouse.sources.landing import LandingZone
from tillhouse.sources.tables import Batch, Table

_INJECTED_FAILURE_MESSAGE = "stopped on purpose by the recovery drill"


def refresh_orders_with_failures(
    landing: LandingZone,
    warehouse: Warehouse,
    batch_size: BatchSize = UNLIMITED_BATCH_SIZE,
) -> list[str]:
    """Refresh orders, injecting one failure per layer between a batch write and its checkpoint commit.

    The refresh is restarted after each failure until it completes. Returns the names of the interrupted tables.
    """
    interrupted_tables: list[str] = []

    def fail_once(table: Table, _: Batch) -> None:
        if table.name not in interrupted_tables:
            interrupted_tables.append(table.name)
            raise InterruptedError(_INJECTED_FAILURE_MESSAGE)

    while True:
        try:
            refresh(
                landing,
                warehouse,
                entities=[ORDERS],
                batch_size=batch_size,
                on_stored=fail_once,
            )
        except StreamingQueryException as error:
            if _INJECTED_FAILURE_MESSAGE not in str(error):
                raise
        else:
            return interrupted_tables


def orders_by_layer(warehouse: Warehouse) -> DataFrame:
    """Return bronze and silver row counts and daily summary totals for each bronze order date, including null."""
    layers = [
        warehouse.bronze.records(ORDERS)
        .read()
        .select("order_date", lit(1).alias("bronze_rows")),
        warehouse.silver.records(ORDERS)
        .read()
        .select("order_date", lit(1).alias("silver_rows")),
        warehouse.gold.daily_sales_summary()
        .read()
        .select("order_date", "total_orders", "total_revenue"),
    ]
    counts = (
        coalesce_zero(F.sum(name)).alias(name)
        for name in ("bronze_rows", "silver_rows", "total_orders")
    )
    return (
        union_all(layers, fill_missing=True)
        .groupBy("order_date")
        .agg(*counts, coalesce_zero(revenue("total_revenue")).alias("total_revenue"))
    )
