"""Entry points that run the streaming jobs on the extract in `data_dir`.

Each streams its input into a new scratch table and returns the table's contents.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from tillhouse.domain import (
    CUSTOMERS,
    ENTITIES,
    LINE_ITEMS,
    LINEAGE_COLUMNS,
    ORDERS,
    Entity,
)
from tillhouse.operators import cleaning, parsing
from tillhouse.operators.frames import union_labelled
from tillhouse.parallel import parallel_map
from tillhouse.plans.refresh import apply_changes
from tillhouse.plans.warehouse import BronzeLayer, GoldLayer, SilverLayer
from tillhouse.sources.extract import Extract
from tillhouse.sources.namespaces import Namespace
from tillhouse.sources.tables import Table
from tillhouse.streaming import alerts, appends, live_totals, upserts


def _build_bronze(spark: SparkSession, data_dir: str, entity: Entity) -> DataFrame:
    table = BronzeLayer.scratch(spark).records(entity)
    appends.ingest(
        Extract(spark, data_dir).land([entity]).stream_lines(entity), entity, table
    )
    rescued_columns = [
        parsing.rescued_fields().alias("rescued_fields"),
        parsing.RESCUED_DATA,
    ]
    return table.read().select(*entity.fields, *rescued_columns, *LINEAGE_COLUMNS)


def _build_silver(spark: SparkSession, data_dir: str, entity: Entity) -> DataFrame:
    table = SilverLayer.scratch(spark).records(entity)
    appends.append_stream(Extract(spark, data_dir).silver_stream(entity), table)
    return table.read()


def _build_keyed_table(spark: SparkSession, data_dir: str, entity: Entity) -> DataFrame:
    gold = GoldLayer.scratch(spark)
    apply_changes(Extract(spark, data_dir).silver_stream(entity), entity, gold)
    return gold.keyed(entity).read()


def _totals_table(
    spark: SparkSession, name: str, sort_column: str, comment: str
) -> Table:
    """Return a scratch table for daily or per-segment totals, which are small enough for one file per write."""
    return Namespace.scratch(spark).table(
        name, [sort_column], comment, files_per_write=1
    )


def bronze_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land the customer files and ingest them unfiltered, with typed fields, rescued data and lineage."""
    return _build_bronze(spark, data_dir, CUSTOMERS)


def bronze_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land the order files and ingest them unfiltered, with typed fields, rescued data and lineage."""
    return _build_bronze(spark, data_dir, ORDERS)


def bronze_line_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land the line item files and ingest them unfiltered, with typed fields, rescued data and lineage."""
    return _build_bronze(spark, data_dir, LINE_ITEMS)


def silver_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append valid, cleaned customer records with their membership tier rank. Duplicates are kept."""
    return _build_silver(spark, data_dir, CUSTOMERS)


def silver_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append valid order records with decimal amounts, calendar fields and a value tier. Duplicates are kept."""
    return _build_silver(spark, data_dir, ORDERS)


def silver_line_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append valid line item records with decimal prices and line totals. Duplicates are kept."""
    return _build_silver(spark, data_dir, LINE_ITEMS)


def dim_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the SCD Type 2 customer dimension, with a validity interval for every version."""
    return _build_keyed_table(spark, data_dir, CUSTOMERS)


def orders_current(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the latest valid record for each order."""
    return _build_keyed_table(spark, data_dir, ORDERS)


def line_items_current(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the latest valid record for each line item."""
    return _build_keyed_table(spark, data_dir, LINE_ITEMS)


def dim_customers_tracked(
    spark: SparkSession,
    data_dir: str,
    tracked: Sequence[str] = ("membership_level", "region"),
) -> DataFrame:
    """Build an SCD Type 2 customer dimension that adds a version only when a tracked column changes."""
    comment = f"Customer history by changes of {', '.join(tracked)}."
    table = Namespace.scratch(spark).table(
        "dim_customers_tracked", [CUSTOMERS.key], comment
    )
    changes = Extract(spark, data_dir).silver_stream(CUSTOMERS)
    upserts.maintain_tracked_history(
        changes, table, [CUSTOMERS.key], CUSTOMERS.precedence, tracked
    )
    return table.read()


def orders_late_changes(
    spark: SparkSession, data_dir: str, sequence: str = "_file_modified_at"
) -> DataFrame:
    """Maintain current orders by source time, flagging those whose state differs when sequenced by ingestion time."""
    namespace = Namespace.scratch(spark)
    changes = cleaning.clean(
        Extract(spark, data_dir).record_stream(ORDERS), ORDERS, keep=[sequence]
    )
    by_source = namespace.table(
        "orders_by_source_time",
        [ORDERS.key],
        f"Each order's newest record by {sequence}.",
    )
    by_ingest = namespace.table(
        "orders_current", [ORDERS.key], "Each order's newest record by ingest time."
    )
    alerts.maintain_latest_by_source_and_ingest(changes, sequence, by_source, by_ingest)
    return alerts.flag_late_changes(by_source.read(), by_ingest.read(), sequence)


def stream_daily_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally maintain daily order and revenue totals, retracting superseded order versions."""
    table = _totals_table(
        spark, "live_daily_sales", "order_date", "Live orders and revenue by day."
    )
    live_totals.maintain_daily_sales(
        Extract(spark, data_dir).silver_stream(ORDERS), table
    )
    return table.read()


def stream_membership_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally maintain revenue by membership level and region from the customer and order streams."""
    extract = Extract(spark, data_dir)
    comment = "Live customers, orders and revenue by level and region."
    table = _totals_table(spark, "live_membership_revenue", "membership_level", comment)
    live_totals.maintain_membership_revenue(
        extract.silver_stream(CUSTOMERS), extract.silver_stream(ORDERS), table
    )
    return table.read()


def stream_order_enrichment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich each streaming order change with the buyer's membership level and region as of ingestion time."""
    extract = Extract(spark, data_dir)
    gold = GoldLayer.scratch(spark)
    dimension = gold.keyed(CUSTOMERS)
    dimension.overwrite(extract.customer_history())
    table = gold.namespace.table(
        "tagged_orders", [], "Order changes with the buyer as they then were."
    )
    appends.enrich_orders(extract.silver_stream(ORDERS), dimension.read(), table)
    return table.read()


def stream_order_line_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match the order and line item streams to find orders whose header or line items are late or missing."""
    extract = Extract(spark, data_dir)
    comment = "When each order's header and lines were first seen."
    table = Namespace.scratch(spark).table("order_line_match", [ORDERS.key], comment)
    alerts.maintain_order_line_match(
        extract.silver_stream(ORDERS), extract.silver_stream(LINE_ITEMS), table
    )
    return table.read()


def stream_ingest_monitor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monitor volume, rescued data, rejected records and ingestion delay for the three feeds by source date."""
    extract = Extract(spark, data_dir)
    table = _totals_table(
        spark, "ingest_monitor", "source_day", "Health of each feed by source day."
    )
    alerts.maintain_ingest_monitor(
        {entity: extract.record_stream(entity) for entity in ENTITIES}, table
    )
    return table.read()


def stream_status_regressions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Record an alert for every change that moves an order back to an earlier lifecycle stage."""
    comment = "Order versions at an earlier stage than the order had reached."
    table = Namespace.scratch(spark).table("status_regressions", [ORDERS.key], comment)
    alerts.maintain_status_regressions(
        Extract(spark, data_dir).silver_stream(ORDERS), table
    )
    return table.read()
