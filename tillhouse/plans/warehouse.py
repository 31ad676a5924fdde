"""Warehouse table definitions: names, layers, clustering columns and comments."""

from dataclasses import dataclass
from typing import Self

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, lit

from tillhouse.domain import CUSTOMERS, ENTITIES, LINE_ITEMS, ORDERS, Entity
from tillhouse.functions.numbers import LINE_REVENUE
from tillhouse.operators.frames import union_all
from tillhouse.sources.namespaces import Namespace
from tillhouse.sources.tables import Table

# Key under which an aggregate records the sum of its input table versions. Versions only increase, so an unchanged sum
# means that no input has changed.
INPUTS = "inputs"

_CLUSTER_COLUMNS = {
    CUSTOMERS: ["customer_id"],
    ORDERS: ["order_date", "status"],
    LINE_ITEMS: ["order_id"],
}

_KEYED_TABLES = {
    CUSTOMERS: (
        "dim_customers",
        "Every version of every customer; the current one has no __end_at.",
    ),
    ORDERS: ("orders_current", "The newest valid record of each order."),
    LINE_ITEMS: ("line_items_current", "The newest valid record of each line item."),
}

# Control total column for each entity, summed to verify that no amounts are lost or duplicated between silver and gold.
_CONTROL_COLUMNS = {CUSTOMERS: None, ORDERS: "total_amount", LINE_ITEMS: "line_total"}


@dataclass(frozen=True)
class _Layer:
    namespace: Namespace

    @classmethod
    def scratch(cls, spark: SparkSession) -> Self:
        """Create an empty layer in scratch storage."""
        return cls(Namespace.scratch(spark))


class BronzeLayer(_Layer):
    """Raw, unfiltered source records."""

    def records(self, entity: Entity) -> Table:
        """Return the table of all ingested records for the entity."""
        comment = f"All delivered {entity.name} records, unfiltered, with rescued values and file lineage."
        return self.namespace.table(
            f"bronze_{entity.name}",
            _CLUSTER_COLUMNS[entity][:1],
            comment,
            evolving=True,
        )


class SilverLayer(_Layer):
    """Validated records and quarantined invalid records."""

    def records(self, entity: Entity) -> Table:
        """Return the table of valid records for the entity."""
        comment = f"Valid {entity.name} records with exact types and derived columns; repeats are kept."
        return self.namespace.table(
            f"silver_{entity.name}", _CLUSTER_COLUMNS[entity], comment
        )

    def quarantine(self, entity: Entity) -> Table:
        """Return the table of invalid records for the entity."""
        comment = (
            f"The {entity.name} records that cleaning dropped, whole, with the reason."
        )
        return self.namespace.table(
            f"quarantine_{entity.name}", [], comment, evolving=True
        )


class GoldLayer(_Layer):
    """Current state, history and aggregates."""

    def keyed(self, entity: Entity) -> Table:
        """Return the SCD Type 2 customer dimension, or the current-state table for orders or line items."""
        name, comment = _KEYED_TABLES[entity]
        return self.namespace.table(name, _CLUSTER_COLUMNS[entity], comment)

    def daily_sales_summary(self) -> Table:
        """Return the sales summary table, with one row per order date."""
        comment = "Orders, order values, statuses and realized, at-risk and in-progress revenue by day."
        return self.namespace.table(
            "daily_sales_summary", ["order_date"], comment, files_per_write=1
        )

    def membership_metrics(self) -> Table:
        """Return the membership metrics table, with one row per membership level."""
        comment = (
            "Customers, lifetime value, orders and lines by current membership level."
        )
        return self.namespace.table(
            "membership_metrics", ["membership_level"], comment, files_per_write=1
        )

    def sales_line_fact(self) -> Table:
        """Return the denormalized sales fact table, with one row per line item."""
        comment = "Current line items with their product, order and customer, for ad hoc reporting."
        return self.namespace.table("sales_line_fact", [], comment)

    def daily_buyer_sketches(self) -> Table:
        """Return the table of distinct-buyer sketches, with one row per order date."""
        comment = "Order counts and mergeable sketches of the distinct buyers by day."
        return self.namespace.table(
            "daily_buyer_sketches", ["order_date"], comment, files_per_write=1
        )


class Warehouse:
    """The bronze, silver and gold layers, which can use separate namespaces or share one."""

    def __init__(self, bronze: Namespace, silver: Namespace, gold: Namespace) -> None:
        self.spark = gold.spark
        self.bronze = BronzeLayer(bronze)
        self.silver = SilverLayer(silver)
        self.gold = GoldLayer(gold)

    @classmethod
    def scratch(cls, spark: SparkSession) -> "Warehouse":
        """Create an empty warehouse in scratch storage."""
        return cls(
            bronze=Namespace.scratch(spark),
            silver=Namespace.scratch(spark),
            gold=Namespace.scratch(spark),
        )

    def tables(self) -> list[Table]:
        """Return the 11 tables that a refresh maintains."""
        return [table for _, table, _ in self._inventory()]

    def register(self) -> None:
        """Register existing tables in a catalog that does not have them yet, such as a new session's catalog."""
        for table in self.tables():
            if table.exists():
                table.register()

    def control_totals(self) -> DataFrame:
        """Return the current row count and monetary control total for each of the 11 tables."""
        return union_all(
            table.read().agg(
                lit(table.name).alias("dataset"),
                lit(layer).alias("layer"),
                count("*").alias("row_count"),
                (F.sum(control_column) if control_column else lit(None))
                .cast(LINE_REVENUE)
                .alias("control_total"),
            )
            for layer, table, control_column in self._inventory()
        )

    def _inventory(self) -> list[tuple[str, Table, str | None]]:
        """Return a (layer, table, control column) tuple for each table."""
        return [
            *(("bronze", self.bronze.records(entity), None) for entity in ENTITIES),
            *(
                ("silver", self.silver.records(entity), _CONTROL_COLUMNS[entity])
                for entity in ENTITIES
            ),
            *(
                ("gold", self.gold.keyed(entity), _CONTROL_COLUMNS[entity])
                for entity in ENTITIES
            ),
            ("gold", self.gold.daily_sales_summary(), "total_revenue"),
            ("gold", self.gold.membership_metrics(), "total_revenue"),
        ]
