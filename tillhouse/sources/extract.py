"""Read an extract: a folder of Parquet tables that any job can run on without an existing warehouse.

| Table                                                         | Grain                                 |
| ------------------------------------------------------------- | ------------------------------------- |
| `customer_records`, `order_records`, `line_item_records`      | a bronze record, typed and unfiltered |
| `landing_customers`, `landing_orders`, `landing_line_items`   | a line of a raw JSON file             |
| `product_catalog`                                             | a product, its category and its price |

Each table is a file or a folder named `<table>.parquet`.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from tillhouse.domain import CUSTOMERS, ENTITIES, LINE_ITEMS, ORDERS, Entity
from tillhouse.operators import cleaning, scd
from tillhouse.parallel import parallel_map
from tillhouse.sources.file_stream import parquet_stream
from tillhouse.sources.landing import LandingZone

RECORD_TABLES = {
    CUSTOMERS: "customer_records",
    ORDERS: "order_records",
    LINE_ITEMS: "line_item_records",
}

LANDING_LINE_SCHEMA = "source_file string, landed_at timestamp, json_line string"
CATALOG_SCHEMA = "product_name string, category string, list_price double"


def record_schema(entity: Entity) -> str:
    """Return the DDL schema of the entity's bronze records."""
    return (
        f"{entity.ddl}, _rescued_data string, _ingested_at timestamp, _source_file string, "
        "_file_modified_at timestamp, _file_size_bytes bigint"
    )


class Extract:
    """Reader for the tables in `folder` and the silver and gold views derived from them."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.spark = spark
        self.folder = folder

    def records(self, entity: Entity) -> DataFrame:
        """Read the entity's bronze records."""
        return self._read(RECORD_TABLES[entity], record_schema(entity))

    def record_stream(self, entity: Entity) -> DataFrame:
        """Read the entity's bronze records as a stream."""
        # A file stream requires a folder or a glob. The braces make the path a glob, which also matches a single file.
        glob_pattern = f"{self.folder}/{{{RECORD_TABLES[entity]}.parquet}}"
        return parquet_stream(self.spark, glob_pattern, record_schema(entity))

    def keys(self, entity: Entity) -> DataFrame:
        """Return the distinct non-null keys of the entity's bronze records, including invalid records."""
        return self.records(entity).select(entity.key).dropna().distinct()

    def landing_lines(self, entity: Entity) -> DataFrame:
        """Read the entity's raw JSON lines."""
        return self._read(f"landing_{entity.name}", LANDING_LINE_SCHEMA)

    def land(
        self, entities: Sequence[Entity] = ENTITIES, into: LandingZone | None = None
    ) -> LandingZone:
        """Write the raw lines back out as JSON files, by default to a new scratch landing zone."""
        landing = into or LandingZone.scratch(self.spark)
        parallel_map(
            self.spark,
            lambda entity: landing.land_lines(entity, self.landing_lines(entity)),
            entities,
        )
        return landing

    def product_catalog(self) -> DataFrame:
        """Read the product catalog."""
        return self._read("product_catalog", CATALOG_SCHEMA)

    def silver(self, entity: Entity) -> DataFrame:
        """Return the entity's valid records, cleaned but not deduplicated."""
        return cleaning.clean(self.records(entity), entity)

    def silver_stream(self, entity: Entity) -> DataFrame:
        """Return the entity's silver rows as a stream."""
        return cleaning.clean(self.record_stream(entity), entity)

    def current(self, entity: Entity) -> DataFrame:
        """Return the latest silver row for each key."""
        return cleaning.recompute_derived_columns(
            scd.latest(self.silver(entity), [entity.key], entity.precedence), entity
        )

    def customer_history(self) -> DataFrame:
        """Return the SCD Type 2 customer dimension: every version with its validity interval."""
        return scd.history(
            self.silver(CUSTOMERS), [CUSTOMERS.key], CUSTOMERS.precedence
        )

    def _read(self, table_name: str, schema: str) -> DataFrame:
        return self.spark.read.schema(schema).parquet(
            f"{self.folder}/{table_name}.parquet"
        )
