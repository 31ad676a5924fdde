"""Steps that read and write files and tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tillhouse.analytics import buyers, marts
from tillhouse.domain import CUSTOMERS, ENTITIES, LINE_ITEMS, LINEAGE_COLUMNS, ORDERS
from tillhouse.operators import cleaning, evolution, parsing
from tillhouse.operators.frames import union_labelled
from tillhouse.plans.refresh import backfill
from tillhouse.plans.warehouse import Warehouse
from tillhouse.scratch import materialize
from tillhouse.sources.extract import Extract
from tillhouse.sources.landing import LandingZone
from tillhouse.sources.namespaces import Namespace
from tillhouse.streaming.appends import append_stream


def json_sink(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the current customers as JSON lines, and read them back with the declared schema."""
    landing = LandingZone.scratch(spark)
    landing.write_records(CUSTOMERS, Extract(spark, data_dir).current(CUSTOMERS))
    return landing.read_records(CUSTOMERS)


def json_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the current line items as JSON, and read them back with schema inference."""
    landing = LandingZone.scratch(spark)
    landing.write_records(LINE_ITEMS, Extract(spark, data_dir).current(LINE_ITEMS))
    inferred = spark.read.json(landing.folder(LINE_ITEMS))
    if inferred.columns:
        return inferred
    # No schema can be inferred from an empty directory. Cast to bigint to match how integers are inferred.
    return landing.read_records(LINE_ITEMS).withColumn(
        "quantity", col("quantity").cast("bigint")
    )


def staged_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage the current line items in a catalog table, compute order totals from it, then drop the table."""
    with Namespace.scratch(spark).staging() as stage:
        line_items = stage(
            LINE_ITEMS.name, Extract(spark, data_dir).current(LINE_ITEMS)
        )
        return materialize(marts.order_totals(line_items), "order-totals")


def materialized_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """Materialize buyer totals as a table with a comment, and read it by name through the catalog."""
    table = Namespace.scratch(spark).table(
        "buyer_totals", [CUSTOMERS.key], "Orders and revenue by buyer."
    )
    table.overwrite(buyers.buyer_totals(Extract(spark, data_dir).current(ORDERS)))
    return spark.table(table.catalog_name)


def streaming_append(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the bronze customers table as a stream, and append its valid rows to silver."""
    warehouse = Warehouse.scratch(spark)
    backfill(warehouse, {CUSTOMERS: Extract(spark, data_dir).records(CUSTOMERS)})
    silver = warehouse.silver.records(CUSTOMERS)
    append_stream(
        cleaning.clean(warehouse.bronze.records(CUSTOMERS).read_stream(), CUSTOMERS),
        silver,
    )
    return silver.read()


def schema_hints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the business fields of each raw line item, cast to their declared types."""
    raw_lines = (
        Extract(spark, data_dir).landing_lines(LINE_ITEMS).filter(~parsing.is_blank())
    )
    return parsing.with_typed_fields(raw_lines, LINE_ITEMS).select(*LINE_ITEMS.fields)


def rescued_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw JSON lines that have rescued data, with the rescued field names."""
    extract = Extract(spark, data_dir)
    rescued_by_entity = {
        entity.name: parsing.parse_lines(
            extract.landing_lines(entity).filter(~parsing.is_blank()), entity
        )
        .filter(col(parsing.RESCUED_DATA).isNotNull())
        .select(
            "source_file", "json_line", parsing.rescued_fields().alias("rescued_fields")
        )
        for entity in ENTITIES
    }
    return union_labelled("entity", rescued_by_entity)


def schema_evolution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each raw order's business fields, plus a column for each field not in the declared schema."""
    raw_lines = (
        Extract(spark, data_dir)
        .landing_lines(ORDERS)
        .withColumnRenamed("landed_at", "_ingested_at")
    )
    parsed = parsing.parse_lines(raw_lines.filter(~parsing.is_blank()), ORDERS)
    extra_fields = evolution.discover_fields(parsed, known=[])
    return evolution.widen(parsed, extra_fields).select(
        *ORDERS.fields, *(field.column for field in extra_fields)
    )


def ingest_metadata(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land the order files, and stream each line into a table with its ingestion time and file metadata."""
    table = Namespace.scratch(spark).table(
        "order_lines", LINEAGE_COLUMNS, "Delivered order lines with their lineage."
    )
    append_stream(Extract(spark, data_dir).land([ORDERS]).stream_lines(ORDERS), table)
    return table.read()
