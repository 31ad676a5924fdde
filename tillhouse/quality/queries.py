"""Data quality queries that run on the extract in `data_dir`."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tillhouse.defaults import SEED
from tillhouse.domain import (
    CUSTOMERS,
    ENTITIES,
    LINE_ITEMS,
    LINEAGE_COLUMNS,
    ORDERS,
    Entity,
)
from tillhouse.operators.frames import union_labelled
from tillhouse.plans.refresh import quarantine_rejects
from tillhouse.plans.warehouse import SilverLayer
from tillhouse.quality import deliveries
from tillhouse.quality.profile import profile_columns
from tillhouse.quality.recovery import recover_orders
from tillhouse.sources.extract import RECORD_TABLES, Extract


def landing_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land the source files and count each entity's records, malformed lines, distinct keys and orphan records."""
    landing = Extract(spark, data_dir).land()
    return deliveries.validate_landing(
        {entity: landing.read_lines(entity) for entity in ENTITIES}
    )


def membership_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count raw customer records by membership level to reveal misspelled and missing levels."""
    return deliveries.membership_distribution(
        Extract(spark, data_dir).landing_lines(CUSTOMERS)
    )


def json_schema_inference(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the inferred type and JSON type counts for every field in the raw JSON lines."""
    extract = Extract(spark, data_dir)
    fields = {
        entity.name: deliveries.infer_fields(extract.landing_lines(entity))
        for entity in ENTITIES
    }
    return union_labelled("entity", fields)


def ingest_file_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each source file's size and its ingested, rescued and valid row counts."""
    extract = Extract(spark, data_dir)
    audits = {
        entity.name: deliveries.file_audit(extract.landing_lines(entity), entity)
        for entity in ENTITIES
    }
    return union_labelled("entity", audits)


def bronze_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile every bronze business column for nulls, cardinality, skew and maximum string length."""
    extract = Extract(spark, data_dir)
    profiles = {
        name: profile_columns(extract.records(entity), list(entity.fields))
        for entity, name in RECORD_TABLES.items()
    }
    return union_labelled("table_name", profiles)


def silver_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine the records that fail validation and list them with their rejection reasons."""
    extract = Extract(spark, data_dir)
    silver = SilverLayer.scratch(spark)
    quarantine_rejects(
        silver, {entity: extract.record_stream(entity) for entity in ENTITIES}
    )

    def read_rejects(entity: Entity) -> DataFrame:
        rejected = silver.quarantine(entity).read()
        return rejected.select(
            col(entity.key).alias("record_key"),
            col("_reject_reason").alias("reason"),
            *LINEAGE_COLUMNS
        )

    return union_labelled(
        "entity", {entity.name: read_rejects(entity) for entity in ENTITIES}
    )


def rescued_orders_recovery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recover the rejected order records that can be repaired from their rescued data."""
    return recover_orders(Extract(spark, data_dir).records(ORDERS))
