"""Individual steps of the synthetic data generator, applied to the extract's keys, for example for anonymization."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, regexp_extract

from tillhouse.defaults import SEED
from tillhouse.domain import CUSTOMERS, LINE_ITEMS, ORDERS
from tillhouse.functions import text
from tillhouse.sources.extract import Extract
from tillhouse.synthetic import identities, shop


def range_source(
    spark: SparkSession, data_dir: str, partitions: int | None = None
) -> DataFrame:
    """Generate one sequential ID, starting at 0, per bronze order record."""
    return spark.range(
        0, Extract(spark, data_dir).records(ORDERS).count(), numPartitions=partitions
    )


def format_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pair each customer ID with its equivalent in the generator's format, or null if it has no numeric suffix."""
    id_number = regexp_extract("customer_id", r"([0-9]+) *\z", 1).try_cast("long")
    return (
        Extract(spark, data_dir)
        .keys(CUSTOMERS)
        .withColumn("standard_id", text.format_id("CUST-", id_number, 5))
    )


def hash_pick(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each customer a deterministic region based only on the customer ID."""
    return (
        Extract(spark, data_dir)
        .keys(CUSTOMERS)
        .withColumn("region", shop.region_of(col("customer_id")))
    )


def fake_identity(spark: SparkSession, data_dir: str, seed: int = SEED) -> DataFrame:
    """Generate a synthetic name and email address for each customer ID."""
    key = col("customer_id")
    identity_columns = {
        "name": identities.invented_name(key, seed),
        "email": identities.invented_email(key, seed),
    }
    return Extract(spark, data_dir).keys(CUSTOMERS).withColumns(identity_columns)


def sample_customer_id(
    spark: SparkSession, data_dir: str, seed: int = SEED
) -> DataFrame:
    """Sample a current customer for each order ID, weighted towards higher tiers."""
    extract = Extract(spark, data_dir)
    return shop.with_buyer(extract.keys(ORDERS), extract.current(CUSTOMERS), seed)


def sample_status(spark: SparkSession, data_dir: str, seed: int = SEED) -> DataFrame:
    """Sample a status for each order ID from the default distribution."""
    return (
        Extract(spark, data_dir)
        .keys(ORDERS)
        .withColumn("status", shop.order_status(seed))
    )


def sample_num_items(spark: SparkSession, data_dir: str, seed: int = SEED) -> DataFrame:
    """Sample a line item count for each order ID from the default distribution."""
    return (
        Extract(spark, data_dir)
        .keys(ORDERS)
        .withColumn("num_items", shop.line_count(seed))
    )


def explode_lines(spark: SparkSession, data_dir: str, seed: int = SEED) -> DataFrame:
    """Explode each order ID into numbered line item IDs."""
    return shop.explode_lines(Extract(spark, data_dir).keys(ORDERS), seed)


def generate_line_item(
    spark: SparkSession, data_dir: str, seed: int = SEED
) -> DataFrame:
    """Assign each line item ID a catalog product, its list price and a quantity."""
    extract = Extract(spark, data_dir)
    return shop.with_purchase(extract.keys(LINE_ITEMS), extract.product_catalog(), seed)
