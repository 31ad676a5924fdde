"""Individual cleaning rules and derived columns, each applied to a full table."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import add_months, col, date_add, date_trunc, datediff, lit

from tillhouse.defaults import REPORT_DATE
from tillhouse.domain import CUSTOMERS, LINE_ITEMS, ORDERS, Entity
from tillhouse.functions import categories, dates, numbers, text
from tillhouse.operators import cleaning
from tillhouse.sources.extract import Extract


def _filter_by_check(
    spark: SparkSession, data_dir: str, entity: Entity, check: str
) -> DataFrame:
    return (
        Extract(spark, data_dir)
        .records(entity)
        .filter(cleaning.validation_checks(entity)[check])
        .select(*entity.fields)
    )


def filter_required(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return order records that have all required fields."""
    return _filter_by_check(spark, data_dir, ORDERS, "missing_field")


def filter_domain(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return customer records whose membership level exactly matches one of the four allowed values."""
    return _filter_by_check(spark, data_dir, CUSTOMERS, "unknown_level")


def filter_positive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return line item records with a positive quantity and price."""
    return _filter_by_check(spark, data_dir, LINE_ITEMS, "not_positive")


def filter_unrescued(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return order records with no rescued data."""
    return _filter_by_check(spark, data_dir, ORDERS, "rescued")


def normalize_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trim each customer record's name and email, and lowercase the email."""
    normalized_cols = [
        text.normalize_text("name").alias("name"),
        text.normalize_text("email", lower=True).alias("email"),
    ]
    return (
        Extract(spark, data_dir)
        .records(CUSTOMERS)
        .select("customer_id", *normalized_cols)
    )


def membership_tier_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each customer record's membership level and its rank (0 for unrecognized levels)."""
    rank = categories.membership_tier_rank(col("membership_level")).alias(
        "membership_tier_rank"
    )
    return (
        Extract(spark, data_dir)
        .records(CUSTOMERS)
        .select("customer_id", "membership_level", rank)
    )


def typed_casts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cast order values to decimal, double, int, date and string, returning null where a cast fails."""
    decimal_amount = col("total_amount").try_cast(numbers.AMOUNT)
    return (
        Extract(spark, data_dir)
        .records(ORDERS)
        .select(
            "order_id",
            "total_amount",
            decimal_amount.alias("exact_amount"),
            decimal_amount.cast("double").alias("rounded_amount"),
            decimal_amount.try_cast("int").alias("whole_amount"),
            decimal_amount.cast("string").alias("amount_text"),
            col("order_date").cast("string").alias("date_text"),
            date_trunc("month", "order_date").cast("date").alias("month"),
        )
    )


def order_value_tier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the amount and value tier of each valid order record."""
    return (
        Extract(spark, data_dir)
        .silver(ORDERS)
        .select("order_id", "total_amount", "order_value_tier")
    )


def calendar_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each order record's date with its year, quarter, month and weekday."""
    order_dates = (
        Extract(spark, data_dir).records(ORDERS).select("order_id", "order_date")
    )
    return order_dates.withColumns(dates.calendar_fields("order_date", "order"))


def date_arithmetic(
    spark: SparkSession, data_dir: str, report_date: date = REPORT_DATE
) -> DataFrame:
    """Derive each order record's month, quarter, age, dates one month and 30 days later, and UTC ingestion date."""
    return (
        Extract(spark, data_dir)
        .records(ORDERS)
        .select(
            "order_id",
            dates.month_start("order_date").alias("month"),
            dates.quarter_start("order_date").alias("quarter"),
            (
                dates.month_index(lit(report_date)) - dates.month_index("order_date")
            ).alias("age_months"),
            datediff(lit(report_date), "order_date").alias("age_days"),
            add_months("order_date", 1).alias("month_later"),
            date_add("order_date", 30).alias("thirty_days_later"),
            dates.to_utc_date("_ingested_at").alias("ingested_on"),
        )
    )


def line_total(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the quantity, unit price (to the cent) and exact line total of each valid line item record."""
    return (
        Extract(spark, data_dir)
        .silver(LINE_ITEMS)
        .select("line_item_id", "quantity", "unit_price", "line_total")
    )
