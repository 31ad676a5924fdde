"""Intermediate aggregation and forecast results, and individual measures by month or buyer."""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_distinct, count_if

from tillhouse.analytics import forecast, marts
from tillhouse.defaults import REPORT_DATE
from tillhouse.domain import ENTITIES, LINE_ITEMS, ORDERS, REALIZED_STATUSES
from tillhouse.functions import measures
from tillhouse.functions.dates import month_start
from tillhouse.functions.numbers import rounded_ratio
from tillhouse.operators import scd
from tillhouse.operators.frames import union_labelled
from tillhouse.plans import export
from tillhouse.quality.queries import reconcile_order_totals
from tillhouse.sources.extract import Extract


def _aggregate_by_month(
    spark: SparkSession, data_dir: str, aggregates: list[Column]
) -> DataFrame:
    return (
        Extract(spark, data_dir)
        .current(ORDERS)
        .groupBy(month_start("order_date").alias("month"))
        .agg(*aggregates)
    )


def row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the bronze records for each entity."""
    extract = Extract(spark, data_dir)
    row_count = F.count("*").alias("row_count")
    return union_labelled(
        "entity",
        {entity.name: extract.records(entity).agg(row_count) for entity in ENTITIES},
    )


def current_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the current version of each customer in the dimension."""
    return scd.get_current_versions(Extract(spark, data_dir).customer_history()).drop(
        scd.END_AT
    )


def order_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the count and exact total of each order's current line items."""
    return marts.order_totals(Extract(spark, data_dir).current(LINE_ITEMS))


def orders_with_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return current orders with the amount set to the sum of their line items, or null if they have none."""
    extract = Extract(spark, data_dir)
    return export.orders_with_totals(
        extract.current(ORDERS), extract.current(LINE_ITEMS)
    )


def spot_check(spark: SparkSession, data_dir: str, count: int = 5) -> DataFrame:
    """Return the orders whose stated total differs most from their line item total, breaking ties by order ID."""
    return (
        reconcile_order_totals(spark, data_dir)
        .orderBy(F.abs("difference").desc(), "order_id")
        .limit(count)
    )


def distinct_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return exact distinct order and buyer counts per status from the bronze records."""
    counts = [
        count_distinct("order_id").alias("order_count"),
        count_distinct("customer_id").alias("buyer_count"),
    ]
    return Extract(spark, data_dir).records(ORDERS).groupBy("status").agg(*counts)


def value_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the sum, mean, min, max and standard deviation of order amounts per month."""
    return _aggregate_by_month(spark, data_dir, measures.order_value_stats())


def status_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly order counts, with one column per status."""
    return _aggregate_by_month(spark, data_dir, measures.status_counts())


def revenue_buckets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly realized, at-risk and in-progress revenue, exact to the cent."""
    return _aggregate_by_month(spark, data_dir, measures.revenue_bucket_aggregates())


def safe_ratio(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each buyer's delivery rate in percent and mean delivered order value (null with no deliveries)."""
    delivered_count = count_if(col("status") == "Delivered")
    realized_revenue = measures.revenue_with_status(REALIZED_STATUSES)
    return (
        Extract(spark, data_dir)
        .current(ORDERS)
        .groupBy("customer_id")
        .agg(
            rounded_ratio(delivered_count * 100, F.count("*"), 1)
            .cast("double")
            .alias("delivery_rate_pct"),
            rounded_ratio(realized_revenue, delivered_count, 2)
            .cast("double")
            .alias("avg_delivered_value"),
        )
    )


def complete_months(
    spark: SparkSession, data_dir: str, report_date: date = REPORT_DATE
) -> DataFrame:
    """Return revenue for each month before the month of `report_date`."""
    return forecast.complete_months(
        Extract(spark, data_dir).current(ORDERS), "total_amount", report_date
    )


def monthly_with_lag(
    spark: SparkSession, data_dir: str, report_date: date = REPORT_DATE
) -> DataFrame:
    """Return each complete month's revenue with the previous row's, even if the months are not consecutive."""
    monthly_revenue = complete_months(spark, data_dir, report_date)
    return forecast.with_growth(monthly_revenue).select(
        "month", "revenue", "prev_revenue"
    )


def recent_growth(
    spark: SparkSession, data_dir: str, report_date: date = REPORT_DATE
) -> DataFrame:
    """Return the forecast baseline: mean growth rate, last month and mean revenue."""
    trend = forecast.recent_growth(complete_months(spark, data_dir, report_date))
    return trend.select(
        (col("growth_factor") - 1).alias("avg_growth_rate"), "last_month", "avg_revenue"
    )


def compound_growth(
    spark: SparkSession,
    data_dir: str,
    report_date: date = REPORT_DATE,
    horizon: int = 12,
) -> DataFrame:
    """Project unrounded revenue for the next `horizon` months by compounding the recent growth rate."""
    trend = forecast.recent_growth(complete_months(spark, data_dir, report_date))
    return forecast.project_revenue(trend, horizon).select(
        "horizon", "month", "forecast_revenue"
    )
