"""Executive dashboard datasets. Monetary values are summed as decimals and cast to double only for output."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_distinct, count_if, desc

from tillhouse.domain import AT_RISK_STATUSES, REALIZED_STATUSES
from tillhouse.functions.dates import month_start
from tillhouse.functions.measures import revenue, revenue_with_status
from tillhouse.functions.numbers import rounded_ratio


def _cast_to_double(*col_names: str) -> list[Column]:
    return [col(name).cast("double").alias(name) for name in col_names]


def _aggregate_orders_by(orders: DataFrame, dimension: str) -> DataFrame:
    return orders.groupBy(dimension).agg(
        F.count("*").alias("order_count"), revenue().cast("double").alias("revenue")
    )


def kpi_summary(orders: DataFrame) -> DataFrame:
    """Return a single row of KPIs. For empty input, both counts are zero and all other columns are null."""
    order_count = F.count("*")
    cancelled_count = count_if(col("status") == "Cancelled")
    return orders.agg(
        revenue().cast("double").alias("total_revenue"),
        order_count.alias("total_orders"),
        count_distinct("customer_id").alias("active_customers"),
        rounded_ratio(revenue(), order_count, 2)
        .cast("double")
        .alias("avg_order_value"),
        rounded_ratio(cancelled_count * 100, order_count, 1)
        .cast("decimal(17,1)")
        .alias("cancellation_rate_pct"),
        revenue_with_status(REALIZED_STATUSES).cast("double").alias("realized_revenue"),
        revenue_with_status(AT_RISK_STATUSES).cast("double").alias("at_risk_revenue"),
    )


def daily_trend(daily_summary: DataFrame) -> DataFrame:
    """Return daily revenue by bucket from the daily sales summary, sorted by date."""
    revenue_cols = _cast_to_double(
        "total_revenue", "realized_revenue", "in_progress_revenue", "at_risk_revenue"
    )
    return daily_summary.select("order_date", *revenue_cols, "total_orders").orderBy(
        "order_date"
    )


def monthly_breakdown(daily_summary: DataFrame) -> DataFrame:
    """Roll up the daily sales summary by month, in chronological order and including partial months."""
    return (
        daily_summary.groupBy(month_start("order_date").alias("month"))
        .agg(
            F.sum("total_revenue").cast("double").alias("monthly_revenue"),
            F.sum("total_orders").alias("monthly_orders"),
            F.sum("realized_revenue").cast("double").alias("monthly_realized"),
            F.sum("at_risk_revenue").cast("double").alias("monthly_at_risk"),
            F.sum("in_progress_revenue").cast("double").alias("monthly_in_progress"),
        )
        .orderBy("month")
    )


def by_status(orders: DataFrame) -> DataFrame:
    """Return order count and revenue by status (not normalized), sorted by descending revenue."""
    return _aggregate_orders_by(orders, "status").orderBy(desc("revenue"), "status")


def order_tiers(orders: DataFrame) -> DataFrame:
    """Return order count and revenue by order value tier, sorted by descending order count."""
    return _aggregate_orders_by(orders, "order_value_tier").orderBy(
        desc("order_count"), "order_value_tier"
    )


def membership_data(metrics: DataFrame) -> DataFrame:
    """Select the main membership metrics, sorted from lowest to highest level."""
    return metrics.orderBy("membership_tier_rank").select(
        "membership_level",
        "total_customers",
        "total_orders",
        "orders_per_customer",
        *_cast_to_double(
            "total_revenue", "avg_ltv_per_customer", "cancellation_rate_pct"
        ),
        "avg_items_per_order",
    )


def top_products(lines: DataFrame, count: int = 10) -> DataFrame:
    """Return the top `count` products by revenue, breaking ties by name. Orphaned line items are included."""
    return (
        lines.groupBy("product_name")
        .agg(
            F.sum("quantity").alias("total_quantity"),
            F.sum("line_total").alias("total_revenue"),
            count_distinct("order_id").alias("order_count"),
        )
        .orderBy(desc("total_revenue"), "product_name")
        .limit(count)
        .select(
            "product_name",
            "total_quantity",
            *_cast_to_double("total_revenue"),
            "order_count",
        )
    )


def by_region(customers: DataFrame) -> DataFrame:
    """Count customers by region (not normalized), sorted by descending count."""
    counts = customers.groupBy("region").agg(F.count("*").alias("customer_count"))
    return counts.orderBy(desc("customer_count"), "region")
