"""Transformations that build the gold aggregate tables."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct

from tillhouse.functions.measures import (
    revenue,
    revenue_bucket_aggregates,
    status_counts,
    sum_columns,
    order_value_stats,
)
from tillhouse.functions.numbers import (
    LINE_REVENUE,
    ORDER_STATISTIC,
    coalesce_zero,
    safe_divide,
    rounded_ratio,
)
from tillhouse.operators.joins import lookup

_OUTCOMES = ("Delivered", "Cancelled", "Returned")
_OUTCOME_COUNTS = tuple(f"{status.lower()}_orders" for status in _OUTCOMES)


def daily_sales_summary(orders: DataFrame) -> DataFrame:
    """Aggregate order volume, value statistics, status counts and revenue buckets by order date."""
    by_day = orders.groupBy("order_date")
    totals = by_day.agg(
        count("*").alias("total_orders"),
        *order_value_stats(),
        *status_counts(),
        *revenue_bucket_aggregates(),
    )
    # Run the distinct count separately to avoid shuffling every other measure with each (date, customer) pair.
    customer_counts = by_day.agg(
        count_distinct("customer_id").alias("unique_customers")
    )
    date_col, order_count_col, *measure_cols = totals.columns
    return totals.join(customer_counts, date_col).select(
        date_col, order_count_col, "unique_customers", *measure_cols
    )


def order_totals(lines: DataFrame) -> DataFrame:
    """Return `line_count` and `computed_total`, the exact sum of line totals, for each order with line items."""
    return lines.groupBy("order_id").agg(
        count("*").alias("line_count"),
        F.sum("line_total").cast(LINE_REVENUE).alias("computed_total"),
    )


def tier_order_metrics(customers: DataFrame, orders: DataFrame) -> DataFrame:
    """Aggregate customer counts, order values and outcomes by membership level, including customers without orders."""
    return _totals_by_level(customers, orders)


def tier_item_metrics(
    customers: DataFrame, orders: DataFrame, lines: DataFrame
) -> DataFrame:
    """Aggregate line item count, revenue, average price and average quantity by membership level."""
    return _totals_by_level_with_lines(customers, orders, lines).select(
        "membership_level",
        "total_line_items",
        "total_item_revenue",
        "avg_unit_price",
        "avg_quantity_per_line",
    )


def membership_metrics(
    customers: DataFrame, orders: DataFrame, lines: DataFrame
) -> DataFrame:
    """Compute lifetime value, order metrics and line item metrics by membership level.

    Orders are attributed to the customer's current level. Orders with no matching customer are excluded.
    """

    def ratio(
        numerator: Column | str, denominator: str, scale: int, data_type: str
    ) -> Column:
        numerator_col = col(numerator) if isinstance(numerator, str) else numerator
        return rounded_ratio(numerator_col, col(denominator), scale).cast(data_type)

    return _totals_by_level_with_lines(customers, orders, lines).select(
        "membership_level",
        "membership_tier_rank",
        "total_customers",
        "total_orders",
        ratio("total_orders", "total_customers", 1, "double").alias(
            "orders_per_customer"
        ),
        "total_revenue",
        "avg_order_value",
        "min_order_value",
        "max_order_value",
        ratio("total_revenue", "total_customers", 2, "decimal(24,2)").alias(
            "avg_ltv_per_customer"
        ),
        *_OUTCOME_COUNTS,
        ratio(col("cancelled_orders") * 100, "total_orders", 1, "decimal(26,1)").alias(
            "cancellation_rate_pct"
        ),
        "total_line_items",
        ratio("total_line_items", "total_orders", 1, "double").alias(
            "avg_items_per_order"
        ),
        "avg_unit_price",
        "avg_quantity_per_line",
    )


def sales_line_fact(
    customers: DataFrame,
    orders: DataFrame,
    lines: DataFrame,
    catalog: DataFrame,
    line_records: DataFrame | None = None,
) -> DataFrame:
    """Enrich each line item with its product category, order, customer and share of the computed order total.

    Line items with no matching product, order or customer are kept, with nulls in the corresponding columns.
    """
    customer_dim = customers.select("customer_id", "membership_level", "region")
    headers = lookup(
        orders.select("order_id", "order_date", "status", "customer_id"),
        customer_dim,
        ["customer_id"],
    )
    order_details = (
        order_totals(lines).drop("line_count").join(headers, "order_id", "left")
    )
    sales_lines = lines.select(
        "line_item_id",
        "order_id",
        "product_name",
        "quantity",
        "unit_price",
        "line_total",
    )
    return (
        lookup(sales_lines, order_details, ["order_id"], count_on=line_records)
        .join(catalog, "product_name", "left")
        .select(
            "line_item_id",
            "order_id",
            "product_name",
            "category",
            "quantity",
            "unit_price",
            "line_total",
            "order_date",
            "status",
            *customer_dim.columns,
            safe_divide(col("line_total"), col("computed_total")).alias("order_share"),
        )
    )


def _totals_by_level(
    customers: DataFrame, orders: DataFrame, extra_sum_cols: Sequence[str] = ()
) -> DataFrame:
    per_customer = orders.groupBy("customer_id").agg(
        count("*").alias("orders"),
        revenue().alias("spent"),
        F.min("total_amount").alias("least"),
        F.max("total_amount").alias("greatest"),
        *status_counts(_OUTCOMES, "orders"),
        *sum_columns(*extra_sum_cols),
    )
    return (
        customers.join(per_customer, "customer_id", "left")
        .groupBy("membership_level", "membership_tier_rank")
        .agg(
            count("*").alias("total_customers"),
            coalesce_zero(F.sum("orders")).alias("total_orders"),
            revenue("spent").alias("total_revenue"),
            rounded_ratio(revenue("spent"), F.sum("orders"), 2)
            .cast(ORDER_STATISTIC)
            .alias("avg_order_value"),
            F.min("least").cast(ORDER_STATISTIC).alias("min_order_value"),
            F.max("greatest").cast(ORDER_STATISTIC).alias("max_order_value"),
            *(coalesce_zero(F.sum(name)).alias(name) for name in _OUTCOME_COUNTS),
            *sum_columns(*extra_sum_cols),
        )
    )


def _totals_by_level_with_lines(
    customers: DataFrame, orders: DataFrame, lines: DataFrame
) -> DataFrame:
    """Add line item metrics to the level totals, pre-aggregating by order so the join cannot duplicate amounts."""
    per_order = lines.groupBy("order_id").agg(
        count("*").alias("lines"), *sum_columns("line_total", "unit_price", "quantity")
    )
    line_sum_cols = ["lines", "line_total", "unit_price", "quantity"]
    line_count = col("lines")
    price_sum = col("unit_price").cast("decimal(23,2)")
    return _totals_by_level(
        customers, orders.join(per_order, "order_id", "left"), line_sum_cols
    ).withColumns(
        {
            "total_line_items": coalesce_zero(line_count),
            "total_item_revenue": col("line_total").cast(LINE_REVENUE),
            "avg_unit_price": rounded_ratio(price_sum, line_count, 2).cast(
                "decimal(11,2)"
            ),
            "avg_quantity_per_line": rounded_ratio(col("quantity"), line_count, 2).cast(
                "double"
            ),
        }
    )
