"""Sales over time and across regions and membership levels."""

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, date_add, lead, least, lit, stack, when

from tillhouse.domain import REALIZED_STATUSES
from tillhouse.functions.categories import coalesce_unknown
from tillhouse.functions.dates import month_start, quarter_start
from tillhouse.functions.measures import revenue, revenue_with_status, sum_columns
from tillhouse.functions.numbers import REVENUE, coalesce_zero
from tillhouse.operators.periods import fill_missing_periods

_ACTIVE_DAYS = 28


def region_tier_sales_cube(customers: DataFrame, orders: DataFrame) -> DataFrame:
    """Build a cube of order count, distinct customers and revenue over quarter, region and membership level.

    A null dimension marks a subtotal. Each customer has one region and one level, so customer counts are additive
    across both. Only quarter needs a per-customer rollup, which avoids a distinct count for each subtotal.
    """
    per_customer = (
        orders.withColumn("quarter", quarter_start("order_date"))
        .groupingSets(
            [["customer_id", "quarter"], ["customer_id"]], "customer_id", "quarter"
        )
        .agg(
            count("*").alias("order_count"),
            lit(1).alias("customer_count"),
            revenue().alias("total_revenue"),
            revenue_with_status(REALIZED_STATUSES).alias("realized_revenue"),
        )
    )
    revenue_aggregates = (
        revenue(name).alias(name) for name in ("total_revenue", "realized_revenue")
    )
    aggregates = [*sum_columns("order_count", "customer_count"), *revenue_aggregates]
    segment_totals = (
        per_customer.join(
            customers.select("customer_id", "region", "membership_level"),
            "customer_id",
            "left",
        )
        .groupBy(
            "quarter", coalesce_unknown("region"), coalesce_unknown("membership_level")
        )
        .agg(*aggregates)
    )
    dimensions = ["quarter", "region", "membership_level"]
    grouping_sets = [
        dimensions,
        ["quarter", "region"],
        ["quarter", "membership_level"],
        ["quarter"],
    ]
    return segment_totals.groupingSets(grouping_sets, *dimensions).agg(*aggregates)


def rolling_revenue(orders: DataFrame) -> DataFrame:
    """Return daily revenue, rolling sums and active customer counts from the first order date to the last.

    The 28-day active customer count is exact. Each date on which a customer orders starts an interval that ends
    at their next order date or after 28 days, whichever is first. A customer's intervals never overlap, so the
    count is a running total of starts minus ends. No window holds more than one row per calendar day.
    """
    order_date = col("order_date")
    next_order_date = lead(order_date).over(
        Window.partitionBy("customer_id").orderBy(order_date)
    )
    intervals = (
        orders.groupBy("customer_id", order_date)
        .agg(revenue().alias("revenue"))
        .withColumn(
            "closes", least(next_order_date, date_add(order_date, _ACTIVE_DAYS))
        )
    )
    start_event = [order_date, col("revenue"), lit(1), lit(0)]
    end_event = [col("closes"), lit(None), lit(0), lit(1)]
    daily_totals = (
        intervals.select(
            stack(lit(2), *start_event, *end_event).alias(
                "order_date", "revenue", "opened", "closed"
            )
        )
        .groupBy(order_date)
        .agg(
            coalesce_zero(revenue("revenue")).alias("revenue"),
            *sum_columns("opened", "closed")
        )
    )
    date_window = Window.orderBy(order_date)

    def sum_revenue_over(window: WindowSpec) -> Column:
        return F.sum("revenue").over(window).cast(REVENUE)

    return (
        fill_missing_periods(daily_totals, "order_date", unit="day")
        .withColumn(
            "last_order_day",
            F.max(when(col("opened") > 0, order_date)).over(Window.partitionBy()),
        )
        .filter(order_date <= col("last_order_day"))
        .select(
            order_date,
            "revenue",
            sum_revenue_over(date_window.rowsBetween(-6, 0)).alias("revenue_7d"),
            sum_revenue_over(date_window.rowsBetween(-27, 0)).alias("revenue_28d"),
            sum_revenue_over(date_window.partitionBy(month_start(order_date))).alias(
                "month_to_date"
            ),
            F.sum(col("opened") - col("closed"))
            .over(date_window)
            .alias("active_customers_28d"),
        )
    )
