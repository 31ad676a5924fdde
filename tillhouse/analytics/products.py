"""Product sales analytics.

If `lines` is not materialized, pass its source records as `line_records`. Skewed order keys are then detected with
a single-column scan, and `lines` is computed only once.
"""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    col,
    count_distinct,
    desc,
    row_number,
    when,
)

from tillhouse.domain import AT_RISK_STATUSES
from tillhouse.functions.categories import coalesce_unknown
from tillhouse.functions.dates import month_start, quarter_start
from tillhouse.functions.measures import revenue
from tillhouse.functions.numbers import (
    LINE_REVENUE,
    coalesce_zero,
    safe_divide,
    rounded_ratio,
)
from tillhouse.operators.joins import lookup


def lines_with_orders(
    lines: DataFrame,
    order_details: DataFrame,
    line_records: DataFrame | None = None,
    measures: Sequence[str] = ("quantity", "line_total"),
) -> DataFrame:
    """Join each line item's product and `measures` to its order details, dropping unmatched line items."""
    sales_lines = lines.select("order_id", "product_name", *measures)
    return lookup(
        sales_lines, order_details, ["order_id"], "inner", count_on=line_records
    )


def top_products_by_region(
    customers: DataFrame,
    orders: DataFrame,
    lines: DataFrame,
    count: int = 10,
    line_records: DataFrame | None = None,
) -> DataFrame:
    """Return the top products by revenue per region and quarter, with their revenue share. Ties are broken by name."""
    group_cols = ["region", "quarter"]
    with_quarter = orders.select(
        "order_id", "customer_id", quarter_start("order_date").alias("quarter")
    )
    with_region = lookup(
        with_quarter,
        customers.select("customer_id", "region"),
        ["customer_id"],
        "inner",
    )
    sales = (
        lines_with_orders(
            lines, with_region.select("order_id", *group_cols), line_records
        )
        .groupBy(*group_cols, "product_name")
        .agg(
            F.sum("quantity").alias("total_quantity"),
            F.sum("line_total").cast(LINE_REVENUE).alias("total_revenue"),
        )
    )
    # Compute the totals outside this window so each task shuffles only its local top N products per group.
    rank_window = Window.partitionBy(*group_cols).orderBy(
        desc("total_revenue"), "product_name"
    )
    top_n = sales.withColumn("product_rank", row_number().over(rank_window)).filter(
        col("product_rank") <= count
    )
    totals = sales.groupBy(*group_cols).agg(
        F.sum("total_revenue").alias("all_products")
    )
    return top_n.join(totals, group_cols).select(
        *group_cols,
        "product_rank",
        "product_name",
        "total_quantity",
        "total_revenue",
        safe_divide(col("total_revenue"), col("all_products")).alias("revenue_share"),
    )


def product_monthly_performance(
    orders: DataFrame,
    lines: DataFrame,
    catalog: DataFrame,
    line_records: DataFrame | None = None,
) -> DataFrame:
    """Aggregate sales, at-risk revenue and discount from list price by product and month.

    Category and discount are null for a product that is not in the catalog.
    """
    order_details = orders.select(
        "order_id",
        month_start("order_date").alias("month"),
        col("status").isin(*AT_RISK_STATUSES).alias("at_risk"),
    )
    at_risk_total = when(col("at_risk"), col("line_total")).otherwise(0)
    monthly_sales = (
        lines_with_orders(lines, order_details, line_records)
        .groupBy("product_name", "month")
        .agg(
            count_distinct("order_id").alias("order_count"),
            F.sum("quantity").alias("total_quantity"),
            F.sum("line_total").cast(LINE_REVENUE).alias("total_revenue"),
            F.sum(at_risk_total).cast(LINE_REVENUE).alias("at_risk_revenue"),
        )
    )
    revenue_at_list_price = col("total_quantity") * col("list_price").cast(
        "decimal(14,2)"
    )
    return monthly_sales.join(catalog, "product_name", "left").select(
        "product_name",
        "month",
        "category",
        "order_count",
        "total_quantity",
        "total_revenue",
        "at_risk_revenue",
        (revenue_at_list_price - col("total_revenue"))
        .cast(LINE_REVENUE)
        .alias("discount_total"),
    )


def product_revenue_bridge(
    orders: DataFrame,
    lines: DataFrame,
    catalog: DataFrame,
    report_date: date,
    line_records: DataFrame | None = None,
) -> DataFrame:
    """Decompose each category's month-over-month revenue change, for complete months only.

    For a product sold in both months, the volume effect is the change in units at the previous month's average
    price, rounded to cents, and the price effect is the remainder. A product sold in only one of the months counts
    as gained or lost revenue. The four effects sum exactly to the change. Products missing from the catalog are
    categorized as Unknown. The first month with sales is excluded because it has no prior period.
    """
    current_month = report_date.replace(day=1)
    monthly_sales = (
        lines_with_orders(
            lines,
            orders.select("order_id", month_start("order_date").alias("month")),
            line_records,
        )
        .groupBy("product_name", "month")
        .agg(F.sum("quantity").alias("units"), revenue("line_total").alias("revenue"))
    )
    shifted = monthly_sales.withColumn("month", add_months("month", 1))
    prev_sales = shifted.withColumnsRenamed(
        {"units": "prev_units", "revenue": "prev_revenue"}
    )
    curr_revenue = col("revenue")
    prev_revenue = col("prev_revenue")
    revenue_at_prev_price = rounded_ratio(
        prev_revenue * col("units"), col("prev_units"), 2
    )
    measures = {
        "prev_revenue": prev_revenue,
        "volume_effect": revenue_at_prev_price - prev_revenue,
        "price_effect": curr_revenue - revenue_at_prev_price,
        "gained_revenue": when(prev_revenue.isNull(), curr_revenue),
        "lost_revenue": when(curr_revenue.isNull(), -prev_revenue),
        "revenue": curr_revenue,
    }
    return (
        monthly_sales.join(prev_sales, ["product_name", "month"], "full")
        .filter(col("month") < current_month)
        .join(catalog, "product_name", "left")
        .groupBy("month", coalesce_unknown("category"))
        .agg(
            *(
                coalesce_zero(revenue(amount)).alias(name)
                for name, amount in measures.items()
            )
        )
        .withColumn("_first_month", F.min("month").over(Window.partitionBy()))
        .filter("month > _first_month")
        .drop("_first_month")
    )
