"""Customer lifetime value, RFM scoring and cohort retention."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    first,
    struct,
    unix_date,
    when,
)

from tillhouse.analytics.products import lines_with_orders
from tillhouse.domain import REALIZED_STATUSES
from tillhouse.functions.dates import month_index, month_start
from tillhouse.functions.measures import revenue, revenue_with_status
from tillhouse.functions.numbers import REVENUE, coalesce_zero, safe_divide
from tillhouse.operators.ranking import value_positions, with_rank

_MAX_RFM_SCORE = 5


def buyer_totals(orders: DataFrame) -> DataFrame:
    """Return `last_order_date`, `order_count` and `revenue` per buyer, including those with no customer record."""
    return orders.groupBy("customer_id").agg(
        F.max("order_date").alias("last_order_date"),
        count("*").alias("order_count"),
        revenue().alias("revenue"),
    )


def customer_lifetime_value(
    customers: DataFrame,
    orders: DataFrame,
    lines: DataFrame,
    line_records: DataFrame | None = None,
) -> DataFrame:
    """Compute lifetime order metrics per customer and rank by lifetime value within each membership level."""
    order_metrics_df = orders.groupBy("customer_id").agg(
        count("*").alias("order_count"),
        revenue().alias("lifetime_value"),
        revenue_with_status(REALIZED_STATUSES).alias("realized_value"),
        F.min("order_date").alias("first_order_date"),
        F.max("order_date").alias("last_order_date"),
    )
    product_counts_df = (
        lines_with_orders(
            lines, orders.select("order_id", "customer_id"), line_records, measures=()
        )
        .groupBy("customer_id")
        .agg(count_distinct("product_name").alias("distinct_products"))
    )
    metric_cols = [
        "order_count",
        "lifetime_value",
        "realized_value",
        "distinct_products",
    ]
    customer_metrics_df = (
        customers.join(order_metrics_df, "customer_id", "left")
        .join(product_counts_df, "customer_id", "left")
        .withColumns({name: coalesce_zero(name) for name in metric_cols})
        .select(
            "customer_id",
            "membership_level",
            *metric_cols,
            "first_order_date",
            "last_order_date",
        )
    )
    return with_rank(
        customer_metrics_df, "lifetime_value", ["membership_level"], "rank_in_level"
    )


def customer_rfm_scores(orders: DataFrame) -> DataFrame:
    """Score each buyer from 1 to 5 on recency, frequency and monetary value (RFM).

    The score increases by one for each full 20% of buyers with a strictly smaller value, so ties get the
    same score. The twelve quintile thresholds are computed exactly and each buyer is compared against
    them, which avoids a global sort of the buyers.
    """
    buyers_df = buyer_totals(orders)
    measures = {
        "recency_score": unix_date("last_order_date").cast(REVENUE),
        "frequency_score": col("order_count").cast(REVENUE),
        "monetary_score": col("revenue"),
    }
    unpivoted_df = buyers_df.withColumns(measures).unpivot(
        [], list(measures), "measure", "value"
    )

    def compute_threshold(quintile: int, measure: str) -> Column:
        is_above_quintile = (
            col("preceding") * _MAX_RFM_SCORE >= col("group_total") * quintile
        )
        return F.min(
            when((col("measure") == measure) & is_above_quintile, col("value"))
        )

    quintiles = range(1, _MAX_RFM_SCORE)
    threshold_struct = struct(
        *(
            compute_threshold(q, name).alias(f"{name}_{q}")
            for name in measures
            for q in quintiles
        )
    )
    scores = {
        name: 1
        + sum(
            when(value >= col(f"_cuts.{name}_{q}"), 1).otherwise(0) for q in quintiles
        )
        for name, value in measures.items()
    }
    thresholds = (
        value_positions(unpivoted_df, "value", ["measure"])
        .agg(threshold_struct)
        .scalar()
    )
    return buyers_df.withColumn("_cuts", thresholds).withColumns(scores).drop("_cuts")


def cohort_retention(orders: DataFrame) -> DataFrame:
    """Compute monthly retention and revenue for buyer cohorts defined by first order month.

    The windows are partitioned by buyer and then by cohort, with one row per month in each partition.
    """
    monthly_activity_df = (
        orders.groupBy("customer_id", month_start("order_date").alias("month"))
        .agg(revenue().alias("revenue"))
        .withColumn(
            "cohort_month", F.min("month").over(Window.partitionBy("customer_id"))
        )
        .withColumn("months_since", month_index("month") - month_index("cohort_month"))
    )
    cohort_metrics_df = monthly_activity_df.groupBy("cohort_month", "months_since").agg(
        count("*").alias("active_customers"), revenue("revenue").alias("revenue")
    )
    cumulative_window = Window.partitionBy("cohort_month").orderBy("months_since")
    cohort_size = first("active_customers").over(cumulative_window)
    return cohort_metrics_df.select(
        "cohort_month",
        "months_since",
        cohort_size.alias("cohort_size"),
        "active_customers",
        safe_divide(col("active_customers"), cohort_size).alias("retention"),
        "revenue",
        safe_divide(F.sum("revenue").over(cumulative_window), cohort_size).alias(
            "cumulative_value"
        ),
    )
