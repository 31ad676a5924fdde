"""Shared order aggregations that keep metrics consistent across summaries."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, when

from tillhouse.domain import (
    AT_RISK_STATUSES,
    IN_PROGRESS_STATUSES,
    ORDER_STATUSES,
    REALIZED_STATUSES,
)
from tillhouse.functions.numbers import (
    ORDER_STATISTIC,
    REVENUE,
    rounded_ratio,
    rounded_stddev,
    square_in_cents,
)


def revenue(amount: Column | str = "total_amount") -> Column:
    """Sum order amounts or pre-aggregated subtotals as an exact decimal."""
    return F.sum(amount).cast(REVENUE)


def revenue_with_status(statuses: Sequence[str]) -> Column:
    """Sum revenue for orders with one of the given statuses, returning zero if none in the group match."""
    return revenue(
        when(col("status").isin(*statuses), col("total_amount")).otherwise(0)
    )


def revenue_bucket_aggregates() -> list[Column]:
    """Return aggregates for realized, at-risk and in-progress revenue."""
    return [
        revenue_with_status(REALIZED_STATUSES).alias("realized_revenue"),
        revenue_with_status(AT_RISK_STATUSES).alias("at_risk_revenue"),
        revenue_with_status(IN_PROGRESS_STATUSES).alias("in_progress_revenue"),
    ]


def status_counts(
    statuses: Sequence[str] = ORDER_STATUSES, suffix: str = "count"
) -> list[Column]:
    """Return one order count column per status, e.g. `delivered_count`."""
    return [
        count_if(col("status") == status).alias(f"{status.lower()}_{suffix}")
        for status in statuses
    ]


def order_value_stats() -> list[Column]:
    """Return the sum, mean, min, max and sample standard deviation of order amounts, rounded to cents."""
    amount = col("total_amount")
    count, total = F.count(amount), revenue(amount)
    return [
        total.alias("total_revenue"),
        rounded_ratio(total, count, 2).cast(ORDER_STATISTIC).alias("avg_order_value"),
        F.min(amount).cast(ORDER_STATISTIC).alias("min_order_value"),
        F.max(amount).cast(ORDER_STATISTIC).alias("max_order_value"),
        rounded_stddev(count, total, F.sum(square_in_cents(amount))).alias(
            "stddev_order_value"
        ),
    ]


def sum_columns(*column_names: str) -> list[Column]:
    """Sum each column, keeping its original name."""
    return [F.sum(name).alias(name) for name in column_names]
