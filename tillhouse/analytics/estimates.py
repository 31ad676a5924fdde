"""Approximate distinct counts and quantiles using bounded-size sketches."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    percentile_approx,
    stack,
    trunc,
    xxhash64,
)

from tillhouse.functions.categories import coalesce_unknown
from tillhouse.functions.dates import month_start
from tillhouse.functions.measures import sum_columns
from tillhouse.operators.joins import lookup

# 2^14 HyperLogLog registers take at most 16 KB and give a standard error of 0.8%.
_SKETCH_LOG_SIZE = 14

# The relative rank error of a quantile is at most 1 / accuracy.
_QUANTILE_ACCURACY = 10_000
_QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}


def daily_buyer_sketches(orders: DataFrame) -> DataFrame:
    """Return `order_count` and a mergeable HyperLogLog sketch of distinct `buyers` per order date."""
    # Hash the ID first because the sketch ignores empty strings.
    buyer_sketch = hll_sketch_agg(xxhash64("customer_id"), _SKETCH_LOG_SIZE)
    return orders.groupBy("order_date").agg(
        count("*").alias("order_count"), buyer_sketch.alias("buyers")
    )


def active_customers(sketches: DataFrame) -> DataFrame:
    """Roll up order counts and approximate distinct buyers by day, week (starting Monday), month and all time."""
    day = col("order_date")
    periods = {
        "day": day,
        "week": trunc(day, "week"),
        "month": month_start(day),
        "all": lit(None),
    }
    stack_args = (
        expr for grain, period in periods.items() for expr in (lit(grain), period)
    )
    return (
        sketches.select(
            "*", stack(lit(len(periods)), *stack_args).alias("grain", "period")
        )
        .groupBy("grain", "period")
        .agg(
            coalesce("period", F.min(day)).alias("period_start"),
            *sum_columns("order_count"),
            hll_sketch_estimate(hll_union_agg("buyers")).alias("approx_customers"),
        )
        .drop("period")
    )


def order_value_quantiles(customers: DataFrame, orders: DataFrame) -> DataFrame:
    """Compute approximate p50, p90 and p99 order amounts per month and membership level."""
    amounts_df = orders.select(
        "customer_id", month_start("order_date").alias("month"), "total_amount"
    )
    quantiles = percentile_approx(
        "total_amount", list(_QUANTILES.values()), _QUANTILE_ACCURACY
    )
    return (
        lookup(
            amounts_df,
            customers.select("customer_id", "membership_level"),
            ["customer_id"],
        )
        .groupBy("month", coalesce_unknown("membership_level"))
        .agg(
            count("*").alias("order_count"),
            *(quantiles[i].alias(name) for i, name in enumerate(_QUANTILES)),
        )
    )
