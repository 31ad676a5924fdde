"""Survival analysis of time to repurchase."""

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    date_sub,
    datediff,
    desc,
    lead,
    lit,
    product,
)

from tillhouse.functions.categories import coalesce_unknown


def repurchase_curves(
    customers: DataFrame, orders: DataFrame, report_date: date
) -> DataFrame:
    """Estimate the share of purchases followed by another within a given number of `days`, per membership level.

    A purchase is a distinct buyer and order date before `report_date`. A buyer's latest purchase is right-censored, and
    dropping it would overstate the repurchase rate. The Kaplan-Meier estimator keeps it in the risk set (`waiting`)
    until the report date. Only durations with at least one repurchase (`repeated`) are returned.

    Window partitions, first by buyer and then by membership level, are bounded by one row per calendar day.
    """
    next_order_date = lead("order_date").over(
        Window.partitionBy("customer_id").orderBy("order_date")
    )
    last_observed_day = date_sub(lit(report_date), 1)
    durations = (
        orders.filter(col("order_date") < report_date)
        .select("customer_id", "order_date")
        .distinct()
        .select(
            "customer_id",
            datediff(coalesce(next_order_date, last_observed_day), "order_date").alias(
                "days"
            ),
            next_order_date.isNotNull().alias("is_repeated"),
        )
    )
    level_window = Window.partitionBy("membership_level")
    survival_probability = product(1 - col("repeated") / col("waiting")).over(
        level_window.orderBy("days")
    )
    return (
        durations.join(
            customers.select("customer_id", "membership_level"), "customer_id", "left"
        )
        .groupBy(coalesce_unknown("membership_level"), "days")
        .agg(count("*").alias("ended"), count_if("is_repeated").alias("repeated"))
        .withColumn("waiting", F.sum("ended").over(level_window.orderBy(desc("days"))))
        .filter(col("repeated") > 0)
        .select(
            "membership_level",
            "days",
            "waiting",
            "repeated",
            (1 - survival_probability).alias("repeat_share"),
        )
    )
