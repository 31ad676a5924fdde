"""Order change tracking and fulfilment metrics.

`changes` holds silver order records, including duplicates.
"""

from datetime import date, datetime
from functools import partial

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    datediff,
    lit,
    struct,
    when,
)

from tillhouse.domain import IN_PROGRESS_STATUSES, ORDERS
from tillhouse.functions.categories import bucketize, coalesce_unknown
from tillhouse.functions.dates import (
    MICROS_PER_HOUR,
    micros_between,
    month_start,
    to_utc_date,
)
from tillhouse.functions.measures import revenue, sum_columns
from tillhouse.functions.numbers import REVENUE, safe_divide
from tillhouse.operators import scd
from tillhouse.operators.periods import fill_missing_periods, fill_missing_series
from tillhouse.operators.timelines import annotate, needs_slicing, previous_value

# Exclusive upper bound, in days, of each age band for open orders.
_AGE_LIMITS = {"week": 8, "month": 31, "quarter": 91}


def order_change_feed(changes: DataFrame, since: datetime) -> DataFrame:
    """Return the net inserts and updates between the order state ingested before `since` and the current state.

    Orders that were resent unchanged, or changed and then reverted, are excluded.
    """
    states_df = changes.groupBy("order_id").agg(
        scd.max_precedence(ORDERS.precedence, col("_ingested_at") < since).alias("old"),
        scd.max_precedence(ORDERS.precedence).alias("new"),
    )
    old_attrs, new_attrs = (
        struct(*(f"{state}.{name}" for name in ORDERS.attributes))
        for state in ("old", "new")
    )
    is_insert = col("old").isNull()
    return states_df.filter(is_insert | (old_attrs != new_attrs)).select(
        "order_id",
        when(is_insert, "insert").otherwise("update").alias("change_type"),
        *(
            col(f"{state}.{name}").alias(f"{state}_{name}")
            for name in ORDERS.attributes
            for state in ("old", "new")
        ),
    )


def order_status_transitions(changes: DataFrame) -> DataFrame:
    """Count transitions per status pair, with the average and maximum hours spent in the previous status."""
    annotate_orders = partial(
        annotate,
        keys=["order_id"],
        order_by=["_ingested_at"],
        long=needs_slicing(changes),
    )
    versions_df = scd.deduplicate_versions(changes, ["order_id"], ORDERS.precedence)
    status_changes_df = annotate_orders(
        versions_df, looks={"from_status": previous_value(col("status"))}
    ).filter("NOT from_status <=> status")
    transitions_df = annotate_orders(
        status_changes_df, looks={"since": previous_value(col("_ingested_at"))}
    ).select(
        "order_id",
        "from_status",
        col("status").alias("to_status"),
        micros_between("since", "_ingested_at").cast("decimal(19,0)").alias("micros"),
    )
    return (
        transitions_df.filter(col("from_status").isNotNull())
        .groupBy("from_status", "to_status")
        .agg(
            count("*").alias("transition_count"),
            count_distinct("order_id").alias("order_count"),
            (safe_divide(F.sum("micros"), count("*")) / MICROS_PER_HOUR).alias(
                "avg_hours"
            ),
            safe_divide(F.max("micros"), lit(MICROS_PER_HOUR)).alias("max_hours"),
        )
    )


def order_delivery_times(customers: DataFrame, changes: DataFrame) -> DataFrame:
    """Summarize days from order date to the first ingested Delivered record, by region and order month.

    The median and 90th percentile are exact. They are computed from a histogram of delivery days, so no
    single task has to hold all of a region's orders.
    """
    first_delivered_at = F.min(when(col("status") == "Delivered", col("_ingested_at")))
    deliveries_df = (
        changes.groupBy("order_id")
        .agg(
            scd.max_precedence(ORDERS.precedence).alias("present"),
            first_delivered_at.alias("delivered_at"),
        )
        .filter(col("delivered_at").isNotNull())
        .groupBy(
            "present.customer_id",
            month_start("present.order_date").alias("month"),
            datediff(to_utc_date("delivered_at"), "present.order_date").alias("days"),
        )
        .agg(count("*").alias("orders"))
    )
    window = Window.partitionBy("region", "month")
    histogram_df = (
        deliveries_df.join(
            customers.select("customer_id", "region"), "customer_id", "left"
        )
        .groupBy(coalesce_unknown("region"), "month", "days")
        .agg(*sum_columns("orders"))
        .withColumns(
            {
                "so_far": F.sum("orders").over(window.orderBy("days")),
                "all": F.sum("orders").over(window),
            }
        )
    )

    def compute_percentile(percent: int) -> Column:
        return F.min(when(col("so_far") * 100 >= col("all") * percent, col("days")))

    return histogram_df.groupBy("region", "month").agg(
        F.sum("orders").alias("delivered_orders"),
        safe_divide(F.sum(col("days") * col("orders")), F.sum("orders")).alias(
            "avg_days"
        ),
        compute_percentile(50).alias("median_days"),
        compute_percentile(90).alias("p90_days"),
        F.max("days").alias("max_days"),
    )


def open_order_aging(orders: DataFrame, report_date: date) -> DataFrame:
    """Aggregate in-progress orders and revenue by status and age band (week, month, quarter or older)."""
    age_band = bucketize(datediff(lit(report_date), "order_date"), _AGE_LIMITS, "older")
    return (
        orders.filter(col("status").isin(*IN_PROGRESS_STATUSES))
        .groupBy("status", age_band.alias("age_band"))
        .agg(
            count("*").alias("order_count"),
            revenue().alias("revenue"),
            F.min("order_date").alias("oldest_order_date"),
        )
    )


def order_backlog(changes: DataFrame) -> DataFrame:
    """Return order count and revenue per open status, using the data ingested by the end of each UTC day."""
    end_of_day_df = scd.latest(
        changes.withColumn("day", to_utc_date("_ingested_at")),
        ["order_id", "day"],
        ORDERS.precedence,
    )
    deltas_df = scd.compute_state_deltas(
        end_of_day_df, ["order_id"], ["status", "total_amount"], "day"
    )
    net_changes_df = fill_missing_series(
        deltas_df.groupBy("day", "status").agg(*_net_change_aggregates()),
        "day",
        "status",
        IN_PROGRESS_STATUSES,
    )
    filled_df = fill_missing_periods(
        net_changes_df, "day", unit="day", series=["status"]
    )
    return _with_running_totals(filled_df, series="status", period="day")


def revenue_as_reported(changes: DataFrame) -> DataFrame:
    """Return each order month's order count and revenue as of the end of every UTC month in which they changed.

    Late-arriving and corrected orders restate previously reported months. The latest row for each order
    month holds its current totals.
    """
    month_cols = {
        "order_month": month_start("order_date"),
        "reported_month": month_start(to_utc_date("_ingested_at")),
    }
    end_of_month_df = scd.latest(
        changes.withColumns(month_cols),
        ["order_id", "reported_month"],
        ORDERS.precedence,
    )
    revisions_df = (
        scd.compute_state_deltas(
            end_of_month_df,
            ["order_id"],
            ["order_month", "total_amount"],
            "reported_month",
        )
        .groupBy(*month_cols)
        .agg(*_net_change_aggregates())
        .filter("order_change <> 0 OR revenue_change <> 0")
    )
    return _with_running_totals(
        revisions_df, series="order_month", period="reported_month"
    )


def _net_change_aggregates() -> list[Column]:
    return [
        F.sum("sign").alias("order_change"),
        revenue(col("sign") * col("total_amount")).alias("revenue_change"),
    ]


def _with_running_totals(
    net_changes_df: DataFrame, series: str, period: str
) -> DataFrame:
    cumulative_window = Window.partitionBy(series).orderBy(period)
    order_count = F.sum("order_change").over(cumulative_window)
    total_revenue = F.sum("revenue_change").over(cumulative_window)
    return net_changes_df.withColumns(
        {"order_count": order_count, "revenue": total_revenue.cast(REVENUE)}
    )
