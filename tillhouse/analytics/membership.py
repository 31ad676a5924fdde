"""Membership analytics based on customer change history.

`customer_changes` holds silver customer rows, including duplicates.
"""

from datetime import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, count_if, max_by, when

from tillhouse.domain import CUSTOMERS, MEMBERSHIP_LEVELS, ORDERS
from tillhouse.functions.categories import membership_tier_rank, coalesce_unknown
from tillhouse.functions.dates import month_start, to_utc_date
from tillhouse.functions.measures import revenue, sum_columns
from tillhouse.operators import scd
from tillhouse.operators.joins import as_of_lookup
from tillhouse.operators.periods import fill_missing_periods, fill_missing_series
from tillhouse.operators.timelines import annotate, needs_slicing, previous_value


def customers_as_of(customer_changes: DataFrame, as_of: datetime) -> DataFrame:
    """Return a point-in-time snapshot of customers at `as_of`, with each customer's current membership level."""
    states = customer_changes.groupBy("customer_id").agg(
        scd.max_precedence(CUSTOMERS.precedence, col("_ingested_at") <= as_of).alias(
            "past"
        ),
        scd.max_precedence(CUSTOMERS.precedence).alias("present"),
    )
    return states.filter(col("past").isNotNull()).select(
        "customer_id",
        *(f"past.{name}" for name in CUSTOMERS.attributes),
        col("past._ingested_at").alias("valid_from"),
        col("present.membership_level").alias("current_level"),
    )


def membership_transitions(customer_changes: DataFrame) -> DataFrame:
    """Count upgrades and downgrades for each pair of levels, by the UTC month in which they took effect."""
    versions = scd.deduplicate_versions(
        customer_changes, ["customer_id"], CUSTOMERS.precedence
    )
    lags = {"from_level": previous_value(col("membership_level"))}
    transitions = annotate(
        versions,
        ["customer_id"],
        ["_ingested_at"],
        lags,
        long=needs_slicing(customer_changes),
    ).select(
        "customer_id",
        month_start(to_utc_date("_ingested_at")).alias("month"),
        "from_level",
        col("membership_level").alias("to_level"),
    )
    is_upgrade = membership_tier_rank(col("to_level")) > membership_tier_rank(
        col("from_level")
    )
    return (
        transitions.filter(col("from_level") != col("to_level"))
        .withColumn("direction", when(is_upgrade, "upgrade").otherwise("downgrade"))
        .groupBy("month", "from_level", "to_level", "direction")
        .agg(
            count("*").alias("change_count"),
            count_distinct("customer_id").alias("customer_count"),
        )
    )


def membership_month_end(customer_changes: DataFrame) -> DataFrame:
    """Return the month-end member count, new customers and net change for each level and UTC month."""
    with_month = customer_changes.withColumn(
        "month", month_start(to_utc_date("_ingested_at"))
    )
    month_end_states = scd.latest(
        with_month, ["customer_id", "month"], CUSTOMERS.precedence
    )
    net_changes = (
        scd.compute_state_deltas(
            month_end_states, ["customer_id"], ["membership_level"], "month"
        )
        .groupBy("month", "membership_level")
        .agg(
            count_if("is_first").alias("new_customers"),
            F.sum("sign").alias("net_change"),
        )
    )
    all_levels = fill_missing_series(
        net_changes, "month", "membership_level", MEMBERSHIP_LEVELS
    )
    member_count = F.sum("net_change").over(
        Window.partitionBy("membership_level").orderBy("month")
    )
    return fill_missing_periods(
        all_levels, "month", unit="month", series=["membership_level"]
    ).select(
        "month",
        "membership_level",
        member_count.alias("customer_count"),
        "new_customers",
        "net_change",
    )


def revenue_by_tier_at_order(
    customer_changes: DataFrame, order_changes: DataFrame
) -> DataFrame:
    """Aggregate monthly orders and revenue by membership level at the order's first ingestion and by current level.

    `order_changes` holds silver order rows. Each order is counted once, using its latest customer, date and amount.
    """
    orders_by_ingest_time = (
        order_changes.groupBy("order_id")
        .agg(
            scd.max_precedence(ORDERS.precedence).alias("present"),
            F.min("_ingested_at").alias("came_in_at"),
        )
        .groupBy(
            "present.customer_id",
            "came_in_at",
            month_start("present.order_date").alias("month"),
        )
        .agg(
            count("*").alias("order_count"),
            revenue("present.total_amount").alias("revenue"),
        )
    )
    levels = scd.deduplicate_versions(
        customer_changes, ["customer_id"], CUSTOMERS.precedence
    ).withColumnsRenamed(
        {"_ingested_at": scd.START_AT, "membership_level": "level_at_order"}
    )
    current_levels = levels.groupBy("customer_id").agg(
        max_by("level_at_order", scd.START_AT).alias("current_level")
    )
    aggregates = [*sum_columns("order_count"), revenue("revenue").alias("revenue")]

    use_slicing = needs_slicing(
        customer_changes.select("_ingested_at").union(
            order_changes.select("_ingested_at")
        )
    )
    attributed = as_of_lookup(
        orders_by_ingest_time,
        levels,
        ["customer_id"],
        "came_in_at",
        ["level_at_order"],
        long=use_slicing,
    )
    if use_slicing:
        # Pre-aggregate to avoid skew in the next join: a hot customer key still has one row per ingest timestamp.
        attributed = attributed.groupBy("customer_id", "month", "level_at_order").agg(
            *aggregates
        )
    return (
        attributed.join(current_levels, "customer_id", "left")
        .groupBy(
            "month",
            coalesce_unknown("level_at_order"),
            coalesce_unknown("current_level"),
        )
        .agg(*aggregates)
    )
