"""Aggregates over current state, maintained incrementally from change streams.

A streaming aggregation cannot retract rows, but a new order version must replace the old one's contribution.
Each batch therefore looks up the stored state for its keys and applies the delta (new minus old) to the totals.
Totals are never fully recomputed. The state is clustered by key, so the lookup skips row groups
outside the batch's keys or key ranges.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, struct

from tillhouse.domain import CUSTOMERS, ORDERS
from tillhouse.functions.measures import revenue, revenue_bucket_aggregates
from tillhouse.functions.numbers import coalesce_zero
from tillhouse.operators.frames import cached, union_all
from tillhouse.sources.tables import Batch, Table
from tillhouse.streaming.runner import (
    BatchListener,
    run_available_batches,
    log_batch,
    state_table,
)
from tillhouse.streaming.upserts import order_transition

_ORDER_STATE_COLUMNS = [ORDERS.key, *ORDERS.precedence]


def maintain_daily_sales(
    changes: DataFrame, table: Table, on_stored: BatchListener = log_batch
) -> None:
    """Maintain order counts and revenue buckets per order date from a stream of silver order rows."""
    order_state = state_table(table, "orders", [ORDERS.key])

    def aggregate_by_date(orders: DataFrame) -> DataFrame:
        return orders.groupBy("order_date").agg(
            count("*").alias("total_orders"),
            revenue().alias("total_revenue"),
            *revenue_bucket_aggregates(),
        )

    def write_batch(batch_df: DataFrame, batch: Batch) -> None:
        with order_transition(order_state, batch_df) as (old_orders, new_orders):
            deltas = _compute_deltas(
                aggregate_by_date(new_orders),
                aggregate_by_date(old_orders),
                ["order_date"],
            )
            _apply_deltas(table, deltas, ["order_date"], "total_orders", batch)
            order_state.replace(new_orders.select(ORDERS.key), new_orders, batch)

    run_available_batches(
        changes.select(*_ORDER_STATE_COLUMNS), table, write_batch, on_stored
    )


def maintain_membership_revenue(
    customer_changes: DataFrame,
    order_changes: DataFrame,
    table: Table,
    on_stored: BatchListener = log_batch,
) -> None:
    """Maintain customer counts, order counts and revenue per membership level and region from both silver streams.

    The state holds one account row per buyer, with their latest profile and order totals, so a segment
    change updates a single account regardless of its order count. An account with a null profile holds
    orders that arrived before the customer record, and is excluded from the totals until that record arrives.
    """
    order_state = state_table(table, "orders", [ORDERS.key])
    account_state = state_table(table, "accounts", [CUSTOMERS.key])
    segment_keys = ["membership_level", "region"]

    def aggregate_by_customer(orders: DataFrame) -> DataFrame:
        return orders.groupBy("customer_id").agg(
            count("*").alias("orders"), revenue().alias("spent")
        )

    def merge_accounts(account_rows: DataFrame) -> DataFrame:
        return account_rows.groupBy("customer_id").agg(
            F.max("profile").alias("profile"),
            coalesce_zero(F.sum("orders")).alias("orders"),
            coalesce_zero(revenue("spent")).alias("spent"),
        )

    def aggregate_by_segment(accounts: DataFrame) -> DataFrame:
        known_customers = accounts.filter(col("profile").isNotNull()).select(
            "profile.*", "orders", "spent"
        )
        return known_customers.groupBy(*segment_keys).agg(
            count("*").alias("total_customers"),
            F.sum("orders").alias("total_orders"),
            revenue("spent").alias("total_revenue"),
        )

    def write_batch(batch_df: DataFrame, batch: Batch) -> None:
        order_rows = batch_df.filter(col("profile").isNull()).select(
            *_ORDER_STATE_COLUMNS
        )
        profiles = batch_df.filter(col("profile").isNotNull()).select(
            "customer_id", "profile"
        )
        with (
            cached(batch_df),
            order_transition(order_state, order_rows) as (old_orders, new_orders),
        ):
            customer_deltas = _compute_deltas(
                aggregate_by_customer(new_orders),
                aggregate_by_customer(old_orders),
                ["customer_id"],
            )
            with (
                cached(
                    union_all([profiles, customer_deltas], fill_missing=True)
                ) as account_updates,
                cached(
                    account_state.matching(account_updates, ["customer_id"])
                ) as old_accounts,
                cached(
                    merge_accounts(old_accounts.union(account_updates))
                ) as new_accounts,
            ):
                segment_deltas = _compute_deltas(
                    aggregate_by_segment(new_accounts),
                    aggregate_by_segment(old_accounts),
                    segment_keys,
                )
                _apply_deltas(
                    table, segment_deltas, segment_keys, "total_customers", batch
                )
                account_state.replace(
                    new_accounts.select("customer_id"), new_accounts, batch
                )
            order_state.replace(new_orders.select(ORDERS.key), new_orders, batch)

    profile_changes = customer_changes.select(
        "customer_id", struct(*CUSTOMERS.precedence).alias("profile")
    )
    all_changes = union_all(
        [profile_changes, order_changes.select(*_ORDER_STATE_COLUMNS)],
        fill_missing=True,
    )
    run_available_batches(all_changes, table, write_batch, on_stored)


def _compute_deltas(new: DataFrame, old: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Union the new measures with the negated old ones, so that summing by key gives the net change."""
    return new.union(
        old.withColumns({name: -col(name) for name in old.columns if name not in keys})
    )


def _apply_deltas(
    table: Table,
    deltas: DataFrame,
    keys: Sequence[str],
    count_column: str,
    batch: Batch,
) -> None:
    """Add the deltas to each key's stored measures, and delete keys whose `count_column` falls to zero."""
    measures = [
        F.sum(field.name).cast(field.dataType).alias(field.name)
        for field in deltas.schema
        if field.name not in keys
    ]
    table.merge(
        deltas,
        keys,
        lambda df: df.groupBy(*keys).agg(*measures).filter(col(count_column) > 0),
        batch,
    )
