"""Tests for historical reports, using hand-computed cases."""

from datetime import date

import pytest

from tests.support import create_df, collect_rows, get_run_timestamp, silver
from tillhouse.analytics import fulfilment, products
from tillhouse.domain import CUSTOMERS, LINE_ITEMS, ORDERS
from tillhouse.models.repurchase import repurchase_curves
from tillhouse.sources.extract import CATALOG_SCHEMA


def records(spark, entity, columns, *rows):
    return silver(
        spark, entity, *(dict(zip(columns.split(), row, strict=True)) for row in rows)
    )


def test_order_backlog_uses_end_of_day_order_state(spark):
    changes = records(
        spark,
        ORDERS,
        "order_id status total_amount _ingested_at",
        ("O1", "Pending", 10.0, get_run_timestamp(0)),
        ("O2", "Pending", 20.0, get_run_timestamp(0)),
        ("O2", "Shipped", 25.0, get_run_timestamp(0.5)),
        ("O1", "Shipped", 10.0, get_run_timestamp(2)),
        ("O2", "Delivered", 25.0, get_run_timestamp(3)),
    )
    backlog = collect_rows(
        fulfilment.order_backlog(changes), "day", "status", "order_count", "revenue"
    )
    assert len(backlog) == 4 * 3
    assert sorted((day.day, *rest) for day, *rest in backlog if rest[1:] != [0, 0]) == [
        (1, "Pending", 1, 10),
        (1, "Shipped", 1, 25),
        (2, "Pending", 1, 10),
        (2, "Shipped", 1, 25),
        (3, "Shipped", 2, 35),
        (4, "Shipped", 1, 10),
    ]


def test_late_corrected_and_redated_orders_restate_monthly_revenue(spark):
    changes = records(
        spark,
        ORDERS,
        "order_id order_date total_amount _ingested_at",
        ("O1", date(2025, 6, 1), 99.0, get_run_timestamp(0)),
        ("O1", date(2025, 6, 1), 10.0, get_run_timestamp(5)),
        ("O2", date(2025, 6, 30), 20.0, get_run_timestamp(31)),
        ("O1", date(2025, 6, 1), 12.0, get_run_timestamp(32)),
        ("O2", date(2025, 7, 1), 20.0, get_run_timestamp(65)),
        ("O1", date(2025, 6, 1), 12.0, get_run_timestamp(100)),
    )
    revisions = collect_rows(fulfilment.revenue_as_reported(changes))
    assert sorted(
        (ordered.month, reported.month, *metrics)
        for ordered, reported, *metrics in revisions
    ) == [
        (6, 6, 1, 10, 1, 10),
        (6, 7, 1, 22, 2, 32),
        (6, 8, -1, -20, 1, 12),
        (7, 8, 1, 20, 1, 20),
    ]


def test_revenue_bridge_starts_at_second_month_and_reconciles(spark):
    orders = records(
        spark,
        ORDERS,
        "order_id order_date",
        *((f"O{n}", date(2025, n, 9)) for n in (5, 6, 7)),
    )
    line_items = records(
        spark,
        LINE_ITEMS,
        "order_id product_name quantity unit_price",
        ("O5", "Lamp", 2, 10.0),
        ("O5", "Rug", 1, 50.0),
        ("O6", "Lamp", 3, 12.0),
        ("O6", "Vase", 1, 7.0),
        ("O6", "Unlisted", 1, 1.0),
        ("O7", "Lamp", 9, 9.0),
    )
    catalog = create_df(
        spark,
        CATALOG_SCHEMA,
        [(name, "Home", 10.0) for name in ("Lamp", "Rug", "Vase")],
    )
    assert sorted(
        collect_rows(
            products.product_revenue_bridge(
                orders, line_items, catalog, date(2025, 7, 20)
            )
        )
    ) == [
        (date(2025, 6, 1), "Home", 70, 10, 6, 7, -50, 43),
        (date(2025, 6, 1), "Unknown", 0, 0, 0, 1, 0, 1),
    ]


def test_repurchase_curves_include_censored_intervals(spark):
    order_days = {"C1": [1, 1, 3, 8], "C2": [2], "C3": [10, 11]}
    purchases = [
        (customer_id, date(2025, 6, day))
        for customer_id in order_days
        for day in order_days[customer_id]
    ]
    customers = records(
        spark, CUSTOMERS, "customer_id", *((customer_id,) for customer_id in order_days)
    )
    orders = records(spark, ORDERS, "customer_id order_date", *purchases)
    curves = repurchase_curves(customers, orders, date(2025, 6, 11))
    # Two intervals end in a repurchase, after 2 and 5 days. Three are right-censored, at 0, 2 and 8 days.
    assert sorted(collect_rows(curves)) == [
        ("Gold", 2, 4, 1, pytest.approx(1 / 4)),
        ("Gold", 5, 2, 1, pytest.approx(5 / 8)),
    ]
