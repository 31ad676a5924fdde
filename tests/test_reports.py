"""Tests for aggregates and reports, covering hand-computed cases and sort order."""

import math
from datetime import date
from decimal import Decimal

import pytest

from tests.support import bronze, create_df, collect_rows, silver
from tillhouse.analytics import forecast, marts, queries, reports
from tillhouse.domain import CUSTOMERS, LINE_ITEMS, MEMBERSHIP_LEVELS, ORDERS
from tillhouse.quality import recovery
from tillhouse.quality import queries as audits


def collect_forecast(spark, revenue_by_month):
    rows = [
        (date(2025, month, 15), Decimal(amount))
        for month, amount in revenue_by_month.items()
    ]
    daily_revenue = create_df(
        spark, "order_date date, total_revenue decimal(23,2)", rows
    )
    result = forecast.revenue_forecast(daily_revenue, report_date=date(2025, 12, 20))
    return collect_rows(result.filter("series_type = 'Forecast'"), "month", "revenue")


@pytest.mark.parametrize(
    ("revenues", "projected"),
    [
        ([100, 110, 121], [127.05, 139.76, 153.73]),
        ([999, 100, 200, 200, 200, 200, 200], [240.0, 288.0, 345.6]),
        ([0, 100], [None, None, None]),
    ],
)
def test_forecast_compounds_mean_growth_of_last_five_months(spark, revenues, projected):
    months = [date(2025, len(revenues) + step, 1) for step in (1, 2, 3)]
    assert collect_forecast(spark, dict(enumerate(revenues, start=1))) == list(
        zip(months, projected, strict=True)
    )


def test_forecast_handles_gaps_and_excludes_current_month(spark):
    assert collect_forecast(spark, {1: 1, 2: 100, 9: 200, 12: 5})[0] == (
        date(2025, 10, 1),
        400.0,
    )
    assert collect_forecast(spark, {11: 100, 12: 200}) == [(None, None)] * 3


def test_unknown_status_counts_in_totals_but_not_status_buckets(spark):
    [summary] = marts.daily_sales_summary(
        silver(spark, ORDERS, {"status": "Lost"})
    ).collect()
    assert (
        summary.total_orders,
        summary.total_revenue,
        summary.stddev_order_value,
    ) == (1, 30, None)
    assert set(summary[8:]) == {0}


def test_membership_metrics_avoids_join_fanout_and_keeps_levels_without_orders(spark):
    customers = silver(
        spark, CUSTOMERS, {}, {"customer_id": "C2", "membership_level": "Bronze"}
    )
    orders = silver(spark, ORDERS, {}, {"order_id": "O2", "customer_id": "stranger"})
    line_items = silver(
        spark, LINE_ITEMS, *({"line_item_id": f"L{n}"} for n in range(3))
    )
    assert collect_rows(
        reports.membership_data(marts.membership_metrics(customers, orders, line_items))
    ) == [
        ("Bronze", 1, 0, 0.0, None, None, None, None),
        ("Gold", 1, 1, 1.0, 30.0, 30.0, 0.0, 3.0),
    ]


def test_top_products_break_ties_by_name(spark):
    line_items = silver(
        spark,
        LINE_ITEMS,
        *({"product_name": name} for name in "bBa"),
        {"product_name": "z", "quantity": 2},
    )
    assert collect_rows(reports.top_products(line_items, 3), "product_name") == [
        ("z",),
        ("B",),
        ("a",),
    ]


def test_recovery_fills_only_null_fields_from_first_case_variant(spark):
    # The rescued values are synthetic.
    rescued_data = '{"order_date":"07/04/2025","Total_amount":"1.005"}'
    records = bronze(
        spark,
        ORDERS,
        {"order_date": None, "total_amount": None, "_rescued_data": rescued_data},
        {"status": None, "_rescued_data": '{"STATUS":7,"Status":"Shipped"}'},
        {"_rescued_data": '{"Status":"Shipped"}'},
    )
    assert collect_rows(
        recovery.recover_orders(records),
        "order_date",
        "total_amount",
        "status",
        "repaired_fields",
    ) == [(date(2025, 7, 4), Decimal("1.01"), "Delivered", "order_date,total_amount")]


@pytest.mark.parametrize(
    ("query", "sort_key"),
    [
        (queries.daily_trend, lambda row: row.order_date),
        (queries.monthly_breakdown, lambda row: row.month),
        (queries.revenue_forecast, lambda row: row.month),
        (queries.by_status, lambda row: -row.revenue),
        (queries.by_region, lambda row: -row.customer_count),
        (queries.order_tiers, lambda row: -row.order_count),
        (queries.top_products, lambda row: -row.total_revenue),
        (
            queries.membership_metrics,
            lambda row: MEMBERSHIP_LEVELS.index(row.membership_level),
        ),
        (
            audits.membership_distribution,
            lambda row: (row.membership_level is not None, row.membership_level),
        ),
    ],
)
def test_reports_are_sorted(spark, awkward_extract, query, sort_key):
    keys = [sort_key(row) for row in query(spark, awkward_extract).collect()]
    assert len(keys) > 1
    assert keys == sorted(keys)
