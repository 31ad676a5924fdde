"""Tests for the physical plan properties that determine whether a job scales to a large cluster."""

import re

import pytest

from tillhouse.analytics import queries as analytics
from tillhouse.domain import ORDERS
from tillhouse.quality import queries as audits
from tillhouse.sources.extract import Extract


def get_physical_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(scope="module")
def large(spark):
    """Return a session with auto-broadcast joins disabled, to mimic planning for large tables."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.maxMetadataStringLength", "10000")
    return session


@pytest.mark.parametrize(
    "query",
    [
        analytics.tier_item_metrics,
        analytics.customer_lifetime_value,
        analytics.customer_rfm_scores,
        analytics.revenue_by_tier_at_order,
        analytics.membership_month_end,
        analytics.top_products_by_region,
        analytics.region_tier_sales_cube,
        analytics.rolling_revenue,
        analytics.forecast_backtest,
        audits.membership_distribution,
        audits.ingest_file_audit,
    ],
)
def test_plan_has_no_cartesian_joins_or_python_udfs(large, small_extract, query):
    assert not re.search(
        "Cartesian|NestedLoop|Python|Pandas",
        get_physical_plan(query(large, small_extract)),
    )


@pytest.mark.parametrize("query", [analytics.customer_lifetime_value])
def test_ranking_shuffles_only_partial_aggregates_to_single_partition(
    large, small_extract, query
):
    exchange_inputs = re.findall(
        "SinglePartition.*\n(.*)", get_physical_plan(query(large, small_extract))
    )
    assert all(
        "HashAggregate(keys=[], functions=[partial_" in node for node in exchange_inputs
    )


def test_current_state_shuffles_once_after_filter_pushdown_and_partial_dedup(
    large, small_extract
):
    plan = get_physical_plan(Extract(large, small_extract).current(ORDERS))
    _, before_shuffle = plan.split("Exchange")
    assert re.search("WindowGroupLimit.*Partial", before_shuffle)
    assert re.search(
        r"PushedFilters: .*IsNull\(_rescued_data\).*GreaterThan\(total_amount,0.0\)",
        before_shuffle,
    )
    assert "_file_size_bytes" not in plan


@pytest.mark.parametrize(
    "query", [audits.rescued_orders_recovery, audits.json_schema_inference]
)
def test_each_scanned_line_is_parsed_once(large, small_extract, query):
    plan = get_physical_plan(query(large, small_extract))
    assert plan.count("from_json") == plan.count("FileScan")
