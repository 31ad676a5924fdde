"""Tests for models and estimates, using brute-force references or accuracy on held-out data."""

from collections import defaultdict
from datetime import timedelta
from itertools import combinations

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, date_sub, format_string, lit, when

from tests.support import assert_same_rows, run_reference_query, collect_rows, silver
from tillhouse.defaults import CHURN_CUTOFF, REPORT_DATE, TRAINING_CUTOFF
from tillhouse.domain import CUSTOMERS, LINE_ITEMS, ORDERS
from tillhouse.models import baskets, churn, order_risk, outlook, queries, segments
from tillhouse.sources.extract import Extract

on_both_extracts = pytest.mark.parametrize(
    "extract", ["medium_extract", "awkward_extract"], indirect=True
)


@pytest.fixture
def extract(request):
    return request.getfixturevalue(request.param)


def table(extract, name):
    return run_reference_query(extract, name).to_pandas()


def result(query, spark, extract):
    return query(spark, extract).toArrow().to_pandas()


def log_loss(labels, probabilities):
    return -np.mean(np.log(np.where(labels, probabilities, 1 - probabilities)))


def roc_auc(labels, scores):
    positives = labels.sum()
    return (scores.rank()[labels].sum() - positives * (positives + 1) / 2) / (
        positives * (~labels).sum()
    )


def test_order_risk_has_no_target_leakage(spark, small_extract):
    customers, orders = map(Extract(spark, small_extract).current, (CUSTOMERS, ORDERS))
    masked_status = when(col("order_date") < TRAINING_CUTOFF, col("status")).otherwise(
        "Cancelled"
    )
    assert_same_rows(
        order_risk.score_order_risk(customers, orders, TRAINING_CUTOFF).drop("at_risk"),
        order_risk.score_order_risk(
            customers, orders.withColumn("status", masked_status), TRAINING_CUTOFF
        ).drop("at_risk"),
    )


@pytest.mark.parametrize("training_orders", [0, 3])
def test_order_risk_handles_empty_or_single_class_training_data(spark, training_orders):
    training_rows = [{"order_id": f"T{n}"} for n in range(training_orders)]
    orders = silver(spark, ORDERS, *training_rows, {"order_date": REPORT_DATE})
    [scored] = order_risk.score_order_risk(
        silver(spark, CUSTOMERS), orders, TRAINING_CUTOFF
    ).collect()
    assert scored.risk_score == pytest.approx(1 / (training_orders + 2), abs=0.03)


@pytest.mark.parametrize("event", ["slow start", "sale to all", "sale to some"])
def test_churn_maintains_auc_and_calibration_with_uneven_order_volume(
    spark, medium_extract, event
):
    orders = (
        Extract(spark, medium_extract)
        .current(ORDERS)
        .select("customer_id", "order_date")
    )
    promo_orders = orders.where(col("order_date") < CHURN_CUTOFF).withColumn(
        "order_date", lit(CHURN_CUTOFF - timedelta(9))
    )
    early_date = date_sub(
        lit(orders.agg(F.min("order_date")).first()[0]), col("id").cast("int") + 1
    )
    extra_orders = {
        "slow start": spark.range(300).select(
            format_string("early-%d", "id"), early_date
        ),
        "sale to all": promo_orders,
        "sale to some": promo_orders.where(F.hash("customer_id") % 3 == 0),
    }
    scored = (
        churn.score_churn(orders.union(extra_orders[event]), CHURN_CUTOFF)
        .toArrow()
        .to_pandas()
    )
    model_auc, recency_auc = (
        roc_auc(scored.churned, scored[name])
        for name in ("churn_score", "recency_days")
    )
    assert model_auc > max(recency_auc - 0.02, 0.8)
    assert scored.churn_score.mean() == pytest.approx(scored.churned.mean(), abs=0.1)


def test_churn_scores_ignore_orders_on_or_after_cutoff(spark, small_extract):
    orders = Extract(spark, small_extract).current(ORDERS)
    assert_same_rows(
        churn.score_churn(orders, CHURN_CUTOFF).drop("churned"),
        churn.score_churn(
            orders.where(col("order_date") < CHURN_CUTOFF), CHURN_CUTOFF
        ).drop("churned"),
    )


def test_identical_buyers_get_same_segment(spark):
    orders = silver(
        spark,
        ORDERS,
        *({"order_id": f"O{n}", "customer_id": f"C{n}"} for n in range(7)),
    )
    assert (
        collect_rows(segments.segment_buyers(orders, REPORT_DATE, seed=1), "segment")
        == [(1,)] * 7
    )


def get_purchased_products(extract, *, before_cutoff):
    products = defaultdict(set)
    for line_item in (
        table(extract, "sales_line_fact")
        .dropna(subset=["category", "order_date"])
        .itertuples()
    ):
        if (line_item.order_date < TRAINING_CUTOFF) == before_cutoff:
            products[line_item.customer_id].add(line_item.product_name)
    return products


def test_frequent_product_sets_min_support_is_inclusive(spark):
    transactions = ["abcd"] * 5 + ["xy"] * 4 + ["x", "y", "aa"]
    line_items = [
        {"order_id": f"O{n}", "product_name": name}
        for n, basket in enumerate(transactions)
        for name in basket
    ]
    itemsets = collect_rows(
        baskets.frequent_product_sets(silver(spark, LINE_ITEMS, *line_items)),
        "products",
        "order_count",
    )
    assert sorted(itemsets) == sorted(
        (list(names), 5) for size in (2, 3, 4) for names in combinations("abcd", size)
    )


def test_delivery_probability_is_zero_for_closed_cycles_or_no_transitions():
    cycle = {("Processing", "Shipped"): 1, ("Shipped", "Processing"): 1}
    transitions = cycle | {("Pending", "Shipped"): 3, ("Pending", "Delivered"): 1}
    assert outlook.compute_delivery_probabilities(transitions) == {
        "Pending": 0.25,
        "Processing": 0.0,
        "Shipped": 0.0,
    }
    assert set(outlook.compute_delivery_probabilities({}).values()) == {0.0}
