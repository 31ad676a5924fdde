"""Risk scoring for order cancellations and returns."""

import math
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import avg, col, count_if, log1p, weekday

from tillhouse.domain import AT_RISK_STATUSES, MEMBERSHIP_LEVELS
from tillhouse.functions.categories import translate
from tillhouse.models.logistic import fit_logistic_regression
from tillhouse.operators.joins import lookup
from tillhouse.scratch import materialize

_PRIOR_WEIGHT = 40.0
_SATURDAY = 5


def score_order_risk(
    customers: DataFrame, orders: DataFrame, cutoff: date
) -> DataFrame:
    """Train on orders dated before `cutoff`, and compute a `risk_score` for each order on or after it.

    The baseline is the smoothed at-risk rate of the order's value tier. A regularized logistic regression adjusts it
    for the amount relative to the tier, the buyer's membership level and whether the order was placed on a weekend.
    `at_risk` is the observed outcome of a scored order and does not affect any score.
    """
    order_facts = orders.select(
        "order_id",
        "customer_id",
        "order_date",
        "order_value_tier",
        log1p("total_amount").alias("log_amount"),
        col("status").isin(*AT_RISK_STATUSES).alias("at_risk"),
    )
    membership_levels = customers.select("customer_id", "membership_level")
    examples = materialize(
        lookup(order_facts, membership_levels, ["customer_id"]).drop("customer_id"),
        "order-risk",
    )
    training = examples.filter(col("order_date") < cutoff)

    tier = col("order_value_tier")
    odds = (count_if("at_risk") + 1) / (count_if(~col("at_risk")) + 1)
    tier_stats = (
        training.groupBy(tier.alias("name"))
        .agg(odds.alias("odds"), avg("log_amount").alias("mean"))
        .collect()
    )
    tier_log_odds = translate(
        tier, {row.name: math.log(row.odds) for row in tier_stats}, 0.0
    )
    features = [
        col("log_amount")
        - translate(
            tier, {row.name: row.mean for row in tier_stats}, col("log_amount")
        ),
        weekday("order_date") >= _SATURDAY,
        *(col("membership_level").eqNullSafe(level) for level in MEMBERSHIP_LEVELS),
    ]
    risk_score = fit_logistic_regression(
        training, col("at_risk"), features, _PRIOR_WEIGHT, tier_log_odds
    )
    return examples.filter(col("order_date") >= cutoff).select(
        "order_id", "at_risk", risk_score.alias("risk_score")
    )
