"""Customer churn prediction."""

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_max,
    broadcast,
    col,
    collect_list,
    count,
    count_if,
    datediff,
    least,
    lit,
    log1p,
    percentile,
    sort_array,
    struct,
    when,
)

from tillhouse.models.logistic import fit_logistic_regression
from tillhouse.scratch import materialize, release

_PRIOR_WEIGHT = 4.0

# Daily orders up to this multiple of the rolling median count as habitual. The median's window has the radius below.
_SEASONAL_SWING = 3
_WINDOW_RADIUS_DAYS = 14


def score_churn(orders: DataFrame, cutoff: date, horizon_days: int = 90) -> DataFrame:
    """Compute a `churn_score` for each buyer with an order before `cutoff`.

    The score is the probability of no order in the `horizon_days` starting at `cutoff`. The model is trained as of one
    horizon earlier, so all labels are known by the cutoff. Features use fixed lookback windows, which keeps them
    comparable between training and scoring as the history grows.

    A one-off sale would make nearly every buyer look loyal. Each order is therefore weighted by the probability that
    it is habitual, and features and labels are expected values under those probabilities. `churned` is the observed
    outcome and does not affect any score.
    """
    age = datediff(lit(cutoff), "order_date")
    daily_orders = materialize(
        orders.groupBy("customer_id", age.alias("age")).agg(count("*").alias("orders")),
        "churn",
    )
    is_past = col("age") > 0
    # Each buyer's array is bounded by one entry per calendar day.
    order_history = sort_array(
        collect_list(when(is_past, struct("age", "orders", "habitual"))), asc=False
    )
    histories = (
        daily_orders.join(
            broadcast(_daily_habitual_shares(daily_orders.filter(is_past))),
            "age",
            "left",
        )
        .groupBy("customer_id")
        .agg(
            F.sum(when(is_past, col("orders"))).alias("order_count"),
            F.min(when(is_past, col("age"))).alias("recency_days"),
            (count_if(col("age").between(1 - horizon_days, 0)) == 0).alias("churned"),
            order_history.alias("past"),
        )
        .filter(col("order_count") > 0)
    )
    snapshots = {
        "earlier": _build_buyer_features(horizon_days, horizon_days),
        "at_cutoff": _build_buyer_features(0, horizon_days),
    }
    buyers = materialize(histories.withColumns(snapshots).drop("past"), "churn")
    release(daily_orders)
    features = [
        col("idle_days") / horizon_days,
        log1p("orders_last_period"),
        log1p("orders_last_two_periods"),
    ]
    churn_score = fit_logistic_regression(
        buyers.select("earlier.*").filter("is_buyer"),
        col("lapsed"),
        features,
        _PRIOR_WEIGHT,
    )
    scored = buyers.select("*", "at_cutoff.*").withColumn("churn_score", churn_score)
    return scored.select(
        "customer_id", "order_count", "recency_days", "churned", "churn_score"
    )


def _daily_habitual_shares(daily_orders: DataFrame) -> DataFrame:
    """Return the `habitual` share of each day's orders, keyed by `age`.

    The unpartitioned window and the result are both bounded by one row per calendar day.
    """
    rolling_window = Window.orderBy("age").rowsBetween(
        -_WINDOW_RADIUS_DAYS, _WINDOW_RADIUS_DAYS
    )
    daily_totals = daily_orders.groupBy("age").agg(F.sum("orders").alias("orders"))
    share = (
        _SEASONAL_SWING * percentile("orders", 0.5).over(rolling_window) / col("orders")
    )
    return daily_totals.select("age", least(share, lit(1.0)).alias("habitual"))


def _build_buyer_features(offset_days: int, horizon_days: int) -> Column:
    """Build a struct of features and the soft label `lapsed` from `past`, as of `offset_days` before the cutoff."""

    def filter_history(min_age: int, max_age: int) -> Column:
        return F.filter(
            "past", lambda day: (day["age"] - offset_days).between(min_age, max_age)
        )

    def prob_no_habitual_order(day: Column) -> Column:
        return F.pow(1 - day["habitual"], day["orders"])

    def update_idle_days(idle_days: Column, day: Column) -> Column:
        return prob_no_habitual_order(day) * idle_days + (
            1 - prob_no_habitual_order(day)
        ) * (day["age"] - offset_days)

    def sum_habitual_orders(lookback_days: int) -> Column:
        return aggregate(
            filter_history(1, lookback_days),
            lit(0.0),
            lambda acc, day: acc + day["orders"] * day["habitual"],
        )

    lapse_probability = aggregate(
        filter_history(1 - horizon_days, 0),
        lit(1.0),
        lambda acc, day: acc * prob_no_habitual_order(day),
    )
    return struct(
        (array_max("past.age") > offset_days).alias("is_buyer"),
        aggregate(
            filter_history(1, 2 * horizon_days),
            lit(2.0 * horizon_days),
            update_idle_days,
        ).alias("idle_days"),
        sum_habitual_orders(horizon_days).alias("orders_last_period"),
        sum_habitual_orders(2 * horizon_days).alias("orders_last_two_periods"),
        lapse_probability.alias("lapsed"),
    )
