"""Expected delivered revenue from open orders, modelling order status as an absorbing Markov chain."""

from collections.abc import Mapping

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, lit

from tillhouse.domain import IN_PROGRESS_STATUSES, ORDER_STATUSES, ORDERS
from tillhouse.functions.categories import translate
from tillhouse.functions.measures import revenue
from tillhouse.functions.numbers import coalesce_zero
from tillhouse.operators import scd
from tillhouse.operators.timelines import annotate, next_value, needs_slicing
from tillhouse.scratch import materialize


def compute_delivery_probabilities(
    transition_counts: Mapping[tuple[str, str], int],
) -> dict[str, float]:
    """Return the probability of reaching Delivered from each open status, given (from, to) transition counts.

    Statuses with no path to Delivered get probability zero. Excluding them keeps the linear system solvable even when
    orders only cycle between open statuses.
    """
    deliverable_statuses = ["Delivered"]
    for target in deliverable_statuses:
        deliverable_statuses += [
            status
            for status in IN_PROGRESS_STATUSES
            if status not in deliverable_statuses
            and transition_counts.get((status, target))
        ]
    transition_matrix = np.zeros((len(deliverable_statuses), len(deliverable_statuses)))
    for row, status in enumerate(deliverable_statuses[1:], start=1):
        outgoing_count = sum(
            count
            for (source, _), count in transition_counts.items()
            if source == status
        )
        transition_matrix[row] = [
            transition_counts.get((status, target), 0) / outgoing_count
            for target in deliverable_statuses
        ]
    identity = np.eye(len(deliverable_statuses))
    probabilities = dict(
        zip(
            deliverable_statuses,
            np.linalg.solve(identity - transition_matrix, identity[0]).tolist(),
            strict=True,
        )
    )
    return {status: probabilities.get(status, 0.0) for status in IN_PROGRESS_STATUSES}


def open_revenue_outlook(changes: DataFrame) -> DataFrame:
    """Return the current order count, revenue and expected delivered revenue for each open status.

    The silver order records are aggregated to a few dozen status pairs, from which the probabilities are computed.
    """
    versions = scd.deduplicate_versions(changes, ["order_id"], ORDERS.precedence)
    window_columns = {"next_status": next_value(col("status"))}
    is_transition = col("next_status").isin(*ORDER_STATUSES) & (
        col("next_status") != col("status")
    )
    is_latest = col("next_status").isNull()
    status_pairs = materialize(
        annotate(
            versions,
            ["order_id"],
            ["_ingested_at"],
            window_columns,
            long=needs_slicing(changes),
        )
        .filter(col("status").isin(*IN_PROGRESS_STATUSES) & (is_latest | is_transition))
        .groupBy("status", "next_status")
        .agg(F.count("*").alias("orders"), revenue().alias("revenue")),
        "status-pairs",
    )
    probabilities = compute_delivery_probabilities(
        {
            (row.status, row.next_status): row.orders
            for row in status_pairs.filter(is_transition).collect()
        }
    )
    delivery_probability = translate(col("status"), probabilities)
    statuses = versions.sparkSession.range(1).select(
        explode(lit(list(IN_PROGRESS_STATUSES))).alias("status")
    )
    return statuses.join(status_pairs.filter(is_latest), "status", "left").select(
        "status",
        coalesce_zero("orders").alias("order_count"),
        coalesce_zero("revenue").alias("open_revenue"),
        delivery_probability.alias("delivery_chance"),
        (coalesce_zero("revenue") * delivery_probability).alias("expected_revenue"),
    )
