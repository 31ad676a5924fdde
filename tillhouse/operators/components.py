"""Connected components by alternating large-star and small-star steps.

Implements Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). The edge count never grows,
and a chain of n nodes converges in about log n iterations, compared with n for plain label propagation.
"""

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count,
    count_if,
    greatest,
    least,
    lit,
    stack,
    when,
)

from tillhouse.operators.joins import ROWS_PER_SLICE, lookup
from tillhouse.scratch import materialize, release

_LeftJoin = Callable[[DataFrame, DataFrame, list[str]], DataFrame]


def connected_components(
    links_df: DataFrame, rows_per_slice: int = ROWS_PER_SLICE
) -> DataFrame:
    """Map each linked `node` to its `root`, the smallest node in its component. Roots get no row of their own.

    Args:
        links_df: Two non-null columns of the same type. Direction, duplicates and self-loops are ignored.
        rows_per_slice: An iteration uses salted joins if any node's degree exceeds this threshold.
    """
    endpoint_cols = links_df.columns
    pairs_df = links_df.select(
        greatest(*endpoint_cols).alias("node"), least(*endpoint_cols).alias("root")
    )
    edges = materialize(pairs_df.filter("node <> root").distinct(), "components")
    while not (stats := _compute_graph_stats(edges)).is_star_forest:
        join = (
            partial(lookup, rows_per_slice=rows_per_slice)
            if stats.most_edges > rows_per_slice
            else _plain_join
        )
        for step in (_large_star, _small_star):
            previous_edges = edges
            edges = materialize(step(edges, join), "components")
            release(previous_edges)
    return edges


def _plain_join(left: DataFrame, right: DataFrame, keys: list[str]) -> DataFrame:
    return left.join(right, keys, "left")


def _large_star(edges: DataFrame, join: _LeftJoin) -> DataFrame:
    """Replace each edge's root with the smallest node that root points to, if any."""
    next_roots_df = edges.groupBy("node").agg(F.min("root")).toDF("root", "onward")
    return join(edges, next_roots_df, ["root"]).select(
        "node", coalesce("onward", "root").alias("root")
    )


def _small_star(edges: DataFrame, join: _LeftJoin) -> DataFrame:
    """Keep only each node's smallest root, and link its other roots to that root."""
    min_roots_df = edges.groupBy("node").agg(F.min("root").alias("least"))
    new_node = when(col("root") == col("least"), col("node")).otherwise(col("root"))
    return (
        join(edges, min_roots_df, ["node"])
        .select(new_node.alias("node"), col("least").alias("root"))
        .distinct()
    )


def _compute_graph_stats(edges: DataFrame) -> Row:
    """Return the maximum degree (`most_edges`) and whether every node with a root has degree 1 (`is_star_forest`)."""
    endpoints_df = edges.select(
        stack(lit(2), "node", lit(True), "root", lit(False)).alias("end", "has_root")
    )
    degrees_df = endpoints_df.groupBy("end").agg(
        count("*").alias("edges"), bool_or("has_root").alias("has_root")
    )
    num_unconverged = count_if(col("has_root") & (col("edges") > 1))
    return degrees_df.agg(
        F.max("edges").alias("most_edges"),
        (num_unconverged == 0).alias("is_star_forest"),
    ).first()
