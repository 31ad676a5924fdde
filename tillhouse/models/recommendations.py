"""Product recommendations based on buyers with the same preferred category.

A buyer's preferred category (`taste`) is the one where their product count most exceeds what its popularity predicts.
For each preferred category, all products are ranked by their share of its buyers' purchases, smoothed towards overall
popularity. Since those buyers share a ranking, a buyer with k purchased products always has their top n new products
within the first n + k ranks. This avoids scoring every buyer against the whole catalog.
"""

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    desc,
    explode,
    lit,
    max_by,
    row_number,
    sequence,
    struct,
)

from tillhouse.analytics.products import lines_with_orders
from tillhouse.functions.numbers import coalesce_zero
from tillhouse.scratch import materialize

# Weight of the overall popularity prior in each preferred category's scores, as a pseudo-count of purchases.
_SMOOTHING = 50


def recommend_products(
    orders: DataFrame,
    lines: DataFrame,
    catalog: DataFrame,
    cutoff: date,
    top_n: int = 10,
    line_records: DataFrame | None = None,
) -> DataFrame:
    """Return each buyer's `top_n` catalog products that only other buyers have bought, using orders before `cutoff`."""
    past_orders = orders.filter(col("order_date") < cutoff).select(
        "order_id", "customer_id"
    )
    past_lines = lines_with_orders(lines, past_orders, line_records, measures=())
    customer_products = past_lines.select("customer_id", "product_name").distinct()
    purchases = materialize(
        customer_products.join(
            catalog.select("product_name", "category"), "product_name"
        ),
        "purchases",
    )
    popularity = materialize(_compute_popularity(purchases), "popularity")
    preferences = materialize(
        _compute_buyer_preferences(purchases, popularity), "tastes"
    )
    rankings = materialize(
        _rank_products(purchases, preferences, popularity), "rankings"
    )

    candidate_ranks = explode(sequence(lit(1), col("owned").cast("int") + top_n))
    rank_window = Window.partitionBy("customer_id").orderBy("place")
    return (
        preferences.withColumn("place", candidate_ranks)
        .join(rankings, ["taste", "place"])
        .join(purchases, ["customer_id", "product_name"], "left_anti")
        .select(
            "customer_id",
            row_number().over(rank_window).alias("product_rank"),
            "product_name",
            "score",
        )
        .filter(col("product_rank") <= top_n)
    )


def _compute_popularity(purchases: DataFrame) -> DataFrame:
    """Return each product's `share` of all purchases."""
    counts = purchases.groupBy("product_name", "category").count()
    total = counts.agg(F.sum("count")).scalar()
    return counts.select(
        "product_name", "category", (col("count") / total).alias("share")
    )


def _compute_buyer_preferences(
    purchases: DataFrame, popularity: DataFrame
) -> DataFrame:
    """Return each buyer's preferred category (`taste`) and number of purchased products (`owned`)."""
    excess_purchases = col("count") - col("owned") * col("share")
    return (
        purchases.groupBy("customer_id", "category")
        .count()
        .join(
            popularity.groupBy("category").agg(F.sum("share").alias("share")),
            "category",
        )
        .withColumn("owned", F.sum("count").over(Window.partitionBy("customer_id")))
        .groupBy("customer_id", "owned")
        .agg(max_by("category", struct(excess_purchases, "category")).alias("taste"))
    )


def _rank_products(
    purchases: DataFrame, preferences: DataFrame, popularity: DataFrame
) -> DataFrame:
    """Return the `score` and rank (`place`) of every product for each preferred category."""
    counts = (
        purchases.join(preferences, "customer_id")
        .groupBy("taste", "product_name")
        .count()
    )
    categories = popularity.agg(collect_set("category")).scalar()
    preference_window = Window.partitionBy("taste")
    score = (coalesce_zero("count") + _SMOOTHING * col("share")) / (
        coalesce_zero(F.sum("count").over(preference_window)) + _SMOOTHING
    )
    return (
        popularity.withColumn("tastes", categories)
        .withColumn("taste", explode("tastes"))
        .join(counts, ["taste", "product_name"], "left")
        .select("taste", "product_name", score.alias("score"))
        .withColumn(
            "place",
            row_number().over(preference_window.orderBy(desc("score"), "product_name")),
        )
    )
