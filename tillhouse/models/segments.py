"""Buyer segmentation by recency, frequency and monetary value (RFM)."""

from datetime import date

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import StandardScaler
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, col, datediff, lit, log, log1p

from tillhouse.analytics.buyers import buyer_totals
from tillhouse.functions.categories import translate
from tillhouse.scratch import materialize

# K-means has converged when no centroid moves more than this many standard deviations.
_TOLERANCE = 0.005
_MAX_ITERATIONS = 100


def segment_buyers(
    orders: DataFrame, report_date: date, seed: int, n_segments: int = 5
) -> DataFrame:
    """Cluster buyers with k-means on recency, log order count and log revenue.

    The three features are standardized to give them equal weight. Segments are numbered from 1 by ascending
    mean revenue. Fewer than `n_segments` are returned only if there are fewer distinct feature vectors.
    """
    recency = datediff(lit(report_date), "last_order_date").alias("recency_days")
    buyers = materialize(
        buyer_totals(orders).select("customer_id", recency, "order_count", "revenue"),
        "segments",
    )
    if buyers.isEmpty():
        return buyers.withColumn("segment", lit(1))

    features = array(
        col("recency_days").cast("double"), log("order_count"), log1p("revenue")
    )
    buyer_vectors = buyers.withColumn("point", array_to_vector(features))
    scaled = (
        StandardScaler(inputCol="point", outputCol="features", withMean=True)
        .fit(buyer_vectors)
        .transform(buyer_vectors)
    )
    clustered = (
        KMeans(k=n_segments, seed=seed, tol=_TOLERANCE, maxIter=_MAX_ITERATIONS)
        .fit(scaled)
        .transform(scaled)
    )

    clusters_by_revenue = sorted(
        clustered.groupBy("prediction").avg("revenue").collect(),
        key=lambda row: row[::-1],
    )
    segment_by_cluster = {
        cluster: segment
        for segment, (cluster, _) in enumerate(clusters_by_revenue, start=1)
    }
    return clustered.select(
        *buyers.columns,
        translate(col("prediction"), segment_by_cluster).alias("segment")
    )
