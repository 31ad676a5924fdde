"""Entry points that run each model on the extract in `data_dir`."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tillhouse.defaults import CHURN_CUTOFF, REPORT_DATE, SEED, TRAINING_CUTOFF
from tillhouse.domain import CUSTOMERS, LINE_ITEMS, ORDERS
from tillhouse.models import (
    baskets,
    churn,
    identity,
    order_risk,
    outlook,
    recommendations,
    regional_trend,
    repurchase,
    segments,
)
from tillhouse.sources.extract import Extract


def customer_identity_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group customer accounts linked by current or historical email addresses."""
    return identity.identity_groups(Extract(spark, data_dir).silver(CUSTOMERS))


def frequent_product_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find all sets of products that are frequently bought together, with their support and lift."""
    return baskets.frequent_product_sets(Extract(spark, data_dir).current(LINE_ITEMS))


def open_revenue_outlook(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate how much in-progress revenue will be delivered, based on historical status transitions."""
    return outlook.open_revenue_outlook(Extract(spark, data_dir).silver(ORDERS))


def regional_revenue_model(
    spark: SparkSession, data_dir: str, report_date: date = REPORT_DATE
) -> DataFrame:
    """Forecast four weeks of daily revenue per region from the past year's trend and weekday effects."""
    extract = Extract(spark, data_dir)
    return regional_trend.regional_revenue_model(
        extract.current(CUSTOMERS), extract.current(ORDERS), report_date
    )


def order_risk_model(
    spark: SparkSession, data_dir: str, cutoff: date = TRAINING_CUTOFF
) -> DataFrame:
    """Predict the probability that each order on or after `cutoff` is cancelled or returned, training on earlier ones."""
    extract = Extract(spark, data_dir)
    return order_risk.score_order_risk(
        extract.current(CUSTOMERS), extract.current(ORDERS), cutoff
    )


def customer_churn_model(
    spark: SparkSession, data_dir: str, cutoff: date = CHURN_CUTOFF
) -> DataFrame:
    """Predict the probability that each buyer places no order in the 90 days from `cutoff`, training on earlier data."""
    return churn.score_churn(Extract(spark, data_dir).current(ORDERS), cutoff)


def customer_segments(
    spark: SparkSession,
    data_dir: str,
    report_date: date = REPORT_DATE,
    seed: int = SEED,
) -> DataFrame:
    """Cluster buyers into five segments by recency, frequency and monetary value (RFM)."""
    return segments.segment_buyers(
        Extract(spark, data_dir).current(ORDERS), report_date, seed
    )


def product_recommendations(
    spark: SparkSession, data_dir: str, cutoff: date = TRAINING_CUTOFF
) -> DataFrame:
    """Recommend the top ten products for each buyer, excluding those they bought before `cutoff`."""
    extract = Extract(spark, data_dir)
    tables = (
        extract.current(ORDERS),
        extract.current(LINE_ITEMS),
        extract.product_catalog(),
    )
    return recommendations.recommend_products(
        *tables, cutoff, line_records=extract.records(LINE_ITEMS)
    )


def repurchase_curves(
    spark: SparkSession, data_dir: str, report_date: date = REPORT_DATE
) -> DataFrame:
    """Estimate the cumulative repurchase rate by days since purchase for each membership level."""
    extract = Extract(spark, data_dir)
    return repurchase.repurchase_curves(
        extract.current(CUSTOMERS), extract.current(ORDERS), report_date
    )
