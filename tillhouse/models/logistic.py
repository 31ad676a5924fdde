"""Logistic regression on binned features, scored as a plain column expression."""

from collections.abc import Sequence

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, avg, col, count, exp, greatest, least, lit

from tillhouse.scratch import materialize, release

# Features are rounded to this many decimal places for training.
_FEATURE_DECIMALS = 1

# Log-odds are clipped to this magnitude so probabilities stay numerically distinct from 0 and 1.
_MAX_LOG_ODDS = 30.0


def fit_logistic_regression(
    examples: DataFrame,
    label: Column,
    features: Sequence[Column],
    prior_weight: float,
    offset: Column | None = None,
) -> Column:
    """Fit a model of `label` and return its probability as an expression over `features`, strictly between 0 and 1.

    Examples with the same rounded features are aggregated into one weighted row. The input is scanned once,
    and the solver iterates over a table whose size depends on the number of bins rather than the number of examples.

    Args:
        examples: The training rows.
        label: A non-null boolean, or a probability (soft label).
        features: Non-null numeric columns of roughly unit scale. An intercept is added.
        prior_weight: Number of pseudo-observations that shrink each coefficient towards zero. This keeps the
            coefficients finite when there are few examples, only one class, or a constant feature.
        offset: Known baseline log-odds, which the features then adjust.
    """
    offset = lit(0.0) if offset is None else offset
    terms = [lit(1.0), *(feature.cast("double") for feature in features)]
    binned_terms = [
        F.round(term, _FEATURE_DECIMALS).alias(f"term_{i}")
        for i, term in enumerate(terms)
    ]
    bins = (
        examples.groupBy(offset.alias("offset"), *binned_terms)
        .agg(
            avg(label.cast("double")).alias("label"),
            count("*").cast("double").alias("weight"),
        )
        .select(
            array(*(f"term_{i}" for i in range(len(terms)))).alias("terms"),
            "offset",
            "label",
            "weight",
        )
    )
    term_indices = examples.sparkSession.range(0, len(terms), numPartitions=1)
    one_hot_terms = array(*((col("id") == i).cast("double") for i in range(len(terms))))
    prior = term_indices.withColumns(
        {
            "terms": one_hot_terms,
            "offset": lit(0.0),
            "label": lit(0.5),
            "weight": lit(prior_weight),
        }
    ).drop("id")

    regression = GeneralizedLinearRegression(
        family="binomial", fitIntercept=False, offsetCol="offset", weightCol="weight"
    )
    training = materialize(bins.unionByName(prior), "training-cells")
    coefficients = regression.fit(
        training.withColumn("features", array_to_vector("terms"))
    ).coefficients
    release(training)
    log_odds = sum(
        (float(c) * term for c, term in zip(coefficients, terms, strict=True)), offset
    )
    return 1 / (
        1 + exp(-greatest(least(log_odds, lit(_MAX_LOG_ODDS)), lit(-_MAX_LOG_ODDS)))
    )
