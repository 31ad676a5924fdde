"""Column expressions for mapping and bucketing values into categories."""

from collections.abc import Iterable, Mapping

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, lit, when

from tillhouse.domain import MEMBERSHIP_LEVELS, UNKNOWN

# Exclusive upper bound of each order value tier.
_VALUE_TIER_LIMITS = {"micro": 50, "small": 250, "medium": 1000}


def first_match(
    cases: Iterable[tuple[Column, object]], default: object = None
) -> Column:
    """Build a CASE WHEN expression from ordered `(condition, result)` pairs, falling back to `default`."""
    case_expr = None
    for condition, result in cases:
        case_expr = (
            when(condition, result)
            if case_expr is None
            else case_expr.when(condition, result)
        )
    return lit(default) if case_expr is None else case_expr.otherwise(default)


def translate(
    value: Column, mapping: Mapping[object, object], default: object = None
) -> Column:
    """Look up the value in a small mapping, falling back to `default`."""
    return first_match(
        ((value == key, result) for key, result in mapping.items()), default
    )


def bucketize(
    value: Column, upper_bounds: Mapping[object, float], default: object
) -> Column:
    """Return the label of the first bucket whose upper bound exceeds the value, or `default` if there is none."""
    return first_match(
        ((value < bound, label) for label, bound in upper_bounds.items()), default
    )


def membership_tier_rank(level: Column) -> Column:
    """Rank a membership level from 1 (Bronze) to 4 (Platinum), or 0 if it is unrecognized."""
    return translate(
        level, {name: rank for rank, name in enumerate(MEMBERSHIP_LEVELS, start=1)}, 0
    )


def order_value_tier(amount: Column) -> Column:
    """Classify an order amount as micro (< 50), small (< 250), medium (< 1000) or large."""
    return bucketize(amount, _VALUE_TIER_LIMITS, "large")


def coalesce_unknown(column_name: str) -> Column:
    """Fill nulls in a customer attribute with Unknown, e.g. for unmatched rows of an outer join."""
    return coalesce(column_name, lit(UNKNOWN)).alias(column_name)
