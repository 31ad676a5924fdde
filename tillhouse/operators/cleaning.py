"""Bronze-to-silver cleaning: filter out invalid records, cast to exact types and add derived columns.

All transformations are row-level, support both batch and streaming DataFrames, and preserve duplicates. The filter
and the quarantine share one list of checks, so every record is either accepted or rejected, never both.
"""

import operator
from collections.abc import Callable, Iterable, Mapping, Sequence
from dataclasses import dataclass, field
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit
from pyspark.sql.types import DecimalType

from tillhouse.domain import (
    CUSTOMERS,
    LINE_ITEMS,
    LINEAGE_COLUMNS,
    MEMBERSHIP_LEVELS,
    ORDERS,
    Entity,
)
from tillhouse.functions.categories import (
    first_match,
    membership_tier_rank,
    order_value_tier,
)
from tillhouse.functions.dates import calendar_fields
from tillhouse.functions.numbers import AMOUNT, PRICE, fits_decimal, line_total
from tillhouse.functions.text import normalize_text
from tillhouse.operators.parsing import RESCUED_DATA


@dataclass(frozen=True)
class _CleaningRules:
    """Validation and normalization rules for one entity.

    Attributes:
        derive: Builds the derived silver columns from the cleaned business fields.
        optional: Nullable business fields.
        levels: Fields that must contain a valid membership level.
        positive: Fields that must be greater than zero before rounding.
        money: Fields that are rounded half-up to the given decimal type and must not overflow it.
        trimmed: Fields stripped of leading and trailing spaces.
        lowered: The subset of trimmed fields that are also lowercased.
    """

    derive: Callable[[], dict[str, Column]]
    optional: Sequence[str] = ()
    levels: Sequence[str] = ()
    positive: Sequence[str] = ()
    money: Mapping[str, DecimalType] = field(default_factory=dict)
    trimmed: Sequence[str] = ()
    lowered: Sequence[str] = ()


_RULES = {
    CUSTOMERS: _CleaningRules(
        optional=["name"],
        levels=["membership_level"],
        trimmed=["name", "email"],
        lowered=["email"],
        derive=lambda: {
            "membership_tier_rank": membership_tier_rank(col("membership_level"))
        },
    ),
    ORDERS: _CleaningRules(
        positive=["total_amount"],
        money={"total_amount": AMOUNT},
        derive=lambda: {
            **calendar_fields("order_date", "order"),
            "order_value_tier": order_value_tier(col("total_amount")),
        },
    ),
    LINE_ITEMS: _CleaningRules(
        positive=["quantity", "unit_price"],
        money={"unit_price": PRICE},
        trimmed=["product_name"],
        derive=lambda: {"line_total": line_total(col("quantity"), col("unit_price"))},
    ),
}


def _all_of(conditions: Iterable[Column]) -> Column:
    return reduce(operator.and_, conditions, lit(True))


def validation_checks(entity: Entity) -> dict[str, Column]:
    """Return the conditions a valid record must meet, keyed by reject reason, in evaluation order."""
    rules = _RULES[entity]
    required = [name for name in entity.fields if name not in rules.optional]
    return {
        "rescued": col(RESCUED_DATA).isNull(),
        "missing_field": _all_of(col(name).isNotNull() for name in required),
        "unknown_level": _all_of(
            col(name).isin(*MEMBERSHIP_LEVELS) for name in rules.levels
        ),
        "not_positive": _all_of(col(name) > 0 for name in rules.positive),
        "out_of_range": _all_of(
            fits_decimal(col(name), dtype) for name, dtype in rules.money.items()
        ),
    }


def is_valid(entity: Entity) -> Column:
    """Return whether a bronze record passes all validation checks. The result is never null."""
    return _all_of(validation_checks(entity).values())


def clean(bronze_df: DataFrame, entity: Entity, keep: Sequence[str] = ()) -> DataFrame:
    """Convert valid records to silver rows with business, derived and lineage columns, plus those in `keep`."""
    rules = _RULES[entity]
    normalized_cols = {
        name: normalize_text(name, lower=name in rules.lowered)
        for name in rules.trimmed
    }
    decimal_cols = {
        name: col(name).try_cast(dtype) for name, dtype in rules.money.items()
    }
    derived_cols = [column.alias(name) for name, column in rules.derive().items()]
    valid_df = bronze_df.filter(is_valid(entity)).withColumns(
        normalized_cols | decimal_cols
    )
    return valid_df.select(
        *entity.fields, *derived_cols, *dict.fromkeys([*LINEAGE_COLUMNS, *keep])
    )


def recompute_derived_columns(silver_df: DataFrame, entity: Entity) -> DataFrame:
    """Recompute the derived columns so that Spark can prune them from upstream shuffles."""
    return silver_df.withColumns(_RULES[entity].derive())


def get_rejected_records(bronze_df: DataFrame, entity: Entity) -> DataFrame:
    """Return the full records that `clean` drops, with the first failed check as `_reject_reason`."""
    checks = validation_checks(entity)
    reason = first_match((~condition, name) for name, condition in checks.items())
    return bronze_df.filter(~_all_of(checks.values())).withColumn(
        "_reject_reason", reason
    )
