"""Tests for column expressions, using hand-computed values or exact fractions as the reference."""

import math
import random
from datetime import UTC, date, datetime
from decimal import Decimal
from fractions import Fraction

from pyspark.sql.functions import col, lit

from tests.support import create_df, collect_rows
from tillhouse.functions import categories, dates, measures, numbers, text


def evaluate(spark, data_type, values, expression):
    """Evaluate the expression for each value, exposed as column `x`."""
    return [
        result
        for (result,) in collect_rows(
            create_df(spark, f"x {data_type}", zip(values)).select(expression)
        )
    ]


def test_rounded_ratio_avoids_double_rounding(spark):
    rng = random.Random(1)
    cases = [
        (Decimal("10049999.99"), 10_000_000),
        (Decimal("2.01"), 2),
        (Decimal("0.00"), 3),
    ]
    cases += [
        (Decimal(rng.randrange(10**15)) / 100, rng.randrange(1, 10**9))
        for _ in range(200)
    ]
    ratios = create_df(spark, "a decimal(23,2), n long", cases).select(
        numbers.rounded_ratio(col("a"), col("n"), 2)
    )
    expected = [
        (Decimal(math.floor(Fraction(a) * 100 / n + Fraction(1, 2))) / 100,)
        for a, n in cases
    ]
    assert collect_rows(ratios) == expected
    assert expected[:2] == [(Decimal("1.00"),), (Decimal("1.01"),)]


def test_ratios_return_null_for_zero_or_null_denominator(spark):
    x = col("x")
    assert evaluate(
        spark, "long", [0, None, 8], numbers.rounded_ratio(lit(1), x, 2)
    ) == [None, None, Decimal("0.13")]
    assert evaluate(spark, "long", [0, None, 8], numbers.safe_divide(lit(1), x)) == [
        None,
        None,
        0.125,
    ]


def test_fits_decimal_matches_try_cast_at_overflow_boundary(spark):
    for decimal_type, boundary in [
        (numbers.AMOUNT, 9999999999.995),
        (numbers.PRICE, 99999999.995),
    ]:
        values = [math.nextafter(boundary, 0), boundary, math.nan, math.inf]
        assert evaluate(
            spark, "double", values, numbers.fits_decimal(col("x"), decimal_type)
        ) == [True, False, False, False]
        assert evaluate(
            spark, "double", values, col("x").try_cast(decimal_type).isNotNull()
        ) == [True, False, False, False]


def test_stddev_is_exact_for_half_cents_and_large_amounts(spark):
    groups = {
        "single": ["5.00"],
        "half a cent": ["10.00", "10.00", "10.00", "10.01"],
        "large and close": ["9999999999.99", "9999999999.97", "9999999999.98"],
        "far apart": ["0.00", "9999999999.99"],
    }
    amounts = [
        (name, Decimal(amount)) for name, values in groups.items() for amount in values
    ]
    orders = create_df(spark, "name string, total_amount decimal(12,2)", amounts)
    stats = orders.groupBy("name").agg(*measures.order_value_stats())
    assert dict(collect_rows(stats, "name", "stddev_order_value")) == {
        "single": None,
        "half a cent": 0.01,
        "large and close": 0.01,
        "far apart": 7071067811.86,
    }


def test_parse_iso_date_rejects_invalid_dates_and_formats(spark):
    invalid = [
        "2025-02-29",
        "2025-6-1",
        "2025",
        "2025-06-01T00",
        " 2025-06-01",
        "2025-06-01\n",
        "0000-01-01",
        None,
    ]
    parsed = evaluate(
        spark, "string", ["2024-02-29", *invalid], dates.parse_iso_date(col("x"))
    )
    assert parsed == [date(2024, 2, 29)] + [None] * len(invalid)


def test_to_utc_date_ignores_session_time_zone(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
    timestamps = [
        datetime(2025, 6, 1, 2, tzinfo=UTC),
        datetime(1969, 12, 31, 23, 59, 59, 500000, tzinfo=UTC),
    ]
    assert evaluate(session, "timestamp", timestamps, dates.to_utc_date("x")) == [
        date(2025, 6, 1),
        date(1969, 12, 31),
    ]


def test_format_id_pads_without_truncating(spark):
    ids = evaluate(
        spark, "long", [0, 99_999, 100_000], text.format_id("CUST-", col("x"), 5)
    )
    assert ids == ["CUST-00000", "CUST-99999", "CUST-100000"]


def test_membership_tier_rank_is_zero_for_unknown_levels(spark):
    levels = ["Bronze", "Silver", "Gold", "Platinum", "gold", None]
    assert evaluate(
        spark, "string", levels, categories.membership_tier_rank(col("x"))
    ) == [1, 2, 3, 4, 0, 0]
