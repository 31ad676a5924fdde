"""Exact arithmetic on monetary amounts and counts.

Amounts use decimal sums and integer division, so results are independent of row order.
"""

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    coalesce,
    floor,
    lit,
    sqrt,
    try_divide,
    when,
)
from pyspark.sql.types import DecimalType

AMOUNT = DecimalType(12, 2)
PRICE = DecimalType(10, 2)
LINE_TOTAL = DecimalType(22, 2)
ORDER_STATISTIC = DecimalType(13, 2)
REVENUE = DecimalType(23, 2)
LINE_REVENUE = DecimalType(33, 2)


def fits_decimal(value: Column, dtype: DecimalType) -> Column:
    """Check whether a positive double fits `dtype` after rounding half-up. False for NaN and infinity.

    Uses a comparison rather than `try_cast` so that the predicate is pushed down to the Parquet scan.
    """
    overflow_threshold = Decimal(10) ** (dtype.precision - dtype.scale) - Decimal(
        "0.5"
    ).scaleb(-dtype.scale)
    return value < float(overflow_threshold)


def line_total(quantity: Column, unit_price: Column) -> Column:
    """Round the unit price to cents, then multiply by the quantity."""
    return (quantity * unit_price.cast(PRICE)).cast(LINE_TOTAL)


def coalesce_zero(value: Column | str) -> Column:
    """Replace null with a zero of the same type."""
    return coalesce(value, lit(0))


def safe_divide(numerator: Column, denominator: Column) -> Column:
    """Divide as doubles without rounding, returning null if the denominator is zero."""
    return try_divide(numerator.cast("double"), denominator.cast("double"))


def safe_integer_divide(numerator: Column, denominator: Column) -> Column:
    """Return the integer part of the exact quotient, or null if the denominator is zero."""
    return when(denominator != 0, call_function("div", numerator, denominator))


def rounded_ratio(numerator: Column, denominator: Column, scale: int) -> Column:
    """Return the exact ratio of two non-negative values rounded half-up, or null if the denominator is zero.

    Avoids double rounding: decimal division and `avg` already round to six places, so rounding again
    is off by a cent for quotients just below the halfway point.
    """
    unscaled_value = safe_integer_divide(
        numerator * (2 * 10**scale) + denominator, denominator * 2
    )
    return unscaled_value * lit(Decimal(1).scaleb(-scale))


def square_in_cents(amount: Column) -> Column:
    """Convert an order amount to cents and square it exactly, for the sum of squares in `rounded_stddev`."""
    cents = (amount * 100).cast(DecimalType(14, 0))
    return cents * cents


def rounded_stddev(count: Column, total: Column, sum_of_squares: Column) -> Column:
    """Return the sample standard deviation rounded half-up to cents, or null for fewer than two amounts.

    Args:
        count: Number of amounts.
        total: Sum of the amounts.
        sum_of_squares: Sum of `square_in_cents` over the amounts.
    """
    # Center on the integer part of the mean in exact arithmetic to avoid catastrophic cancellation.
    total_cents = (total * 100).cast("long")
    integer_mean = safe_integer_divide(total_cents, count)
    remainder = total_cents - integer_mean * count
    centered_squares = sum_of_squares - integer_mean.cast(DecimalType(14, 0)) * (
        total_cents + remainder
    )
    n = count.cast("double")
    variance = try_divide(n * centered_squares - F.pow(remainder, 2), n * (n - 1))
    return floor(sqrt(variance) + 0.5) / 100
