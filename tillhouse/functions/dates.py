"""Date and timestamp expressions that are independent of the session time zone."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    date_from_unix_date,
    dayofweek,
    floor,
    month,
    quarter,
    trunc,
    unix_micros,
    unix_seconds,
    when,
    year,
)

MICROS_PER_SECOND = 1_000_000
MICROS_PER_HOUR = 3600 * MICROS_PER_SECOND
_SECONDS_PER_DAY = 86_400


def month_start(date: Column | str) -> Column:
    """Truncate a date to the first day of its month."""
    return trunc(date, "month")


def quarter_start(date: Column | str) -> Column:
    """Truncate a date to the first day of its calendar quarter."""
    return trunc(date, "quarter")


def month_index(date: Column | str) -> Column:
    """Return a sequential month index for computing differences in calendar months."""
    return year(date) * 12 + month(date)


def to_utc_date(timestamp: Column | str) -> Column:
    """Convert a timestamp to its UTC date."""
    return date_from_unix_date(
        floor(unix_seconds(timestamp) / _SECONDS_PER_DAY).cast("int")
    )


def micros_between(start: Column | str, end: Column | str) -> Column:
    """Return the microseconds from `start` to `end`, negative if `end` is earlier."""
    return unix_micros(end) - unix_micros(start)


def parse_iso_date(text: Column) -> Column:
    """Parse a strict yyyy-MM-dd string, returning null for other formats and invalid dates.

    A plain cast would also accept `2025`, `2025-6-1` and trailing text.
    """
    return when(
        text.rlike(r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}\z"), text.try_cast("date")
    )


def calendar_fields(date: Column | str, prefix: str) -> dict[str, Column]:
    """Return year, quarter, month and day-of-week (1 = Sunday, 7 = Saturday) columns, named with `prefix`."""
    return {
        f"{prefix}_year": year(date),
        f"{prefix}_quarter": quarter(date),
        f"{prefix}_month": month(date),
        f"{prefix}_day_of_week": dayofweek(date),
    }
