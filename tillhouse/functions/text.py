"""Text expressions for cleaning values and building identifiers."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import concat, greatest, length, lit, lpad, trim


def normalize_text(text: Column | str, *, lower: bool = False) -> Column:
    """Trim leading and trailing spaces (but not tabs) and optionally convert to lowercase."""
    trimmed = trim(text)
    return F.lower(trimmed) if lower else trimmed


def format_id(prefix: Column | str, number: Column, width: int) -> Column:
    """Concatenate the prefix and the number, zero-padded to at least `width` digits and never truncated."""
    digits = number.cast("string")
    return concat(lit(prefix), lpad(digits, greatest(length(digits), lit(width)), "0"))
