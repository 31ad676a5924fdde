"""Strictly typed accessors for JSON values stored as Spark variants: `"3"` is never coerced to `3`."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    create_map,
    lit,
    schema_of_variant,
    substring,
    try_element_at,
    when,
)

JSON_TYPES = ("string", "number", "boolean", "object", "array", "null")

# Keyed by the prefix of Spark's variant type name. The remaining types are numeric: BIGINT, DECIMAL and DOUBLE.
_JSON_TYPE_BY_PREFIX = {
    "STR": "string",
    "BOO": "boolean",
    "OBJ": "object",
    "ARR": "array",
    "VOI": "null",
}


def json_type(value: Column) -> Column:
    """Return the value's type as one of `JSON_TYPES`, or SQL null if the value is missing."""
    type_map = create_map(
        *(lit(part) for entry in _JSON_TYPE_BY_PREFIX.items() for part in entry)
    )
    mapped_type = try_element_at(type_map, substring(schema_of_variant(value), 1, 3))
    return when(value.isNotNull(), coalesce(mapped_type, lit("number")))


def as_string(value: Column) -> Column:
    """Extract a JSON string, returning null for any other type."""
    return when(schema_of_variant(value) == "STRING", value.cast("string"))


def as_number(value: Column) -> Column:
    """Extract a JSON number as a double, returning null for any other type, including numeric strings."""
    return when(json_type(value) == "number", value.try_cast("double"))
