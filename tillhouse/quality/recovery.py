"""Recover orders that were rejected only because of a type mismatch or incorrect field name casing."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_min,
    coalesce,
    col,
    concat_ws,
    lit,
    lower,
    map_keys,
    regexp_replace,
    try_element_at,
    when,
)

from tillhouse.domain import LINEAGE_COLUMNS, ORDERS
from tillhouse.functions import json_values
from tillhouse.functions.dates import parse_iso_date
from tillhouse.operators import cleaning
from tillhouse.operators.parsing import RESCUED_DATA, with_json_members


def _parse_lenient_date(value: Column) -> Column:
    """Parse a JSON string containing a valid date in yyyy-MM-dd or MM/dd/yyyy format."""
    return parse_iso_date(
        regexp_replace(
            json_values.as_string(value), r"\A(\d\d)/(\d\d)/(\d{4})\z", "$3-$1-$2"
        )
    )


def _parse_lenient_number(value: Column) -> Column:
    """Parse a JSON number, or a string of digits with an optional fractional part."""
    text = json_values.as_string(value)
    return coalesce(
        json_values.as_number(value),
        when(text.rlike(r"\A\d+(\.\d+)?\z"), text.try_cast("double")),
    )


_LENIENT_PARSERS = {
    "string": json_values.as_string,
    "date": _parse_lenient_date,
    "double": _parse_lenient_number,
}


def _rescued_value(field: str) -> Column:
    """Look up `field` case-insensitively in the rescued data. If several keys match, use the first in sort order."""
    matching_keys = F.filter(map_keys("members"), lambda key: lower(key) == field)
    return try_element_at("members", array_min(matching_keys))


def recover_orders(records: DataFrame) -> DataFrame:
    """Fill null fields in bronze orders from `_rescued_data` and return the records that become valid.

    Non-null fields are never changed. `repaired_fields` lists the filled fields alphabetically.
    """
    missing_fields = concat_ws(
        ",", *(when(col(name).isNull(), name) for name in sorted(ORDERS.fields))
    )
    filled_columns = {
        name: coalesce(name, _LENIENT_PARSERS[data_type](_rescued_value(name)))
        for name, data_type in ORDERS.fields.items()
    }
    incomplete_df = records.withColumn("repaired_fields", missing_fields).filter(
        col(RESCUED_DATA).isNotNull() & (col("repaired_fields") != "")
    )
    repaired_df = with_json_members(incomplete_df, RESCUED_DATA, "variant").withColumns(
        {**filled_columns, RESCUED_DATA: lit(None)}
    )
    valid_df = cleaning.clean(repaired_df, ORDERS, keep=["repaired_fields"])
    return valid_df.select(*ORDERS.fields, "repaired_fields", *LINEAGE_COLUMNS)
