"""Profile columns for nulls, cardinality, skew and string length."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    call_function,
    col,
    count,
    inline,
    length,
    lit,
    struct,
    when,
)

from tillhouse.functions.numbers import coalesce_zero


def profile_columns(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return each column's row count, null count, exact distinct count, top value frequency and maximum string length.

    All columns are profiled in a single scan, using one grouping set per column and preserving its data type.
    """
    dtypes = dict(df.dtypes)
    frequencies = df.groupingSets([[name] for name in columns], *columns).agg(
        count("*").alias("_rows")
    )
    # Each row is counted once per grouping set, so divide by the number of columns.
    row_count = coalesce_zero(call_function("div", F.sum("_rows"), lit(len(columns))))

    def profile_column(name: str) -> Column:
        value_count = when(col(name).isNotNull(), col("_rows"))
        max_length = (
            F.max(length(name)) if dtypes[name] == "string" else lit(None).cast("int")
        )
        return struct(
            lit(name).alias("column_name"),
            row_count.alias("row_count"),
            (row_count - coalesce_zero(F.sum(value_count))).alias("null_count"),
            count(name).alias("distinct_count"),
            coalesce_zero(F.max(value_count)).alias("top_count"),
            max_length.alias("max_length"),
        )

    return frequencies.agg(
        array(*map(profile_column, columns)).alias("profiles")
    ).select(inline("profiles"))
