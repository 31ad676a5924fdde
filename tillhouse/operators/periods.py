"""Fill gaps in daily or monthly totals so that running totals have a row for every period."""

from collections.abc import Sequence
from typing import Literal

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    explode,
    expr,
    lead,
    lit,
    sequence,
    when,
)


def fill_missing_periods(
    totals_df: DataFrame,
    period_col: str,
    unit: Literal["day", "month"],
    series: Sequence[str] = (),
) -> DataFrame:
    """Add a zero-filled row for each missing period between the first and last period of each series.

    `totals_df` must have one row per period and series, and all its other columns must be numeric.
    """
    step = expr(f"INTERVAL 1 {unit}")
    gap_end = (
        lead(period_col).over(Window.partitionBy(*series).orderBy(period_col)) - step
    )
    is_original = col("_period") == col(period_col)
    measures = [name for name in totals_df.columns if name not in (period_col, *series)]
    return (
        totals_df.withColumn("_until", coalesce(gap_end, period_col))
        .withColumn("_period", explode(sequence(period_col, "_until", step)))
        .select(
            col("_period").alias(period_col),
            *series,
            *(
                when(is_original, col(name)).otherwise(0).alias(name)
                for name in measures
            ),
        )
    )


def fill_missing_series(
    totals_df: DataFrame, period_col: str, series_col: str, values: Sequence[str]
) -> DataFrame:
    """Return one row per existing period and series in `values`, filling missing combinations with zeros."""
    is_original = col("_value") == col(series_col)
    measures = [
        F.sum(when(is_original, col(field.name)).otherwise(0))
        .cast(field.dataType)
        .alias(field.name)
        for field in totals_df.schema
        if field.name not in (period_col, series_col)
    ]
    exploded_df = totals_df.withColumn("_value", explode(lit(list(values))))
    return exploded_df.groupBy(period_col, col("_value").alias(series_col)).agg(
        *measures
    )
