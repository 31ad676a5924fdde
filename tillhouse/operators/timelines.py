"""Skew-resistant lag, lead and running aggregates over the versions of a key.

Normally all rows in an ingestion run share one sequence value, so a key has at most one version per run and a plain
window per key is safe. `needs_slicing` detects when it may not be. Each timeline is then split into one-minute
slices, and the window runs within each slice, padded with boundary rows that summarize all earlier and all later
slices. No task then processes more than one minute of a key's rows, or one summary row per minute.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql.functions import (
    approx_count_distinct,
    col,
    explode,
    floor,
    lag,
    lead,
    lit,
    max_by,
    min_by,
)
from pyspark.sql.types import NumericType, TimestampType

from tillhouse.operators.frames import union_all

MAX_UNSLICED_VERSIONS = 20_000
_SLICE_SECONDS = 60
_BACK, _AHEAD = -1, 1


@dataclass(frozen=True)
class WindowLookup:
    """A window computation over a key's preceding or following rows. The result is null if there are none.

    Attributes:
        value: The input expression, evaluated for each row.
        direction: Whether to read preceding or following rows.
        over: Builds the window expression from the value column and a window spec.
        summarize: Aggregates a slice's value and sequence columns into a single summary value.
    """

    value: Column
    direction: int
    over: Callable[[Column, WindowSpec], Column]
    summarize: Callable[[Column, Column], Column]


def previous_value(value: Column) -> WindowLookup:
    """Build a lookup for the previous row's value (lag)."""
    return WindowLookup(
        value, _BACK, lambda values, window: lag(values).over(window), max_by
    )


def next_value(value: Column) -> WindowLookup:
    """Build a lookup for the next row's value (lead)."""
    return WindowLookup(
        value, _AHEAD, lambda values, window: lead(values).over(window), min_by
    )


def aggregate_preceding(
    agg_func: Callable[[Column], Column], value: Column
) -> WindowLookup:
    """Build a lookup that applies `F.min`, `F.max` or `F.sum` to `value` over all preceding rows."""

    def apply_window(values: Column, window: WindowSpec) -> Column:
        return agg_func(values).over(window.rowsBetween(Window.unboundedPreceding, -1))

    return WindowLookup(value, _BACK, apply_window, lambda values, _: agg_func(values))


def needs_slicing(changes_df: DataFrame, sequence: str = "_ingested_at") -> bool:
    """Return whether there are enough distinct sequence values for one key's versions to overload a task."""
    return (
        changes_df.agg(approx_count_distinct(sequence)).first()[0]
        > MAX_UNSLICED_VERSIONS
    )


def annotate(
    rows: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    looks: Mapping[str, WindowLookup],
    *,
    long: bool,
) -> DataFrame:
    """Add a column for each window lookup in `looks`.

    Args:
        rows: The input, with a bounded number of rows per key and sequence value.
        keys: The columns that identify a timeline.
        order_by: The sequence column (timestamp or numeric), followed by any tie-breakers.
        looks: Window lookups keyed by output column name.
        long: Whether to slice the timelines; see `needs_slicing`. Does not affect the result.
    """
    if not isinstance(rows.schema[order_by[0]].dataType, TimestampType | NumericType):
        raise TypeError(f"the sequence {order_by[0]} must be a timestamp or a number")
    values_df = rows.withColumns({name: lookup.value for name, lookup in looks.items()})

    def build_window_cols(window: WindowSpec) -> dict[str, Column]:
        return {name: lookup.over(col(name), window) for name, lookup in looks.items()}

    if not long:
        return values_df.withColumns(
            build_window_cols(Window.partitionBy(*keys).orderBy(*order_by))
        )

    sequence = col(order_by[0])
    sliced_df = values_df.withColumns(
        {"_slice": floor(sequence.cast("double") / _SLICE_SECONDS), "_side": lit(0)}
    )
    boundaries_df = (
        sliced_df.groupBy(*keys, "_slice")
        .agg(
            *(
                lookup.summarize(col(name), sequence).alias(name)
                for name, lookup in looks.items()
            )
        )
        .withColumns(build_window_cols(Window.partitionBy(*keys).orderBy("_slice")))
        .withColumn(
            "_side",
            explode(lit(sorted({lookup.direction for lookup in looks.values()}))),
        )
    )
    slice_window = Window.partitionBy(*keys, "_slice").orderBy("_side", *order_by)
    padded_df = union_all([sliced_df, boundaries_df], fill_missing=True)
    return (
        padded_df.withColumns(build_window_cols(slice_window))
        .filter("_side = 0")
        .drop("_slice", "_side")
    )
