"""Slowly changing dimensions: reduce a change log to current state (SCD type 1) or history (SCD type 2).

`precedence` lists the columns that order changes, with the highest being the latest: the sequence column
first, then tie-breakers. Nulls rank lowest. Results do not depend on arrival order, so applying these functions
to their own output plus new changes gives the same rows as applying them to the full log.

Hot keys do not overload a task, because each task reduces its rows to one per key, or per key and sequence
value, before the shuffle. If a key may still have too many versions after that,
`tillhouse.operators.timelines` splits them across tasks.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    desc,
    isnull,
    lag,
    lit,
    row_number,
    stack,
    struct,
    when,
)

from tillhouse.functions.numbers import coalesce_zero
from tillhouse.operators.timelines import (
    annotate,
    next_value,
    needs_slicing,
    aggregate_preceding,
    previous_value,
)

START_AT = "__start_at"
END_AT = "__end_at"


def latest(
    changes: DataFrame, keys: Sequence[str], precedence: Sequence[str]
) -> DataFrame:
    """Return the latest change for each key, with all its columns."""
    # Spark plans `row_number() = 1` as a group limit on both sides of the shuffle.
    window = Window.partitionBy(*keys).orderBy(*map(desc, precedence))
    return (
        changes.withColumn("_place", row_number().over(window))
        .filter("_place = 1")
        .drop("_place")
    )


def max_precedence(
    precedence: Sequence[str], condition: Column | None = None
) -> Column:
    """Build an aggregate that returns the `precedence` columns of the group's latest change matching `condition`.

    Use it instead of `latest` to compute several states or additional aggregates in a single shuffle.
    """
    state = struct(*precedence)
    return F.max(state if condition is None else when(condition, state))


def deduplicate_versions(
    changes: DataFrame, keys: Sequence[str], precedence: Sequence[str]
) -> DataFrame:
    """Keep the highest-precedence change for each key and sequence value."""
    sequence, *tie_breakers = precedence
    return latest(changes, [*keys, sequence], tie_breakers or [sequence])


def history(
    changes: DataFrame, keys: Sequence[str], precedence: Sequence[str]
) -> DataFrame:
    """Build an SCD type 2 history. Each version is valid from `__start_at` until `__end_at` (null if current)."""
    sequence = precedence[0]
    versions_df = deduplicate_versions(changes, keys, precedence).withColumn(
        START_AT, col(sequence)
    )
    return annotate(
        versions_df,
        keys,
        [sequence],
        {END_AT: next_value(col(sequence))},
        long=needs_slicing(changes, sequence),
    )


def get_current_versions(history_df: DataFrame) -> DataFrame:
    """Return the current version of each key in an SCD type 2 history."""
    return history_df.filter(col(END_AT).isNull())


def runs(
    key_versions: DataFrame, keys: Sequence[str], tracked: Sequence[str], sequence: str
) -> DataFrame:
    """Build a history that collapses consecutive versions with equal `tracked` columns into runs.

    Returns the keys, the tracked columns, and each run's validity interval and `version_count`.
    """
    state = struct(*tracked)
    use_slicing = needs_slicing(key_versions, sequence)
    lookups = {
        "_before": previous_value(state),
        "_position": aggregate_preceding(F.sum, lit(1)),
        "_goes_on": next_value(lit(True)),
    }
    # Keep each key's last version for now, since its position marks the end of the final run.
    boundaries_df = (
        annotate(key_versions, keys, [sequence], lookups, long=use_slicing)
        .withColumns(
            {
                "_opens": ~state.eqNullSafe(col("_before")),
                "_position": coalesce_zero("_position"),
            }
        )
        .filter("_opens OR _goes_on IS NULL")
    )
    is_run_start = col("_opens")
    position = col("_position")
    end_lookups = {
        END_AT: next_value(when(is_run_start, col(sequence))),
        "_end_position": next_value(
            when(is_run_start, position).otherwise(position + 1)
        ),
    }
    version_count = coalesce(col("_end_position") - position, lit(1))
    return (
        annotate(boundaries_df, keys, [sequence], end_lookups, long=use_slicing)
        .filter(is_run_start)
        .select(
            *keys,
            *tracked,
            col(sequence).alias(START_AT),
            END_AT,
            version_count.alias("version_count")
        )
    )


def compute_state_deltas(
    states_df: DataFrame, keys: Sequence[str], columns: Sequence[str], period_col: str
) -> DataFrame:
    """Emit an addition (`sign` 1) of each state's `columns` and a retraction (`sign` -1) of the previous state's.

    `states_df` holds period-end states, with at most one row per key and calendar period. A running total of the
    deltas gives the state at any time without repeating a key for periods in which it did not change. `is_first`
    marks the addition of a key's first state.
    """
    previous_state = lag(struct(*columns)).over(
        Window.partitionBy(*keys).orderBy(period_col)
    )
    deltas = stack(lit(2), lit(1), struct(*columns), lit(-1), "_before").alias(
        "sign", "_state"
    )
    return (
        states_df.withColumn("_before", previous_state)
        .select(period_col, isnull("_before").alias("is_first"), deltas)
        .filter(col("_state").isNotNull())
        .select(period_col, "_state.*", "sign", "is_first")
    )
