"""Skew-resistant joins for data where one key, such as a guest account, has a large share of the rows.

Facts are first counted per key. Hot keys are then salted into slices, and only their dimension rows are
replicated to each slice. Adaptive query execution cannot split a skewed key in a window, or in a join whose
other side comes directly from an aggregation on the join key. If the facts can be pre-aggregated by key,
do that instead and use a plain join.
"""

from collections.abc import Sequence
from functools import reduce
from operator import and_
from typing import Literal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    count,
    count_if,
    explode,
    greatest,
    isnotnull,
    isnull,
    lit,
    pmod,
    sequence,
    spark_partition_id,
    struct,
)

from tillhouse.operators.frames import shuffle_partitions, union_all
from tillhouse.operators.scd import START_AT
from tillhouse.operators.timelines import annotate, aggregate_preceding

ROWS_PER_SLICE = 20_000

# The target slice size is at least the average partition size divided by this value. A key is hot if it needs more
# than one slice, so there are at most this many hot keys per partition, which bounds the size of the broadcast.
_SLICES_PER_PARTITION = 16


def lookup(
    facts: DataFrame,
    dimension: DataFrame,
    keys: Sequence[str],
    how: Literal["inner", "left"] = "left",
    rows_per_slice: int = ROWS_PER_SLICE,
    *,
    count_on: DataFrame | None = None,
) -> DataFrame:
    """Join facts to a dimension with one row per key, salting hot keys. The result matches a plain join.

    If the facts are expensive to compute, pass their source rows as `count_on` to detect hot keys there instead.
    """
    non_null_df = _drop_null_keys(facts if count_on is None else count_on, keys)
    counts_df = non_null_df.groupBy(*keys).agg(
        count("*").alias("_facts"), lit(rows_per_slice).alias("_least")
    )
    salted_df, replicated_df = _salt_hot_keys(facts, dimension, list(keys), counts_df)
    return salted_df.join(replicated_df, [*keys, "_salt"], how).drop("_salt")


def as_of_lookup(
    facts: DataFrame,
    history_df: DataFrame,
    keys: Sequence[str],
    time_col: str,
    columns: Sequence[str],
    *,
    long: bool,
) -> DataFrame:
    """Add `columns` from the dimension version in effect at each fact's `time_col`, or nulls if there is none.

    Facts and versions are unioned into one timeline per key and the latest version is forward-filled, which avoids
    comparing each fact with every version. Set `long` if the timelines need slicing. Pre-aggregate the facts by
    key and `time_col`, or use `as_of_join`.
    """
    version = struct(START_AT, *columns)
    timeline_df = union_all(
        [
            facts,
            history_df.select(
                *keys, col(START_AT).alias(time_col), version.alias("_version")
            ),
        ],
        fill_missing=True,
    ).withColumn("_is_fact", isnull("_version"))
    filled_df = annotate(
        timeline_df,
        keys,
        [time_col, "_is_fact"],
        {"_held": aggregate_preceding(F.max, col("_version"))},
        long=long,
    )
    return filled_df.filter("_is_fact").select(
        *facts.columns, *(f"_held.{name}" for name in columns)
    )


def as_of_join(
    facts: DataFrame,
    history_df: DataFrame,
    keys: Sequence[str],
    time_col: str,
    columns: Sequence[str],
    *,
    long: bool,
    rows_per_slice: int = ROWS_PER_SLICE,
) -> DataFrame:
    """Run a salted `as_of_lookup` for any number of facts per key and time. `long` depends only on the history.

    Each slice needs every version of its key, so it is sized for at least as many facts as versions. Replication
    therefore at most doubles the work, regardless of history length.
    """
    is_fact = col("_is_fact")
    keys_df = facts.select(*keys, lit(True).alias("_is_fact")).union(
        history_df.select(*keys, lit(False))
    )
    min_rows = greatest(lit(rows_per_slice), count_if(~is_fact))
    counts_df = (
        _drop_null_keys(keys_df, keys)
        .groupBy(*keys)
        .agg(count_if(is_fact).alias("_facts"), min_rows.alias("_least"))
    )
    salted_df, replicated_df = _salt_hot_keys(facts, history_df, list(keys), counts_df)
    return as_of_lookup(
        salted_df, replicated_df, [*keys, "_salt"], time_col, columns, long=long
    ).select(*facts.columns, *columns)


def _drop_null_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Drop rows with null join keys, as the join would, so the per-key counts and their total share one shuffle."""
    return df.filter(reduce(and_, map(isnotnull, keys)))


def _salt_hot_keys(
    facts: DataFrame, dimension: DataFrame, keys: list[str], counts_df: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Assign each fact a `_salt` and replicate each dimension row for every salt of its key.

    `counts_df` holds each key's fact count (`_facts`) and minimum slice size (`_least`). Keys that are not hot
    always get salt 0.
    """
    target_slice_size = counts_df.agg(F.sum("_facts")).scalar() / (
        _SLICES_PER_PARTITION * shuffle_partitions(facts)
    )
    required_slices = ceil(col("_facts") / greatest("_least", target_slice_size)).cast(
        "int"
    )
    hot_keys_df = broadcast(
        counts_df.select(*keys, required_slices.alias("_slices")).filter(
            col("_slices") > 1
        )
    )
    slice_count = coalesce("_slices", lit(1))
    # Hashing the partition ID also spreads exact duplicates. Unlike a random salt, it is stable across retries.
    salt = pmod(F.hash(spark_partition_id(), *facts.columns), slice_count)
    all_salts = explode(sequence(lit(0), slice_count - 1))
    return (
        facts.join(hot_keys_df, keys, "left").withColumn("_salt", salt).drop("_slices"),
        dimension.join(hot_keys_df, keys, "left")
        .withColumn("_salt", all_salts)
        .drop("_slices"),
    )
