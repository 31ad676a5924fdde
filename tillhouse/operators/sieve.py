"""Bloom filter pruning that removes non-matching rows before a join's shuffle.

The filter is built from the join keys and broadcast as a table of 64-bit words. Its size is bounded: more keys only
raise the false positive rate. There are no false negatives, but an exact join must follow to remove false positives.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    coalesce,
    col,
    isnotnull,
    lit,
    shiftright,
    when,
    xxhash64,
)

_WORDS = 2**20


def filter_possible_matches(df: DataFrame, keys: DataFrame) -> DataFrame:
    """Return the rows that match a row of `keys` on all its columns, plus any false positives."""
    return _join_bloom_filter(df, keys, "left_semi")


def filter_definite_non_matches(df: DataFrame, keys: DataFrame) -> DataFrame:
    """Return the rows that `filter_possible_matches` excludes."""
    return _join_bloom_filter(df, keys, "left_anti")


def label_possible_matches(
    df: DataFrame, keys: DataFrame, label_col: str, label: str
) -> DataFrame:
    """Add `label_col`, set to `label` for rows that pass the Bloom filter and null otherwise."""
    return (
        _join_bloom_filter(df, keys, "left")
        .withColumn(label_col, when(isnotnull("_word"), label))
        .drop("_word", "_bits")
    )


def bloom_anti_join(df: DataFrame, keys: DataFrame) -> DataFrame:
    """Run an exact anti join on the columns of `keys`, scanning `df` twice to avoid shuffling all of it."""
    false_positives_df = filter_possible_matches(df, keys).join(
        keys, keys.columns, "left_anti"
    )
    return filter_definite_non_matches(df, keys).unionByName(false_positives_df)


def _join_bloom_filter(df: DataFrame, keys: DataFrame, how: str) -> DataFrame:
    digest = xxhash64(*keys.columns)
    word_idx = digest.bitwiseAND(_WORDS - 1)
    mask = _bit_mask(digest, 32).bitwiseOR(_bit_mask(digest, 48))
    # Cast the keys first, since equal values only have the same hash if their types match.
    typed_keys_df = keys.select(
        *(
            col(name).try_cast(df.schema[name].dataType).alias(name)
            for name in keys.columns
        )
    )
    bloom_df = typed_keys_df.groupBy(word_idx.alias("_word")).agg(
        coalesce(bit_or(mask), lit(0)).alias("_bits")
    )
    return df.join(
        broadcast(bloom_df),
        (word_idx == col("_word")) & (col("_bits").bitwiseAND(mask) == mask),
        how,
    )


def _bit_mask(digest: Column, offset: int) -> Column:
    bit_idx = shiftright(digest, offset).bitwiseAND(63).cast("int")
    return call_function("shiftleft", lit(1).cast("long"), bit_idx)
