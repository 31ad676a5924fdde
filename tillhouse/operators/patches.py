"""Merge-on-read upserts whose cost scales with batch size: appended patches supersede older rows at read time."""

from collections.abc import Sequence
from functools import reduce
from operator import or_

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, isnotnull, lit, spark_partition_id
from pyspark.sql.types import StructType

from tillhouse.operators import sieve
from tillhouse.operators.frames import union_all

# Marks a patch row as either an upsert that replaces its key's older rows or a tombstone that deletes them. Null
# outside patches and for rows known to be pure inserts.
ACTION = "_action"
PUT, REMOVE = "put", "remove"

_MAX_LISTED_KEYS = 1000
_KEY_RANGES = 16


def with_action_field(schema: StructType) -> StructType:
    """Return the schema with the action column added, for reading directories that may contain patches."""
    return StructType(list(schema)).add(ACTION, "string")


def build_patch(keys: DataFrame, updates_df: DataFrame) -> DataFrame:
    """Return the new rows plus tombstones for `keys` with no new row. Other keys' rows need not supersede anything."""
    labelled_df = sieve.label_possible_matches(updates_df, keys, ACTION, PUT)
    deleted_keys_df = keys.distinct().subtract(
        labelled_df.filter(isnotnull(ACTION)).select(keys.columns).distinct()
    )
    return union_all(
        [labelled_df, deleted_keys_df.withColumn(ACTION, lit(REMOVE))],
        fill_missing=True,
    )


def apply_patches(
    writes: Sequence[DataFrame], keys: Sequence[str], *, sieved: bool
) -> DataFrame:
    """Merge writes in order, dropping rows superseded by a later patch. The first write's keys are not aggregated.

    Set `sieved` if patches may be too large to broadcast. A Bloom filter then limits the shuffle to possible matches.
    """
    if len(writes) == 1:
        return writes[0]
    indexed_dfs = [
        df.withColumn("_write", lit(index)) for index, df in enumerate(writes)
    ]
    patched_df = (
        union_all(indexed_dfs[1:])
        .filter(isnotnull(ACTION))
        .groupBy(*keys)
        .agg(F.max("_write").alias("_write"))
    )
    keys_match = [col(f"stored.{key}") == col(f"patched.{key}") for key in keys]
    is_superseded = [*keys_match, col("stored._write") < col("patched._write")]
    candidates_df = union_all(indexed_dfs[:-1])
    unaffected_dfs = indexed_dfs[-1:]
    if sieved:
        patched_keys_df = union_all(writes[1:]).filter(isnotnull(ACTION)).select(*keys)
        unaffected_dfs.append(
            sieve.filter_definite_non_matches(candidates_df, patched_keys_df)
        )
        candidates_df = sieve.filter_possible_matches(candidates_df, patched_keys_df)
    else:
        patched_df = broadcast(patched_df)
    current_df = candidates_df.alias("stored").join(
        patched_df.alias("patched"), is_superseded, "left_anti"
    )
    return union_all([current_df, *unaffected_dfs]).drop("_write")


def drop_patch_metadata(df: DataFrame) -> DataFrame:
    """Drop tombstones and the action column from merged writes."""
    return df.filter(~col(ACTION).eqNullSafe(REMOVE)).drop(ACTION)


def filter_by_changed_keys(
    stored_df: DataFrame, changes_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the stored rows whose keys appear in `changes_df`, which should be cached.

    A literal predicate on the first key column lets the scan skip row groups and pages: an IN list for a small set
    of values, or a few ranges covering them otherwise. Large key sets also use a Bloom filter, since they may be too
    large to broadcast.
    """
    first_key = col(keys[0])
    values_df = changes_df.select(first_key).dropna().distinct()
    if (
        len(key_rows := values_df.limit(_MAX_LISTED_KEYS + 1).collect())
        <= _MAX_LISTED_KEYS
    ):
        predicate = first_key.isin([value for (value,) in key_rows])
    else:
        partitioned_df = values_df.repartitionByRange(_KEY_RANGES, first_key).select(
            first_key, spark_partition_id().alias("_part")
        )
        ranges = (
            partitioned_df.groupBy("_part")
            .agg(F.min(first_key), F.max(first_key))
            .collect()
        )
        predicate = reduce(
            or_, (first_key.between(low, high) for _, low, high in ranges)
        )
        stored_df = sieve.filter_possible_matches(stored_df, changes_df.select(*keys))
    return stored_df.filter(predicate).join(
        changes_df.select(*keys).distinct(), list(keys), "left_semi"
    )


def lookup_options(keys: Sequence[str], cluster_by: Sequence[str]) -> dict[str, str]:
    """Return Parquet options that let `filter_by_changed_keys` skip row groups in files not sorted by the first key."""
    if not keys or list(keys[:1]) == list(cluster_by[:1]):
        return {}
    return {
        f"parquet.bloom.filter.enabled#{keys[0]}": "true",
        "parquet.bloom.filter.adaptive.enabled": "true",
        # A default-sized Bloom filter holds about this many keys at a 1% false positive rate.
        "parquet.block.row.count.limit": "800000",
    }
