"""Document sharding using Maglev consistent hashing.

The lookup table follows Eisenbud et al., "Maglev: A Fast and Reliable Software Network Load Balancer" (2016). Each
shard has its own permutation of the slots, and shards claim their next free slot in round-robin order. Equally weighted
shards differ by at most one slot, and adding or removing a shard moves few documents between the other shards.
"""

import math
from collections.abc import Iterator, Mapping

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col, isnull, lit, pmod, when, xxhash64

DEFAULT_SLOTS = 65_537

# Limits the broadcast size. At 100 slots per shard, this supports 40,000 shards.
MAX_SLOTS = 1 << 22


def build_lookup_table(
    weights: Mapping[int, int], n_slots: int = DEFAULT_SLOTS
) -> list[int]:
    """Build the Maglev lookup table that maps each slot to a shard.

    Args:
        weights: Mapping from shard ID to the number of slots it claims per round.
        n_slots: Table size. Must be prime so that every stride visits all slots. Keep it fixed when the shards change.
    """
    if not 2 <= n_slots <= MAX_SLOTS or any(
        n_slots % factor == 0 for factor in range(2, math.isqrt(n_slots) + 1)
    ):
        raise ValueError(
            f"the number of slots must be a prime of at most {MAX_SLOTS}, not {n_slots}"
        )
    if not weights or min(weights.values()) < 1 or sum(weights.values()) > n_slots:
        raise ValueError(
            "shards need positive weights that add up to at most the number of slots"
        )
    preferences = {shard: _preference_order(shard, n_slots) for shard in weights}
    schedule = [shard for shard in sorted(weights) for _ in range(weights[shard])]
    slot_to_shard: dict[int, int] = {}
    for i in range(n_slots):
        shard = schedule[i % len(schedule)]
        slot_to_shard[
            next(slot for slot in preferences[shard] if slot not in slot_to_shard)
        ] = shard
    return [slot_to_shard[slot] for slot in range(n_slots)]


def assign_shards(docs: DataFrame, lookup_table: list[int]) -> DataFrame:
    """Add each document's `slot` and `shard` without a shuffle.

    Documents are hashed by ID, so rows with the same ID share a shard. If the ID is null, the text is hashed instead.
    """
    if not 0 < len(lookup_table) <= MAX_SLOTS:
        raise ValueError(f"a lookup table has 1 to {MAX_SLOTS} slots")
    columns = {
        "slot": pa.array(range(len(lookup_table)), pa.int32()),
        "shard": pa.array(lookup_table, pa.int32()),
    }
    lookup_df = broadcast(docs.sparkSession.createDataFrame(pa.table(columns)))
    doc_hash = when(isnull("doc_id"), xxhash64("text")).otherwise(
        xxhash64(col("doc_id").cast("long"))
    )
    with_slots = docs.drop("shard").withColumn(
        "slot", pmod(doc_hash, lit(len(lookup_table))).cast("int")
    )
    return with_slots.join(
        lookup_df, with_slots["slot"] == lookup_df["slot"], "left"
    ).drop(lookup_df["slot"])


def write_shards(sharded_docs: DataFrame, folder: str) -> DataFrame:
    """Write the output of `assign_shards` to a new folder as Parquet partitioned by `shard`, and read it back.

    Large shards are split across tasks, so task and file sizes do not grow with the corpus.
    """
    sharded_docs.hint("rebalance", "shard").write.partitionBy("shard").parquet(folder)
    return sharded_docs.sparkSession.read.schema(sharded_docs.schema).parquet(folder)


def _preference_order(shard: int, n_slots: int) -> Iterator[int]:
    offset, stride = (
        xxhash.xxh64_intdigest(str(shard).encode(), seed) for seed in (0, 1)
    )
    stride = stride % (n_slots - 1) + 1
    return ((offset + step * stride) % n_slots for step in range(n_slots))
