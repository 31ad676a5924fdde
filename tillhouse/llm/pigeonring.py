"""Find 64-bit fingerprints within a given Hamming distance of each other, using the pigeonring principle.

See Qin and Xiao, "Pigeonring: A Principle for Faster Thresholded Similarity Search" (2018).
Split a fingerprint into a ring of m segments. If two fingerprints differ in at most d bits, there is a start from
which the first l segments differ in at most l * d / m bits, for every l. This filter has no false negatives.

With m = d + 1 the bit budgets are 0, 1, 2 and so on. The bucket keys enforce the first few, so most pairs that exceed
them are never compared. The remaining budgets prune each bucket's candidate pairs before the full distance is computed.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    ceil,
    col,
    collect_list,
    explode,
    greatest,
    least,
    lit,
    max_by,
    min_by,
    pmod,
    posexplode,
    sequence,
    xxhash64,
)

from tillhouse.scratch import materialize

FINGERPRINT_BITS = 64

_MIN_KEYED_CHAIN_LENGTH = 3
_FINGERPRINTS_PER_BUCKET = 4
_MAX_PAIRS_PER_BATCH = 1 << 19


@dataclass(frozen=True)
class Ring:
    """The segments and bit budgets for a maximum Hamming distance. Each segment consists of two halves."""

    max_distance: int

    def __post_init__(self) -> None:
        if not 0 <= self.max_distance < FINGERPRINT_BITS // 2:
            raise ValueError(
                f"the distance must be from 0 to {FINGERPRINT_BITS // 2 - 1}"
            )

    @property
    def segments(self) -> int:
        """The number of segments."""
        return self.max_distance + 1

    def budget(self, length: int) -> int:
        """Return the maximum number of differing bits allowed in a chain of `length` segments."""
        return length * self.max_distance // self.segments

    def chain(self, start: int, length: int) -> int:
        """Return the bit mask of `length` consecutive segments beginning at `start`."""
        return sum(self._half(2 * start + half) for half in range(2 * length))

    def keys(self, length: int) -> list[tuple[int, int]]:
        """Return (start, mask) pairs such that any within-budget chain of this length matches under some mask.

        Each mask excludes the halves that may differ. The n-th excluded half cannot occur before the budget reaches n.
        """
        return [
            (
                start,
                self.chain(start, length)
                - sum(self._half(2 * start + half) for half in excluded_halves),
            )
            for start in range(self.segments)
            for excluded_halves in combinations(range(2 * length), self.budget(length))
            if all(
                num_errors <= self.budget(half // 2 + 1)
                for num_errors, half in enumerate(excluded_halves, 1)
            )
        ]

    def keyed_length(self, num_fingerprints: int) -> int:
        """Return a chain length whose keys are wide enough to limit collisions between unrelated fingerprints."""
        for length in range(_MIN_KEYED_CHAIN_LENGTH, self.segments):
            key_bits = (
                (2 * length - self.budget(length))
                * FINGERPRINT_BITS
                / (2 * self.segments)
            )
            if num_fingerprints <= _FINGERPRINTS_PER_BUCKET * 2**key_bits:
                return length
        return self.segments

    def survivors(self, differences: np.ndarray, starts: np.ndarray) -> np.ndarray:
        """Return the indices of pairs within budget at every chain length. The last chain is the whole fingerprint."""
        candidates = np.arange(len(differences))
        for length in range(1, self.segments + 1):
            masks = np.array(
                [self.chain(start, length) for start in range(self.segments)], np.uint64
            )
            candidates = candidates[
                np.bitwise_count(differences[candidates] & masks[starts[candidates]])
                <= self.budget(length)
            ]
        return candidates

    def _half(self, index: int) -> int:
        num_halves = 2 * self.segments
        low, high = (
            FINGERPRINT_BITS * (index % num_halves + offset) // num_halves
            for offset in (0, 1)
        )
        return (1 << high) - (1 << low)


def find_hamming_edges(
    fingerprints_df: DataFrame,
    max_distance: int,
    block_size: int = 512,
    keyed_length: int | None = None,
) -> DataFrame:
    """Return edges (`node`, `root`) that form the same connected components as all pairs within `max_distance`.

    Args:
        fingerprints_df: Distinct values in the long column `fingerprint`. The DataFrame is scanned three times.
        max_distance: The maximum Hamming distance between a pair.
        block_size: Larger buckets are split into blocks of about this size, and each pair of blocks is a unit of work.
        keyed_length: The number of chain segments covered by the bucket keys. Only affects performance, and by default
            is derived from the number of fingerprints.
    """
    ring = Ring(max_distance)
    keys = ring.keys(
        min(keyed_length or ring.keyed_length(fingerprints_df.count()), ring.segments)
    )
    starts = np.array([start for start, _ in keys])

    def generate_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for tiles in _batch_tiles(batch):
                tile_indices, left, right = _generate_candidate_pairs(tiles)
                matches = ring.survivors(
                    (left ^ right).view(np.uint64),
                    starts[tiles["key"].to_numpy()][tile_indices],
                )
                yield _to_star_edges(left[matches], right[matches])

    masks = np.array([mask for _, mask in keys], np.uint64).view(np.int64).tolist()
    return _build_tiles(fingerprints_df, masks, block_size).mapInArrow(
        generate_edges, "node long, root long"
    )


def _build_tiles(
    fingerprints_df: DataFrame, masks: list[int], block_size: int
) -> DataFrame:
    """Build block pairs (`left`, `right`) for non-singleton buckets. `diagonal` marks a block paired with itself."""
    masks_by_key = array(*(lit(mask).cast("long") for mask in masks))
    keyed_df = fingerprints_df.select(
        "fingerprint", posexplode(masks_by_key).alias("key", "mask")
    )
    entries_df = keyed_df.select(
        "key", col("fingerprint").bitwiseAND(col("mask")).alias("bits"), "fingerprint"
    )
    bucket_sizes_df = entries_df.groupBy("key", "bits").count().filter(col("count") > 1)
    buckets_df = materialize(
        bucket_sizes_df.select(
            "key", "bits", ceil(col("count") / block_size).alias("blocks")
        ),
        "buckets",
    )
    blocks_df = (
        entries_df.join(buckets_df, ["key", "bits"])
        .groupBy(
            "key",
            "bits",
            "blocks",
            pmod(xxhash64("fingerprint"), "blocks").alias("block"),
        )
        .agg(collect_list("fingerprint").alias("members"))
    )
    block_pairs_df = blocks_df.withColumn(
        "partner", explode(sequence(lit(0), col("blocks") - 1))
    )
    low = least("block", "partner").alias("low")
    high = greatest("block", "partner").alias("high")
    tiles_df = block_pairs_df.groupBy("key", "bits", low, high).agg(
        min_by("members", "block").alias("left"),
        max_by("members", "block").alias("right"),
    )
    return tiles_df.select(
        "key", "left", "right", (col("low") == col("high")).alias("diagonal")
    )


def _batch_tiles(tiles: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    """Split tiles into consecutive batches that are small enough to compare in one vectorized pass."""
    pair_counts = (
        tiles["left"].value_lengths().to_numpy().astype(np.int64)
        * tiles["right"].value_lengths().to_numpy()
    )
    _, offsets, lengths = np.unique(
        pair_counts.cumsum() // _MAX_PAIRS_PER_BATCH,
        return_index=True,
        return_counts=True,
    )
    return map(tiles.slice, offsets, lengths)


def _generate_candidate_pairs(
    tiles: pa.RecordBatch,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Expand tiles into candidate pairs, returning each pair's tile index and its two fingerprints."""
    left_sizes, right_sizes = (
        tiles[side].value_lengths().to_numpy().astype(np.int64)
        for side in ("left", "right")
    )
    pair_counts = left_sizes * right_sizes
    tile_indices = np.repeat(np.arange(len(pair_counts)), pair_counts)
    row, column = np.divmod(
        np.arange(len(tile_indices))
        - (pair_counts.cumsum() - pair_counts)[tile_indices],
        right_sizes[tile_indices],
    )
    left = (
        tiles["left"]
        .flatten()
        .to_numpy()[(left_sizes.cumsum() - left_sizes)[tile_indices] + row]
    )
    right = (
        tiles["right"]
        .flatten()
        .to_numpy()[(right_sizes.cumsum() - right_sizes)[tile_indices] + column]
    )
    dedup_mask = (left < right) | ~tiles["diagonal"].to_numpy(zero_copy_only=False)[
        tile_indices
    ]
    return tile_indices[dedup_mask], left[dedup_mask], right[dedup_mask]


def _to_star_edges(left: np.ndarray, right: np.ndarray) -> pa.RecordBatch:
    """Replace pairs with edges to each component's minimum node, so a dense component emits one row per member."""
    nodes, endpoints = np.unique(np.stack([left, right]), return_inverse=True)
    root = np.arange(len(nodes))
    while (
        endpoints := root[endpoints][:, root[endpoints[0]] != root[endpoints[1]]]
    ).size:
        np.minimum.at(root, endpoints.max(axis=0), endpoints.min(axis=0))
        while (root[root] != root).any():
            root = root[root]
    is_non_root = root != np.arange(len(nodes))
    return pa.record_batch(
        {"node": nodes[is_non_root], "root": nodes[root[is_non_root]]}
    )
