"""Deterministic, hash-based random sampling.

Each draw hashes a seed, a label and the row key. Unlike `rand`, the result is stable across
repartitioning and task retries. Different labels produce independent draws.
"""

from collections.abc import Mapping, Sequence
from itertools import accumulate

from pyspark.sql import Column
from pyspark.sql.functions import get, lit, pmod, xxhash64

from tillhouse.functions.categories import bucketize


def draw(seed: int, label: str, *keys: Column | str) -> Column:
    """Hash the seed, label and key columns into 64 pseudorandom bits."""
    return xxhash64(lit(f"{seed}:{label}"), *keys)


def sample_int(random_bits: Column, size: int) -> Column:
    """Sample an integer uniformly from [0, `size`)."""
    return pmod(random_bits, lit(size))


def sample_uniform(random_bits: Column, values: Sequence[object]) -> Column:
    """Sample one of `values` uniformly."""
    return get(lit(list(values)), sample_int(random_bits, len(values)).cast("int"))


def sample_weighted(random_bits: Column, weights: Mapping[object, int]) -> Column:
    """Sample a key of `weights` with probability proportional to its integer weight."""
    *upper_bounds, (last_key, total_weight) = zip(
        weights, accumulate(weights.values()), strict=True
    )
    return bucketize(
        sample_int(random_bits, total_weight), dict(upper_bounds), last_key
    )
