"""Word-level relative Lempel-Ziv parsing of a document, and the hashes used to select its reference blocks.

Parsing follows Kuruppu, Puglisi and Zobel, "Relative Lempel-Ziv Compression of Genomes" (2010). Anchors are chosen
as in Schleimer, Wilkerson and Aiken, "Winnowing" (2003).
"""

from collections.abc import Iterator, Sequence
from itertools import count
from typing import NamedTuple

import numpy as np
import xxhash

# The multiplier must be odd to be invertible modulo 2^64.
_HASH_BASE = 0x9E3779B97F4A7C15


class Factor(NamedTuple):
    """A match between the document's words in [`start`, `stop`) and those at `offset` in reference block `block`."""

    start: int
    stop: int
    block: int
    offset: int


def hash_words(words: Sequence[bytes]) -> np.ndarray:
    """Return a 64-bit hash of each word."""
    return np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))


def window_hashes(values: np.ndarray, width: int) -> np.ndarray:
    """Return a signed 64-bit rolling hash of each window of `width` values."""
    num_windows = len(values) - width + 1
    if num_windows < 1:
        return np.empty(0, np.int64)
    prefix_sums = np.zeros(len(values) + 1, np.uint64)
    np.cumsum(
        values * np.full(len(values), _HASH_BASE, np.uint64).cumprod(),
        out=prefix_sums[1:],
    )
    hashes = (prefix_sums[width:] - prefix_sums[:num_windows]) * np.full(
        num_windows, pow(_HASH_BASE, -1, 1 << 64), np.uint64
    ).cumprod()
    # Mix the bits to remove linearity, so that sums and minima of the hashes are also effectively random.
    return ((hashes ^ (hashes >> 32)) * np.uint64(_HASH_BASE)).view(np.int64)


def find_anchor_spans(
    texts: Sequence[bytes], width: int, anchor_width: int
) -> list[np.ndarray]:
    """For each text, return one (`anchor`, `digest`, `start`, `stop`) row per run of windows with the same anchor.

    A window's anchor is the minimum hash of its `anchor_width`-word n-grams, so equal windows have equal anchors. Two
    spans have the same digest if they consist of the same windows. The texts are concatenated before hashing, which
    is much cheaper than hashing them separately, and windows that cross a text boundary are dropped.
    """
    hashes_by_text = [hash_words(text.split()) for text in texts]
    lengths = np.array([len(text_hashes) for text_hashes in hashes_by_text])
    if lengths.sum() < width:
        return [np.empty((0, 4), np.int64) for _ in texts]
    hashes = np.concatenate(hashes_by_text)
    text_starts = lengths.cumsum() - lengths
    window_stops = text_starts + np.maximum(lengths - width + 1, 0)
    min_hashes = window_hashes(hashes, anchor_width)
    covered = 1
    while step := min(covered, width - anchor_width + 1 - covered):
        min_hashes = np.minimum(min_hashes[:-step], min_hashes[step:])
        covered = covered + step
    is_boundary = np.concatenate([[True], min_hashes[1:] != min_hashes[:-1], [True]])
    is_boundary.put([text_starts, window_stops], True, mode="clip")
    boundaries = np.flatnonzero(is_boundary)
    starts, stops = boundaries[:-1], boundaries[1:]
    digests = np.add.reduceat(window_hashes(hashes, width), starts)
    text_offsets = text_starts.repeat(lengths)[starts]
    rows = np.column_stack(
        [min_hashes[starts], digests, starts - text_offsets, stops - text_offsets]
    )
    return [
        rows[low:high]
        for low, high in starts.searchsorted([text_starts, window_stops]).T.tolist()
    ]


def long_factors(
    words: Sequence[bytes], blocks: Sequence[bytes], width: int
) -> Iterator[Factor]:
    """Greedily parse words against reference blocks and yield the factors of at least `width` words.

    Each factor is the longest match in any block from its start position, found using a suffix array of the blocks.
    Positions without a long enough match are skipped.

    A long match may start inside a factor and extend past it, so the windows overlapping each factor's end are checked
    and parsing resumes at the last one that matches. The factors therefore cover every window that occurs in a block.
    """
    word_ids, id_counter = {}, count(2)

    def encode(tokens: Sequence[bytes], sentinel: int) -> list[int]:
        return [*map(word_ids.setdefault, tokens, id_counter), sentinel]

    # The two sentinels match neither a word nor each other, so no match runs past the end of a block or the document.
    sequences = [encode(words, 0), *(encode(block.split(), 1) for block in blocks)]
    text = np.concatenate(sequences)
    block_starts = np.cumsum([len(sequence) for sequence in sequences])
    depth = max(width, *map(len, sequences[1:]))
    window_ranks = _refine_suffix_ranks(text, 1, width)
    neighbors = _find_adjacent_suffixes(
        _refine_suffix_ranks(window_ranks, width, depth), block_starts[0]
    )
    match_starts = np.flatnonzero(
        (window_ranks[neighbors] == window_ranks[: block_starts[0]]).any(axis=0)
    )

    index = 0
    while index < len(match_starts):
        start = int(match_starts[index])
        suffixes = text.take(
            np.append(start, neighbors[:, start])[:, None] + np.arange(depth),
            mode="clip",
        )
        match_lengths = (suffixes[1:] != suffixes[0]).argmax(axis=1)
        stop = start + int(match_lengths.max())
        reference_pos = neighbors[match_lengths.argmax(), start]
        block = int(block_starts.searchsorted(reference_pos, "right")) - 1
        yield Factor(start, stop, block, int(reference_pos - block_starts[block]))
        last_index = int(match_starts.searchsorted(stop, "right")) - 1
        index = (
            last_index if match_starts[last_index] + width > stop else last_index + 1
        )


def _refine_suffix_ranks(
    ranks: np.ndarray, prefix_length: int, target_length: int
) -> np.ndarray:
    """Extend suffix ranks based on the first `prefix_length` words to ranks based on the first `target_length`.

    This is prefix doubling, except that each sort packs as many successive ranks as fit into one 64-bit key.
    """
    bits_per_rank = (len(ranks) + 1).bit_length()
    while prefix_length < target_length:
        next_length = min(prefix_length * (63 // bits_per_rank), target_length)
        keys, digits = ranks.copy(), ranks + 1
        for offset in (
            *range(prefix_length, next_length - prefix_length, prefix_length),
            next_length - prefix_length,
        ):
            keys <<= bits_per_rank
            keys[:-offset] += digits[offset:]
        ranks = np.unique(keys, return_inverse=True)[1]
        prefix_length = next_length
    return ranks


def _find_adjacent_suffixes(ranks: np.ndarray, reference_start: int) -> np.ndarray:
    """Return the two reference suffixes that sort next to each document suffix. One is its longest match."""
    suffix_array = reference_start + ranks[reference_start:].argsort(kind="stable")
    insertion_points = ranks[suffix_array].searchsorted(ranks[:reference_start])
    return suffix_array.take([insertion_points, insertion_points - 1], mode="clip")
