"""Word probabilities under a unigram subword model, marginalized over all segmentations.

The model follows Kudo, "Subword Regularization" (2018). Byte boundaries in a word are the nodes of a lattice, and
each matching piece is an arc. Where no arc can cross, such as between digits or in a script without spaces, the
lattice splits into segments whose probabilities multiply. Forward-backward is batched over segments of equal length.
"""

from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass, replace

import numpy as np
import sentencepiece

# Number of positions whose arcs are computed per chunk. This bounds memory use for words of any length.
_POSITIONS_AT_ONCE = 1 << 16
_SPACE_MARKER = "▁"


@dataclass(frozen=True)
class UnigramModel:
    """A fixed vocabulary stored as a byte trie, with natural-log probabilities.

    Attributes:
        edges: Sorted trie edges, encoded as 256 * parent + byte. Edge n leads to node n + 1.
        piece_at: ID of the piece that ends at each edge. The last ID plus one is a sentinel for no piece.
        joins: Whether two bytes are adjacent in any piece, indexed by the first byte and then the second.
        log_probs: Log probability of each piece, followed by negative infinity for the sentinel.
        log_end: Log probability of the end of a text.
    """

    edges: np.ndarray
    piece_at: np.ndarray
    joins: np.ndarray
    log_probs: np.ndarray
    log_end: float = 0.0

    @classmethod
    def from_pieces(cls, weights: Mapping[bytes, float]) -> "UnigramModel":
        """Build a model by normalizing piece weights. Missing single bytes are added with the minimum weight."""
        weights = dict.fromkeys(
            (bytes([byte]) for byte in range(256)), min(weights.values())
        ) | dict(weights)
        prefixes = {
            piece[:length] for piece in weights for length in range(len(piece) + 1)
        }
        nodes = {
            prefix: node
            for node, prefix in enumerate(sorted(prefixes, key=lambda p: (len(p), p)))
        }
        piece_ids = {piece: piece_id for piece_id, piece in enumerate(weights)}
        edges = np.array(
            [256 * nodes[prefix[:-1]] + prefix[-1] for prefix in nodes if prefix]
        )
        piece_at = np.array(
            [piece_ids.get(prefix, len(piece_ids)) for prefix in nodes if prefix],
            np.int32,
        )
        joins = np.zeros((256, 256), bool)
        for prefix in prefixes:
            if len(prefix) > 1:
                joins[prefix[-2], prefix[-1]] = True
        probabilities = np.array(list(weights.values())) / sum(weights.values())
        return cls(edges, piece_at, joins, np.append(np.log(probabilities), -np.inf))

    @classmethod
    def from_sentencepiece(cls, path: str) -> "UnigramModel":
        """Load pieces and scores from a SentencePiece model file.

        Unigram scores are log probabilities. BPE scores are integers that only rank the pieces, so they are
        converted to probabilities using Zipf's law.
        """
        processor = sentencepiece.SentencePieceProcessor(model_file=path)
        special_checks = (
            processor.is_control,
            processor.is_unknown,
            processor.is_unused,
            processor.is_byte,
        )
        piece_ids = [
            piece_id
            for piece_id in range(len(processor))
            if not any(check(piece_id) for check in special_checks)
        ]
        scores = np.array(processor.get_score(piece_ids))
        ranks = np.argsort(np.argsort(-scores, kind="stable")) + 1
        weights = 1 / ranks if (scores == scores.round()).all() else np.exp(scores)
        pieces = (
            piece.replace(_SPACE_MARKER, " ").encode()
            for piece in processor.id_to_piece(piece_ids)
        )
        return cls.from_pieces(dict(zip(pieces, weights.tolist(), strict=True)))

    def log_likelihoods(self, words: Sequence[bytes]) -> np.ndarray:
        """Return the log probability of each word, including its leading space."""
        totals = np.zeros(len(words))
        for word_indices, segment_bytes in self._parts(words):
            np.add.at(totals, word_indices, self._forward(segment_bytes)[0][-1])
        return totals

    def expected_counts(
        self, words: Sequence[bytes], frequencies: np.ndarray
    ) -> np.ndarray:
        """Return each piece's expected count over all segmentations, weighted by word frequency."""
        counts = np.zeros(len(self.log_probs))
        for word_indices, segment_bytes in self._parts(words):
            log_alpha, last_arcs = self._forward(segment_bytes)
            log_beta = np.zeros_like(log_alpha)
            for starts in reversed(_chunk_ranges(segment_bytes)):
                arcs = (
                    last_arcs
                    if starts.stop == len(segment_bytes)
                    else self._arcs(segment_bytes, starts)
                )
                path_scores = self.log_probs[arcs]
                for start, arc_scores in zip(
                    reversed(starts), path_scores[::-1], strict=True
                ):
                    next_log_beta = log_beta[start + 1 : start + 1 + len(arc_scores)]
                    arc_scores[: len(next_log_beta)] += next_log_beta
                    log_beta[start] = np.logaddexp.reduce(arc_scores)
                posteriors = np.exp(
                    path_scores
                    + (log_alpha[starts.start : starts.stop] - log_alpha[-1])[:, None]
                )
                counts += np.bincount(
                    arcs.ravel(),
                    (posteriors * frequencies[word_indices]).ravel(),
                    len(counts),
                )
        return counts

    def updated(self, counts: np.ndarray, texts: int) -> "UnigramModel":
        """Re-estimate from piece counts over `texts` texts, with this model as a prior worth one count per piece."""
        smoothed_counts = counts[:-1] + len(counts) * np.exp(self.log_probs[:-1])
        total = smoothed_counts.sum() + texts + 1
        log_probs = np.append(np.log(smoothed_counts / total), -np.inf)
        return replace(
            self, log_probs=log_probs, log_end=float(np.log((texts + 1) / total))
        )

    def _parts(self, words: Sequence[bytes]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """For each segment length, yield the segments' word indices and a byte matrix with one column per segment."""
        text = np.frombuffer(b" ".join([b"", *words]), np.uint8)
        is_space = text == ord(" ")
        starts = np.flatnonzero(is_space | ~self.joins[np.roll(text, 1), text])
        lengths = np.diff(starts, append=len(text))
        word_indices = is_space[starts].cumsum() - 1
        for length in np.unique(lengths):
            mask = lengths == length
            yield word_indices[mask], text[starts[mask] + np.arange(length)[:, None]]

    def _forward(self, segment_bytes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the forward log probabilities at each position of each segment, and the last chunk's arcs."""
        log_alpha = np.full((len(segment_bytes) + 1, segment_bytes.shape[1]), -np.inf)
        log_alpha[0] = 0
        for starts in _chunk_ranges(segment_bytes):
            arcs = self._arcs(segment_bytes, starts)
            for start, arc_scores in zip(starts, self.log_probs[arcs], strict=True):
                next_log_alpha = log_alpha[start + 1 : start + 1 + len(arc_scores)]
                np.logaddexp(
                    next_log_alpha,
                    log_alpha[start] + arc_scores[: len(next_log_alpha)],
                    out=next_log_alpha,
                )
        return log_alpha, arcs

    def _arcs(self, segment_bytes: np.ndarray, starts: range) -> np.ndarray:
        """Return the matching piece IDs, indexed by start position, piece length minus one, and segment."""
        num_segments = segment_bytes.shape[1]
        flat_bytes = segment_bytes[starts.start :].ravel()
        positions = np.arange(len(starts) * num_segments)
        nodes, layers = np.zeros_like(positions), []
        while (
            in_bounds := positions + len(layers) * num_segments < len(flat_bytes)
        ).any():
            positions = positions[in_bounds]
            edge_keys = (
                256 * nodes[in_bounds]
                + flat_bytes[positions + len(layers) * num_segments]
            )
            edge_indices = self.edges[:-1].searchsorted(edge_keys)
            found = self.edges[edge_indices] == edge_keys
            positions = positions[found]
            nodes = edge_indices[found] + 1
            layer = np.full(
                len(starts) * num_segments, len(self.log_probs) - 1, np.int32
            )
            layer[positions] = self.piece_at[nodes - 1]
            layers.append(layer.reshape(-1, num_segments))
        return np.stack(layers, axis=1)


def _chunk_ranges(segment_bytes: np.ndarray) -> list[range]:
    chunk_size = max(_POSITIONS_AT_ONCE // segment_bytes.shape[1], 1)
    return [
        range(start, min(start + chunk_size, len(segment_bytes)))
        for start in range(0, len(segment_bytes), chunk_size)
    ]
