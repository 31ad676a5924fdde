"""Document scoring by marginal probability over all subword segmentations.

Pieces never cross word boundaries, so a text's lattice is the concatenation of its word lattices, and its log
probability is the sum over its words. The forward algorithm therefore runs once per distinct word. The pretrained
vocabulary is fixed; its scores initialize the model, and expectation maximization (EM) fits them to the training words.

The most frequent words are broadcast to avoid join skew from hot keys. All other words are joined.
"""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    count_if,
    explode,
    greatest,
    lit,
    log10,
    monotonically_increasing_id,
    octet_length,
)

from tillhouse.functions.numbers import coalesce_zero
from tillhouse.llm.documents import text_or_empty
from tillhouse.llm.lattice import UnigramModel
from tillhouse.scratch import materialize, release

# Per-word values that are summed for each document.
_SCORE_COLUMNS = ("n_known", "base_score", "score")

_TEXTS_PER_BATCH = 1000
_BYTES_PER_FREQUENT_WORD = 16


def score_documents(
    docs: DataFrame,
    vocabulary: UnigramModel,
    held_out: Column,
    rounds: int = 2,
    max_frequent_words: int = 1 << 20,
) -> DataFrame:
    """Train on the documents that are not held out, then score all documents.

    Tokens are the ASCII-lowercased words of a text plus an end-of-text token. Empty text has only that token.

    Args:
        docs: Input documents.
        vocabulary: Subword pieces and their initial scores.
        held_out: Condition marking documents to exclude from training. Null is treated as false.
        rounds: Number of EM iterations.
        max_frequent_words: Maximum number of words to broadcast. Their total size is capped at 16 times as many bytes.

    Returns:
        `doc_id`, `held_out`, `n_tokens`, `n_known` (tokens seen in training), `train_tokens` (total training tokens)
        and two log10 probabilities: `score` over the lattice, and `base_score` from an add-one smoothed word baseline.
    """
    texts = docs.select(
        "doc_id",
        coalesce(held_out, lit(False)).alias("held_out"),
        text_or_empty().alias("text"),
    )
    word_counts = materialize(_count_words(texts), "word-counts")
    n_train_docs = texts.filter("NOT held_out").count()
    totals = word_counts.agg(
        coalesce_zero(F.sum("seen")),
        coalesce_zero(F.sum("trained")),
        count_if(col("trained") > 0),
    )
    n_words, n_train_words, n_known_words = totals.first()
    n_train_tokens = n_train_words + n_train_docs
    smoothed_total = n_train_tokens + n_known_words + (n_train_docs > 0) + 1

    model = vocabulary
    for _ in range(rounds):
        model = vocabulary.updated(
            _expected_counts(word_counts.filter("trained > 0"), model), n_train_docs
        )
    word_scores = materialize(
        _score_words(word_counts, model, smoothed_total), "word-scores"
    )

    size_factor = greatest(octet_length("word") / _BYTES_PER_FREQUENT_WORD, lit(1))
    is_frequent = col("seen") >= size_factor * (n_words / max_frequent_words)
    doc_totals = _sum_by_document(
        texts,
        word_scores.filter(is_frequent).toArrow(),
        word_scores.filter(~is_frequent),
    )
    release(word_counts)
    return doc_totals.select(
        "doc_id",
        "held_out",
        (col("n_words") + 1).alias("n_tokens"),
        (col("n_known") + int(n_train_docs > 0)).cast("long").alias("n_known"),
        lit(n_train_tokens).cast("long").alias("train_tokens"),
        (col("base_score") + math.log10((n_train_docs + 1) / smoothed_total)).alias(
            "base_score"
        ),
        (col("score") + model.log_end / math.log(10)).alias("score"),
    )


def _count_words(texts: DataFrame) -> DataFrame:
    """Count occurrences of each `word` in all texts (`seen`) and in the training texts (`trained`)."""

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            chunk_counts = []
            for chunk, words, row_indices in _tokenize_batch(batch):
                encoded = words.dictionary_encode()
                word_ids = encoded.indices.to_numpy()
                is_train = ~chunk["held_out"].to_numpy(zero_copy_only=False)
                total_counts = np.bincount(word_ids)
                train_counts = np.bincount(
                    word_ids[is_train[row_indices]], minlength=len(encoded.dictionary)
                )
                chunk_counts.append(
                    pa.table(
                        {
                            "word": encoded.dictionary,
                            "seen": total_counts,
                            "trained": train_counts,
                        }
                    )
                )
            by_word = pa.concat_tables(chunk_counts).group_by("word", use_threads=False)
            yield from by_word.aggregate(
                [("seen", "sum"), ("trained", "sum")]
            ).to_batches()

    partial_counts = texts.select("held_out", "text").mapInArrow(
        count_partition, "word binary, seen_sum long, trained_sum long"
    )
    return partial_counts.groupBy("word").agg(
        F.sum("seen_sum").alias("seen"), F.sum("trained_sum").alias("trained")
    )


def _expected_counts(word_counts: DataFrame, model: UnigramModel) -> np.ndarray:
    """Compute the expected count of each piece over the training words (E-step). Collects one value per piece."""

    def compute_partition_counts(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        piece_counts = np.zeros(len(model.log_probs))
        for batch in batches:
            piece_counts += model.expected_counts(
                batch["word"].to_pylist(), batch["trained"].to_numpy()
            )
        yield pa.record_batch(
            {
                "piece": np.flatnonzero(piece_counts),
                "uses": piece_counts[piece_counts > 0],
            }
        )

    partial_counts = word_counts.select("word", "trained").mapInArrow(
        compute_partition_counts, "piece long, uses double"
    )
    totals = partial_counts.groupBy("piece").agg(F.sum("uses").alias("uses")).toArrow()
    return np.bincount(
        totals["piece"].to_numpy(), totals["uses"].to_numpy(), len(model.log_probs)
    )


def _score_words(
    word_counts: DataFrame, model: UnigramModel, smoothed_total: int
) -> DataFrame:
    @arrow_udf("double")
    def log_likelihood(words: pa.Array) -> pa.Array:
        return pa.array(model.log_likelihoods(words.to_pylist()))

    return word_counts.select(
        "word",
        "seen",
        (col("trained") > 0).cast("double").alias("n_known"),
        log10((col("trained") + 1) / smoothed_total).alias("base_score"),
        (log_likelihood("word") / math.log(10)).alias("score"),
    )


def _sum_by_document(
    texts: DataFrame, frequent_scores: pa.Table, rare_scores: DataFrame
) -> DataFrame:
    """Compute `n_words` and score totals per document, using a broadcast for frequent words and a join for the rest."""
    broadcast_scores = texts.sparkSession.sparkContext.broadcast(
        frequent_scores.combine_chunks()
    )

    def sum_frequent_scores(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk, words, row_indices in _tokenize_batch(batch):
                lookup_indices = (
                    pc.index_in(words, broadcast_scores.value["word"])
                    .fill_null(-1)
                    .to_numpy()
                )
                is_rare, n_rows = lookup_indices < 0, len(chunk)
                offsets = row_indices[is_rare].searchsorted(np.arange(n_rows + 1))
                columns = {name: chunk[name] for name in ("doc_id", "held_out")}
                columns["n_words"] = np.bincount(row_indices, minlength=n_rows)
                columns["rare_words"] = pa.ListArray.from_arrays(
                    offsets, words.filter(is_rare)
                )
                row_indices = row_indices[~is_rare]
                lookup_indices = lookup_indices[~is_rare]
                for name in _SCORE_COLUMNS:
                    columns[name] = np.bincount(
                        row_indices,
                        broadcast_scores.value[name].to_numpy()[lookup_indices],
                        n_rows,
                    ).astype(float)
                yield pa.record_batch(columns)

    extra_columns_ddl = ", ".join(
        [
            "n_words long",
            "rare_words array<binary>",
            *(f"{name} double" for name in _SCORE_COLUMNS),
        ]
    )
    frequent_sums = texts.mapInArrow(
        sum_frequent_scores, f"{texts.drop('text').schema.toDDL()}, {extra_columns_ddl}"
    )
    # Row IDs are assigned by the task that writes the rows, so they remain stable if an executor is lost.
    with_row_ids = materialize(
        frequent_sums.withColumn("row", monotonically_increasing_id()), "partial-scores"
    )
    joined = with_row_ids.select("row", explode("rare_words").alias("word")).join(
        rare_scores, "word"
    )
    rare_sums = joined.groupBy("row").agg(
        *(F.sum(name).alias(f"rare_{name}") for name in _SCORE_COLUMNS)
    )
    totals = {
        name: col(name) + coalesce_zero(f"rare_{name}") for name in _SCORE_COLUMNS
    }
    return with_row_ids.join(rare_sums, "row", "left").withColumns(totals)


def _tokenize_batch(
    batch: pa.RecordBatch,
) -> Iterator[tuple[pa.RecordBatch, pa.Array, np.ndarray]]:
    """Yield each chunk of a batch with its lowercased words and each word's row index within the chunk."""
    for start in range(0, len(batch), _TEXTS_PER_BATCH):
        chunk = batch.slice(start, _TEXTS_PER_BATCH)
        word_lists = pc.ascii_split_whitespace(pc.ascii_lower(chunk["text"]))
        words = word_lists.flatten().cast(pa.binary())
        is_word = pc.not_equal(words, b"")
        yield chunk, words.filter(is_word), word_lists.value_parent_indices().filter(
            is_word
        ).to_numpy()
