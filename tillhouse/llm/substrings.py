"""Exact substring deduplication across documents, using relative Lempel-Ziv parsing.

Each document is parsed against all documents with a smaller id, split into overlapping reference blocks. A hash index
finds the candidate blocks for a long match. These are joined to the document, and the parser compares the actual words.

The index has one row per segment, a run of about twenty windows that share an anchor. A segment's candidates are:

- the first segment with identical windows, if it is in an earlier document;
- otherwise, every earlier variant of its anchor, if the anchor has few variants;
- otherwise, the first occurrence of each of its windows.

Even a passage in a third of all documents is reduced to its first occurrence before any shuffle, with no missed matches.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    any_value,
    col,
    collect_list,
    collect_set,
    count,
    explode,
    inline,
    isnotnull,
    isnull,
    lit,
    sequence,
    sort_array,
    struct,
)

from tillhouse.llm.documents import document_key, make_rowwise_arrow_udf, text_bytes
from tillhouse.llm.lempel_ziv import (
    long_factors,
    find_anchor_spans,
    window_hashes,
    hash_words,
)
from tillhouse.operators.frames import union_all
from tillhouse.operators.joins import lookup
from tillhouse.scratch import materialize, release

_BYTES_PER_BATCH = 1 << 17

_SEGMENT_COLUMNS = ("anchor", "digest", "start", "stop")
_SPAN_SCHEMA = "struct<start long, stop long, source_id long, source_start long>"
_RESULT_SCHEMA = (
    f"struct<n_words long, n_removed long, spans array<{_SPAN_SCHEMA}>, text binary>"
)


@dataclass(frozen=True)
class SubstringDedupConfig:
    """Substring deduplication settings. `window` defines a duplicate; the rest only affect performance.

    Attributes:
        window: Minimum number of consecutive words to remove as a duplicate.
        anchor_words: Number of words per anchor. Lower values shrink the index; higher values reduce false candidates.
        block_windows: Number of windows that start in each reference block.
        max_variants: Anchors with more distinct segments than this are indexed per window.
    """

    window: int = 50
    anchor_words: int = 12
    block_windows: int = 200
    max_variants: int = 8

    def __post_init__(self) -> None:
        if not 1 <= self.anchor_words <= self.window or self.block_windows < 1:
            raise ValueError(
                "an anchor must fit into a window, and a block must hold at least one"
            )


def remove_repeated_passages(
    docs: DataFrame, config: SubstringDedupConfig | None = None
) -> DataFrame:
    """Remove all words covered by a window that also occurs in a document with a smaller id.

    Windows are matched against the original input. Duplicates within a document are kept, and rows with the same id
    are not compared with each other. Rows with a null id are neither deduplicated nor used as a source.

    Returns:
        `doc_id`, `n_words`, `n_removed`, the remaining words joined by single spaces as `text`, and the removed `spans`.
        Spans may overlap. Each has `start` and `stop` word offsets, and identifies an earlier occurrence by
        `source_id` and `source_start`.
    """
    config = config or SubstringDedupConfig()
    keyed_docs = docs.select(
        document_key(docs).alias("key"), text_bytes().alias("text")
    ).filter(isnotnull("key.doc_id"))
    # All three joins read the same rows within one plan, so Spark shuffles the texts once and reuses the exchange.
    texts = keyed_docs.groupBy("key").agg(any_value("text").alias("text"))
    references = _fetch_blocks(
        _find_candidate_sources(
            _find_shared_segments(keyed_docs, config), texts, config
        ),
        texts,
        config,
    )
    deduplicate_udf = make_rowwise_arrow_udf(
        partial(_deduplicate_text, window=config.window), _RESULT_SCHEMA
    )
    with_id = (
        texts.join(references, "key", "left")
        .join(keyed_docs.groupBy("key").count(), "key", "left")
        .select(
            "key.doc_id", deduplicate_udf("text", "blocks").alias("parsed"), "count"
        )
        .withColumn("count", explode(sequence(lit(1), "count")))
        .drop("count")
    )
    without_id = docs.filter(isnull("doc_id")).select(
        "doc_id", deduplicate_udf(text_bytes())
    )
    return (
        with_id.union(without_id)
        .select("doc_id", "parsed.*")
        .withColumn("text", col("text").cast("string"))
    )


def _find_shared_segments(
    keyed_docs: DataFrame, config: SubstringDedupConfig
) -> DataFrame:
    """Return the segments whose anchor occurs under more than one document id, each with its document `key`."""

    def index_segments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            segment_arrays = []
            for texts in _batch_texts(batch["text"]):
                segment_arrays += find_anchor_spans(
                    texts, config.window, config.anchor_words
                )
            yield _to_keyed_batch(batch["key"], segment_arrays, _SEGMENT_COLUMNS)

    segments = materialize(
        keyed_docs.mapInArrow(
            index_segments, _keyed_schema(keyed_docs, _SEGMENT_COLUMNS)
        ),
        "stretches",
    )
    anchor_flags = segments.groupBy("anchor").agg(
        (F.min("key.doc_id") < F.max("key.doc_id")).alias("is_shared")
    )
    # Materialize both sides of the join so adaptive query execution (AQE) can split partitions skewed by a hot anchor.
    shared_anchors = materialize(
        anchor_flags.filter("is_shared").select("anchor"), "anchors"
    )
    shared_segments = materialize(
        segments.join(shared_anchors, "anchor", "left_semi"), "stretches"
    )
    release(segments, shared_anchors)
    return shared_segments


def _batch_texts(texts: pa.Array) -> Iterator[list[bytes]]:
    """Group consecutive texts into batches small enough to hash at once, without splitting any text."""
    batch_ids = pc.binary_length(texts).to_numpy().cumsum() // _BYTES_PER_BATCH
    _, offsets, lengths = np.unique(batch_ids, return_index=True, return_counts=True)
    return (batch.to_pylist() for batch in map(texts.slice, offsets, lengths))


def _find_candidate_sources(
    shared_segments: DataFrame, texts: DataFrame, config: SubstringDedupConfig
) -> DataFrame:
    """Pair each `key` with its candidate sources. `holder` contains an earlier document's `key` and a window range."""
    source = struct("key", "start", "stop")
    first_occurrences = materialize(
        shared_segments.groupBy("anchor", "digest").agg(F.min(source).alias("holder")),
        "variants",
    )
    variant_counts = first_occurrences.groupBy("anchor").agg(
        count("*").alias("variants")
    )
    variants = materialize(
        lookup(first_occurrences, variant_counts, ["anchor"]), "variants"
    )
    digest_matches = materialize(
        lookup(shared_segments, variants, ["anchor", "digest"]), "stretches"
    )
    release(shared_segments, first_occurrences)

    unmatched = digest_matches.filter(~_is_source_earlier())
    has_few_variants = col("variants") <= config.max_variants
    variant_sources = variants.filter(has_few_variants & (col("variants") > 1)).select(
        "anchor", "holder"
    )
    anchor_matches = (
        unmatched.filter(has_few_variants)
        .select("key", "anchor")
        .join(variant_sources, "anchor")
    )
    window_matches = _find_first_occurrences(
        unmatched.filter(~has_few_variants), texts, config
    )
    return union_all(
        df.select("key", "holder")
        for df in (digest_matches, anchor_matches, window_matches)
    ).filter(_is_source_earlier())


def _find_first_occurrences(
    segments: DataFrame, texts: DataFrame, config: SubstringDedupConfig
) -> DataFrame:
    """Return the document `key` and first occurrence (`holder`) of every window in `segments`."""
    columns = ("window", "start")

    def hash_windows(text: bytes, ranges: list[dict[str, int]]) -> np.ndarray:
        starts = np.concatenate(
            [np.arange(span["start"], span["stop"]) for span in ranges]
        )
        return np.column_stack(
            [window_hashes(hash_words(text.split()), config.window)[starts], starts]
        )

    def index_windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = zip(batch["text"], batch["ranges"], strict=True)
            yield _to_keyed_batch(
                batch["key"],
                [hash_windows(text.as_py(), ranges.as_py()) for text, ranges in rows],
                columns,
            )

    ranges_by_key = segments.groupBy("key").agg(
        collect_set(struct("start", "stop")).alias("ranges")
    )
    windows = texts.join(ranges_by_key, "key").mapInArrow(
        index_windows, _keyed_schema(texts, columns)
    )
    source = struct("key", "start", (col("start") + 1).alias("stop"))
    # Salting would hash the windows again. Rebalancing the aggregate lets AQE split skewed partitions instead.
    return windows.join(
        windows.groupBy("window").agg(F.min(source).alias("holder")).hint("rebalance"),
        "window",
    )


def _fetch_blocks(
    candidates: DataFrame, texts: DataFrame, config: SubstringDedupConfig
) -> DataFrame:
    """Return the reference `blocks` for each `key`. Each block is extracted once, however many documents need it."""
    block_size = config.block_windows

    def extract_blocks(text: bytes, starts: list[int]) -> list[tuple[int, bytes]]:
        words = text.split()
        return [
            (start, b" ".join(words[start : start + block_size + config.window - 1]))
            for start in starts
        ]

    block_starts = sequence(
        col("holder.start") - col("holder.start") % block_size,
        col("holder.stop") - 1,
        lit(block_size),
    )
    requests = candidates.select(
        "key", col("holder.key").alias("source"), explode(block_starts).alias("start")
    )
    # The joins infer these null filters anyway. Applying both here lets the two uses of `distinct_requests` share a shuffle.
    requests = requests.filter(isnotnull("key") & isnotnull("source"))
    distinct_requests = requests.groupBy("key", "source").agg(
        explode(collect_set("start")).alias("start")
    )
    starts_by_source = distinct_requests.groupBy(col("source").alias("key")).agg(
        collect_set("start").alias("starts")
    )
    block_array = make_rowwise_arrow_udf(
        extract_blocks, "array<struct<start long, words binary>>"
    )("text", "starts")
    blocks = texts.join(starts_by_source, "key").select(
        col("key").alias("source"), inline(block_array)
    )
    block = struct("source.doc_id", "start", "words")
    requested_blocks = distinct_requests.join(blocks, ["source", "start"])
    return requested_blocks.groupBy("key").agg(
        sort_array(collect_list(block)).alias("blocks")
    )


def _deduplicate_text(
    text: bytes, blocks: list[dict] | None = None, *, window: int
) -> tuple[int, int, list[tuple], bytes]:
    words = text.split()
    kept_words = []
    spans = []
    position = 0
    for factor in (
        long_factors(words, [block["words"] for block in blocks], window)
        if blocks
        else ()
    ):
        source = blocks[factor.block]
        spans.append(
            (
                factor.start,
                factor.stop,
                source["doc_id"],
                source["start"] + factor.offset,
            )
        )
        kept_words += words[position : factor.start]
        position = factor.stop
    kept_words += words[position:]
    return len(words), len(words) - len(kept_words), spans, b" ".join(kept_words)


def _is_source_earlier() -> Column:
    return col("holder.key.doc_id") < col("key.doc_id")


def _keyed_schema(df: DataFrame, columns: tuple[str, ...]) -> str:
    return ", ".join(
        [
            df.select("key").schema.toNullable().toDDL(),
            *(f"{name} long" for name in columns),
        ]
    )


def _to_keyed_batch(
    keys: pa.Array, arrays: list[np.ndarray], columns: tuple[str, ...]
) -> pa.RecordBatch:
    """Concatenate one 2D array per key into a record batch, with the key as the first column."""
    key_indices = np.repeat(np.arange(len(arrays)), [len(array) for array in arrays])
    return pa.record_batch(
        [keys.take(key_indices), *np.concatenate(arrays).T], ["key", *columns]
    )
