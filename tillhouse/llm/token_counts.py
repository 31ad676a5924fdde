"""Token counting with a content-addressed cache, so each text is encoded only once per tokenizer.

The cache is a Parquet directory of counts keyed by content digest and partitioned by tokenizer version. Each run joins
its digests to the cache, encodes the deduplicated cache misses, and appends the new counts. Duplicate cache entries
are harmless, so a failed run is safe to retry.
"""

import hashlib
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from importlib import metadata
from pathlib import Path

import pyarrow as pa
import sentencepiece
import tokenizers
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import any_value, make_valid_utf8, octet_length, sha2, unhex

from tillhouse.llm.documents import text_or_empty
from tillhouse.operators.frames import empty_dataframe
from tillhouse.operators.joins import lookup
from tillhouse.scratch import materialize, release
from tillhouse.sources.filesystem import FileSystem

_COUNTS_SCHEMA = "digest binary, n_tokens long"
_LIBRARY_BY_EXTENSION = {".model": "sentencepiece", ".json": "tokenizers"}


@dataclass(frozen=True)
class Tokenizer:
    """A tokenizer file's contents, which are serialized to the executors, and the name of the library that loads it."""

    library: str
    content: bytes

    @classmethod
    def load(cls, path: str) -> "Tokenizer":
        """Read a SentencePiece `.model` or a `tokenizers` `.json` file."""
        file = Path(path)
        if file.suffix not in _LIBRARY_BY_EXTENSION:
            raise ValueError(
                f"a tokenizer file ends in {' or '.join(_LIBRARY_BY_EXTENSION)}, unlike {path}"
            )
        return cls(_LIBRARY_BY_EXTENSION[file.suffix], file.read_bytes())

    def version(self) -> str:
        """Hash everything besides the text that affects a count: the library name, its version and the file contents."""
        return hashlib.sha256(
            f"{self.library} {metadata.version(self.library)} ".encode() + self.content
        ).hexdigest()

    def counter(self) -> Callable[[str], int]:
        """Return a function that counts the tokens in a text, without truncation or added special tokens."""
        if self.library == "sentencepiece":
            processor = sentencepiece.SentencePieceProcessor(model_proto=self.content)
            return lambda text: len(processor.encode(text))
        encoder = tokenizers.Tokenizer.from_buffer(self.content)
        encoder.no_truncation()
        encoder.no_padding()
        return lambda text: len(encoder.encode(text, add_special_tokens=False))


def count_tokens(
    docs: DataFrame,
    tokenizer: Tokenizer,
    cache_dir: str,
    normalize: Callable[[Column], Column] = make_valid_utf8,
) -> DataFrame:
    """Return `doc_id`, `n_bytes` and `n_tokens` for each document, and add any new counts to the cache.

    Args:
        docs: Input documents. Null text is treated as empty.
        tokenizer: The tokenizer to count with.
        cache_dir: A directory accessible to all executors. It need not exist yet.
        normalize: Transforms the text before hashing and encoding. The default only repairs invalid UTF-8,
            because tokenizers are sensitive to case and whitespace.
    """
    spark = docs.sparkSession
    partition_dir = f"{cache_dir}/tokenizer={tokenizer.version()}"
    content = normalize(text_or_empty())
    digest = unhex(sha2(content, 256)).alias("digest")
    n_bytes = octet_length(text_or_empty()).cast("long").alias("n_bytes")
    doc_digests = materialize(docs.select("doc_id", n_bytes, digest), "token-digests")
    uncached_digests = (
        doc_digests.select("digest")
        .distinct()
        .join(_read_cached_counts(spark, partition_dir), "digest", "left_anti")
    )
    cache_misses = materialize(uncached_digests, "token-misses")
    if not cache_misses.isEmpty():
        # Spark knows the size of the materialized cache misses. If there are few, it shuffles only their texts.
        distinct_texts = docs.groupBy(digest).agg(any_value(content).alias("content"))
        _encode(
            distinct_texts.join(cache_misses, "digest", "left_semi"), tokenizer
        ).write.mode("append").parquet(partition_dir)
    release(cache_misses)
    counts = (
        _read_cached_counts(spark, partition_dir)
        .groupBy("digest")
        .agg(F.min("n_tokens").alias("n_tokens"))
    )
    return lookup(doc_digests, counts, ["digest"]).select(
        "doc_id", "n_bytes", "n_tokens"
    )


def _read_cached_counts(spark: SparkSession, partition_dir: str) -> DataFrame:
    if not FileSystem(spark, partition_dir).exists(partition_dir):
        return empty_dataframe(spark, _COUNTS_SCHEMA)
    return spark.read.schema(_COUNTS_SCHEMA).parquet(partition_dir)


def _encode(texts: DataFrame, tokenizer: Tokenizer) -> DataFrame:
    def encode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        token_counter = tokenizer.counter()
        for batch in batches:
            counts = pa.array(
                [token_counter(text.as_py()) for text in batch["content"]], pa.int64()
            )
            yield pa.record_batch({"digest": batch["digest"], "n_tokens": counts})

    return texts.mapInArrow(encode_batches, _COUNTS_SCHEMA)
