"""Queries that run each operator with its production settings on the corpus in a folder."""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_max,
    array_position,
    coalesce,
    col,
    concat_ws,
    crc32,
    length,
    lit,
    lower,
    lpad,
    octet_length,
    sha2,
    size,
    sort_array,
    struct,
    transform,
)

from tillhouse.llm import extraction, mixing, pii, quality, sharding, simhash
from tillhouse.llm.corpus import read_table
from tillhouse.llm.decontamination import find_contamination
from tillhouse.llm.documents import text_or_empty
from tillhouse.llm.lattice import UnigramModel
from tillhouse.llm.pii_candidates import PII_KINDS
from tillhouse.llm.pii_examples import generate_synthetic_examples
from tillhouse.llm.scoring import score_documents
from tillhouse.llm.substrings import remove_repeated_passages
from tillhouse.llm.token_counts import Tokenizer, count_tokens
from tillhouse.scratch import scratch_folder

TOKENIZER_FILE = "piece_bpe_32k.model"
CONTEXT_TOKENS = 4096
SHARDS = 64


def personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's base PII span counts by kind, a hash of its base spans, and all spans as a string."""
    detections = pii.detect_pii(
        read_table(spark, folder, "documents"),
        pii.fit_pii_model(generate_synthetic_examples(spark)),
    )
    with_base = detections.select(
        "doc_id", "spans", F.filter("spans", lambda span: span["is_base"]).alias("base")
    )

    def count_base_spans(kind: str) -> Column:
        return (
            size(F.filter("base", lambda span: span["kind"] == kind))
            .cast("long")
            .alias(f"n_{kind}")
        )

    digest = sha2(_format_spans("base"), 256).alias("base_sha256")
    return with_base.select(
        "doc_id",
        *map(count_base_spans, PII_KINDS),
        digest,
        _format_spans("spans").alias("spans"),
    )


def token_counts(
    spark: SparkSession, folder: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Count bytes and tokens per document and flag those over the context length. Each call uses a new cache."""
    tokenizer = Tokenizer.load(_tokenizer_path(tokenizer_dir))
    counts = count_tokens(
        read_table(spark, folder, "documents"),
        tokenizer,
        scratch_folder(spark, "token-cache"),
    )
    return counts.withColumn("over_limit", col("n_tokens") > CONTEXT_TOKENS)


def language_model_scores(
    spark: SparkSession, folder: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's log probability under a model trained on about 6/7 of the corpus."""
    vocabulary = UnigramModel.from_sentencepiece(_tokenizer_path(tokenizer_dir))
    held_out = crc32(col("doc_id").cast("string")) % 7 == 2
    return score_documents(read_table(spark, folder, "documents"), vocabulary, held_out)


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's quality statistics and whether it passes the fixed and learned rules."""
    docs = read_table(spark, folder, "documents")
    evaluated = quality.apply_quality_rules(
        docs, quality.learn_quality_rules(docs, read_table(spark, folder, "labels"))
    )
    count_columns = (
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    )
    return evaluated.select(
        "doc_id", *count_columns, "base_failed", "kept", "rejected_by"
    )


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Extract the main text of each web page."""
    pages = read_table(spark, folder, "pages")
    extracted = extraction.extract_main_text(
        pages, extraction.fit_block_classifier(pages)
    )
    return extracted.select(
        "page_id", "url", "text", length("text").cast("long").alias("n_chars")
    )


def benchmark_overlap(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's contamination flag, matched benchmark items and maximum item coverage."""
    contamination = find_contamination(
        read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark")
    )
    coverage = coalesce(array_max("matches.coverage"), lit(0.0)).alias("coverage")
    item_ids = array_join(col("matches.item_id").cast("array<string>"), ",").alias(
        "item_ids"
    )
    return contamination.select("doc_id", "contaminated", "n_items", coverage, item_ids)


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Return the number of words the standard mix samples from each document."""
    mixed = mixing.mix_sources(
        read_table(spark, folder, "documents"), standard_recipe()
    )
    return mixed.select("doc_id", "size", "source_size", "target", "taken", "source")


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's SimHash fingerprint and near-duplicate group."""
    groups = simhash.find_near_duplicate_groups(read_table(spark, folder, "documents"))
    return groups.withColumn("fingerprint", lower(lpad(F.hex("fingerprint"), 16, "0")))


def shard_placement(spark: SparkSession, folder: str) -> DataFrame:
    """Write the documents as shards to scratch space and return the shard assignments read back from the files."""
    sharded_docs = sharding.assign_shards(
        read_table(spark, folder, "documents"), standard_shards()
    )
    written = sharding.write_shards(sharded_docs, scratch_folder(spark, "shards"))
    return written.select(
        "doc_id",
        "shard",
        "slot",
        octet_length(text_or_empty()).cast("long").alias("n_bytes"),
    )


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Remove passages duplicated from earlier documents and return word counts and a hash of the remaining text."""
    cleaned = remove_repeated_passages(read_table(spark, folder, "documents"))
    return cleaned.select(
        "doc_id", "n_words", "n_removed", sha2("text", 256).alias("kept_sha256")
    )


def standard_recipe() -> mixing.MixConfig:
    """Return the config for a corpus-sized mix with source weights cycling through 1, 2, 3."""
    return mixing.MixConfig(weight=col("source_rank") % 3 + 1, shards=SHARDS)


def standard_shards() -> list[int]:
    """Build the lookup table for equally weighted shards."""
    return sharding.build_lookup_table(dict.fromkeys(range(SHARDS), 1))


def _format_spans(spans_column: str) -> Column:
    """Format spans as comma-separated `kind:start:end` entries, sorted by kind and then by position."""

    def to_sortable_entry(span: Column) -> Column:
        label = concat_ws(":", span["kind"], span["start"], span["end"]).alias("label")
        return struct(
            array_position(lit(list(PII_KINDS)), span["kind"]),
            span["start"],
            span["end"],
            label,
        )

    return array_join(
        sort_array(transform(spans_column, to_sortable_entry))["label"], ","
    )


def _tokenizer_path(tokenizer_dir: str | None) -> str:
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)
