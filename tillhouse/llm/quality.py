"""Document quality filtering using two fixed rules and a decision list learned from labelled documents.

The rules are applied in a single pass with no shuffle: a UDF computes per-document counts, and the rules are Spark
conditional expressions over ratios of those counts.
"""

import string
from collections import Counter

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, isnull, struct, try_divide

from tillhouse.functions.numbers import coalesce_zero
from tillhouse.llm.decision_lists import DecisionList, learn_decision_list
from tillhouse.llm.documents import bounded_sample, make_rowwise_arrow_udf, text_bytes

MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50

# The byte values included in each count. In UTF-8, every non-ASCII character has exactly one byte >= 0xC0.
_UTF8_LEAD_BYTES = bytes(range(0xC0, 0x100))
_BYTE_CLASSES = {
    "word_chars": bytes(range(0x80)).translate(None, string.whitespace.encode())
    + _UTF8_LEAD_BYTES,
    "n_symbols": b"#*$%&|<>",
    "n_letters": string.ascii_letters.encode() + _UTF8_LEAD_BYTES,
    "n_capitals": string.ascii_uppercase.encode(),
    "n_digits": string.digits.encode(),
    "n_exclamations": b"!",
}
_BYTE_CLASS_MATRIX = np.array(
    [[byte in members for byte in range(256)] for members in _BYTE_CLASSES.values()],
    np.int64,
)

COUNT_COLUMNS = ("n_words", "n_lines", "n_dup_lines", "n_repeat_words", *_BYTE_CLASSES)

# Features available to the rules in addition to `n_words`, as (numerator, denominator) count columns.
RATIOS = {
    "mean_word_length": ("word_chars", "n_words"),
    "words_per_line": ("n_words", "n_lines"),
    "symbols_per_word": ("n_symbols", "n_words"),
    "exclamations_per_word": ("n_exclamations", "n_words"),
    "repeat_word_share": ("n_repeat_words", "n_words"),
    "dup_line_share": ("n_dup_lines", "n_lines"),
    "letter_share": ("n_letters", "word_chars"),
    "capital_share": ("n_capitals", "n_letters"),
    "digit_share": ("n_digits", "word_chars"),
}


def with_text_statistics(docs: DataFrame) -> DataFrame:
    """Add `COUNT_COLUMNS` and `RATIOS`, computed over each document's full text. All are zero for empty or null text.

    `n_dup_lines` counts non-blank lines that duplicate an earlier line. `n_repeat_words` counts the words
    covered by any word trigram that occurs more than once in the text.
    """
    counts = make_rowwise_arrow_udf(_compute_text_counts, "array<long>")(text_bytes())
    counts_df = docs.withColumns(
        {name: counts[i] for i, name in enumerate(COUNT_COLUMNS)}
    )
    return counts_df.withColumns(
        {
            name: coalesce_zero(try_divide(*operands))
            for name, operands in RATIOS.items()
        }
    )


def learn_quality_rules(
    docs: DataFrame, labels: DataFrame, max_examples: int = 20_000
) -> DecisionList:
    """Learn a decision list over text statistics that identifies documents with a `quality` label of 0 rather than 1.

    The fixed rules apply first, so documents that fail them are excluded from training. Null labels, conflicting
    labels and labels with no matching document are ignored. Unless both classes are present, the list is empty and
    rejects nothing.

    Args:
        docs: Input documents.
        labels: `doc_id` and `quality` for a subset of the documents.
        max_examples: Maximum number of labelled documents to train on. Limits the data broadcast and collected.
    """
    label_ranges = labels.groupBy("doc_id").agg(
        F.min("quality").alias("worst"), F.max("quality").alias("best")
    )
    consistent_labels = label_ranges.filter("worst = best").select(
        "doc_id", (col("best") == 0).alias("junk")
    )
    sample = broadcast(bounded_sample(consistent_labels, max_examples, "doc_id"))
    feature_names = ["n_words", *RATIOS]
    features = with_text_statistics(
        docs.select("doc_id", "text").join(sample, "doc_id")
    ).filter(~_fails_fixed_rules())
    deduplicated = features.groupBy("doc_id", "junk").agg(
        F.max(struct(*feature_names)).alias("statistics")
    )
    examples = (
        deduplicated.select("doc_id", "junk", "statistics.*")
        .toArrow()
        .sort_by("doc_id")
    )
    return learn_decision_list(
        {name: examples[name].to_numpy() for name in feature_names},
        examples["junk"].to_numpy(),
    )


def apply_quality_rules(docs: DataFrame, rules: DecisionList) -> DataFrame:
    """Add text statistics and quality filter results to each document.

    `base_failed` is true if the text is too short (including empty) or too repetitive. `rejected_by` is the first
    matching learned rule, or null. `kept` is true if neither the fixed nor the learned rules reject the document.
    """
    evaluated = with_text_statistics(docs).withColumns(
        {"base_failed": _fails_fixed_rules(), "rejected_by": rules.first_match()}
    )
    return evaluated.withColumn("kept", ~col("base_failed") & isnull("rejected_by"))


def _fails_fixed_rules() -> Column:
    n_words = col("n_words")
    return (n_words < MIN_WORDS) | (
        100 * col("n_repeat_words") > MAX_REPEAT_PERCENT * n_words
    )


def _compute_text_counts(text: bytes) -> list[int]:
    words = text.split()
    lines = [line for line in text.split(b"\n") if line and not line.isspace()]
    class_counts = _BYTE_CLASS_MATRIX @ np.bincount(
        np.frombuffer(text, np.uint8), minlength=256
    )
    return [
        len(words),
        len(lines),
        len(lines) - len(set(lines)),
        _count_repeated_words(words),
        *class_counts.tolist(),
    ]


def _count_repeated_words(words: list[bytes]) -> int:
    trigrams = list(zip(words, words[1:], words[2:], strict=False))
    trigram_counts = Counter(trigrams)
    if len(trigram_counts) == len(trigrams):
        return 0
    is_repeated = (
        np.fromiter(map(trigram_counts.get, trigrams), np.int64, len(trigrams)) > 1
    )
    return int(np.count_nonzero(np.convolve(is_repeated, np.ones(3, np.int8))))
