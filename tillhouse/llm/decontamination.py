"""Detect benchmark items in documents, even with changed names, numbers or units. Uses only DataFrame functions.

Documents and items are normalized to templates: those values become typed placeholders (slots), and case and
punctuation are removed. Sliding windows over the templates are joined on their hashes. Windows that place an item at
the same document offset form an alignment, which is accepted only if its slot substitutions are consistent: "Ann pays
Bob, so Ann is poorer" matches "Eve pays Tom, so Eve is poorer", but not "Eve pays Tom, so Tom is poorer".

Each window is also hashed with its values unmasked. This detects exact copies regardless of case, including copies of
mostly numeric items.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    broadcast,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    explode,
    flatten,
    get,
    least,
    lit,
    lower,
    posexplode,
    regexp_extract_all,
    regexp_replace,
    replace,
    sequence,
    size,
    sort_array,
    struct,
    substr,
    substring,
    transform,
    when,
    xxhash64,
)

from tillhouse.llm.documents import document_key, text_or_empty
from tillhouse.operators.frames import union_all
from tillhouse.scratch import materialize, release

# Spelled-out numbers. "One" is excluded because it is more often a pronoun.
NUMBER_WORDS = (
    *(
        "two",
        "three",
        "four",
        "five",
        "six",
        "seven",
        "eight",
        "nine",
        "ten",
        "eleven",
        "twelve",
        "thirteen",
    ),
    *(
        "fourteen",
        "fifteen",
        "sixteen",
        "seventeen",
        "eighteen",
        "nineteen",
        "twenty",
        "thirty",
        "forty",
        "fifty",
    ),
    *("sixty", "seventy", "eighty", "ninety"),
)

# Words treated as units when they follow a number. Plural forms also match.
UNITS = (
    *(
        "mm",
        "cm",
        "m",
        "km",
        "meter",
        "metre",
        "kilometer",
        "kilometre",
        "inch",
        "foot",
        "feet",
        "ft",
        "yard",
        "mile",
    ),
    *(
        "mg",
        "g",
        "kg",
        "gram",
        "kilogram",
        "ton",
        "tonne",
        "ounce",
        "oz",
        "pound",
        "lb",
    ),
    *("ml", "l", "liter", "litre", "gallon", "cup", "mph", "kph", "degree", "percent"),
    *("second", "sec", "minute", "min", "hour", "hr", "day", "week", "month", "year"),
    *("cent", "dollar", "euro", "yen", "usd", "eur", "gbp"),
)

# Common sentence-initial words that are not treated as names despite being capitalized.
SENTENCE_OPENERS = (
    *(
        "The",
        "An",
        "This",
        "That",
        "There",
        "Each",
        "Every",
        "It",
        "He",
        "She",
        "We",
        "You",
        "They",
    ),
    *(
        "How",
        "What",
        "When",
        "Where",
        "Which",
        "Who",
        "Why",
        "If",
        "Then",
        "And",
        "But",
        "So",
    ),
    *(
        "In",
        "On",
        "At",
        "Of",
        "To",
        "For",
        "From",
        "With",
        "After",
        "Before",
        "Is",
        "Are",
        "Was",
        "Find",
    ),
)

# A slot token is a type marker followed by its value. Markers are control characters, which sort before any word.
_NAME, _NUMBER, _UNIT = "\x01", "\x02", "\x03"

# Template forms (masking levels), each identified by the lowest type marker that it masks.
_HIDE_ALL = _NAME
_HIDE_QUANTITIES = _NUMBER
_HIDE_NONE = " "

_WORD_CHAR_PATTERN = r"[\p{L}\p{M}]"
_NUMERAL_PATTERN = r"\p{Nd}++(?:[.,]\p{Nd}++)*+"


@dataclass(frozen=True)
class DecontaminationConfig:
    """Settings for matching benchmark items against documents.

    Attributes:
        window: Window size in tokens. A shorter item forms a single window of its own length.
        min_words: Minimum unmasked words in an alignment. Fewer is too little evidence, so only exactly matching
            windows count. Items with fewer tokens than this never match.
        min_tokens: Minimum item tokens that consistent alignments must cover. Shorter items must be fully covered.
        number_slack: Conflicting number substitutions allowed per alignment, since numbers can be equal by chance.
        max_broadcast_windows: Maximum benchmark hashes to broadcast as a prefilter, so that only matches are shuffled.
    """

    window: int = 8
    min_words: int = 4
    min_tokens: int = 13
    number_slack: int = 1
    max_broadcast_windows: int = 10_000_000

    def __post_init__(self) -> None:
        if not 1 <= self.min_words <= self.window:
            raise ValueError(
                "a window must have room for its least number of words, which is at least one"
            )


def find_contamination(
    docs: DataFrame, benchmark: DataFrame, settings: DecontaminationConfig | None = None
) -> DataFrame:
    """Return each `doc_id` with a `contaminated` flag and its matching benchmark items.

    `n_items` is the number of `matches`. Each match has an `item_id`, the item's token `coverage`, and the number of
    `changed_slots` (zero for an exact copy). Items are deduplicated by text, keeping the lowest ID. Null and empty
    texts never match, on either side.

    Args:
        docs: Documents to check.
        benchmark: Benchmark items with `item_id` and `text` columns.
        settings: Matching configuration.
    """
    matches_df = _find_matches(docs, benchmark, settings or DecontaminationConfig())
    joined_df = docs.select(document_key(docs).alias("key")).join(
        matches_df, "key", "left"
    )
    matches = coalesce("matches", array())
    n_items = size(matches).cast("long")
    return joined_df.select(
        "key.doc_id",
        (n_items > 0).alias("contaminated"),
        n_items.alias("n_items"),
        matches.alias("matches"),
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, settings: DecontaminationConfig | None = None
) -> DataFrame:
    """Drop documents that contain a benchmark item, leaving the rest unchanged."""
    contaminated_keys = _find_matches(
        docs, benchmark, settings or DecontaminationConfig()
    ).select("key")
    return docs.join(
        contaminated_keys, document_key(docs) == contaminated_keys["key"], "left_anti"
    )


def tokens(text: Column) -> Column:
    """Tokenize text into lowercase words and numbers, prefixing each name, number and unit with its type marker.

    A name is a word that starts with an uppercase letter followed by a lowercase letter.
    """
    number = f"(?:{_NUMERAL_PATTERN}|(?<!{_WORD_CHAR_PATTERN})(?i:{'|'.join(NUMBER_WORDS)})(?!{_WORD_CHAR_PATTERN}))"
    quantity = rf"({_NUMBER}{number})[^\p{{L}}\p{{N}}]*+((?i:{'|'.join(UNITS)}))(?i:e?s)?(?!{_WORD_CHAR_PATTERN})"
    opener = rf"\b(?:{'|'.join(SENTENCE_OPENERS)})"
    name = rf"\p{{Lu}}(?<![{_WORD_CHAR_PATTERN}{_NUMBER}{_UNIT}].)\p{{Ll}}{_WORD_CHAR_PATTERN}*+(?<!{opener})"
    for marker in (_NAME, _NUMBER, _UNIT):
        text = replace(text, lit(marker), lit(" "))
    for pattern, replacement in (
        (number, f"{_NUMBER}$0"),
        (quantity, f"$1{_UNIT}$2"),
        (name, f"{_NAME}$0"),
    ):
        text = regexp_replace(text, pattern, replacement)
    casefolded = replace(lower(text), lit("ß"), lit("ss"))
    return regexp_extract_all(
        casefolded,
        lit(f"[{_NAME}-{_UNIT}]?{_WORD_CHAR_PATTERN}++|{_NUMBER}{_NUMERAL_PATTERN}"),
        0,
    )


def _find_matches(
    docs: DataFrame, benchmark: DataFrame, settings: DecontaminationConfig
) -> DataFrame:
    """Return the `key` and `matches` of each contaminated document."""
    index = materialize(
        _build_benchmark_index(benchmark, settings).distinct(), "benchmark-windows"
    )
    index_size, widths = index.agg(count("*"), sort_array(collect_set("width"))).first()
    texts = docs.select(document_key(docs).alias("key"), "text")
    doc_windows = _hash_windows(
        texts, [_HIDE_ALL, _HIDE_NONE], widths or [settings.window]
    )
    if index_size <= settings.max_broadcast_windows:
        doc_windows = doc_windows.join(
            broadcast(index.select("hash")), "hash", "left_semi"
        )
    hits = materialize(_probe_index(doc_windows, index), "benchmark-hits")
    covered_count = size(array_distinct(flatten(collect_set("positions"))))
    items = (
        _alignments(_align_slot_only_hits(hits, index), settings)
        .groupBy("key", "item", "length")
        .agg(
            covered_count.alias("covered"),
            F.max("changed_slots").alias("changed_slots"),
        )
        .filter(col("covered") >= least("length", lit(settings.min_tokens)))
    )
    match = struct(
        "item.item_id",
        (col("covered") / col("length")).alias("coverage"),
        "changed_slots",
    )
    result = materialize(
        items.groupBy("key").agg(sort_array(collect_list(match)).alias("matches")),
        "contaminated",
    )
    release(index, hits)
    return result


def _build_benchmark_index(
    benchmark: DataFrame, settings: DecontaminationConfig
) -> DataFrame:
    """Index the benchmark windows eligible for matching, with their `item`, item `length`, offset and values.

    `spelled` flags the tokens that are unmasked words. `is_blank` flags windows that contain only placeholders.
    """
    key = struct(
        F.min("item_id").alias("item_id"), xxhash64("text").alias("content")
    ).alias("key")
    # Names are undetectable in all-lowercase or all-uppercase documents, so also index with only quantities masked.
    forms = [_HIDE_ALL, _HIDE_QUANTITIES, _HIDE_NONE]
    widths = list(range(settings.min_words, settings.window + 1))
    windows = _hash_windows(benchmark.groupBy("text").agg(key), forms, widths)
    window_tokens = F.slice("tokens", col("start") + 1, "width")
    unmasked_count = col("width") - size(F.filter(window_tokens, _is_masked))
    return windows.filter(
        (col("width") == least(size("tokens"), lit(settings.window)))
        & (
            (unmasked_count == col("width"))
            | (size(F.filter("tokens", _is_word)) >= settings.min_words)
        )
    ).select(
        "hash",
        "width",
        col("key").alias("item"),
        size("tokens").alias("length"),
        col("start").alias("item_start"),
        col("values").alias("item_values"),
        transform(window_tokens, _slot_type).alias("types"),
        transform(
            window_tokens, lambda token: _is_word(token) & ~_is_masked(token)
        ).alias("spelled"),
        (unmasked_count == 0).alias("is_blank"),
    )


def _hash_windows(texts: DataFrame, forms: list[str], widths: list[int]) -> DataFrame:
    """Explode texts into sliding windows per form and width, with a `hash`, `start` and token hashes in `values`."""

    def hash_token(token: Column) -> Column:
        return xxhash64(
            when(_is_masked(token), _slot_type(token)).otherwise(_value(token))
        )

    def hash_window(width: int) -> Column:
        return xxhash64(
            *(get("template", col("start") + offset) for offset in range(width))
        )

    last_start = size("tokens") - col("width")
    windows = (
        texts.select("key", tokens(text_or_empty()).alias("tokens"))
        .withColumn("form", explode(lit(forms)))
        .withColumn("template", transform("tokens", hash_token))
        .withColumn("width", explode(lit(widths)))
        .withColumn(
            "start", explode(when(last_start >= 0, sequence(lit(0), last_start)))
        )
    )
    hashes_by_width = [
        when(col("width") == width, hash_window(width)) for width in widths[:-1]
    ]
    value_hashes = array(
        *(xxhash64(_value(get("tokens", col("start") + i))) for i in range(widths[-1]))
    )
    return windows.withColumns(
        {
            "hash": coalesce(*hashes_by_width, hash_window(widths[-1])),
            "values": value_hashes,
        }
    )


def _probe_index(doc_windows: DataFrame, index: DataFrame) -> DataFrame:
    """Join document windows to the index on hash. Slot-only hits are returned once, with no item assigned yet."""
    slot_only_hashes = index.filter("is_blank").select("hash", "is_blank").distinct()
    lookup_df = union_all(
        [index.filter(~col("is_blank")), slot_only_hashes], fill_missing=True
    )
    return doc_windows.select("key", "hash", "start", "values").join(
        lookup_df.hint("shuffle_hash"), "hash"
    )


def _align_slot_only_hits(hits: DataFrame, index: DataFrame) -> DataFrame:
    """Add the item's document offset (`shift`) to each hit and attach slot-only hits to the alignments they extend.

    Slot-only windows contain no words, so they never count on their own. Joining them on hash alone would pair every
    position in a numeric table with every item that lists numbers.
    """
    aligned_hits = hits.filter(~col("is_blank")).withColumn(
        "shift", col("start") - col("item_start")
    )
    expected_windows = (
        aligned_hits.select("key", "item", "shift")
        .distinct()
        .join(index.filter("is_blank"), "item")
        .withColumn("start", col("shift") + col("item_start"))
    )
    slot_only_hits = hits.filter("is_blank").select("key", "hash", "start", "values")
    return aligned_hits.unionByName(
        expected_windows.join(slot_only_hits, ["key", "hash", "start"])
    )


def _alignments(hits: DataFrame, settings: DecontaminationConfig) -> DataFrame:
    """Aggregate hits into alignments, each with its covered item `positions` and number of `changed_slots`.

    Names and units must map one-to-one. Equal numbers must stay equal, but distinct numbers may map to the same value.
    If an alignment violates these rules or has too few words, only its exactly matching windows count. Each group is
    one item at one offset in one document, so its size is bounded by the item length.
    """
    aligned_tokens = hits.select(
        *(
            "key",
            "item",
            "length",
            "shift",
            "item_start",
            "values",
            "item_values",
            "spelled",
        ),
        (F.slice("values", 1, "width") == F.slice("item_values", 1, "width")).alias(
            "is_copy"
        ),
        posexplode("types").alias("at", "type"),
    )
    position = col("item_start") + col("at")
    slot = struct(
        "type", get("item_values", "at").alias("old"), get("values", "at").alias("new")
    )
    alignments = aligned_tokens.groupBy("key", "item", "length", "shift").agg(
        collect_set(position).alias("positions"),
        collect_set(when(col("is_copy"), position)).alias("copied"),
        collect_set(when(get("spelled", "at"), position)).alias("words"),
        collect_set(when(col("type") != "", slot)).alias("slots"),
    )

    def count_conflicts(slot_types: list[str], side: str) -> Column:
        pairs = F.filter("slots", lambda pair: pair["type"].isin(slot_types))
        return size(pairs) - size(array_distinct(pairs[side]))

    is_one_to_one = (
        count_conflicts([_NAME, _UNIT], "old") + count_conflicts([_NAME, _UNIT], "new")
        == 0
    )
    is_consistent = is_one_to_one & (
        count_conflicts([_NUMBER], "old") <= settings.number_slack
    )
    is_variant = is_consistent & (size("words") >= settings.min_words)
    changed_count = size(F.filter("slots", lambda pair: pair["old"] != pair["new"]))
    return alignments.withColumns(
        {
            "positions": sort_array(
                when(is_variant, col("positions")).otherwise(col("copied"))
            ),
            "changed_slots": when(is_variant, changed_count).otherwise(0),
        }
    )


def _is_masked(token: Column) -> Column:
    return (token < " ") & (token > col("form"))


def _is_word(token: Column) -> Column:
    """Check whether the token is a plain word or a name, rather than a number or unit."""
    return ~_slot_type(token).isin(_NUMBER, _UNIT)


def _slot_type(token: Column) -> Column:
    """Return the token's type marker, or an empty string for a plain word."""
    return when(token < " ", substring(token, 1, 1)).otherwise("")


def _value(token: Column) -> Column:
    """Strip the name marker from a token, since that marker depends on capitalization."""
    return when(token.startswith(_NAME), substr(token, lit(2))).otherwise(token)
