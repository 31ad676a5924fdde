"""Synthetic labelled sentences for training the PII model when no annotated data is available.

All values are fake. In a format template, # is a digit, % a digit from 2 to 9, ~ a hex digit, ^ a letter and a
trailing ! the Luhn check digit.
"""

import json
from collections.abc import Iterator

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    coalesce,
    concat,
    from_json,
    get,
    inline,
    isnotnull,
    length,
    lit,
    replace,
    size,
    split,
    struct,
    transform,
    when,
)

from tillhouse.functions.draws import draw, sample_int, sample_uniform
from tillhouse.llm.arrays import bind_once
from tillhouse.llm.pii_candidates import (
    CONTEXT_KEYWORDS,
    NON_PII_KEYWORDS,
    is_card_number,
)

# Labelled as PII in any context, except for numbers preceded by a non-PII keyword.
_PII_FORMATS = {
    "email": (
        *(
            "^^^^^.^^^^@^^^^^.example",
            "^é^^^##@^^^^.example.org",
            "ñ^^^.##@^^^^#.example.com",
            "^'^^^^@^^ü^^.example",
        ),
        *(
            "^^^^^ [at] example [dot] com",
            "^^.^^^(at)example.org",
            "^^^^^# at example dot net",
            "^^^^ @ example.com",
        ),
    ),
    "ip": (
        *("1##.%#.1##.#", "%#.#.%#.1##", "1##[.]%#[.]#[.]1##", "%#.1##.#(.)%#"),
        *(
            "2001:db8:~~~~:~~~:~~~~:~~:~~~~:~~~~",
            "2001:db8::~~~~:~~",
            "fe80::~~~~:~~~~",
        ),
    ),
    "card": (
        *(
            "4##############!",
            "5### #### #### ###!",
            "4###-####-####-###!",
            "4###.####.####.###!",
            "37## ###### ####!",
        ),
        *("################", "%### #### #### ####", "%###-####-####-####"),
    ),
    "phone": (
        *(
            "+1 (%##) 555-####",
            "(%##) 555-####",
            "%##-555-####",
            "%##.555.####",
            "1-%##-555-####",
        ),
        *("+44 20 7946 0###", "0%# #### ####", "0% ## ## ## ##", "0%##/#######"),
    ),
}

# Labelled as PII only when preceded by a context keyword for that kind.
_AMBIGUOUS_FORMATS = {
    "card": ("%############", "%#################"),
    "phone": ("%##555####", "555-####", "%## ### ###"),
}

# Hard negatives: dates, times, amounts, codes and other values that the generators mistake for PII.
_NON_PII_FORMATS = (
    *(
        "20##-0%-1#",
        "1#.0%.19##",
        "0%/1#/20##",
        "20##0%1#",
        "20##-0%-1# 1#:3#",
        "1#:4#:0#",
        "19##-20##",
        "%##-%##",
    ),
    *(
        "19## 19## 20## 20##",
        "%# %# %# %# %#",
        "$%## ### ###",
        "%##.###.### EUR",
        "#.################",
        "%#.######",
    ),
    *(
        "978-#-###-#####-#",
        "978##########",
        "17###########",
        "%#####",
        "%####-####",
        "%##.%##.%###.#",
        "#.#.####.##",
    ),
    *(
        "~~~~#######~~~~~~~~~~~~~~~~~~~~~~~~~~~~~",
        "^#############^~~~",
        "##########^~~~~~~~",
        "~~~~~^################",
    ),
    *(
        "~~~~~~~~-####-####-####-~~~~~~~~~~~~",
        "~~:~~:~#:~~:~~:~~",
        "^^^^@^^^^^",
        "^^^^@#.#.##",
        "# @ %#.##",
    ),
    *(
        "#" * 22,
        "#" * 32,
        "#" * 70,
        "# " * 15 + "#",
        "# " * 40 + "#",
        "### " * 9 + "###",
    ),
)

_CASE_SCHEMA = "struct<kind string, format string, leads array<string>>"
_ALPHABETS = {
    "#": "0123456789",
    "%": "23456789",
    "~": "0123456789abcdef",
    "^": "abcdefghijklmnopqrstuvwxyz",
}
_NEUTRAL_WORDS = ("see", "the", "and", "then", "was", "Notes.", "und", "pour", "|")
_SEPARATORS = (" ", " ", " ", ": ", " is ", " no. ", "\n", ' = "')
_SUFFIXES = ("", ".", ", thanks", " today", " and more", "!!", ")", '"', ".\nNext")


def generate_synthetic_examples(
    spark: SparkSession, repeats: int = 40, seed: int = 0
) -> DataFrame:
    """Generate `repeats` rows of `text` and ground-truth `spans` for each format and group of prefix words."""
    cases = from_json(
        lit(json.dumps(list(_generate_cases()))), f"array<{_CASE_SCHEMA}>"
    )
    cases_df = spark.range(repeats, numPartitions=4).select("id", inline(cases))

    def random_bits(salt: str, *extra_keys: Column) -> Column:
        return draw(seed, salt, "id", "format", "leads", *extra_keys)

    def fill_placeholder(char: Column, i: Column) -> Column:
        branches = (
            when(char == placeholder, sample_uniform(random_bits("fill", i), alphabet))
            for placeholder, alphabet in _ALPHABETS.items()
        )
        return coalesce(*branches, char)

    def fill_check_digit(value: Column) -> Column:
        candidates = transform(
            lit(list(_ALPHABETS["#"])), lambda digit: replace(value, lit("!"), digit)
        )
        return when(
            value.endswith("!"), F.filter(candidates, is_card_number)[0]
        ).otherwise(value)

    prefix = get("leads", sample_int(random_bits("lead"), size("leads")).cast("int"))
    parts = cases_df.select(
        "kind",
        concat(prefix, sample_uniform(random_bits("link"), _SEPARATORS)).alias(
            "before"
        ),
        bind_once(
            array_join(transform(split("format", ""), fill_placeholder), ""),
            fill_check_digit,
        ).alias("value"),
        sample_uniform(random_bits("ending"), _SUFFIXES).alias("after"),
    )
    span = struct(
        "kind",
        length("before").alias("start"),
        length(concat("before", "value")).alias("end"),
    )
    spans = when(isnotnull("kind"), array(span)).otherwise(array())
    return parts.select(
        concat("before", "value", "after").alias("text"), spans.alias("spans")
    )


def _generate_cases() -> Iterator[dict]:
    def build_cases(
        kind: str | None, formats: tuple[str, ...], prefixes: tuple[str, ...]
    ) -> list[dict]:
        return [
            {"kind": kind, "format": template, "leads": prefixes}
            for template in formats
        ]

    for kind, formats in _PII_FORMATS.items():
        yield from build_cases(kind, formats, CONTEXT_KEYWORDS[kind]) + build_cases(
            kind, formats, _NEUTRAL_WORDS
        )
        yield from build_cases(
            kind if kind == "email" else None, formats, NON_PII_KEYWORDS
        )
    for kind, formats in _AMBIGUOUS_FORMATS.items():
        yield from build_cases(kind, formats, CONTEXT_KEYWORDS[kind]) + build_cases(
            None, formats, _NEUTRAL_WORDS + NON_PII_KEYWORDS
        )
    yield from build_cases(None, _NON_PII_FORMATS, _NEUTRAL_WORDS) + build_cases(
        None, _NON_PII_FORMATS, sum(CONTEXT_KEYWORDS.values(), NON_PII_KEYWORDS)
    )
