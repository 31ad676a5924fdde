"""Finding and redacting personal data by boosting over candidate spans, in DataFrame functions only.

Generators propose spans, boosted trees give each a calibrated probability, and a threshold per kind selects. The
trees are compiled into the plan, so finding is a single projection: no shuffle, and nothing but the JVM.
"""

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    coalesce,
    col,
    concat,
    element_at,
    exists,
    expr,
    format_string,
    get,
    greatest,
    inline,
    least,
    lit,
    pmod,
    size,
    sort_array,
    split,
    struct,
    transform,
    upper,
    when,
    xxhash64,
)

from tillhouse.functions.numbers import coalesce_zero
from tillhouse.llm.arrays import bind_once, prefix_scan
from tillhouse.llm.boosting import BoostedTrees, find_min_cost_threshold
from tillhouse.llm.documents import bounded_sample, text_or_empty
from tillhouse.llm.pii_candidates import FEATURES, PII_KINDS, extract_candidates
from tillhouse.operators.frames import cached

# A candidate is right if it shares this much of their joint extent with a true span of its kind.
_MIN_OVERLAP = 0.8


@dataclass(frozen=True)
class PiiModel:
    """Calibrated trees, and the probability from which a candidate of each of the `KINDS` is selected."""

    trees: BoostedTrees
    thresholds: tuple[float, ...]


def fit_pii_model(
    examples: DataFrame, miss_cost: float = 2.0, max_candidates: int = 100_000
) -> PiiModel:
    """Fit the trees on two thirds of the examples, and their calibration and thresholds on the rest.

    Args:
        examples: Each `text` with all its true `spans`, which have a `kind`, a `start` and an `end`.
        miss_cost: How many needless redactions are as bad as one that is missed.
        max_candidates: How many labelled candidates to learn from at most. This bounds what is collected.
    """

    def is_proposed(truth: Column) -> Column:
        shared = least("end", truth["end"]) - greatest("start", truth["start"])
        extent = greatest("end", truth["end"]) - least("start", truth["start"])
        return (truth["kind"] == _kind_name(col("kind"))) & (
            shared >= _MIN_OVERLAP * extent
        )

    proposed = examples.select(
        xxhash64("text").alias("example"),
        "spans",
        inline(extract_candidates(text_or_empty())),
    )
    label = coalesce(exists("spans", is_proposed), lit(False)).cast("int")
    row = array(
        pmod("example", lit(3)), label, *(f"features.{name}" for name in FEATURES)
    )
    with cached(proposed.select("example", "start", row.alias("row"))) as labelled:
        sample = (
            bounded_sample(labelled, max_candidates, "example", "start", "row")
            .select("row")
            .collect()
        )
    table = np.array([found.row for found in sample], np.int64).reshape(
        -1, 2 + len(FEATURES)
    )
    held_out = table[:, 0] == 0
    labels = table[:, 1] == 1
    features = table[:, 2:]
    if labels[~held_out].all() or not labels[~held_out].any():
        raise ValueError(
            "the examples need both personal data and harmless look-alikes"
        )

    trees = BoostedTrees.fit(features[~held_out], labels[~held_out]).calibrated(
        features[held_out], labels[held_out]
    )
    kinds = features[:, list(FEATURES).index("kind")]
    groups = [held_out & (kinds == kind) for kind in range(len(PII_KINDS))]
    thresholds = (
        find_min_cost_threshold(
            trees.probabilities(features[rows]), labels[rows], miss_cost
        )
        for rows in groups
    )
    return PiiModel(trees, tuple(thresholds))


def detect_pii(docs: DataFrame, model: PiiModel) -> DataFrame:
    """Add the `spans` of personal data in each whole text, and the text with them `redacted`.

    A span has a `kind`, a `start` and an exclusive `end` in code points, `is_base` and the model's `probability`.
    Spans are in the order of their starts. Base spans always stay, and the model's are added unless another span
    contains them. In `redacted`, a span or a run of overlapping ones becomes a tag such as `[EMAIL]`. A null text has
    no spans and is redacted to an empty one.
    """
    probability = model.trees.sql([f"span.features.{name}" for name in FEATURES])
    scored = f"struct(span.kind, span.start, span.end, span.is_base, {probability} AS probability)"
    return (
        docs.withColumn("spans", extract_candidates(text_or_empty()))
        .withColumn("spans", expr(f"transform(spans, span -> {scored})"))
        .withColumn("spans", _filter_spans_by_threshold(col("spans"), model.thresholds))
        .withColumn("redacted", _redact_spans(text_or_empty(), col("spans")))
    )


def _filter_spans_by_threshold(spans: Column, thresholds: tuple[float, ...]) -> Column:
    def is_accepted(span: Column) -> Column:
        return span["is_base"] | (
            span["probability"] >= get(lit(list(thresholds)), span["kind"])
        )

    def ranked(span: Column) -> Column:
        return struct(
            span["start"],
            -span["end"],
            ~span["is_base"],
            -span["probability"],
            span.alias("span"),
        )

    def outermost(ordered: Column) -> Column:
        def uncovered(reach: Column) -> Column:
            return F.filter(
                ordered,
                lambda span, at: span["is_base"]
                | (span["end"] > coalesce_zero(get(reach, at - 1))),
            )

        return bind_once(prefix_scan(ordered["end"], greatest), uncovered)

    kept = bind_once(
        sort_array(transform(F.filter(spans, is_accepted), ranked))["span"], outermost
    )
    return transform(
        kept, lambda span: span.withField("kind", _kind_name(span["kind"]))
    )


def _redact_spans(text: Column, spans: Column) -> Column:
    # An array of characters is cut in constant time, whereas each substring of a text is sought from its start.
    def rewritten(known: Column) -> Column:
        def between(start: Column, end: Column) -> Column:
            return array_join(F.slice(known["characters"], start + 1, end - start), "")

        def up_to(span: Column, at: Column) -> Column:
            done = coalesce_zero(get(known["reach"], at - 1))
            tag = format_string("[%s]", upper(span["kind"]))
            return when(
                span["start"] >= done, concat(between(done, span["start"]), tag)
            )

        rest = between(element_at(known["reach"], -1), size(known["characters"]))
        return concat(array_join(transform(spans, up_to), ""), rest)

    known = struct(
        split(text, "").alias("characters"),
        prefix_scan(spans["end"], greatest).alias("reach"),
    )
    return when(size(spans) > 0, bind_once(known, rewritten)).otherwise(text)


def _kind_name(kind: Column) -> Column:
    return get(lit(list(PII_KINDS)), kind)
