"""Tests for PII detection. All addresses and numbers are synthetic."""

import hashlib
import random
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql.functions import exists, size

from tests.llm.support import (
    assert_no_python_udfs,
    create_documents_df,
    make_document_rows,
    make_edge_case_documents,
    get_physical_plan,
    read_table_rows,
)
from tests.support import create_df, collect_rows
from tillhouse.llm import queries
from tillhouse.llm.boosting import BoostedTrees, find_min_cost_threshold
from tillhouse.llm.pii import detect_pii, fit_pii_model
from tillhouse.llm.pii_examples import generate_synthetic_examples


def extract_digits(value):
    return [int(character) for character in value if character.isdigit()]


def luhn(value):
    digit_sums = [
        sum(divmod(digit * (1 + position % 2), 10))
        for position, digit in enumerate(reversed(extract_digits(value)))
    ]
    return 13 <= len(digit_sums) <= 19 and sum(digit_sums) % 10 == 0


BASELINE_DETECTORS = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
        lambda value: max(map(int, value.split("."))) <= 255,
    ),
    "card": (r"[0-9]([\x20-]?[0-9])+", luhn),
    "phone": (
        r"\+[0-9][\x20().0-9-]+[0-9]",
        lambda value: 9 <= len(extract_digits(value)) <= 15,
    ),
}


def find_baseline_spans(text):
    matches = (
        (kind, match)
        for kind, (pattern, _) in BASELINE_DETECTORS.items()
        for match in re.finditer(pattern, text or "")
    )
    return [
        (kind, *match.span())
        for kind, match in matches
        if BASELINE_DETECTORS[kind][1](match[0])
    ]


@pytest.fixture(scope="module")
def model(spark):
    return fit_pii_model(generate_synthetic_examples(spark))


def test_base_spans_match_regex_baseline(spark, model):
    fragments = [
        "a@b.c",
        *"_@.- ",
        "+1",
        "(0)",
        "255",
        "0256",
        "1.2",
        "007",
        "4111 1111 1111 1111",
        "🙂",
        "é",
    ]
    rng = random.Random(0)
    rows = (
        make_document_rows(
            "".join(rng.choices(fragments, k=rng.randrange(40))) for _ in range(1500)
        )
        + make_edge_case_documents()
    )
    result_df = detect_pii(
        create_documents_df(spark, rows, clashing=["spans", "span", "Redacted", "a.b"]),
        model,
    )
    assert_no_python_udfs(result_df)
    assert "Exchange" not in get_physical_plan(result_df)
    results = collect_rows(result_df, "text", "spans")
    kind_counts = Counter()
    assert len(results) == len(rows)
    for text, spans in results:
        base_spans = [
            (span["kind"], span["start"], span["end"])
            for span in spans
            if span["is_base"]
        ]
        assert sorted(base_spans) == sorted(find_baseline_spans(text)), text
        kind_counts.update(kind for kind, _, _ in base_spans)
    assert min(kind_counts[kind] for kind in BASELINE_DETECTORS) >= 5


def test_detects_additional_spans_from_format_and_context(spark, model):
    expected_redactions = {
        "🙂 write to zoë.müller@post.example.org, please": "🙂 write to [EMAIL], please",
        "reach jo.doe [at] mailbox [dot] example": "reach [EMAIL]",
        "seen from 2001:db8:85a3::8a2e:370:7334 and 198[.]51[.]100[.]7.": "seen from [IP] and [IP].",
        "ring (212) 555-0188 or 212-555-0199": "ring [PHONE] or [PHONE]",
        "phone: 2125550188": "phone: [PHONE]",
        "card 4111 1111 1111 1112 expires": "card [CARD] expires",
        "192.0.2.1 4111111111111111 x": "[IP] [CARD] x",
        None: "",
    }
    non_pii_texts = [
        "it counted 2125550188 stars",
        "tracking 9400111899223197 arrives on 2024-05-17 at 10:30:15",
        "from 1998-2004 it cost $120 000 000, see ISBN 978-3-16-148410-1",
        'token = "04dbebab91ab85687233eeaaf9ac699e1188f962" and pi is 3.14159265358979',
        "install left-pad@latest, and look at std::face",
    ]
    expected_redactions |= {text: text for text in non_pii_texts}
    result_df = detect_pii(
        create_documents_df(spark, make_document_rows(expected_redactions)), model
    )
    assert dict(collect_rows(result_df, "text", "redacted")) == expected_redactions


def test_high_recall_and_low_false_positive_rate_on_held_out_examples(spark, model):
    examples_df = generate_synthetic_examples(spark, repeats=8, seed=1).withColumn(
        "truth", size("spans") > 0
    )
    has_model_span = exists("spans", lambda span: ~span["is_base"]).alias("added")
    results = collect_rows(
        detect_pii(examples_df, model).select(
            "truth", size("spans") > 0, has_model_span
        )
    )
    assert np.mean([detected for has_pii, detected, _ in results if has_pii]) > 0.98
    assert (
        np.mean(
            [false_positive for has_pii, _, false_positive in results if not has_pii]
        )
        < 0.02
    )


def test_handles_long_character_runs_and_many_spans(spark, model):
    texts = [
        "1" * 200_000,
        "1 " * 50_000,
        "a" * 200_000 + " @",
        "a@" + "b." * 50_000 + "c",
        "é a@b.example " * 10_000,
    ]
    result_df = detect_pii(
        create_documents_df(spark, make_document_rows(texts)).repartition(5), model
    )
    expected = [*texts[:3], "[EMAIL]", "é [EMAIL] " * 10_000]
    assert [
        text for _, text in sorted(collect_rows(result_df, "doc_id", "redacted"))
    ] == expected


def test_accepts_empty_corpus_but_rejects_empty_training_set(spark, model):
    assert detect_pii(create_documents_df(spark, []), model).isEmpty()
    with pytest.raises(ValueError, match="examples need"):
        fit_pii_model(generate_synthetic_examples(spark, repeats=0))


def test_boosted_trees_are_calibrated_and_match_compiled_sql(spark):
    rng = np.random.default_rng(0)
    features = rng.integers(0, 6, (9000, 3))
    true_probabilities = np.where(
        (features[:, 0] > 3) == (features[:, 1] > 1), 0.85, 0.1
    )
    labels = rng.random(9000) < true_probabilities
    trees = BoostedTrees.fit(features[:6000], labels[:6000], rounds=10).calibrated(
        features[6000:], labels[6000:]
    )
    assert abs(trees.probabilities(features) - true_probabilities).mean() < 0.03
    predictions_df = create_df(
        spark, "a long, b long, c long", features[:200].tolist()
    ).selectExpr(f"{trees.sql('abc')} AS p")
    assert [
        probability for (probability,) in collect_rows(predictions_df)
    ] == pytest.approx(trees.probabilities(features[:200]))


def test_higher_false_negative_cost_lowers_threshold():
    probabilities = np.array([0.1, 0.3, 0.5, 0.7, 0.9])
    labels = np.array([False, True, False, False, True])
    assert [
        find_min_cost_threshold(probabilities, labels, cost) for cost in (1, 3)
    ] == pytest.approx([0.8, 0.25])


def test_sample_corpus_matches_baseline(spark, medium_extract):
    texts = dict(read_table_rows(medium_extract, "documents", "doc_id", "text"))
    results = collect_rows(queries.personal_data(spark, medium_extract))
    assert len(results) == len(texts)
    for doc_id, *counts, digest, spans in results:
        base_spans = [
            ":".join(map(str, span)) for span in find_baseline_spans(texts[doc_id])
        ]
        assert counts == [
            sum(span.startswith(kind) for span in base_spans)
            for kind in BASELINE_DETECTORS
        ]
        assert digest == hashlib.sha256(",".join(base_spans).encode()).hexdigest()
        assert [span for span in spans.split(",") if span in base_spans] == base_spans
        assert bool(spans) == bool(
            base_spans or re.search(r"\b[0-9]{16}\b", texts[doc_id])
        )
