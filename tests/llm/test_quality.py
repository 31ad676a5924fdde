"""Test text statistics against reference SQL and learned quality rules on held-out examples."""

import numpy as np
import pytest
from pyspark.sql.functions import col

from tests.llm.support import (
    create_documents_df,
    make_document_rows,
    make_edge_case_documents,
    get_physical_plan,
    generate_text,
    run_reference_sql,
)
from tests.support import assert_same_rows, create_df, collect_rows
from tillhouse.llm import queries
from tillhouse.llm.corpus import read_table
from tillhouse.llm.decision_lists import Condition, DecisionList, learn_decision_list
from tillhouse.llm.quality import apply_quality_rules, learn_quality_rules

LABEL_SCHEMA = "doc_id long, quality int"


def test_computes_statistics_for_short_text(spark):
    result_df = apply_quality_rules(
        create_documents_df(
            spark, make_document_rows(["a b c\n \n é#|\n \na b c\na b c "])
        ),
        DecisionList(),
    )
    assert collect_rows(
        result_df, "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"
    ) == [(10, 12, 2, 1, 9)]


@pytest.mark.parametrize(
    "rows",
    [
        make_edge_case_documents()
        + make_document_rows(["x x x", "x x x x", "a\r\na\r\na"]),
        [],
    ],
    ids=len,
)
def test_statistics_match_reference_sql_in_single_pass(spark, rows):
    docs = create_documents_df(spark, rows)
    expected = run_reference_sql("quality_statistics", docs)
    result_df = apply_quality_rules(
        create_documents_df(spark, rows, clashing=["n_words", "KEPT", "a.b"]),
        DecisionList(),
    )
    assert_same_rows(result_df.select(expected.column_names), expected)
    assert get_physical_plan(result_df).count("ArrowEvalPython") <= 1


def test_base_rules_at_threshold_boundaries(spark):
    repetitive_texts = [
        f"{generate_text('again', n)} {generate_text('once', 100 - 2 * n)} {generate_text('again', n)}"
        for n in (25, 26)
    ]
    result_df = apply_quality_rules(
        create_documents_df(
            spark,
            make_document_rows(
                [generate_text(0, 49), generate_text(0, 50), *repetitive_texts]
            ),
        ),
        DecisionList(),
    )
    assert sorted(collect_rows(result_df, "doc_id", "kept")) == [
        (0, False),
        (1, True),
        (2, True),
        (3, False),
    ]


def test_learns_conjunction_and_second_rule_despite_label_noise(spark):
    rng = np.random.default_rng(1)
    train, test = (
        {name: rng.random(3000) for name in ("x", "y", "z", "noise")} for _ in range(2)
    )

    def get_true_labels(examples):
        return (examples["x"] > 0.6) & (examples["y"] <= 0.3) | (examples["z"] > 0.9)

    model = learn_decision_list(
        train, get_true_labels(train) ^ (rng.random(3000) < 0.03)
    )
    assert sum(map(len, model.rules)) <= 8
    test_df = create_df(
        spark,
        "x double, y double, z double, noise double",
        zip(*test.values(), strict=True),
    )
    predictions = [
        rule is not None
        for (rule,) in collect_rows(test_df.select(model.first_match()))
    ]
    assert np.mean(predictions == get_true_labels(test)) > 0.98


def test_returns_first_matching_rule(spark):
    rules = DecisionList(
        (
            (Condition("x", True, 5.0),),
            (Condition("x", True, 1.0), Condition("x", False, 9.0)),
        )
    )
    matches_df = create_df(spark, "x long", [(7,), (3,), (1,)]).select(
        rules.first_match()
    )
    assert collect_rows(matches_df) == [
        ("x > 5.0D",),
        ("x > 1.0D AND x <= 9.0D",),
        (None,),
    ]


@pytest.mark.parametrize(
    "labels",
    [
        [],
        [(903, 1), (904, 1)],
        [(903, 0), (904, 0)],
        [(None, 0), (903, None), (904, 0), (904, 1), (5, 0), (905, 1)],
    ],
)
def test_learns_no_rules_from_single_class_labels(spark, labels):
    docs = create_documents_df(
        spark, make_edge_case_documents(), clashing=["junk", "quality"]
    )
    assert (
        learn_quality_rules(docs, create_df(spark, LABEL_SCHEMA, labels))
        == DecisionList()
    )


def test_rules_from_bounded_sample_generalize_to_held_out_documents(
    spark, medium_extract
):
    docs, labels = (
        read_table(spark, medium_extract, name) for name in ("documents", "labels")
    )
    rules = learn_quality_rules(docs, labels.filter("doc_id % 2 = 0"), max_examples=150)
    held_out_df = (
        apply_quality_rules(docs, rules)
        .filter(~col("base_failed"))
        .join(labels.filter("doc_id % 2 = 1"), "doc_id")
    )
    results = collect_rows(held_out_df, "quality", "kept")
    assert np.mean([kept for quality, kept in results if quality]) > 0.98
    assert np.mean([kept for quality, kept in results if not quality]) < 0.1


def test_sample_corpus_matches_reference(spark, small_extract):
    expected = run_reference_sql(
        "quality_statistics", read_table(spark, small_extract, "documents")
    )
    assert_same_rows(
        queries.quality_verdicts(spark, small_extract).select(expected.column_names),
        expected,
    )
