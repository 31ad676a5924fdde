"""Test the lattice against brute-force segmentation and document scores against SQL and Python references."""

import math
import zlib
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, expr, lit

from tests.llm.support import (
    create_documents_df,
    make_document_rows,
    make_edge_case_documents,
    generate_text,
    run_reference_sql,
    get_tokenizer_path,
)
from tests.support import assert_same_rows, collect_rows
from tillhouse.llm import lattice, queries
from tillhouse.llm.corpus import read_table
from tillhouse.llm.lattice import UnigramModel
from tillhouse.llm.scoring import score_documents

PIECE_WEIGHTS = dict.fromkeys((bytes([byte]) for byte in range(256)), 1.0) | {
    b" a": 9,
    b"ab": 30,
    b"bab": 7,
    b" abba": 50,
}
TOY_MODEL = UnigramModel.from_pieces(PIECE_WEIGHTS)


def enumerate_segmentations(text):
    if not text:
        yield (), 1.0
    for piece in PIECE_WEIGHTS:
        if text.startswith(piece):
            for rest, prob in enumerate_segmentations(text[len(piece) :]):
                yield (piece, *rest), prob * PIECE_WEIGHTS[piece] / sum(
                    PIECE_WEIGHTS.values()
                )


@pytest.fixture(scope="module")
def vocabulary():
    return UnigramModel.from_sentencepiece(get_tokenizer_path("piece_bpe_32k.model"))


@settings(deadline=None, max_examples=40)
@given(st.lists(st.text("abé", min_size=1, max_size=7).map(str.encode), max_size=6))
def test_forward_backward_sums_over_all_segmentations(words):
    likelihoods = [
        sum(prob for _, prob in enumerate_segmentations(b" " + word)) for word in words
    ]
    assert TOY_MODEL.log_likelihoods(words) == pytest.approx(np.log(likelihoods))
    reference_counts = Counter()
    for frequency, (word, likelihood) in enumerate(
        zip(words, likelihoods, strict=True), 1
    ):
        for pieces, prob in enumerate_segmentations(b" " + word):
            for piece in pieces:
                reference_counts[piece] += frequency * prob / likelihood
    counts = TOY_MODEL.expected_counts(words, np.arange(len(words)) + 1)
    assert counts == pytest.approx(
        [*(reference_counts[piece] for piece in PIECE_WEIGHTS), 0]
    )


def test_chunking_long_words_does_not_change_results(monkeypatch):
    words = [b"abbab" * 40, b"babab" * 40, b"a"]
    frequencies = np.ones(3)
    unchunked = TOY_MODEL.log_likelihoods(words), TOY_MODEL.expected_counts(
        words, frequencies
    )
    monkeypatch.setattr(lattice, "_POSITIONS_AT_ONCE", 7)
    assert TOY_MODEL.log_likelihoods(words) == pytest.approx(unchunked[0])
    assert TOY_MODEL.expected_counts(words, frequencies) == pytest.approx(unchunked[1])


def test_em_update_stays_normalized_and_improves_likelihood(vocabulary):
    words = generate_text(0, 3000).encode().split()
    updated_model = vocabulary.updated(
        vocabulary.expected_counts(words, np.ones(len(words))), texts=10
    )
    assert np.exp(updated_model.log_probs).sum() + np.exp(
        updated_model.log_end
    ) == pytest.approx(1)
    held_out_words = generate_text(1, 300).encode().split()
    assert (
        updated_model.log_likelihoods(held_out_words).sum()
        > vocabulary.log_likelihoods(held_out_words).sum()
    )


@pytest.mark.parametrize("max_frequent_words", [1, 2000, 1 << 20])
def test_scores_are_independent_of_broadcast_size(
    spark, vocabulary, max_frequent_words
):
    rows = (
        make_document_rows(["The cat", "the CAT sat", "Ä ä"])
        + make_edge_case_documents()
    )
    held_out = col("doc_id") % 3 == 1
    docs = create_documents_df(
        spark, rows, clashing=["score", "held_out", "row", "word"]
    )
    scored = score_documents(
        docs, vocabulary, held_out, rounds=1, max_frequent_words=max_frequent_words
    ).toArrow()
    expected = run_reference_sql(
        "word_count_scores",
        create_documents_df(spark, rows).withColumn(
            "held_out", held_out.eqNullSafe(True)
        ),
    )
    assert_same_rows(scored.drop_columns("score"), expected)

    tokenized_docs = [
        (doc_id, (text or "").encode().lower().split()) for doc_id, text, _ in rows
    ]
    train_docs = [
        words for doc_id, words in tokenized_docs if math.fmod(doc_id or 0, 3) != 1
    ]
    counts = Counter(word for words in train_docs for word in words)
    model = vocabulary.updated(
        vocabulary.expected_counts(list(counts), np.array([*counts.values()])),
        len(train_docs),
    )
    expected_scores = sorted(
        (
            str(doc_id),
            (model.log_likelihoods(words).sum() + model.log_end) / math.log(10),
        )
        for doc_id, words in tokenized_docs
    )
    actual_scores = sorted(
        (str(doc_id), score)
        for doc_id, score in collect_rows(scored, "doc_id", "score")
    )
    assert [score for _, score in actual_scores] == pytest.approx(
        [score for _, score in expected_scores]
    )


@pytest.mark.parametrize(
    "rows", [[], make_document_rows([None, "a b"])], ids=["no rows", "all held out"]
)
def test_handles_empty_training_set(spark, rows):
    docs = create_documents_df(spark, rows).withColumn("held_out", lit(True))
    scored = score_documents(docs, TOY_MODEL, col("held_out")).toArrow()
    assert_same_rows(
        scored.drop_columns("score"), run_reference_sql("word_count_scores", docs)
    )
    assert all(-math.inf < score <= 0 for (score,) in collect_rows(scored, "score"))


def test_low_quality_documents_in_sample_corpus_score_lower(spark, medium_extract):
    docs, labels = (
        read_table(spark, medium_extract, name) for name in ("documents", "labels")
    )
    scored_df = spark.createDataFrame(
        queries.language_model_scores(spark, medium_extract).toArrow()
    )
    assert all(
        held_out == (zlib.crc32(str(doc_id).encode()) % 7 == 2)
        for doc_id, held_out in collect_rows(scored_df, "doc_id", "held_out")
    )
    split_df = docs.join(scored_df["doc_id", "held_out"], "doc_id")
    assert_same_rows(
        scored_df.drop("score"), run_reference_sql("word_count_scores", split_df)
    )
    per_token_df = (
        scored_df.filter("held_out")
        .join(labels, "doc_id")
        .groupBy("quality")
        .agg(expr("avg(score / n_tokens)"))
    )
    mean_by_quality = dict(collect_rows(per_token_df))
    assert mean_by_quality[0] < mean_by_quality[1] < 0
