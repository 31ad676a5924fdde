"""Test substring deduplication against a brute-force sliding-window reference."""

import random
from collections import Counter

import pytest
from hypothesis import given
from hypothesis import strategies as st

from tests.llm.support import (
    create_documents_df,
    make_document_rows,
    make_edge_case_documents,
    get_physical_plan,
    generate_text,
    run_reference_sql,
    split_words,
)
from tests.support import assert_same_rows, collect_rows
from tillhouse.llm import queries
from tillhouse.llm.corpus import read_table
from tillhouse.llm.lempel_ziv import long_factors, find_anchor_spans
from tillhouse.llm.substrings import SubstringDedupConfig, remove_repeated_passages

WORD_LISTS = st.lists(st.sampled_from([b"a", b"b", b"c"]), max_size=40)


def sliding_windows(words, width):
    return [tuple(words[i : i + width]) for i in range(len(words) - width + 1)]


def find_covered_positions(words, known_windows, width):
    return {
        start + offset
        for start, window in enumerate(sliding_windows(words, width))
        if window in known_windows
        for offset in range(width)
    }


def reference_substring_dedup(rows, width):
    min_doc_id_by_window = {}
    for doc_id, text, _ in sorted(
        (row for row in rows if row[0] is not None), key=lambda row: -row[0]
    ):
        min_doc_id_by_window |= dict.fromkeys(
            sliding_windows(split_words(text), width), doc_id
        )
    for doc_id, text, _ in rows:
        words = split_words(text)
        known_windows = {
            window
            for window in sliding_windows(words, width)
            if doc_id is not None and min_doc_id_by_window[window] < doc_id
        }
        removed_positions = find_covered_positions(words, known_windows, width)
        yield doc_id, len(words), len(removed_positions), " ".join(
            word for i, word in enumerate(words) if i not in removed_positions
        )


def assert_matches_reference(spark, rows, config):
    docs = create_documents_df(spark, rows, clashing=["key", "spans", "count", "start"])
    deduplicated = remove_repeated_passages(docs, config).toArrow()
    actual = collect_rows(deduplicated, "doc_id", "n_words", "n_removed", "text")
    assert Counter(actual) == Counter(reference_substring_dedup(rows, config.window))
    return deduplicated


@given(WORD_LISTS, st.lists(WORD_LISTS, min_size=1, max_size=4), st.integers(1, 6))
def test_factors_are_longest_matches_that_cover_every_known_window(
    words, blocks, width
):
    factors = list(long_factors(words, [b" ".join(block) for block in blocks], width))
    for start, stop, block_index, offset in factors:
        assert stop - start >= width
        assert words[start:stop] == blocks[block_index][offset : offset + stop - start]
        extended_match = tuple(words[start : stop + 1])
        assert stop == len(words) or all(
            extended_match not in sliding_windows(block, len(extended_match))
            for block in blocks
        )
    known_windows = {
        window for block in blocks for window in sliding_windows(block, width)
    }
    assert {
        i for factor in factors for i in range(factor.start, factor.stop)
    } == find_covered_positions(words, known_windows, width)


def test_finds_match_across_factor_boundary():
    factors = long_factors(
        b"a b c d e f x".split(), [b"a b c d e", b"z c d e f"], width=4
    )
    assert list(factors) == [(0, 5, 0, 0), (2, 6, 1, 1)]


def test_long_repetitive_text_produces_few_factors():
    words = [b"x" if i % 150 else b"%d" % i for i in range(200_000)]
    blocks = [
        b" ".join(words[start : start + 249]) for start in range(0, len(words), 200)
    ]
    factors = list(long_factors(words, blocks, 50))
    assert len(factors) < 2 * len(blocks)
    assert len(
        {i for factor in factors for i in range(factor.start, factor.stop)}
    ) == len(words)


@given(WORD_LISTS, st.integers(1, 7))
def test_equal_windows_have_equal_anchors(words, anchor_width):
    [spans] = find_anchor_spans([b" ".join(words)], 7, anchor_width)
    anchors = [anchor for anchor, _, start, stop in spans for _ in range(start, stop)]
    assert len(set(zip(sliding_windows(words, 7), anchors, strict=True))) == len(
        set(sliding_windows(words, 7))
    )


@given(
    st.lists(WORD_LISTS.map(b" ".join), max_size=6),
    st.integers(1, 7),
    st.integers(0, 6),
)
def test_anchor_spans_are_independent_of_other_texts_in_batch(
    texts, anchor_width, extra_width
):
    widths = anchor_width + extra_width, anchor_width
    unbatched_spans = [find_anchor_spans([text], *widths)[0].tolist() for text in texts]
    assert [
        spans.tolist() for spans in find_anchor_spans(texts, *widths)
    ] == unbatched_spans


@pytest.mark.parametrize("max_variants", [0, 4, 1000])
def test_small_vocabulary_texts_match_reference_for_any_max_variants(
    spark, max_variants
):
    rng = random.Random(max_variants)
    rows = make_document_rows(
        " ".join(rng.choices("abc", k=rng.randrange(90))) for _ in range(60)
    )
    deduplicated = assert_matches_reference(
        spark,
        rows,
        SubstringDedupConfig(
            window=8, anchor_words=5, block_windows=6, max_variants=max_variants
        ),
    )
    for doc_id, spans in collect_rows(deduplicated, "doc_id", "spans"):
        for span in spans:
            source_words = split_words(rows[span["source_id"]][1])[
                span["source_start"] :
            ]
            assert span["source_id"] < doc_id
            assert (
                split_words(rows[doc_id][1])[span["start"] : span["stop"]]
                == source_words[: span["stop"] - span["start"]]
            )


def test_handles_edge_case_documents_and_widely_shared_passage(spark):
    texts = [
        f"{generate_text(n, n)} {generate_text('shared', 49 + n % 30)}\n{generate_text(-n, 20)}"
        for n in range(40)
    ]
    higher_id_rows = [
        (950, generate_text("long", 30_000), "a"),
        (951, generate_text("no id", 70), "a"),
        (952, generate_text("two texts", 65), "a"),
    ]
    repetitive_texts = [
        "x " * 3000,
        "y " + "x " * 60,
        f"{generate_text('own', 60)} {generate_text('own', 60)}",
    ]
    assert_matches_reference(
        spark,
        make_document_rows(texts + repetitive_texts)
        + make_edge_case_documents()
        + higher_id_rows
        + higher_id_rows[1:],
        SubstringDedupConfig(),
    )


def test_handles_empty_input(spark):
    assert_matches_reference(spark, [], SubstringDedupConfig())


def test_sample_corpus_matches_reference_and_shuffles_text_once(spark, small_extract):
    no_broadcast_session = spark.newSession()
    no_broadcast_session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    result_df = queries.repeated_passages(no_broadcast_session, small_extract)
    assert_same_rows(
        result_df,
        run_reference_sql(
            "repeated_passages", read_table(spark, small_extract, "documents")
        ),
    )
    final_plan = get_physical_plan(result_df).partition("== Initial Plan ==")[0]
    assert final_plan.count("partial_first(text") == 1
    assert final_plan.count("MapInArrow") <= 2
