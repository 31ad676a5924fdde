"""Tests for benchmark decontamination, using synthetic items and documents."""

from collections import Counter

import pytest
from pyspark.sql.functions import lit

from tests.llm.support import (
    assert_no_python_udfs,
    create_documents_df,
    make_document_rows,
    make_edge_case_documents,
    generate_text,
    read_table_rows,
)
from tests.support import create_df, collect_rows
from tillhouse.llm import decontamination, queries
from tillhouse.llm.decontamination import (
    DecontaminationConfig,
    drop_contaminated,
    find_contamination,
    tokens,
)

WORD_PROBLEM = "Alice walks 3 miles to meet Bob, and then Alice walks 3 miles back in 2.5 hours. How far does Bob say it is?"
WORD_PROBLEM_VARIANT = (
    WORD_PROBLEM.replace("Alice", "Émile")
    .replace("Bob", "Zoe")
    .replace("3 miles", "1,200 km")
    .replace("2.5", "9")
)
LONG_ITEM_TEXT = f"Die Straße {generate_text('item', 40)}"
BENCHMARK_ITEMS = [
    (1, WORD_PROBLEM),
    (8, WORD_PROBLEM),
    (2, LONG_ITEM_TEXT),
    (3, "Which planet has 7 visible rings?"),
    (4, "1 2 3 4 5 6 7 8 9 or 10"),
]
EDGE_CASE_ITEMS = [
    (5, None),
    (6, ""),
    (7, "Yes"),
    (None, generate_text("nameless", 20)),
]

# Each case is a text and its expected match as (item_id, changed_slots), or None for no match.
CASES = [
    (WORD_PROBLEM, (1, 0)),
    (WORD_PROBLEM.upper(), (1, 0)),
    (WORD_PROBLEM.lower(), (1, 0)),
    (WORD_PROBLEM.title(), (1, 0)),
    (WORD_PROBLEM.replace(" ", " |\n").replace(",", ""), (1, 0)),
    (WORD_PROBLEM_VARIANT, (1, 5)),
    (
        WORD_PROBLEM.replace("Alice", "X").replace("Bob", "Alice").replace("X", "Bob"),
        (1, 2),
    ),
    (WORD_PROBLEM.replace("3 miles", "4 Miles", 1), (1, 1)),
    (WORD_PROBLEM_VARIANT.replace("then Émile", "then Zoe"), None),
    (WORD_PROBLEM_VARIANT.replace("km", "kg", 1), None),
    (WORD_PROBLEM.replace("does Bob", "does Alice"), (1, 0)),
    (LONG_ITEM_TEXT.upper(), (2, 0)),
    (" ".join(LONG_ITEM_TEXT.split()[10:23]), (2, 0)),
    (" ".join(LONG_ITEM_TEXT.split()[10:22]), None),
    (
        " ".join(
            [*LONG_ITEM_TEXT.split()[:9], "inserted", *LONG_ITEM_TEXT.split()[9:18]]
        ),
        (2, 0),
    ),
    ("which planet has 12 visible rings", (3, 1)),
    ("which planet has rings", None),
    ("1, 2, 3, 4, 5, 6, 7, 8, 9 or 10", (4, 0)),
    (WORD_PROBLEM.replace("3 miles", "Fourteen yards"), (1, 2)),
    (WORD_PROBLEM.replace("3", "8").upper(), (1, 1)),
    ("9 8 7 6 5 4 3 2 1 or 0", None),
    (generate_text("nameless", 20), (None, 0)),
    ("Yes \x01 \x02x \x03", None),
]

# Items in which some or all token windows consist mostly of slots (names, numbers and units).
DENSE_ITEMS = [
    (1, "Tom drove 120 km in 2 hours and Ann drove 90 km in 3 hours. Who was faster?"),
    (2, "Tom has 5 kg, Ann has 3 kg, Bob has 2 kg left"),
    (3, f"What is the median of {' '.join(map(str, range(1, 21)))}?"),
]

# Each case is a text and its expected match as (item_id, coverage, changed_slots), or None for no match.
DENSE_CASES = [
    (
        "Eve drove 80 km in 4 hours and Bob drove 70 km in 5 hours. Who was faster?",
        (1, 1.0, 6),
    ),
    (
        "TOM DROVE 80 KM IN 4 HOURS AND ANN DROVE 70 KM IN 5 HOURS. WHO WAS FASTER?",
        (1, 1.0, 4),
    ),
    (
        "Eve drove 80 km in 4 hours and Eve drove 70 km in 5 hours. Who was faster?",
        None,
    ),
    ("Eve swam 80 km in 4 hours and Bob swam 70 km in 5 hours. Who was faster?", None),
    ("Eve has 9 lb, Zoe has 8 lb, Max has 7 lb left", (2, 1.0, 7)),
    (f"What is the median of {' '.join(map(str, range(31, 51)))}?", (3, 1.0, 20)),
    (f"is the median of {' '.join(map(str, range(31, 51)))}", (3, 24 / 25, 20)),
    (f"take the median of {' '.join(map(str, range(31, 51)))}", None),
    (" ".join(map(str, [*range(1, 9), *range(31, 51)])), None),
]


def create_benchmark_df(spark, items):
    return create_df(spark, "item_id long, text string", items)


def make_contamination_rows():
    return make_document_rows(
        f"{generate_text(n, n)} {text} {generate_text(-n, 5)}"
        for n, (text, _) in enumerate(CASES)
    )


def test_tokenizer_tags_names_numbers_and_units(spark):
    actual = (
        spark.range(1)
        .select(tokens(lit("The cat of McKay ate 1,5kg in 2 Days. WHY? m3")))
        .first()[0]
    )
    assert (
        " ".join(actual)
        == "the cat of \x01mckay ate \x021,5 \x03kg in \x022 \x03day why m \x023"
    )


@pytest.mark.parametrize("max_broadcast_windows", [0, 10_000])
def test_detects_copies_and_consistent_variants(spark, max_broadcast_windows):
    docs = create_documents_df(
        spark,
        make_contamination_rows() + make_edge_case_documents(),
        clashing=["key", "matches", "tokens"],
    )
    config = DecontaminationConfig(max_broadcast_windows=max_broadcast_windows)
    result_df = find_contamination(
        docs, create_benchmark_df(spark, BENCHMARK_ITEMS + EDGE_CASE_ITEMS), config
    )
    assert_no_python_udfs(result_df)
    results = collect_rows(result_df, "doc_id", "contaminated", "matches")
    assert Counter(row[0] for row in results) == Counter(
        row[0] for row in make_contamination_rows() + make_edge_case_documents()
    )
    matches_by_doc = {
        doc_id: [(match["item_id"], match["changed_slots"]) for match in matches]
        for doc_id, contaminated, matches in results
        if contaminated
    }
    assert matches_by_doc == {
        doc_id: [match] for doc_id, (_, match) in enumerate(CASES) if match
    }


@pytest.mark.parametrize("max_broadcast_windows", [0, 10_000])
def test_detects_slot_dense_variants_using_full_alignment(spark, max_broadcast_windows):
    docs = create_documents_df(
        spark,
        make_document_rows(
            f"{generate_text(n, n)} {text} {generate_text(-n, 5)}"
            for n, (text, _) in enumerate(DENSE_CASES)
        ),
    )
    benchmark_df = create_benchmark_df(spark, DENSE_ITEMS)
    config = DecontaminationConfig(max_broadcast_windows=max_broadcast_windows)
    results = find_contamination(docs, benchmark_df, config).collect()
    matches_by_doc = {
        row["doc_id"]: list(map(tuple, row["matches"]))
        for row in results
        if row["contaminated"]
    }
    assert matches_by_doc == {
        doc_id: [match] for doc_id, (_, match) in enumerate(DENSE_CASES) if match
    }
    clean_ids = collect_rows(drop_contaminated(docs, benchmark_df, config), "doc_id")
    assert sorted(clean_ids) == [
        (doc_id,) for doc_id, (_, match) in enumerate(DENSE_CASES) if not match
    ]


def test_numeric_table_is_not_aligned_with_every_numeric_item(spark, monkeypatch):
    def alignments_spy(hits, settings):
        hit_counts.update(doc_id for (doc_id,) in hits.select("key.doc_id").collect())
        return original_alignments(hits, settings)

    hit_counts = Counter()
    original_alignments = decontamination._alignments
    monkeypatch.setattr(decontamination, "_alignments", alignments_spy)
    numeric_text = " ".join(map(str, range(100, 600)))
    items = [
        (n or None, f"{generate_text(n, 4).lower()} 1 2 3 4 5 6 7 8 9 10 11 12")
        for n in range(20)
    ]
    docs = create_documents_df(
        spark,
        make_document_rows(
            [numeric_text, f"{generate_text(0, 4).lower()} {numeric_text}"]
        ),
    )
    assert collect_rows(
        drop_contaminated(docs, create_benchmark_df(spark, items)), "doc_id"
    ) == [(0,)]
    assert hit_counts[0] == 0 < hit_counts[1] < 500


def test_drops_only_contaminated_rows_for_duplicate_ids(spark):
    clean_rows = [
        (1, generate_text(1, 30), "a"),
        (None, None, None),
        (2, "", "a"),
        (2, "", "a"),
    ]
    docs = create_documents_df(
        spark,
        [
            *clean_rows,
            (1, WORD_PROBLEM, "a"),
            (None, WORD_PROBLEM, "a"),
            (3, f"{WORD_PROBLEM} " * 500, "a"),
        ],
        clashing=["key"],
    )
    result_df = drop_contaminated(docs, create_benchmark_df(spark, BENCHMARK_ITEMS))
    assert Counter(collect_rows(result_df)) == Counter(
        (*row, "other") for row in clean_rows
    )


@pytest.mark.parametrize(
    ("rows", "items"),
    [([], BENCHMARK_ITEMS), (make_document_rows([WORD_PROBLEM]), [])],
    ids=["no documents", "no items"],
)
def test_empty_corpus_or_benchmark_has_no_matches(spark, rows, items):
    result_df = find_contamination(
        create_documents_df(spark, rows), create_benchmark_df(spark, items)
    )
    assert collect_rows(result_df) == [(0, False, 0, [])] * len(rows)


def test_sample_corpus_matches_substring_search(spark, medium_extract):
    items = [
        text.casefold()
        for (text,) in read_table_rows(medium_extract, "benchmark", "text")
    ]
    doc_rows = read_table_rows(medium_extract, "documents", "doc_id", "text")
    expected = [
        (doc_id, any(item in text.casefold() for item in items))
        for doc_id, text in doc_rows
    ]
    assert any(contaminated for _, contaminated in expected)
    assert sorted(
        collect_rows(
            queries.benchmark_overlap(spark, medium_extract), "doc_id", "contaminated"
        )
    ) == sorted(expected)
