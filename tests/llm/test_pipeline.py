"""End-to-end pipeline tests on a synthetic corpus and the sample corpus."""

from collections import Counter

import pytest

import corpus_pipeline
from tests.llm.support import (
    create_documents_df,
    make_edge_case_documents,
    generate_text,
    read_table_rows,
    split_words,
)
from tests.support import create_df, collect_rows

BENCHMARK_TEXT = generate_text("item", 25)
CLEAN_DOCS = [(n, generate_text(n, 64), "abc"[n % 3]) for n in range(90)]
LOW_QUALITY_DOCS = [
    (100 + n, generate_text(-n, 80).replace(" ", "### "), "a") for n in range(1, 11)
]
DUPLICATE_DOCS = [
    (200, CLEAN_DOCS[5][1], "a"),
    (201, CLEAN_DOCS[6][1].replace(" ", "\n"), "b"),
    CLEAN_DOCS[7],
]
CONTAMINATED_DOCS = [(300, f"{generate_text('before', 40)} {BENCHMARK_TEXT}", "c")]
CONFLICTING_COLUMNS = [
    "kept",
    "size",
    "n_words",
    "packed",
    "key",
    "row",
    "taken",
    "a.b",
]


@pytest.fixture(scope="module")
def corpus(spark, tmp_path_factory):
    corpus_dir = tmp_path_factory.mktemp("corpus")
    labels = [(row[0], 1) for row in CLEAN_DOCS[::2]] + [
        (row[0], 0) for row in LOW_QUALITY_DOCS[::2]
    ]
    create_df(spark, "doc_id long, quality int", labels).write.parquet(
        f"{corpus_dir}/labels.parquet"
    )
    create_df(spark, "item_id long, text string", [(0, BENCHMARK_TEXT)]).write.parquet(
        f"{corpus_dir}/benchmark.parquet"
    )
    return str(corpus_dir)


def run_pipeline_stages(spark, corpus_dir, rows):
    docs = input_df = create_documents_df(spark, rows, CONFLICTING_COLUMNS)
    for name, stage in corpus_pipeline.STAGES:
        result_df = stage(spark, docs, corpus_dir)
        docs = spark.createDataFrame(result_df.toArrow(), result_df.schema)
        assert docs.dtypes == input_df.dtypes + [("slot", "int"), ("shard", "int")] * (
            name == "sharding"
        )
        assert set(collect_rows(docs, *CONFLICTING_COLUMNS)) <= {
            ("other",) * len(CONFLICTING_COLUMNS)
        }
        yield Counter(collect_rows(docs, "doc_id", "text", "source"))


def test_each_stage_drops_only_expected_rows(spark, corpus):
    filtered, deduplicated, decontaminated, mixed, sharded = run_pipeline_stages(
        spark,
        corpus,
        CLEAN_DOCS + LOW_QUALITY_DOCS + DUPLICATE_DOCS + CONTAMINATED_DOCS,
    )
    assert filtered == Counter(CLEAN_DOCS + DUPLICATE_DOCS + CONTAMINATED_DOCS)
    assert deduplicated == Counter(CLEAN_DOCS + CONTAMINATED_DOCS)
    assert decontaminated == Counter(CLEAN_DOCS)
    assert mixed.keys() <= decontaminated.keys()
    assert Counter(source for _, _, source in mixed.elements()) == {
        "a": 15,
        "b": 30,
        "c": 45,
    }
    assert sharded == mixed


def test_each_stage_handles_empty_input(spark, corpus):
    assert not any(run_pipeline_stages(spark, corpus, []))


@pytest.mark.parametrize(
    ("name", "stage"), corpus_pipeline.STAGES, ids=dict(corpus_pipeline.STAGES)
)
def test_each_stage_handles_edge_case_documents(spark, corpus, name, stage):
    output_rows = collect_rows(
        stage(
            spark,
            create_documents_df(spark, make_edge_case_documents(), CONFLICTING_COLUMNS),
            corpus,
        ),
        "doc_id",
        "text",
        "source",
    )
    assert set(output_rows) <= set(make_edge_case_documents())
    if name == "source_mixing":
        assert output_rows
        assert all(split_words(text) for _, text, _ in output_rows)
    else:
        assert len(output_rows) == {"quality_rules": 6, "simhash_near_dedup": 9}.get(
            name, len(make_edge_case_documents())
        )


def test_cli_processes_sample_corpus(spark, small_extract, tmp_path):
    corpus_pipeline.main([small_extract, str(tmp_path / "shards")])
    result_df = spark.read.parquet(str(tmp_path / "shards"))
    assert len(list(tmp_path.glob("shards/shard=*"))) > 40
    copy_counts = Counter(collect_rows(result_df, "doc_id", "text"))
    assert copy_counts.keys() <= set(
        read_table_rows(small_extract, "documents", "doc_id", "text")
    )
    assert max(copy_counts.values()) <= 3
    assert len({text for _, text in copy_counts}) == len(copy_counts) > 80
    assert not any(
        item in text
        for (item,) in read_table_rows(small_extract, "benchmark", "text")
        for _, text in copy_counts
    )
