"""Test lookup table construction and document shard assignment."""

from collections import Counter

import pytest

from tests.llm.support import (
    assert_no_python_udfs,
    create_documents_df,
    make_edge_case_documents,
    get_physical_plan,
    read_table_rows,
)
from tests.support import collect_rows
from tillhouse.llm import queries
from tillhouse.llm.sharding import assign_shards, build_lookup_table, write_shards


def make_equal_weights(shards):
    return dict.fromkeys(shards, 1)


@pytest.mark.parametrize(
    ("shards", "slots"), [(1, 2), (3, 7), (7, 7), (10, 1009), (64, 65_537)]
)
def test_equal_weight_shards_differ_by_at_most_one_slot(shards, slots):
    slot_counts = Counter(build_lookup_table(make_equal_weights(range(shards)), slots))
    assert len(slot_counts) == shards
    assert slot_counts.total() == slots
    assert max(slot_counts.values()) - min(slot_counts.values()) <= 1


def test_slot_counts_are_proportional_to_weights():
    assert Counter(build_lookup_table({0: 1, 1: 2, 2: 4}, 701)) == {
        0: 101,
        1: 200,
        2: 400,
    }


def test_removing_shard_reassigns_few_slots_between_remaining_shards():
    before = build_lookup_table(make_equal_weights(range(50)))
    after = build_lookup_table(make_equal_weights(set(range(50)) - {17}))
    n_reassigned = sum(
        old not in (new, 17) for old, new in zip(before, after, strict=True)
    )
    assert n_reassigned < 0.01 * len(before)


@pytest.mark.parametrize(
    ("weights", "slots"),
    [({0: 1}, 100), ({0: 1}, 1), ({}, 7), ({0: 0}, 7), ({0: 5, 1: 5}, 7)],
)
def test_rejects_invalid_weights_or_slot_count(weights, slots):
    with pytest.raises(ValueError, match="slots"):
        build_lookup_table(weights, slots)


def test_assigns_every_row_from_lookup_table_without_shuffle(spark):
    lookup_table = build_lookup_table(make_equal_weights(range(5)), 101)
    sharded_df = assign_shards(
        create_documents_df(
            spark, make_edge_case_documents(), clashing=["slot", "Shard", "a.b"]
        ),
        lookup_table,
    )
    assert Counter(collect_rows(sharded_df, "doc_id", "text", "source")) == Counter(
        make_edge_case_documents()
    )
    assert all(
        lookup_table[slot] == shard
        for slot, shard in collect_rows(sharded_df, "slot", "shard")
    )
    assert (
        len(
            {
                shard
                for doc_id, shard in collect_rows(sharded_df, "doc_id", "shard")
                if doc_id == 904
            }
        )
        == 1
    )
    assert "Exchange hash" not in get_physical_plan(sharded_df)
    assert_no_python_udfs(sharded_df)


@pytest.mark.parametrize("rows", [make_edge_case_documents(), []], ids=["odd", "empty"])
def test_writes_every_row_exactly_once(spark, tmp_path, rows):
    sharded_df = assign_shards(
        create_documents_df(spark, rows),
        build_lookup_table(make_equal_weights(range(3)), 11),
    )
    written_df = write_shards(sharded_df, str(tmp_path / "shards"))
    assert Counter(collect_rows(written_df, "doc_id", "text", "source")) == Counter(
        rows
    )
    partition_dirs = {path.name for path in (tmp_path / "shards").glob("shard=*")}
    assert partition_dirs == {
        f"shard={shard}" for (shard,) in collect_rows(written_df, "shard")
    }


def test_sample_corpus_is_balanced_across_shards(spark, medium_extract):
    assignments = collect_rows(
        queries.shard_placement(spark, medium_extract), "doc_id", "n_bytes", "shard"
    )
    source_rows = read_table_rows(medium_extract, "documents", "doc_id", "text")
    assert sorted(row[:2] for row in assignments) == sorted(
        (doc_id, len(text.encode())) for doc_id, text in source_rows
    )
    assert (
        max(Counter(row[2] for row in assignments).values())
        < 2.5 * len(assignments) / queries.SHARDS
    )
