"""Tests for source mixing, checked against a reference apportionment that allocates one block at a time."""

import random
from collections import Counter
from dataclasses import replace

import pytest
from pyspark.sql.functions import col, when

from tests.llm.support import (
    assert_no_python_udfs,
    create_documents_df,
    make_edge_case_documents,
    get_physical_plan,
    generate_text,
    read_table_rows,
    split_words,
)
from tests.support import create_df, collect_rows
from tillhouse.llm import queries
from tillhouse.llm.mixing import (
    MixConfig,
    apportion,
    mix_sources,
    compute_shard_quotas,
    expand_to_whole_documents,
)


def sort_sources(sources):
    return sorted(sources, key=lambda source: (source is None, source or ""))


def reference_capped_targets(sizes):
    weights = {source: rank % 3 + 1 for rank, source in enumerate(sort_sources(sizes))}
    capped_targets = {}
    while True:
        remaining_words = sum(sizes.values()) - sum(capped_targets.values())
        shares = {
            source: remaining_words * weight / sum(weights.values())
            for source, weight in weights.items()
        }
        if not (
            newly_capped := {
                source: 3 * sizes[source]
                for source in shares
                if shares[source] > 3 * sizes[source]
            }
        ):
            return capped_targets | shares
        capped_targets |= newly_capped
        weights = {
            source: weight
            for source, weight in weights.items()
            if source not in newly_capped
        }


def reference_apportionment(targets, total_blocks):
    block_counts = dict.fromkeys(sort_sources(targets), 0)
    for _ in range(total_blocks):
        block_counts[
            max(
                block_counts,
                key=lambda source: targets[source] / (2 * block_counts[source] + 1),
            )
        ] += 1
    return block_counts


def get_source_sizes(rows):
    sizes = Counter()
    for _, text, source in rows:
        sizes[source] += len(split_words(text))
    return sizes


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(3)
    sources = ["a", "a", "a", "b", "B", "d", "\uffff", "🙂", None]
    return [
        (n, generate_text(n, rng.randrange(400)), rng.choice(sources))
        for n in range(150)
    ] + make_edge_case_documents()


@pytest.mark.parametrize("seed", range(4))
def test_apportions_blocks_by_highest_quotient(spark, seed):
    rng = random.Random(seed)
    sizes = {
        f"s{n}": rng.choice([0, 7, 500, 500, rng.randrange(40_000)])
        for n in range(1 + 9 * seed)
    } | {None: 900}
    config = replace(queries.standard_recipe(), block_words=50, shards=7)
    allocation_df = apportion(
        create_df(spark, "source string, source_size long", sizes.items()), config
    )
    targets = dict(collect_rows(allocation_df, "source", "target"))
    assert targets == pytest.approx(reference_capped_targets(sizes))
    expected_blocks = reference_apportionment(
        targets, int(sum(sizes.values()) / 50 + 0.5)
    )
    assert dict(collect_rows(allocation_df, "source", "blocks")) == expected_blocks

    blocks_per_shard = Counter()
    for shard, source, blocks in collect_rows(
        compute_shard_quotas(allocation_df, config)
    ):
        assert abs(blocks - expected_blocks[source] / 7) < 1
        blocks_per_shard[shard] += blocks
    assert blocks_per_shard.total() == sum(expected_blocks.values())
    assert max(blocks_per_shard.values()) - min(blocks_per_shard.values()) <= 1


def test_excerpts_fill_quotas_and_sample_words_evenly(spark, rows):
    config = replace(queries.standard_recipe(), block_words=16, shards=5)
    mixed_df = mix_sources(
        create_documents_df(
            spark, rows, clashing=["size", "cell", "Taken", "blocks", "a.b"]
        ),
        config,
    )
    assert_no_python_udfs(mixed_df)
    assert Counter(collect_rows(mixed_df, "doc_id", "text", "source")) == Counter(rows)

    sizes = get_source_sizes(rows)
    assigned_words = Counter()
    usage_counts_by_source = {}
    for source, size, excerpts, sampled_words in collect_rows(
        mixed_df, "source", "size", "excerpts", "taken"
    ):
        usage_counts = Counter(dict.fromkeys(range(size), 0))
        for excerpt in excerpts:
            assigned_words[excerpt["shard"], source] += excerpt["n_words"]
            usage_counts.update(
                range(excerpt["first_word"], excerpt["first_word"] + excerpt["n_words"])
            )
        assert (len(usage_counts), usage_counts.total()) == (size, sampled_words)
        usage_counts_by_source.setdefault(source, set()).update(usage_counts.values())
    assert all(
        max(counts) <= min(3, min(counts) + 1)
        for counts in usage_counts_by_source.values()
    )

    allocation_df = apportion(
        create_df(spark, "source string, source_size long", sizes.items()), config
    )
    for shard, source, blocks in collect_rows(
        compute_shard_quotas(allocation_df, config)
    ):
        assert (
            0
            <= blocks * 16 - assigned_words[shard, source]
            < (16 if usage_counts_by_source[source] == {3} else 1)
        )


def test_mix_depends_on_seed_but_not_partition_count(spark, rows):
    def run_mix(session, seed):
        mixed_df = mix_sources(
            create_documents_df(session, rows),
            replace(queries.standard_recipe(), seed=seed),
        )
        return Counter(collect_rows(mixed_df, "doc_id", "size", "taken"))

    other_session = spark.newSession()
    other_session.conf.set("spark.sql.shuffle.partitions", "37")
    assert run_mix(spark, 1) == run_mix(other_session, 1) != run_mix(spark, 2)


def test_documents_are_shuffled_once(spark, rows):
    no_broadcast_session = spark.newSession()
    no_broadcast_session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    plan = get_physical_plan(
        mix_sources(
            create_documents_df(no_broadcast_session, rows), queries.standard_recipe()
        )
    )
    assert plan.partition("LocalTableScan")[0].count("Exchange") == 1


def test_whole_documents_are_repeated_or_dropped(spark):
    rows = [
        (
            n,
            generate_text(n, 10),
            "rare" if n < 10 else "common" if n < 50 else "unwanted",
        )
        for n in range(60)
    ]
    weight = when(col("source") != "unwanted", 1)
    resampled_df = expand_to_whole_documents(
        mix_sources(create_documents_df(spark, rows), MixConfig(weight, block_words=10))
    )
    assert resampled_df.columns == ["doc_id", "text", "source"]
    assert set(collect_rows(resampled_df)) <= set(rows)
    assert Counter(Counter(collect_rows(resampled_df)).values()) == {3: 10, 1: 30}


@pytest.mark.parametrize(
    "rows", [[], [(1, None, None), (2, " ", "a")]], ids=["no rows", "no words"]
)
def test_samples_no_words_from_empty_input(spark, rows):
    mixed_df = mix_sources(create_documents_df(spark, rows), queries.standard_recipe())
    assert collect_rows(mixed_df, "size", "source_size", "target", "taken") == [
        (0, 0, 0.0, 0)
    ] * len(rows)


def test_sample_corpus_meets_targets_within_one_block(spark, small_extract):
    sizes = get_source_sizes(
        read_table_rows(small_extract, "documents", "doc_id", "text", "source")
    )
    sampled_by_source = Counter()
    targets = reference_capped_targets(sizes)
    for _, size, source_size, target, sampled_words, source in collect_rows(
        queries.source_mix(spark, small_extract)
    ):
        assert (source_size, target) == (sizes[source], pytest.approx(targets[source]))
        assert sampled_words <= 3 * size
        sampled_by_source[source] += sampled_words
    assert sampled_by_source == pytest.approx(
        targets, abs=queries.standard_recipe().block_words
    )
