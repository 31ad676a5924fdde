"""Test SimHash fingerprints and near-duplicate groups against a brute-force pairwise reference."""

import random
import re
from collections import Counter

import numpy as np
import pytest
import xxhash
from hypothesis import given
from hypothesis import strategies as st

from tests.llm.support import (
    create_documents_df,
    make_document_rows,
    make_edge_case_documents,
    generate_text,
    read_table_rows,
    split_words,
)
from tests.support import create_df, collect_rows
from tillhouse.llm import queries
from tillhouse.llm.pigeonring import Ring, find_hamming_edges
from tillhouse.llm.simhash import (
    drop_near_duplicates,
    find_near_duplicate_groups,
    simhash,
)


def reference_simhash(text):
    words = split_words(re.sub("[A-Z]", lambda match: match[0].lower(), text or ""))
    shingles = [
        " ".join(words[i : i + 4]) for i in range(max(len(words) - 3, bool(words)))
    ]
    hashes = [xxhash.xxh64_intdigest(shingle.encode(), 42) for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
    )


def find_connected_components(nodes, edges):
    components = {node: frozenset([node]) for node in nodes}
    for left, right in edges:
        if right not in components[left]:
            components |= dict.fromkeys(
                merged := components[left] | components[right], merged
            )
    return components


def find_near_pairs(fingerprints, max_distance=4):
    return [
        (a, b)
        for a in fingerprints
        for b in fingerprints
        if ((a ^ b) % 2**64).bit_count() <= max_distance
    ]


def reference_duplicate_groups(rows):
    doc_fingerprints = [(row[0], reference_simhash(row[1])) for row in rows]
    distinct_fingerprints = {fingerprint for _, fingerprint in doc_fingerprints}
    components = find_connected_components(
        distinct_fingerprints, find_near_pairs(distinct_fingerprints)
    )
    for doc_id, fingerprint in doc_fingerprints:
        member_ids = [
            other_id
            for other_id, other_fingerprint in doc_fingerprints
            if other_fingerprint in components[fingerprint]
        ]
        yield doc_id, fingerprint, min(
            (other_id for other_id in member_ids if other_id is not None), default=None
        ), len(member_ids)


@pytest.fixture(scope="module")
def rows():
    words = generate_text("base", 400).split()
    edited_texts = [
        " ".join([*words[:i], "edit", *words[i + 1 :]]) for i in range(0, 400, 16)
    ]
    return (
        make_document_rows(
            [
                *edited_texts,
                *(generate_text(n % 20, 60) for n in range(30)),
                "A b",
                "a  B",
            ]
        )
        + make_edge_case_documents()
    )


@given(st.text(" \t\n\x0b\x1c\xa0abAÄ🙂", max_size=40))
def test_simhash_is_bitwise_majority_of_shingle_hashes(text):
    assert simhash(text.encode()) % 2**64 == reference_simhash(text)


@pytest.mark.parametrize(
    "text", [generate_text(0, 70_000), "x " * 70_000], ids=["varied", "one word"]
)
def test_simhash_matches_reference_for_long_text(text):
    assert simhash(text.encode()) % 2**64 == reference_simhash(text)


@given(st.integers(0, 6), st.integers(1, 4), st.sets(st.integers(0, 63), max_size=8))
def test_key_and_chain_filters_accept_exactly_the_pairs_within_distance(
    distance, keyed_length, flipped_bits
):
    ring = Ring(distance)
    xor_diff = sum(1 << bit for bit in flipped_bits)
    starts = np.array(
        [
            start
            for start, mask in ring.keys(min(keyed_length, ring.segments))
            if not mask & xor_diff
        ],
        int,
    )
    matches = ring.survivors(np.full(len(starts), xor_diff, np.uint64), starts)
    assert bool(len(matches)) == (len(flipped_bits) <= distance)


def test_chain_filter_prunes_pairs_sharing_a_segment():
    two_bit_diff_in_second_segment = np.array([0b11 << 13], np.uint64)
    assert [
        len(Ring(4).survivors(two_bit_diff_in_second_segment, np.array([start])))
        for start in (0, 2)
    ] == [0, 1]


def test_key_length_grows_with_corpus_size():
    assert [Ring(4).keyed_length(10**power) for power in (3, 8, 10, 11)] == [3, 3, 4, 5]


@pytest.mark.parametrize(
    ("distance", "block_size", "keyed_length"),
    [(4, 512, None), (4, 5, 1), (3, 16, 4), (0, 4, 3)],
)
def test_hamming_edges_give_same_components_as_brute_force(
    spark, distance, block_size, keyed_length
):
    rng = random.Random(distance)
    centres = [rng.getrandbits(64) - 2**63 for _ in range(3)]
    flip_masks = [
        sum(1 << bit for bit in rng.sample(range(63), rng.randrange(2, 6)))
        for _ in range(700)
    ]
    fingerprints = {rng.choice(centres) ^ mask for mask in flip_masks}
    fingerprints_df = create_df(
        spark, "fingerprint long", [(value,) for value in fingerprints]
    )
    edges = collect_rows(
        find_hamming_edges(fingerprints_df, distance, block_size, keyed_length)
    )
    assert find_connected_components(fingerprints, edges) == find_connected_components(
        fingerprints, find_near_pairs(fingerprints, distance)
    )


def test_groups_match_reference_for_edge_case_documents(spark, rows):
    groups_df = find_near_duplicate_groups(
        create_documents_df(spark, rows, clashing=["fingerprint", "key", "root"])
    )
    actual = [
        (doc_id, fingerprint % 2**64, *rest)
        for doc_id, fingerprint, *rest in collect_rows(groups_df)
    ]
    assert Counter(actual) == Counter(reference_duplicate_groups(rows))


def test_deduplication_keeps_one_row_per_group(spark, rows):
    docs = create_documents_df(spark, rows, clashing=["row", "leader", "a.b"])
    deduplicated_df = drop_near_duplicates(docs)
    assert deduplicated_df.columns == docs.columns
    representatives = {
        (doc_id, fingerprint)
        for doc_id, fingerprint, min_doc_id, _ in reference_duplicate_groups(rows)
        if doc_id == min_doc_id
    }
    assert Counter(
        (row[0], reference_simhash(row[1])) for row in collect_rows(deduplicated_df)
    ) == Counter(representatives)


def test_empty_input_returns_no_groups(spark):
    assert find_near_duplicate_groups(create_documents_df(spark, [])).isEmpty()
    assert drop_near_duplicates(create_documents_df(spark, [])).isEmpty()


def test_sample_corpus_matches_reference(spark, small_extract):
    expected = reference_duplicate_groups(
        read_table_rows(small_extract, "documents", "doc_id", "text")
    )
    actual = collect_rows(queries.near_duplicates(spark, small_extract))
    assert sorted(actual) == sorted(
        (doc_id, f"{fingerprint:016x}", *rest)
        for doc_id, fingerprint, *rest in expected
    )
