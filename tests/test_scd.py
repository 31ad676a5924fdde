"""Tests for reducing change logs to current state (SCD Type 1) and history (SCD Type 2)."""

from itertools import groupby

from hypothesis import example, given, settings
from hypothesis import strategies as st

from tests.support import create_df, collect_rows
from tillhouse.operators import scd

SCHEMA = "key string, sequence int, value string"
PRECEDENCE = ["sequence", "value"]

change_strategy = st.tuples(
    st.sampled_from("kK"), st.integers(0, 5), st.sampled_from([None, "A", "B"])
)
change_log_strategy = st.lists(change_strategy, max_size=12)


def build_expected_versions(changes):
    """Return the ordered (sequence, value) versions for each key, breaking sequence ties by greatest value."""
    deduped = {
        (key, sequence): value
        for key, sequence, value in sorted(
            changes, key=lambda row: (*row[:2], row[2] or "")
        )
    }
    return {
        key: [(s, deduped[k, s]) for k, s in group]
        for key, group in groupby(deduped, lambda pair: pair[0])
    }


def pair_with_end_sequences(versions):
    return zip(versions, [version[0] for version in versions[1:]] + [None], strict=True)


@settings(max_examples=10, deadline=None, database=None, derandomize=True)
@given(early=change_log_strategy, late=change_log_strategy)
@example(early=[("k", 1, "A"), ("k", 3, "A")], late=[("k", 2, "B"), ("k", 3, None)])
def test_incremental_apply_matches_full_recompute(spark, early, late):
    expected = build_expected_versions(early + late)

    def apply_incrementally(reducer):
        stored = reducer(create_df(spark, SCHEMA, early), ["key"], PRECEDENCE).select(
            "key", *PRECEDENCE
        )
        return reducer(
            stored.union(create_df(spark, SCHEMA, late)), ["key"], PRECEDENCE
        )

    assert sorted(collect_rows(apply_incrementally(scd.latest))) == [
        (key, *versions[-1]) for key, versions in expected.items()
    ]
    assert sorted(collect_rows(apply_incrementally(scd.history))) == [
        (key, start, value, start, end)
        for key, versions in expected.items()
        for (start, value), end in pair_with_end_sequences(versions)
    ]


def test_runs_collapses_only_consecutive_equal_values(spark):
    values = ["A", "A", None, None, "B", "A"]
    changes = create_df(
        spark,
        SCHEMA,
        [("k", sequence, value) for sequence, value in enumerate(values)]
        + [("other", 9, None)],
    )
    assert set(collect_rows(scd.runs(changes, ["key"], ["value"], "sequence"))) == {
        ("k", "A", 0, 2, 2),
        ("k", None, 2, 4, 2),
        ("k", "B", 4, 5, 1),
        ("k", "A", 5, None, 1),
        ("other", None, 9, None, 1),
    }


def test_latest_preserves_nulls_in_most_recent_row(spark):
    changes = create_df(spark, SCHEMA, [("k", 2, None), ("k", 1, "A")])
    assert collect_rows(scd.latest(changes, ["key"], PRECEDENCE)) == [("k", 2, None)]
