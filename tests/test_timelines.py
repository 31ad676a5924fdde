"""Tests for timeline slicing, which is used when the sequence column has high cardinality."""

import random
from collections import Counter
from datetime import timedelta

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, spark_partition_id

from tests import extracts
from tests.support import assert_same_rows, create_df, collect_rows
from tillhouse.operators import scd, timelines
from tillhouse.sources.extract import RECORD_TABLES


@pytest.fixture(scope="module")
def scattered_extract(tmp_path_factory):
    """Write the edge-case tables with up to five minutes of jitter added to each ingestion timestamp."""
    rng = random.Random(8)
    tables = extracts.generate_edge_case_tables(seed=8)
    for name in RECORD_TABLES.values():
        ts_idx = list(extracts.SCHEMAS[name]).index("_ingested_at")
        tables[name] = [
            (
                *row[:ts_idx],
                row[ts_idx] + timedelta(0, rng.randrange(300)),
                *row[ts_idx + 1 :],
            )
            for row in tables[name]
        ]
    return extracts.write(tmp_path_factory.mktemp("scattered"), tables)


def test_sliced_and_unsliced_window_results_match(spark):
    rng = random.Random(6)
    events = [
        (key, seq, rng.choice([None, 1, 2, 3]))
        for key in "ab"
        for seq in rng.sample(range(-900, 900), 70)
    ]
    df = create_df(spark, "key string, at int, value int", [*events, ("alone", 0, 1)])
    value_col = col("value")
    window_exprs = {
        "previous": timelines.previous_value(value_col),
        "following": timelines.next_value(value_col),
        "total": timelines.aggregate_preceding(F.sum, value_col),
        "least": timelines.aggregate_preceding(F.min, value_col),
    }
    assert_same_rows(
        *(
            timelines.annotate(df, ["key"], ["at"], window_exprs, long=sliced)
            for sliced in (True, False)
        )
    )


def test_history_of_skewed_key_is_distributed_across_partitions(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    history_df = scd.history(
        session.range(30_000).withColumn("key", lit("guest")), ["key"], ["id"]
    )
    intervals = collect_rows(
        history_df.select(scd.START_AT, scd.END_AT, spark_partition_id())
    )
    assert sorted(row[:2] for row in intervals) == [
        *zip(range(29_999), range(1, 30_000), strict=True),
        (29_999, None),
    ]
    assert max(Counter(row[2] for row in intervals).values()) < 10_000


@pytest.mark.parametrize("long", [False, True])
def test_rejects_unsupported_sequence_type_with_or_without_slicing(spark, long):
    with pytest.raises(TypeError, match="timestamp or a number"):
        timelines.annotate(
            create_df(spark, "key int, at string", []), ["key"], ["at"], {}, long=long
        )
