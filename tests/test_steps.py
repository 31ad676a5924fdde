"""Tests for individual steps whose output cannot be expressed as a reference SQL query."""

import json
from collections import Counter

import pytest

from tests.expectations import (
    LINE_COUNT_WEIGHTS,
    QUANTITY_WEIGHTS,
    STATUS_WEIGHTS,
    LEVEL_ORDER_WEIGHTS,
)
from tests.support import (
    assert_matches_distribution,
    connect_duckdb,
    run_reference_query,
    collect_rows,
)
from tillhouse.domain import REGIONS
from tillhouse.steps import draws, storage


def get_distinct_keys(extract, column):
    table = column.replace("_id", "_records")
    return sorted(
        connect_duckdb(extract)
        .sql(f"SELECT DISTINCT {column} FROM {table} WHERE {column} IS NOT NULL")
        .fetchall()
    )


@pytest.mark.parametrize(
    ("step", "key", "column", "shares"),
    [
        (draws.hash_pick, "customer_id", "region", dict.fromkeys(REGIONS, 1)),
        (draws.sample_status, "order_id", "status", STATUS_WEIGHTS),
        (draws.sample_num_items, "order_id", "num_items", LINE_COUNT_WEIGHTS),
        (draws.generate_line_item, "line_item_id", "quantity", QUANTITY_WEIGHTS),
    ],
)
def test_samples_one_value_per_key_from_expected_distribution(
    spark, medium_extract, step, key, column, shares
):
    samples = step(spark, medium_extract).toArrow()
    assert sorted(collect_rows(samples, key)) == get_distinct_keys(medium_extract, key)
    assert_matches_distribution(Counter(samples[column].to_pylist()), shares)


def test_samples_current_customer_per_order_weighted_by_membership_level(
    spark, medium_extract
):
    level_counts = Counter(
        run_reference_query(medium_extract, "current_customers")[
            "membership_level"
        ].to_pylist()
    )
    samples = draws.sample_customer_id(spark, medium_extract).toArrow()
    assert sorted(collect_rows(samples, "order_id")) == get_distinct_keys(
        medium_extract, "order_id"
    )
    expected_weights = {
        level: count * LEVEL_ORDER_WEIGHTS[level]
        for level, count in level_counts.items()
    }
    assert_matches_distribution(
        Counter(samples["membership_level"].to_pylist()), expected_weights
    )


def test_generates_line_items_per_order_and_identity_per_customer(spark, small_extract):
    line_counts = Counter(
        collect_rows(draws.explode_lines(spark, small_extract), "order_id")
    )
    assert sorted(line_counts) == get_distinct_keys(small_extract, "order_id")
    assert_matches_distribution(Counter(line_counts.values()), LINE_COUNT_WEIGHTS)
    identities = draws.fake_identity(spark, small_extract).toArrow()
    assert sorted(collect_rows(identities, "customer_id")) == get_distinct_keys(
        small_extract, "customer_id"
    )
    assert all(
        len(name.split()) == 2 and email.endswith(".example")
        for _, name, email in collect_rows(identities)
    )


def test_ingest_metadata_adds_source_file_timestamp_and_file_size(spark, small_extract):
    expected = connect_duckdb(small_extract).sql(
        "SELECT source_file, landed_at, json_line, sum(strlen(json_line) + 1) OVER (PARTITION BY source_file) "
        "FROM landing_orders"
    )
    columns = ["_source_file", "_ingested_at", "json_line", "_file_size_bytes"]
    actual_df = storage.ingest_metadata(spark, small_extract)
    assert sorted(collect_rows(actual_df, *columns)) == sorted(
        collect_rows(expected.to_arrow_table())
    )


def test_schema_evolution_matches_new_field_case_insensitively(spark, small_extract):
    lines = collect_rows(
        run_reference_query(small_extract, "delivered_lines"), "entity", "record"
    )
    records = [
        json.loads(record) for entity, record in lines if entity == "orders" and record
    ]
    expected = Counter(
        value
        for record in records
        for name, value in record.items()
        if name.lower() == "coupon" and value
    )
    actual = Counter(
        value
        for (value,) in collect_rows(
            storage.schema_evolution(spark, small_extract), "coupon"
        )
        if value
    )
    assert expected
    assert actual == expected
