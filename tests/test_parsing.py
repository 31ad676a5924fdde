"""Tests for JSON Lines parsing, rescued data and schema evolution. The malformed lines are synthetic."""

import json
import random
from datetime import date

import pytest
from pyspark.sql.functions import lit

from tests.support import create_df, collect_rows, get_run_timestamp
from tillhouse.domain import CUSTOMERS, ENTITIES, LINE_ITEMS, ORDERS
from tillhouse.operators import parsing
from tillhouse.sources.namespaces import Namespace
from tillhouse.streaming.appends import ingest


def parse(spark, entity, lines):
    df = create_df(
        spark,
        "json_line string, _ingested_at timestamp",
        [(line, get_run_timestamp(n)) for n, line in enumerate(lines)],
    )
    return parsing.parse_lines(df, entity).withColumn(
        "rescued", parsing.rescued_fields()
    )


def parse_values(spark, entity, field, values):
    return collect_rows(
        parse(spark, entity, [f'{{"{field}": {value}}}' for value in values]),
        field,
        "rescued",
    )


def test_quantity_accepts_only_int32_literals(spark):
    invalid = ['"two"', '"3"', "2.5", "2.0", "1e2", "2147483648", "true", "[3]"]
    parsed = parse_values(
        spark, LINE_ITEMS, "quantity", ["3", "-2147483648", "null", *invalid]
    )
    assert parsed == [(3, None), (-(2**31), None), (None, None)] + [
        (None, "quantity")
    ] * len(invalid)


def test_amount_accepts_only_unquoted_numbers(spark):
    parsed = parse_values(
        spark,
        ORDERS,
        "total_amount",
        ["12", "0.1", "1.5e3", '"41.00"', '"NaN"', '{"amount": 1}'],
    )
    assert (
        parsed
        == [(12.0, None), (0.1, None), (1500.0, None)] + [(None, "total_amount")] * 3
    )


def test_date_accepts_only_valid_iso_strings(spark):
    parsed = parse_values(
        spark,
        ORDERS,
        "order_date",
        ['"2025-06-01"', '"06/01/2025"', '"2026-02-30"', "20250601"],
    )
    assert parsed == [(date(2025, 6, 1), None)] + [(None, "order_date")] * 3


def test_string_field_accepts_any_json_value(spark):
    parsed = parse_values(
        spark,
        CUSTOMERS,
        "name",
        ['" \\u00e9\\""', '""', "7", "1.0", "false", '{"z": 1, "a": [2]}'],
    )
    assert parsed == [
        (text, None) for text in [' é"', "", "7", "1.0", "false", '{"z":1,"a":[2]}']
    ]


def test_string_field_preserves_numeric_literals(spark):
    numbers = [
        "1.10",
        "1e2",
        "12345678.5",
        "1e999",
        "-0",
        "-0.50E-07",
        "0.12345678901234567890123",
    ]
    nested = ['{"a":[1.10,-2,"x\\", 2.50}"],"b":1E2}', "[0.10]"]
    assert parse_values(spark, ORDERS, "order_id", numbers + nested) == [
        (text, None) for text in numbers + nested
    ]
    parsed = parse(spark, ORDERS, ['{"total_amount":1.10,"new":1.10}'])
    assert collect_rows(parsed, "total_amount", "_extra_fields") == [
        (1.1, [("new", "1.10")])
    ]


def test_malformed_or_non_object_line_is_rescued_as_corrupt_record(spark):
    record = '{"order_id":"O1"}'
    lines = [
        record[:-1],
        "null",
        f"[{record}]",
        record * 2,
        f"{record},{record}",
        f"{record}]",
        "{'a':1}",
        "\t",
    ]
    lines += [
        f"{record},{record}]",
        '{"total_amount":{"a":1,"a":2}}',
        record + ",{}] junk",
        "{1.5:2}",
        '{"a":01.5}',
    ]
    parsed = collect_rows(
        parse(spark, ORDERS, lines), "order_id", "rescued", "_rescued_data"
    )
    assert [
        (key, rescued_fields, json.loads(rescued_data))
        for key, rescued_fields, rescued_data in parsed
    ] == [(None, "*", {"_corrupt_record": line}) for line in lines]


def test_parsing_matches_strict_parser_on_fuzzed_lines(spark):
    rng = random.Random(2)
    valid_line = '{"order_id":"O\\u00e91","quantity":12,"extra":{"a":[true,null]},"unit_price":-1.5e2,"product_name":"x"}'
    insertions = [
        *"{}[]:,\"\\' \t01.e-+/",
        "",
        "NaN",
        "Infinity",
        "null",
        '"Infinity"',
        '""',
        "/**/",
    ]

    def mutate(line):
        start = rng.randrange(len(line) + 1)
        return (
            line[:start]
            + rng.choice(insertions)
            + line[start + rng.choice([0, 1, 2, 6]) :]
        )

    def parse_strict(line):
        try:
            record = json.loads(line, parse_constant=int)
        except ValueError:
            record = None
        if not isinstance(record, dict):
            return None, None, None, "*"
        valid_types = {"quantity": [int], "unit_price": [int, float]}
        numbers = {
            name: record[name] if type(record.get(name)) in valid_types[name] else None
            for name in valid_types
        }
        rescued_fields = [
            name
            for name, number in numbers.items()
            if number is None and record.get(name) is not None
        ]
        return (
            record.get("order_id"),
            *numbers.values(),
            ",".join(rescued_fields) or None,
        )

    lines = [mutate(valid_line) for _ in range(6000)] + [
        mutate(mutate(valid_line)) for _ in range(6000)
    ]
    columns = ["json_line", "order_id", "quantity", "unit_price", "rescued"]
    for line, *fields in collect_rows(parse(spark, LINE_ITEMS, lines), *columns):
        assert tuple(fields) == parse_strict(line), line


@pytest.mark.parametrize("entity", ENTITIES, ids=lambda entity: entity.name)
def test_single_pass_fast_path_matches_fallback_parser(spark, monkeypatch, entity):
    rng = random.Random(5)
    names = [
        *entity.fields,
        *entity.fields,
        entity.key.upper(),
        "new",
        "",
        "quantit\\u0079",
        "total_amoun\\u0074",
    ]
    values = [
        '"a"',
        '"\\u00e9\\"é"',
        '"2025-06-01"',
        '"3"',
        "0",
        "7",
        "-12",
        "null",
        "true",
        '["a", 1]',
        '{"a": 1}',
    ]
    values += [
        "1.10",
        "19.99",
        "-0",
        "1e2",
        "2147483648",
        "123456789012345678",
        "01",
        "[1.10]",
        '"\\x"',
        '"\t"',
    ]

    def generate_line():
        members = (
            f'"{rng.choice(names)}": {rng.choice(values)}'
            for _ in range(rng.randint(1, 4))
        )
        return "{" + ",".join(members) + rng.choice(["}"] * 9 + ["} ", ",}", "}{}"])

    lines = [generate_line() for _ in range(4000)]
    parsed = parse(spark, entity, lines)
    assert parsed.filter(parsing.is_plainly_written(entity)).count() > 400
    monkeypatch.setattr(parsing, "is_plainly_written", lambda _: lit(False))
    assert collect_rows(parsed) == collect_rows(parse(spark, entity, lines))


def test_rescues_case_mismatched_fields_but_not_unknown_fields(spark):
    lines = [
        '{"order_id":"O1","status":"Pending","STATUS":null,"Order_date":"2025-06-01","total_amount":"x","new":1}'
    ]
    [(status, order_date, rescued_fields, rescued_data)] = collect_rows(
        parse(spark, ORDERS, lines), "status", "order_date", "rescued", "_rescued_data"
    )
    assert (status, order_date, rescued_fields) == (
        "Pending",
        None,
        "Order_date,STATUS,total_amount",
    )
    assert json.loads(rescued_data) == {
        "Order_date": "2025-06-01",
        "STATUS": None,
        "total_amount": "x",
    }
