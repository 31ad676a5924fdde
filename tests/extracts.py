"""Builders for test extracts. All names, addresses and malformed lines are synthetic."""

import json
import math
import random
from datetime import UTC, date, datetime, timedelta

import pyarrow as pa
import pyarrow.parquet as pq

from tillhouse.domain import (
    CUSTOMERS,
    ENTITIES,
    LINE_ITEMS,
    MEMBERSHIP_LEVELS,
    ORDER_STATUSES,
    ORDERS,
)
from tillhouse.sources.extract import RECORD_TABLES

_TIMESTAMP_TYPE = pa.timestamp("us", "UTC")
_ARROW_TYPES = {
    "string": pa.string(),
    "date": pa.date32(),
    "double": pa.float64(),
    "int": pa.int32(),
}
_LINEAGE_FIELDS = {
    "_rescued_data": pa.string(),
    "_ingested_at": _TIMESTAMP_TYPE,
    "_source_file": pa.string(),
    "_file_modified_at": _TIMESTAMP_TYPE,
    "_file_size_bytes": pa.int64(),
}
SCHEMAS = {
    **{
        RECORD_TABLES[entity]: {
            name: _ARROW_TYPES[dtype] for name, dtype in entity.fields.items()
        }
        | _LINEAGE_FIELDS
        for entity in ENTITIES
    },
    **{
        f"landing_{entity.name}": {
            "source_file": pa.string(),
            "landed_at": _TIMESTAMP_TYPE,
            "json_line": pa.string(),
        }
        for entity in ENTITIES
    },
    "product_catalog": {
        "product_name": pa.string(),
        "category": pa.string(),
        "list_price": pa.float64(),
    },
}

# Ingestion timestamps on and adjacent to every time boundary the queries use, with a gap of several months.
_RUN_TIMESTAMPS = [
    datetime(2025, 1, 31, 23, 59, 59, 999999, tzinfo=UTC),
    datetime(2025, 2, 1, tzinfo=UTC),
    datetime(2025, 2, 2, 12, tzinfo=UTC),
    datetime(2025, 9, 1, tzinfo=UTC),
    datetime(2025, 9, 1, 0, 0, 0, 1, tzinfo=UTC),
    datetime(2025, 11, 30, 22, tzinfo=UTC),
    datetime(2026, 1, 31, 23, 59, 59, 999999, tzinfo=UTC),
    datetime(2026, 2, 1, tzinfo=UTC),
    datetime(2026, 3, 12, tzinfo=UTC),
]
_DELAYS = [
    timedelta(hours=48),
    timedelta(hours=48, microseconds=1),
    timedelta(seconds=-1.5),
    timedelta(days=9),
]
_SOURCE_FILES = [
    "a.json",
    "B.json",
    "",
    "_x y=1/é%41+~*.json",
    "￿.json",
    "\U0001f600.json",
]
_PRODUCTS = [f"Item {number:02d}" for number in range(24)]
_BAD_LINES = [
    "",
    "   ",
    "\t",
    "null",
    "[]",
    "7",
    '"{}"',
    "end of file",
    '[{"order_id":"O1"}]',
    "{}",
    "{'a':1}",
]
_INVALID_VALUES = [
    "two",
    "3",
    2.5,
    2.0,
    7,
    2**31,
    True,
    "06/01/2025",
    "2025-6-1",
    "2025-02-30",
    {"b": 1, "a": []},
]
_RESCUED_DATA = [
    '{"order_date":"06/01/2025","total_amount":"12.345"}',
    '{"ORDER_DATE":"soon","Order_date":"2025-06-01","Status":"Shipped","Total_amount":1e10}',
    '{"Order_id":"O1","Customer_id":7,"order_date":"2025-06-02","total_amount":19.995}',
    '{"order_date":"02/30/2025","total_amount":"-4","CUSTOMER_ID":"C2","status":null}',
    '{"_corrupt_record":"{\\"order"}',
    "[1]",
    "not json",
]


def write(output_dir, tables):
    """Write the tables, given as lists of tuples, as a Parquet extract. Omitted tables are written empty."""
    for name, columns in SCHEMAS.items():
        rows = [dict(zip(columns, row, strict=True)) for row in tables.get(name, [])]
        pq.write_table(
            pa.Table.from_pylist(rows, pa.schema(columns)),
            output_dir / f"{name}.parquet",
        )
    return str(output_dir)


def generate_edge_case_tables(seed):
    """Generate tables with ties, duplicates, nulls and boundary values, skewed so one key has a third of the rows."""
    rng = random.Random(seed)

    def maybe_edge_case(value, *edge_cases):
        return rng.choice([None, *edge_cases]) if rng.random() < 0.12 else value

    def random_key(prefix, cardinality):
        return maybe_edge_case(
            f"{prefix}{0 if rng.random() < 1 / 3 else rng.randrange(cardinality)}",
            "",
            f"{prefix.lower()}1 ",
        )

    def random_amount(limit):
        edge_cases = [
            0.0,
            -0.0,
            -5.0,
            0.004,
            0.005,
            1.005,
            49.995,
            249.994,
            1000.0,
            limit,
            limit - 0.005,
            limit - 0.006,
        ]
        return maybe_edge_case(
            rng.randrange(1, 120_000) / 100, *edge_cases, math.nan, math.inf, -math.inf
        )

    def random_date():
        edge_cases = [
            date(2024, 2, 29),
            date(2025, 3, 8),
            date(2026, 3, 1),
            date(2026, 3, 2),
            date(2026, 4, 1),
        ]
        return maybe_edge_case(
            date(2025, 3, 9) + timedelta(rng.choice([*range(150), *range(240, 366)])),
            *edge_cases,
        )

    row_factories = {
        CUSTOMERS: lambda: (
            random_key("C", 70),
            maybe_edge_case(
                rng.choice(["Ada", "Bo", "Édith"]), " Ada ", "\tBo", "", 'Q"uote\\'
            ),
            maybe_edge_case(
                f"p{rng.randrange(900)}@shop.example",
                " TILL@Shop.Example ",
                "É@x.example",
                "",
                "none",
            ),
            maybe_edge_case(rng.choice(MEMBERSHIP_LEVELS), "gold", "Gold ", "Diamond"),
            maybe_edge_case(
                rng.choice(["West", "Midwest", "Northeast"]), "west", "", "Unknown"
            ),
        ),
        ORDERS: lambda: (
            random_key("O", 400),
            random_key("C", 85),
            random_date(),
            random_amount(1e10),
            maybe_edge_case(
                rng.choice(ORDER_STATUSES), "Lost", "delivered", "Shipped ", ""
            ),
        ),
        LINE_ITEMS: lambda: (
            random_key("L", 1500),
            random_key("O", 440),
            maybe_edge_case(
                rng.choices(_PRODUCTS, [1 / rank for rank in range(1, 25)])[0],
                " Item 01 ",
                "ITEM 01",
                " ",
            ),
            maybe_edge_case(rng.randint(1, 5), 0, -1, 1000),
            random_amount(1e8),
        ),
    }

    def make_record(entity):
        ingested_at = rng.choice(_RUN_TIMESTAMPS)
        rescued_data = rng.choice(_RESCUED_DATA) if rng.random() < 0.1 else None
        values = [
            None if rescued_data and rng.random() < 0.2 else value
            for value in row_factories[entity]()
        ]
        return (
            *values,
            rescued_data,
            ingested_at,
            rng.choice(_SOURCE_FILES),
            ingested_at - rng.choice(_DELAYS),
            100,
        )

    def make_json_line(entity):
        payload = {
            name: value
            for name, value in zip(entity.fields, row_factories[entity](), strict=True)
            if not isinstance(value, float) or math.isfinite(value)
        }
        field = rng.choice(list(entity.fields))
        field_names = [
            field,
            field.upper(),
            field.capitalize(),
            "coupon",
            "Coupon",
            "a.b c",
            "_source_file",
            "",
        ]
        payload |= {
            name: rng.choice([None, *_INVALID_VALUES])
            for name in field_names
            if rng.random() < 0.06
        }
        text = json.dumps(payload, default=str, ensure_ascii=rng.random() < 0.5)
        malformed_lines = [
            text[: len(text) // 2],
            f"{text} x",
            text * 2,
            f"{text},{text}",
            f"{text}]",
            f" \t{text} ",
        ]
        return (
            rng.choice([*_BAD_LINES, *malformed_lines]) if rng.random() < 0.15 else text
        )

    def add_duplicates(rows):
        return rows + rng.sample(rows, len(rows) // 10)

    tables = {
        "product_catalog": [
            (name, f"Kind {n % 3}", 10.25 * (n + 1))
            for n, name in enumerate(_PRODUCTS[:20])
        ]
    }
    for entity, row_count in {CUSTOMERS: 250, ORDERS: 1800, LINE_ITEMS: 2400}.items():
        tables[RECORD_TABLES[entity]] = add_duplicates(
            [make_record(entity) for _ in range(row_count)]
        )
        landing_rows = [
            (
                rng.choice(_SOURCE_FILES),
                rng.choice(_RUN_TIMESTAMPS[-3:]),
                make_json_line(entity),
            )
            for _ in range(row_count // 2)
        ]
        tables[f"landing_{entity.name}"] = add_duplicates(landing_rows)
    return tables
