"""Helpers for building small test inputs and comparing results."""

import json
import math
from contextlib import suppress
from datetime import UTC, date, datetime, timedelta
from itertools import takewhile
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tests.extracts import SCHEMAS
from tillhouse.domain import CUSTOMERS, LINE_ITEMS, ORDERS
from tillhouse.operators import cleaning
from tillhouse.sources.extract import record_schema
from tillhouse.specs import spec_sql

# One valid synthetic record per entity.
_SAMPLE_RECORDS = {
    CUSTOMERS: ("C1", "Ada Quill", "ada@shop.example", "Gold", "West"),
    ORDERS: ("O1", "C1", date(2025, 6, 1), 30.0, "Delivered"),
    LINE_ITEMS: ("L1", "O1", "Lamp", 1, 10.0),
}


def get_run_timestamp(run_number):
    """Return the timestamp of the given ingest run."""
    return datetime(2025, 6, 1, 2, tzinfo=UTC) + timedelta(days=run_number)


def create_df(spark, ddl, rows):
    """Create a DataFrame from a DDL schema string and row tuples."""
    schema = StructType.fromDDL(ddl)
    table = pa.Table.from_pylist(
        [dict(zip(schema.names, row, strict=True)) for row in rows],
        to_arrow_schema(schema),
    )
    return spark.createDataFrame(table, schema)


def bronze(spark, entity, *overrides):
    """Create a bronze DataFrame with one row per mapping of column overrides, applied to a valid sample record."""
    lineage = {
        "_rescued_data": None,
        "_ingested_at": get_run_timestamp(0),
        "_source_file": "a.json",
        "_file_modified_at": get_run_timestamp(0),
        "_file_size_bytes": 1,
    }
    defaults = dict(zip(entity.fields, _SAMPLE_RECORDS[entity], strict=True)) | lineage
    return create_df(
        spark,
        record_schema(entity),
        [(defaults | override).values() for override in overrides],
    )


def silver(spark, entity, *overrides):
    """Create a silver DataFrame by cleaning the output of `bronze`."""
    return cleaning.clean(bronze(spark, entity, *overrides), entity)


def collect_rows(result, *columns):
    """Collect the rows of a DataFrame or Arrow table as tuples, preserving order."""
    table = result if isinstance(result, pa.Table) else result.toArrow()
    return list(
        zip(
            *(table[name].to_pylist() for name in columns or table.column_names),
            strict=True,
        )
    )


def measure_io_records(spark, action):
    """Run the action and return the number of records Spark tasks read from and wrote to files."""
    stages = capture_stages(spark, action)
    return sum(stage.inputRecords() for stage in stages), sum(
        stage.outputRecords() for stage in stages
    )


def measure_shuffle_records(spark, action):
    """Run the action and return the number of shuffle records Spark tasks wrote."""
    return sum(stage.shuffleWriteRecords() for stage in capture_stages(spark, action))


def capture_stages(spark, action):
    """Run the action and return the Spark stages it triggered."""
    jvm_context = spark.sparkContext._jsc.sc()

    def iter_stages():
        jvm_context.listenerBus().waitUntilEmpty()
        no_quantiles = spark.sparkContext._gateway.new_array(spark._jvm.double, 0)
        stages_newest_first = (
            jvm_context.statusStore()
            .stageList(None, False, False, no_quantiles, None)
            .iterator()
        )
        while stages_newest_first.hasNext():
            yield stages_newest_first.next()

    previous_stage_id = next((stage.stageId() for stage in iter_stages()), -1)
    action()
    return list(
        takewhile(lambda stage: stage.stageId() > previous_stage_id, iter_stages())
    )


def connect_duckdb(extract_dir):
    """Open an in-process DuckDB connection with a view for each table in the extract."""
    connection = duckdb.connect()
    for name in SCHEMAS:
        path = Path(extract_dir, f"{name}.parquet")
        connection.read_parquet(
            str(path / "*.parquet" if path.is_dir() else path)
        ).create_view(name)
    return connection


def run_reference_query(extract_dir, query_name):
    """Run the named reference SQL query on an extract and return an Arrow table."""
    return connect_duckdb(extract_dir).sql(spec_sql(query_name)).to_arrow_table()


def assert_same_rows(actual, expected):
    """Assert that two DataFrames or Arrow tables have the same columns, types and rows, ignoring row order."""
    actual, expected = (
        result if isinstance(result, pa.Table) else result.toArrow()
        for result in (actual, expected)
    )
    assert _normalize_schema(actual) == _normalize_schema(expected)
    assert actual.num_rows == expected.num_rows
    for got, want in zip(
        _normalize_rows(actual), _normalize_rows(expected), strict=True
    ):
        assert all(
            map(_values_match, got, want)
        ), f"{actual.column_names}\n got {got}\nwant {want}"


def assert_matches_distribution(counts, weights):
    """Assert that only values in `weights` were sampled, each within five standard deviations of its expected count."""
    assert counts.keys() <= weights.keys()
    for value, weight in weights.items():
        expected_count = counts.total() * weight / sum(weights.values())
        assert (
            abs(counts[value] - expected_count) <= 5 * math.sqrt(expected_count) + 5
        ), value


def _normalize_schema(table):
    def normalize_type(data_type):
        if pa.types.is_list(data_type):
            return pa.list_(data_type.value_type)
        return "timestamp" if pa.types.is_timestamp(data_type) else data_type

    return [(field.name, normalize_type(field.type)) for field in table.schema]


def _normalize_rows(table):
    def normalize_value(column, value):
        if column == "_rescued_data" and value is not None:
            # Values that are not valid JSON are compared verbatim.
            with suppress(json.JSONDecodeError):
                return json.dumps(json.loads(value, parse_int=float), sort_keys=True)
        return value.astimezone(UTC) if isinstance(value, datetime) else value

    def non_floats_first_key(row):
        return repr([value for value in row if not isinstance(value, float)]), repr(row)

    return sorted(
        (
            tuple(map(normalize_value, table.column_names, row))
            for row in collect_rows(table)
        ),
        key=non_floats_first_key,
    )


def _values_match(got, want):
    if isinstance(got, float) and isinstance(want, float):
        return math.isclose(got, want, rel_tol=1e-11) or (
            math.isnan(got) and math.isnan(want)
        )
    return got == want
