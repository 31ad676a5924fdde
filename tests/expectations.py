"""Expected results for the shop data generator and the warehouse refresh, computed without Spark."""

import pyarrow.compute as pc

from tests.support import connect_duckdb
from tillhouse.sources.extract import RECORD_TABLES
from tillhouse.specs import spec_sql

# The generator's distributions, deliberately duplicated so that the tests catch any change to them.
LEVEL_WEIGHTS = {"Bronze": 50, "Silver": 30, "Gold": 15, "Platinum": 5}
LEVEL_ORDER_WEIGHTS = {"Bronze": 1, "Silver": 2, "Gold": 3, "Platinum": 5}
STATUS_WEIGHTS = {
    "Delivered": 55,
    "Shipped": 20,
    "Processing": 10,
    "Pending": 8,
    "Cancelled": 5,
    "Returned": 2,
}
LINE_COUNT_WEIGHTS = {1: 15, 2: 25, 3: 30, 4: 20, 5: 10}
QUANTITY_WEIGHTS = {1: 40, 2: 30, 3: 15, 4: 10, 5: 5}

# Tables downstream of bronze, mapped to the column summed for their control total.
REFINED_TABLES = {
    "silver_customers": None,
    "silver_orders": "total_amount",
    "silver_line_items": "line_total",
    "dim_customers": None,
    "orders_current": "total_amount",
    "line_items_current": "line_total",
    "daily_sales_summary": "total_revenue",
    "membership_metrics": "total_revenue",
}


def build_expected_tables(extract_dir, *, records, deliveries):
    """Build all eleven expected tables, loading bronze from the extract's records, its landed JSON lines, or both."""
    connection = connect_duckdb(extract_dir)
    tables = {}
    for entity, name in RECORD_TABLES.items():
        bronze_name = f"bronze_{entity.name}"
        union_sql = f"FROM {name} WHERE {records} UNION ALL BY NAME FROM ({spec_sql(bronze_name)}) WHERE {deliveries}"
        tables[bronze_name] = connection.sql(union_sql).to_arrow_table()
        connection.from_arrow(tables[bronze_name]).create_view(name)
    return tables | {
        name: connection.sql(spec_sql(name)).to_arrow_table() for name in REFINED_TABLES
    }


def control_totals(tables):
    return {
        (
            name,
            table.num_rows,
            (
                pc.sum(table[REFINED_TABLES[name]]).as_py()
                if REFINED_TABLES.get(name)
                else None
            ),
        )
        for name, table in tables.items()
    }
