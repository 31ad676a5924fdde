"""Test the CLI end to end, from data generation to the dashboard."""

import re
from datetime import date

import pytest

from tillhouse.cli import main
from tillhouse.sources import tables


def test_pipeline_runs_end_to_end_on_generated_data(
    spark, tmp_path, capsys, monkeypatch
):
    landing_args = ["--landing", str(tmp_path / "landing")]
    root_args = ["--root", str(tmp_path / "warehouse")]
    warehouse_args = [
        *root_args,
        "--bronze",
        "demo_bronze",
        "--silver",
        "demo_silver",
        "--gold",
        "demo_gold",
    ]
    generator_args = [
        "--customers",
        "90",
        "--orders",
        "600",
        "--end",
        "2026-02-01",
        "--days",
        "20",
    ]
    main(
        [
            "generate",
            *landing_args,
            *root_args,
            "--staging",
            "demo_raw",
            *generator_args,
        ]
    )
    main(["validate", *landing_args])
    assert "|orders|600|0|600|0|" in capsys.readouterr().out.replace(" ", "")

    main(["refresh", *landing_args, *warehouse_args])
    main(["quarantine", *warehouse_args])
    main(["compact", *warehouse_args])
    main(["audit", *warehouse_args])
    assert "|orders_current|600|0|0|" in capsys.readouterr().out.replace(" ", "")

    main(["dashboard", *warehouse_args, "--date", "2026-03-09"])
    assert spark.table("demo_silver.quarantine_orders").count() == 0
    kpi_summary = spark.table("demo_gold.report_kpi_summary").first()
    [[line_revenue]] = spark.sql(
        "SELECT sum(line_total) FROM demo_gold.line_items_current"
    ).collect()
    assert (kpi_summary.total_orders, kpi_summary.total_revenue) == (
        600,
        float(line_revenue),
    )
    order_dates = sorted(
        row.order_date for row in spark.table("demo_gold.daily_sales_summary").collect()
    )
    assert order_dates == [date(2026, 1, day) for day in range(12, 32)]

    # Simulate shell usage, where each command runs in a separate process.
    monkeypatch.setattr(tables, "_OWN_FOLDERS", set())
    with pytest.raises(SystemExit, match="bronze_customers/append-00000001"):
        main(["erase", *warehouse_args, "--cutoff", "2999-01-01"])
    assert (
        spark.table("demo_gold.dim_customers")
        .filter("name = '' AND email = ''")
        .count()
        == 90
    )
    main(["dashboard", *warehouse_args, "--date", "2026-03-09"])
    assert spark.table("demo_gold.report_kpi_summary").first() == kpi_summary

    main(
        [
            "rollback",
            *warehouse_args,
            "--start",
            "2000-01-01",
            "--end",
            "2999-01-01T00:00+02:00",
        ]
    )
    assert "|orders|removed|600|" in capsys.readouterr().out.replace(" ", "")
    assert (
        spark.table("demo_gold.orders_current").isEmpty()
        and spark.table("demo_gold.daily_sales_summary").isEmpty()
    )


def test_query_writes_result_to_output_directory(spark, small_extract, tmp_path):
    main(
        [
            "query",
            "top_products",
            "--extract",
            small_extract,
            "--output",
            str(tmp_path / "top"),
        ]
    )
    assert spark.read.parquet(str(tmp_path / "top")).count() == 10
