"""Build and publish the nine executive dashboard datasets."""

import math
from collections.abc import Mapping
from contextlib import ExitStack
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit

from tillhouse.analytics import forecast, reports
from tillhouse.domain import CUSTOMERS, LINE_ITEMS, ORDERS
from tillhouse.operators import scd
from tillhouse.operators.frames import cached, union_all
from tillhouse.parallel import parallel_map
from tillhouse.plans.warehouse import INPUTS, GoldLayer

# Revenue column names used across the datasets.
_REVENUE_COLUMNS = ("total_revenue", "monthly_revenue", "revenue")

# These datasets each cover all orders, so their revenue totals must match.
_ALL_ORDERS_DATASETS = (
    "kpi_summary",
    "daily_trend",
    "monthly_breakdown",
    "by_status",
    "order_tiers",
)


class InconsistentDashboardError(RuntimeError):
    """The gold tables are not from a single completed refresh, or the dataset totals do not reconcile."""


def build_dashboard_datasets(
    gold: GoldLayer, report_date: date
) -> dict[str, DataFrame]:
    """Return the datasets by name, built from a consistent gold snapshot that later writes do not affect.

    Raises:
        InconsistentDashboardError: The aggregates were not computed from the keyed table versions that were read,
            because a refresh is in progress or was interrupted.
    """
    daily, daily_pointer = gold.daily_sales_summary().read_with_pointer()
    metrics, metrics_pointer = gold.membership_metrics().read_with_pointer()
    customers, customers_pointer = gold.keyed(CUSTOMERS).read_with_pointer()
    orders, orders_pointer = gold.keyed(ORDERS).read_with_pointer()
    line_items, line_items_pointer = gold.keyed(LINE_ITEMS).read_with_pointer()
    version_sum = (
        customers_pointer.version + orders_pointer.version + line_items_pointer.version
    )
    if (daily_pointer.batches.get(INPUTS), metrics_pointer.batches.get(INPUTS)) != (
        orders_pointer.version,
        version_sum,
    ):
        raise InconsistentDashboardError(
            "the gold aggregates are not in step with their inputs; finish the refresh"
        )
    return {
        "kpi_summary": reports.kpi_summary(orders),
        "daily_trend": reports.daily_trend(daily),
        "monthly_breakdown": reports.monthly_breakdown(daily),
        "by_status": reports.by_status(orders),
        "membership_data": reports.membership_data(metrics),
        "top_products": reports.top_products(line_items),
        "by_region": reports.by_region(scd.get_current_versions(customers)),
        "order_tiers": reports.order_tiers(orders),
        "revenue_forecast": forecast.revenue_forecast(daily, report_date),
    }


def refresh_dashboard(gold: GoldLayer, report_date: date) -> dict[str, DataFrame]:
    """Publish each dataset as `report_<name>` in the gold namespace and return the published data.

    Raises:
        InconsistentDashboardError: The gold snapshot is inconsistent or the revenue totals do not reconcile. The
            previously published datasets are left unchanged.
    """
    spark = gold.namespace.spark
    datasets = build_dashboard_datasets(gold, report_date)

    def publish(name: str) -> DataFrame:
        table = gold.namespace.table(
            f"report_{name}", [], f"Dashboard dataset {name} as of {report_date}."
        )
        table.overwrite(datasets[name])
        return table.read()

    with ExitStack() as stack:
        for df in datasets.values():
            stack.enter_context(cached(df))
        _check_totals(
            {
                row.dataset: row.revenue_total or 0.0
                for row in dataset_totals(datasets).collect()
            }
        )
        return dict(zip(datasets, parallel_map(spark, publish, datasets), strict=True))


def dataset_totals(datasets: Mapping[str, DataFrame]) -> DataFrame:
    """Return each dataset's `row_count` and `revenue_total`, which is null if it has no revenue."""

    def compute_totals(name: str, df: DataFrame) -> DataFrame:
        revenue_col = next(
            (col(column) for column in _REVENUE_COLUMNS if column in df.columns),
            lit(None),
        )
        total = F.round(F.sum(revenue_col.cast("double")), 2)
        return df.agg(
            lit(name).alias("dataset"),
            count("*").alias("row_count"),
            total.alias("revenue_total"),
        )

    return union_all(compute_totals(name, df) for name, df in datasets.items())


def _check_totals(revenue: Mapping[str, float]) -> None:
    expected = revenue["kpi_summary"]
    actual = {name: revenue[name] for name in _ALL_ORDERS_DATASETS}
    # Orders from unknown customers have no membership level, so this total may be lower than expected but not higher.
    actual["membership_data"] = max(revenue["membership_data"], expected)
    mismatches = {
        name: total
        for name, total in actual.items()
        if not math.isclose(total, expected, rel_tol=1e-12)
    }
    if mismatches:
        raise InconsistentDashboardError(
            f"the orders add up to {expected}, but the datasets show {mismatches}"
        )
