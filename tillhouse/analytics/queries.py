"""Entry points that run the aggregates and reports on the extract in `data_dir`."""

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession

from tillhouse.analytics import (
    buyers,
    estimates,
    forecast,
    fulfilment,
    marts,
    membership,
    products,
    reports,
    sales,
)
from tillhouse.defaults import AS_OF_TIMESTAMP, PREVIOUS_REFRESH, REPORT_DATE
from tillhouse.domain import CUSTOMERS, ENTITIES, LINE_ITEMS, ORDERS
from tillhouse.plans.warehouse import GoldLayer
from tillhouse.sources.extract import Extract
from tillhouse.sources.tables import Table


def _materialize(table: Table, df: DataFrame) -> DataFrame:
    table.overwrite(df)
    return table.read()


def daily_sales_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Materialize daily order volume, value statistics, status counts and revenue buckets as a gold table."""
    summary = marts.daily_sales_summary(Extract(spark, data_dir).current(ORDERS))
    return _materialize(GoldLayer.scratch(spark).daily_sales_summary(), summary)


def membership_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Materialize lifetime value, order and line item metrics by membership level as a gold table."""
    metrics = marts.membership_metrics(*map(Extract(spark, data_dir).current, ENTITIES))
    return _materialize(GoldLayer.scratch(spark).membership_metrics(), metrics).orderBy(
        "membership_tier_rank"
    )


def sales_line_fact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Materialize current line items with product, order and customer attributes as a denormalized gold table."""
    extract = Extract(spark, data_dir)
    tables = *map(extract.current, ENTITIES), extract.product_catalog()
    fact = marts.sales_line_fact(*tables, line_records=extract.records(LINE_ITEMS))
    return _materialize(GoldLayer.scratch(spark).sales_line_fact(), fact)


def tier_order_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return customer and order metrics by membership level, including customers without orders."""
    extract = Extract(spark, data_dir)
    return marts.tier_order_metrics(extract.current(CUSTOMERS), extract.current(ORDERS))


def tier_item_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return line item count, revenue, average price and average quantity by membership level."""
    return marts.tier_item_metrics(*map(Extract(spark, data_dir).current, ENTITIES))


def kpi_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return summary KPIs across all current orders."""
    return reports.kpi_summary(Extract(spark, data_dir).current(ORDERS))


def daily_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return realized, in-progress and at-risk revenue by day from the materialized daily summary."""
    return reports.daily_trend(daily_sales_summary(spark, data_dir))


def monthly_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return order counts and revenue buckets by month from the materialized daily summary."""
    return reports.monthly_breakdown(daily_sales_summary(spark, data_dir))


def by_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the count and revenue of current orders by status."""
    return reports.by_status(Extract(spark, data_dir).current(ORDERS))


def membership_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return customers, orders, lifetime value and cancellation rate by level from the materialized metrics."""
    return reports.membership_data(membership_metrics(spark, data_dir))


def top_products(spark: SparkSession, data_dir: str, count: int = 10) -> DataFrame:
    """Return the top `count` products by revenue."""
    return reports.top_products(Extract(spark, data_dir).current(LINE_ITEMS), count)


def by_region(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count current customers by region."""
    return reports.by_region(Extract(spark, data_dir).current(CUSTOMERS))


def order_tiers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the count and revenue of current orders by value tier."""
    return reports.order_tiers(Extract(spark, data_dir).current(ORDERS))


def revenue_forecast(
    spark: SparkSession, data_dir: str, report_date: date = REPORT_DATE
) -> DataFrame:
    """Return revenue for complete months and a three-month forecast, based on the materialized daily summary."""
    return forecast.revenue_forecast(daily_sales_summary(spark, data_dir), report_date)


def monthly_revenue_growth(
    spark: SparkSession, data_dir: str, report_date: date = REPORT_DATE
) -> DataFrame:
    """Return month-over-month revenue growth for complete months, flagging those used by the forecast."""
    return forecast.monthly_revenue_growth(
        Extract(spark, data_dir).current(ORDERS), report_date
    )


def product_revenue_forecast(
    spark: SparkSession, data_dir: str, report_date: date = REPORT_DATE
) -> DataFrame:
    """Return the three-month growth forecast for each product."""
    extract = Extract(spark, data_dir)
    tables = extract.current(ORDERS), extract.current(LINE_ITEMS)
    return forecast.product_revenue_forecast(
        *tables, report_date, line_records=extract.records(LINE_ITEMS)
    )


def forecast_backtest(
    spark: SparkSession, data_dir: str, report_date: date = REPORT_DATE
) -> DataFrame:
    """Backtest the forecast from each historical month and return its errors."""
    return forecast.forecast_backtest(
        Extract(spark, data_dir).current(ORDERS), report_date
    )


def customers_as_of(
    spark: SparkSession, data_dir: str, moment: datetime = AS_OF_TIMESTAMP
) -> DataFrame:
    """Return a point-in-time snapshot of customers, with each customer's current membership level."""
    return membership.customers_as_of(
        Extract(spark, data_dir).silver(CUSTOMERS), moment
    )


def revenue_by_tier_at_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly revenue by membership level at the order's first ingestion and by current level."""
    extract = Extract(spark, data_dir)
    return membership.revenue_by_tier_at_order(
        extract.silver(CUSTOMERS), extract.silver(ORDERS)
    )


def membership_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count upgrades and downgrades between membership levels by month."""
    return membership.membership_transitions(Extract(spark, data_dir).silver(CUSTOMERS))


def membership_month_end(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return month-end member counts by membership level."""
    return membership.membership_month_end(Extract(spark, data_dir).silver(CUSTOMERS))


def order_change_feed(
    spark: SparkSession, data_dir: str, since: datetime = PREVIOUS_REFRESH
) -> DataFrame:
    """Return the net inserts and updates to current orders since an earlier refresh."""
    return fulfilment.order_change_feed(Extract(spark, data_dir).silver(ORDERS), since)


def order_status_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize order status transitions and the time spent in each status."""
    return fulfilment.order_status_transitions(Extract(spark, data_dir).silver(ORDERS))


def order_delivery_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return days from order to reported delivery by region and month, with exact percentiles."""
    extract = Extract(spark, data_dir)
    return fulfilment.order_delivery_times(
        extract.current(CUSTOMERS), extract.silver(ORDERS)
    )


def open_order_aging(
    spark: SparkSession, data_dir: str, report_date: date = REPORT_DATE
) -> DataFrame:
    """Return in-progress revenue by status and age to identify stalled orders."""
    return fulfilment.open_order_aging(
        Extract(spark, data_dir).current(ORDERS), report_date
    )


def order_backlog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return end-of-day order counts and revenue for each open status."""
    return fulfilment.order_backlog(Extract(spark, data_dir).silver(ORDERS))


def revenue_as_reported(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return later restatements of each month's revenue caused by late-arriving and corrected orders."""
    return fulfilment.revenue_as_reported(Extract(spark, data_dir).silver(ORDERS))


def region_tier_sales_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return order counts, distinct customers and revenue by quarter, region and level, with all subtotals."""
    extract = Extract(spark, data_dir)
    return sales.region_tier_sales_cube(
        extract.current(CUSTOMERS), extract.current(ORDERS)
    )


def rolling_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a gap-filled daily series of revenue, rolling totals and rolling active customer counts."""
    return sales.rolling_revenue(Extract(spark, data_dir).current(ORDERS))


def top_products_by_region(
    spark: SparkSession, data_dir: str, count: int = 10
) -> DataFrame:
    """Return the top `count` products by revenue for each region and quarter."""
    extract = Extract(spark, data_dir)
    return products.top_products_by_region(
        *map(extract.current, ENTITIES), count, extract.records(LINE_ITEMS)
    )


def product_monthly_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each product's monthly sales, at-risk revenue and discount from list price."""
    extract = Extract(spark, data_dir)
    tables = (
        extract.current(ORDERS),
        extract.current(LINE_ITEMS),
        extract.product_catalog(),
    )
    return products.product_monthly_performance(
        *tables, line_records=extract.records(LINE_ITEMS)
    )


def product_revenue_bridge(
    spark: SparkSession, data_dir: str, report_date: date = REPORT_DATE
) -> DataFrame:
    """Decompose each category's month-over-month revenue change into volume, price, gained and lost products."""
    extract = Extract(spark, data_dir)
    tables = (
        extract.current(ORDERS),
        extract.current(LINE_ITEMS),
        extract.product_catalog(),
    )
    return products.product_revenue_bridge(
        *tables, report_date, line_records=extract.records(LINE_ITEMS)
    )


def customer_lifetime_value(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each customer's lifetime value, purchase span, product variety and rank within their level."""
    extract = Extract(spark, data_dir)
    return buyers.customer_lifetime_value(
        *map(extract.current, ENTITIES), line_records=extract.records(LINE_ITEMS)
    )


def customer_rfm_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each buyer's recency, frequency and monetary value (RFM) from 1 to 5 relative to all other buyers."""
    return buyers.customer_rfm_scores(Extract(spark, data_dir).current(ORDERS))


def cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return retention and cumulative value for monthly first-purchase cohorts."""
    return buyers.cohort_retention(Extract(spark, data_dir).current(ORDERS))


def approx_active_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Materialize daily buyer sketches and estimate active customers over longer periods from the sketches alone."""
    sketches = estimates.daily_buyer_sketches(Extract(spark, data_dir).current(ORDERS))
    return estimates.active_customers(
        _materialize(GoldLayer.scratch(spark).daily_buyer_sketches(), sketches)
    )


def approx_order_value_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and upper percentiles of order value by month and membership level."""
    extract = Extract(spark, data_dir)
    return estimates.order_value_quantiles(
        extract.current(CUSTOMERS), extract.current(ORDERS)
    )
