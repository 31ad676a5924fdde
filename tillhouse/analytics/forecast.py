"""Revenue forecasts based on compounding recent month-over-month growth.

A series has one row per complete month with revenue. Growth is measured against the previous row, even if
months are missing in between. A row is recent if it has a previous row and falls in the last five calendar
months of its series. The forecast compounds the mean revenue of the recent rows by their mean growth rate,
which excludes rows whose previous revenue is zero.

All windows in this module operate on data aggregated to one row per month and series.
"""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    avg,
    col,
    count,
    explode,
    lag,
    lit,
    sequence,
)

from tillhouse.analytics.products import lines_with_orders
from tillhouse.functions.dates import month_index, month_start
from tillhouse.functions.numbers import LINE_REVENUE, REVENUE, safe_divide

HORIZON_MONTHS = 3
_LOOKBACK_MONTHS = 4


def compound_growth(base: Column, factor: Column, periods: Column) -> Column:
    """Compound `base` by `factor` (1 + growth rate) over `periods`, without rounding."""
    return base * F.pow(factor, periods)


def complete_months(
    sales_df: DataFrame,
    amount_col: str,
    report_date: date,
    series_cols: Sequence[str] = (),
) -> DataFrame:
    """Aggregate `revenue` by order `month`, including only months before the report date's month."""
    return (
        sales_df.filter(col("order_date") < report_date.replace(day=1))
        .groupBy(*series_cols, month_start("order_date").alias("month"))
        .agg(F.sum(amount_col).cast(LINE_REVENUE).alias("revenue"))
    )


def with_growth(monthly_df: DataFrame, series_cols: Sequence[str] = ()) -> DataFrame:
    """Add `prev_revenue`, the `growth_rate` and `growth_factor` relative to it, and an `is_recent` flag."""
    series_window = Window.partitionBy(*series_cols)
    prev_revenue = lag("revenue").over(series_window.orderBy("month"))
    first_recent_month = add_months(
        F.max("month").over(series_window), -_LOOKBACK_MONTHS
    )
    return monthly_df.withColumns(
        {
            "prev_revenue": prev_revenue,
            "growth_rate": safe_divide(col("revenue") - prev_revenue, prev_revenue),
            "growth_factor": safe_divide(col("revenue"), prev_revenue),
            "is_recent": prev_revenue.isNotNull()
            & (col("month") >= first_recent_month),
        }
    )


def recent_growth(monthly_df: DataFrame, series_cols: Sequence[str] = ()) -> DataFrame:
    """Return the mean `growth_factor`, `last_month` and `avg_revenue` over the recent months of each series."""
    return (
        with_growth(monthly_df, series_cols)
        .filter("is_recent")
        .groupBy(*series_cols)
        .agg(
            avg("growth_factor").alias("growth_factor"),
            F.max("month").alias("last_month"),
            safe_divide(F.sum("revenue"), count("*")).alias("avg_revenue"),
        )
    )


def project_revenue(trends_df: DataFrame, horizon: int = HORIZON_MONTHS) -> DataFrame:
    """Explode each `recent_growth` row into horizons 1 to `horizon`, adding `month` and `forecast_revenue`."""
    horizons_df = trends_df.withColumn(
        "horizon", explode(sequence(lit(1), lit(horizon)))
    )
    forecast_revenue = compound_growth(
        col("avg_revenue"), col("growth_factor"), col("horizon")
    )
    return horizons_df.withColumns(
        {
            "month": add_months("last_month", "horizon"),
            "forecast_revenue": forecast_revenue,
        }
    )


def revenue_forecast(
    daily_df: DataFrame, report_date: date, horizon: int = HORIZON_MONTHS
) -> DataFrame:
    """Return actual revenue for complete months in the daily summary, followed by the monthly forecast.

    With fewer than two months of history, the forecast rows have a null month and revenue.
    """
    monthly_df = complete_months(daily_df, "total_revenue", report_date)
    actual_df = monthly_df.select(
        "month", col("revenue").cast("double"), lit("Actual").alias("series_type")
    )
    forecast_df = project_revenue(recent_growth(monthly_df), horizon).select(
        "month",
        F.round("forecast_revenue", 2).alias("revenue"),
        lit("Forecast").alias("series_type"),
    )
    return actual_df.unionByName(forecast_df).orderBy("month")


def monthly_revenue_growth(orders: DataFrame, report_date: date) -> DataFrame:
    """Return each complete month's revenue, previous revenue and the growth rate underlying the forecast."""
    monthly_df = complete_months(orders, "total_amount", report_date)
    return with_growth(
        monthly_df.withColumn("revenue", col("revenue").cast(REVENUE))
    ).drop("growth_factor")


def product_revenue_forecast(
    orders: DataFrame,
    lines: DataFrame,
    report_date: date,
    horizon: int = HORIZON_MONTHS,
    line_records: DataFrame | None = None,
) -> DataFrame:
    """Forecast unrounded revenue for each product with a growth rate, starting after its last complete sales month."""
    sales_df = lines_with_orders(
        lines, orders.select("order_id", "order_date"), line_records
    )
    monthly_df = complete_months(sales_df, "line_total", report_date, ["product_name"])
    trends_df = recent_growth(monthly_df, ["product_name"]).filter(
        col("growth_factor").isNotNull()
    )
    return project_revenue(trends_df, horizon).select(
        "product_name",
        "horizon",
        "month",
        col("avg_revenue").alias("base_revenue"),
        "growth_factor",
        "forecast_revenue",
    )


def forecast_backtest(
    orders: DataFrame, report_date: date, horizon: int = HORIZON_MONTHS
) -> DataFrame:
    """Run a rolling-origin backtest, comparing the forecast from each past month with actual revenue."""
    monthly_df = complete_months(orders, "total_amount", report_date)
    trailing_window = Window.orderBy(month_index("month")).rangeBetween(
        -_LOOKBACK_MONTHS, 0
    )
    trends_df = (
        with_growth(monthly_df)
        .filter(col("prev_revenue").isNotNull())
        .select(
            avg("growth_factor").over(trailing_window).alias("growth_factor"),
            col("month").alias("last_month"),
            safe_divide(
                F.sum("revenue").over(trailing_window), count("*").over(trailing_window)
            ).alias("avg_revenue"),
        )
        .filter(col("growth_factor").isNotNull())
    )
    return (
        project_revenue(trends_df, horizon)
        .join(monthly_df, "month")
        .select(
            col("last_month").alias("origin_month"),
            "horizon",
            col("month").alias("target_month"),
            "forecast_revenue",
            col("revenue").cast("double").alias("actual_revenue"),
            safe_divide(col("forecast_revenue"), col("revenue")).alias(
                "forecast_ratio"
            ),
        )
    )
