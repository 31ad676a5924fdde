"""Daily revenue forecasts per region, using a linear trend with weekday fixed effects.

All regions share the same training dates, so least squares has a closed-form solution in eight sums: the revenue for
each weekday, and the revenue weighted by each day's offset from the mean date of its weekday. Days without orders
contribute nothing to these sums, so they count as zero revenue without gap filling.
"""

from datetime import date
from statistics import fmean

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    date_add,
    datediff,
    explode,
    get,
    lit,
    pmod,
    sequence,
    when,
)

from tillhouse.functions.categories import coalesce_unknown
from tillhouse.functions.measures import sum_columns
from tillhouse.functions.numbers import coalesce_zero

_DAYS_PER_WEEK = 7


def regional_revenue_model(
    customers: DataFrame,
    orders: DataFrame,
    report_date: date,
    training_days: int = 365,
    forecast_days: int = 28,
) -> DataFrame:
    """Forecast daily revenue from `report_date` for each region with orders in the preceding `training_days`."""
    if training_days <= _DAYS_PER_WEEK:
        raise ValueError("a trend needs more than a week of training days")
    # Days are offsets from the report date, and the weekday index is the offset modulo seven.
    days_by_weekday = [
        [day for day in range(-training_days, 0) if day % _DAYS_PER_WEEK == weekday]
        for weekday in range(_DAYS_PER_WEEK)
    ]
    mean_days = [fmean(days) for days in days_by_weekday]
    sum_of_squares = sum(
        (day - mean_day) ** 2
        for days, mean_day in zip(days_by_weekday, mean_days, strict=True)
        for day in days
    )

    weekday = pmod("day", lit(_DAYS_PER_WEEK))
    day_deviation = col("day") - get(lit(mean_days), weekday)
    weekday_columns = [f"weekday_{i}" for i in range(_DAYS_PER_WEEK)]
    buyer_sums = (
        orders.withColumn("day", datediff("order_date", lit(report_date)))
        .filter(col("day").between(-training_days, -1))
        .groupBy("customer_id")
        .agg(
            F.sum(col("total_amount") * day_deviation.cast("decimal(8,1)")).alias(
                "moment"
            ),
            *(
                F.sum(when(weekday == i, col("total_amount"))).alias(name)
                for i, name in enumerate(weekday_columns)
            ),
        )
    )
    weekday_means = (
        coalesce_zero(name).cast("double") / len(days)
        for name, days in zip(weekday_columns, days_by_weekday, strict=True)
    )
    slope = col("moment").cast("double") / sum_of_squares
    return (
        buyer_sums.join(
            customers.select("customer_id", "region"), "customer_id", "left"
        )
        .groupBy(coalesce_unknown("region"))
        .agg(*sum_columns("moment", *weekday_columns))
        .withColumn("day", explode(sequence(lit(0), lit(forecast_days - 1))))
        .select(
            "region",
            date_add(lit(report_date), "day").alias("forecast_date"),
            (get(array(*weekday_means), weekday) + slope * day_deviation).alias(
                "predicted_revenue"
            ),
            slope.alias("daily_slope"),
        )
    )
