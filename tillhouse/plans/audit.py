"""Reconcile incrementally built tables against a full recomputation from their inputs."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, isnull, lit, when, xxhash64

from tillhouse.analytics import marts
from tillhouse.domain import ENTITIES
from tillhouse.functions.numbers import coalesce_zero
from tillhouse.operators import cleaning, scd
from tillhouse.operators.frames import union_labelled
from tillhouse.plans.refresh import keyed_rows
from tillhouse.plans.warehouse import Warehouse


def audit_warehouse(warehouse: Warehouse) -> DataFrame:
    """Run `compare_rows` on each silver and gold table against a recomputation from its upstream tables.

    Immediately after a refresh there should be no missing or surplus rows. Any difference means that a table
    was modified outside the pipeline or that the rules have changed since it was loaded.
    """
    gold = warehouse.gold
    customers_df, orders_df, line_items_df = (
        gold.keyed(entity).read() for entity in ENTITIES
    )
    expected = {}
    for entity in ENTITIES:
        silver_table = warehouse.silver.records(entity)
        expected[silver_table] = cleaning.clean(
            warehouse.bronze.records(entity).read(), entity
        )
        expected[gold.keyed(entity)] = keyed_rows(silver_table.read(), entity)
    expected[gold.daily_sales_summary()] = marts.daily_sales_summary(orders_df)
    expected[gold.membership_metrics()] = marts.membership_metrics(
        scd.get_current_versions(customers_df), orders_df, line_items_df
    )
    return union_labelled(
        "dataset",
        {table.name: compare_rows(table.read(), df) for table, df in expected.items()},
    )


def compare_rows(stored_df: DataFrame, expected_df: DataFrame) -> DataFrame:
    """Return one row with the `stored_rows`, `missing_rows` and `surplus_rows` counts, including duplicates.

    A modified row counts as both missing and surplus. Only a 64-bit hash of each row is shuffled.
    """

    def hash_rows(df: DataFrame, sign: int) -> DataFrame:
        # xxhash64 skips nulls, so without the null flags a value could move to a null column undetected.
        row_hash = xxhash64(*stored_df.columns, *map(isnull, stored_df.columns))
        return df.select(row_hash.alias("fingerprint"), lit(sign).alias("sign"))

    count_diff = col("balance")
    return (
        hash_rows(stored_df, 1)
        .union(hash_rows(expected_df, -1))
        .groupBy("fingerprint")
        .agg(count_if(col("sign") > 0).alias("copies"), F.sum("sign").alias("balance"))
        .agg(
            coalesce_zero(F.sum("copies")).alias("stored_rows"),
            coalesce_zero(F.sum(when(count_diff < 0, -count_diff))).alias(
                "missing_rows"
            ),
            coalesce_zero(F.sum(when(count_diff > 0, count_diff))).alias(
                "surplus_rows"
            ),
        )
    )
