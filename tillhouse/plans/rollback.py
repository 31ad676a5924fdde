"""Roll back faulty ingestion runs in a loaded warehouse while preserving later runs."""

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count, when

from tillhouse.domain import CUSTOMERS, ENTITIES, LINEAGE_COLUMNS, Entity
from tillhouse.functions.numbers import coalesce_zero
from tillhouse.operators import scd, sieve
from tillhouse.operators.frames import union_labelled
from tillhouse.operators.joins import lookup
from tillhouse.parallel import parallel_map
from tillhouse.plans.refresh import (
    drain_downstream_streams,
    keyed_rows,
    refresh_aggregates,
)
from tillhouse.plans.warehouse import Warehouse
from tillhouse.scratch import materialize


def roll_back_runs(warehouse: Warehouse, start: datetime, end: datetime) -> DataFrame:
    """Roll back everything ingested from `start` (inclusive) to `end` (exclusive) in every table.

    Bronze, silver and quarantine tables rewrite only the directories containing affected rows, and keyed tables are
    patched for the affected keys. Rolled-back files remain marked as ingested and are never reprocessed, so corrected
    files must be delivered under new names. Run this between refreshes. The operation is idempotent; rerun it if it is
    interrupted.

    Returns:
        One row per `entity` and `record_key` with silver rows deleted by this call, containing `withdrawn_rows`,
        `remaining_rows`, the current record's lineage and an `outcome`: `kept` if the current record was ingested
        after the period, `restored` if an earlier record is current again, or `removed` if no record remains.
    """
    if start >= end:
        raise ValueError(f"the period from {start} to {end} is empty")
    entities = [
        entity for entity in ENTITIES if warehouse.bronze.records(entity).exists()
    ]
    if not entities:
        raise FileNotFoundError("the warehouse has no tables yet")
    in_rollback_window = (col("_ingested_at") >= start) & (col("_ingested_at") < end)

    def roll_back(entity: Entity) -> tuple[str, DataFrame]:
        return entity.name, _get_rollback_outcomes(
            warehouse,
            entity,
            _roll_back_entity(warehouse, entity, in_rollback_window),
            end,
        )

    reports = dict(parallel_map(warehouse.spark, roll_back, entities))
    refresh_aggregates(warehouse.gold)
    return union_labelled("entity", reports)


def _roll_back_entity(
    warehouse: Warehouse, entity: Entity, in_rollback_window: Column
) -> DataFrame:
    """Delete matching rows from the entity's tables and return the `withdrawn_rows` count per key."""
    drain_downstream_streams(warehouse, entity)
    silver = warehouse.silver.records(entity)
    counts = (
        silver.read()
        .filter(in_rollback_window)
        .groupBy(entity.key)
        .agg(count("*").alias("withdrawn_rows"))
    )
    deleted_counts = materialize(counts, "withdrawn")
    # Update gold first: a retry can identify the affected keys only while their rows are still in silver.
    if not deleted_counts.isEmpty():
        keys = deleted_counts.select(entity.key)
        remaining = lookup(
            sieve.filter_possible_matches(
                silver.read().filter(~in_rollback_window), keys
            ),
            keys,
            [entity.key],
            "inner",
        )
        warehouse.gold.keyed(entity).replace(keys, keyed_rows(remaining, entity))
    record_tables = [
        silver,
        warehouse.silver.quarantine(entity),
        warehouse.bronze.records(entity),
    ]
    parallel_map(
        warehouse.spark, lambda table: table.delete(in_rollback_window), record_tables
    )
    return deleted_counts


def _get_rollback_outcomes(
    warehouse: Warehouse, entity: Entity, deleted_counts: DataFrame, end: datetime
) -> DataFrame:
    """Return the post-rollback state of each affected key. All join inputs have one row per key."""
    keys = deleted_counts.select(entity.key)
    silver_df = sieve.filter_possible_matches(
        warehouse.silver.records(entity).read(), keys
    )
    remaining_counts = silver_df.groupBy(entity.key).agg(
        count("*").alias("remaining_rows")
    )
    gold_df = sieve.filter_possible_matches(warehouse.gold.keyed(entity).read(), keys)
    current_df = scd.get_current_versions(gold_df) if entity is CUSTOMERS else gold_df
    ingested_at = col("_ingested_at")
    outcome = (
        when(ingested_at.isNull(), "removed")
        .when(ingested_at >= end, "kept")
        .otherwise("restored")
    )
    return (
        deleted_counts.join(remaining_counts, entity.key, "left")
        .join(current_df, entity.key, "left")
        .select(
            col(entity.key).alias("record_key"),
            "withdrawn_rows",
            coalesce_zero("remaining_rows").alias("remaining_rows"),
            outcome.alias("outcome"),
            *LINEAGE_COLUMNS,
        )
    )
