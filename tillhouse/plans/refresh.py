"""Refresh the warehouse in one triggered run, from landing files to gold aggregates.

landing/customers  -> bronze_customers  -> silver_customers  -> dim_customers      -> membership_metrics
landing/orders     -> bronze_orders     -> silver_orders     -> orders_current     -> both aggregates
landing/line_items -> bronze_line_items -> silver_line_items -> line_items_current -> membership_metrics
"""

from collections.abc import Mapping, Sequence
from functools import partial

from pyspark.sql import DataFrame

from tillhouse.analytics import marts
from tillhouse.domain import CUSTOMERS, ENTITIES, LINE_ITEMS, ORDERS, Entity
from tillhouse.operators import cleaning, scd
from tillhouse.parallel import parallel_map
from tillhouse.plans.restatement import apply_order_changes
from tillhouse.plans.warehouse import INPUTS, GoldLayer, SilverLayer, Warehouse
from tillhouse.sources.file_stream import UNLIMITED_BATCH_SIZE, BatchSize
from tillhouse.sources.landing import LandingZone
from tillhouse.sources.tables import Batch, Table
from tillhouse.streaming.appends import append_stream, ingest
from tillhouse.streaming.runner import BatchListener, run_available_batches, log_batch
from tillhouse.streaming.upserts import maintain_current, maintain_history


def refresh(
    landing: LandingZone,
    warehouse: Warehouse,
    *,
    entities: Sequence[Entity] = ENTITIES,
    batch_size: BatchSize = UNLIMITED_BATCH_SIZE,
    on_stored: BatchListener = log_batch,
) -> None:
    """Process the files that have landed since the last refresh through all layers, then stop.

    A run with no new files is a no-op. An interrupted run is completed by the next one.

    Args:
        landing: Landing zone containing the source files.
        warehouse: The bronze, silver and gold namespaces. Missing tables are created.
        entities: Entities to refresh in parallel.
        batch_size: Splits a large backlog into micro-batches, each of which is written before the next starts.
        on_stored: Callback invoked after each micro-batch is written.
    """

    def refresh_entity(entity: Entity) -> None:
        ingest(
            landing.stream_lines(entity, batch_size),
            entity,
            warehouse.bronze.records(entity),
            on_stored,
        )
        propagate(warehouse, entity, batch_size, on_stored)

    parallel_map(warehouse.spark, refresh_entity, entities)
    refresh_aggregates(warehouse.gold)


def propagate(
    warehouse: Warehouse,
    entity: Entity,
    batch_size: BatchSize = UNLIMITED_BATCH_SIZE,
    on_stored: BatchListener = log_batch,
) -> None:
    """Clean the entity's new bronze records, append them to silver, and merge them into its keyed table."""
    bronze = warehouse.bronze.records(entity)
    silver = warehouse.silver.records(entity)
    append_stream(
        cleaning.clean(bronze.read_stream(batch_size), entity),
        silver,
        on_stored,
        ranged=True,
    )
    apply_changes(silver.read_stream(batch_size), entity, warehouse.gold, on_stored)


def drain_downstream_streams(warehouse: Warehouse, entity: Entity) -> None:
    """Run all streams that read the entity's bronze and silver tables to completion, including the quarantine stream.

    The streams will not re-read the files appended so far, so those rows can then be safely corrected in place.
    """
    records = {entity: warehouse.bronze.records(entity).read_stream()}
    consumers = [
        partial(propagate, warehouse, entity),
        partial(quarantine_rejects, warehouse.silver, records),
    ]
    parallel_map(warehouse.spark, lambda consumer: consumer(), consumers)


def apply_changes(
    changes: DataFrame,
    entity: Entity,
    gold: GoldLayer,
    on_stored: BatchListener = log_batch,
) -> None:
    """Merge a silver stream into its keyed table: SCD Type 2 for customers, SCD Type 1 for other entities.

    Order changes also restate the affected dates in the daily summary. If a batch has more rows than the stored orders,
    the summary is instead left for `refresh_aggregates` to recompute in full.
    """

    def upsert_orders(batch_df: DataFrame, batch: Batch) -> None:
        if not gold.keyed(ORDERS).merge_if_bulk(
            batch_df, [ORDERS.key], partial(keyed_rows, entity=ORDERS), batch
        ):
            apply_order_changes(gold, batch_df, batch)

    if entity is ORDERS:
        run_available_batches(changes, gold.keyed(entity), upsert_orders, on_stored)
    else:
        merge_stream = maintain_history if entity is CUSTOMERS else maintain_current
        merge_stream(
            changes, gold.keyed(entity), [entity.key], entity.precedence, on_stored
        )


def refresh_aggregates(gold: GoldLayer) -> None:
    """Recompute each stale gold aggregate whose input tables all exist."""

    def compute_membership_metrics(
        dim_customers: DataFrame, orders: DataFrame, line_items: DataFrame
    ) -> DataFrame:
        return marts.membership_metrics(
            scd.get_current_versions(dim_customers), orders, line_items
        )

    aggregates = {
        gold.daily_sales_summary(): (marts.daily_sales_summary, [ORDERS]),
        gold.membership_metrics(): (
            compute_membership_metrics,
            [CUSTOMERS, ORDERS, LINE_ITEMS],
        ),
    }

    def recompute_if_stale(table: Table) -> None:
        compute, entities = aggregates[table]
        inputs = [gold.keyed(entity) for entity in entities]
        versions = [source.version() for source in inputs]
        inputs_batch = Batch(INPUTS, sum(versions))
        if all(versions) and not table.is_repeat(inputs_batch):
            table.overwrite(
                compute(*(source.read() for source in inputs)), inputs_batch
            )

    parallel_map(gold.namespace.spark, recompute_if_stale, aggregates)


def backfill(
    warehouse: Warehouse, records: Mapping[Entity, DataFrame], batch_id: int = 0
) -> None:
    """Append externally ingested records to bronze for the next refresh to process.

    Each `batch_id` is appended only once, so a failed backfill is safe to retry. Batch IDs must increase.
    """
    batch = Batch("backfill", batch_id)
    parallel_map(
        warehouse.spark,
        lambda entity: warehouse.bronze.records(entity).append(records[entity], batch),
        records,
    )


def keyed_rows(silver: DataFrame, entity: Entity) -> DataFrame:
    """Compute the contents of the entity's keyed table from the given silver rows."""
    apply_scd = scd.history if entity is CUSTOMERS else scd.latest
    return cleaning.recompute_derived_columns(
        apply_scd(silver, [entity.key], entity.precedence), entity
    )


def rebuild_gold(gold: GoldLayer, silver: Mapping[Entity, DataFrame]) -> None:
    """Rebuild the keyed tables and aggregates in a single batch pass over all silver rows."""

    def rebuild_keyed_table(entity: Entity) -> None:
        gold.keyed(entity).overwrite(
            keyed_rows(silver[entity], entity), keys=[entity.key]
        )

    parallel_map(gold.namespace.spark, rebuild_keyed_table, silver)
    refresh_aggregates(gold)


def quarantine_rejects(
    silver: SilverLayer, records: Mapping[Entity, DataFrame]
) -> None:
    """Append invalid records from the bronze streams to the quarantine tables."""

    def quarantine(entity: Entity) -> None:
        append_stream(
            cleaning.get_rejected_records(records[entity], entity),
            silver.quarantine(entity),
        )

    parallel_map(silver.namespace.spark, quarantine, records)
