"""Append-only streaming jobs."""

from functools import partial

from pyspark.sql import DataFrame

from tillhouse.domain import Entity
from tillhouse.operators import evolution, parsing, scd
from tillhouse.operators.frames import cached, rebalance_scan
from tillhouse.operators.joins import as_of_join
from tillhouse.operators.patches import filter_by_changed_keys
from tillhouse.operators.timelines import needs_slicing
from tillhouse.sources.tables import Batch, Table
from tillhouse.streaming.runner import BatchListener, run_available_batches, log_batch


def append_stream(
    stream: DataFrame,
    table: Table,
    on_stored: BatchListener = log_batch,
    *,
    ranged: bool = False
) -> None:
    """Append the stream's new rows, clustering each micro-batch by the table's clustering columns.

    Set `ranged` if the rows come, unshuffled, from a table with the same leading clustering column.
    """

    def cache_and_append(batch_df: DataFrame, batch: Batch) -> None:
        with cached(batch_df):
            table.append(batch_df, batch)

    # Clustering samples the rows first, so cache the batch to avoid scanning its files twice.
    write_batch = (
        cache_and_append
        if table.cluster_by and not ranged
        else partial(table.append, ranged=ranged)
    )
    run_available_batches(stream, table, write_batch, on_stored)


def ingest(
    raw_lines: DataFrame,
    entity: Entity,
    bronze: Table,
    on_stored: BatchListener = log_batch,
) -> None:
    """Append a stream of raw JSON lines to bronze without validation, adding a column for each new field.

    A stream's schema is fixed when it starts, so parsing is deferred until each batch is written.
    """
    lineage_columns = [name for name in raw_lines.columns if name != "json_line"]
    columns = [
        *entity.fields,
        parsing.RESCUED_DATA,
        *lineage_columns,
        parsing.EXTRA_FIELDS,
    ]

    def write_batch(batch_df: DataFrame, batch: Batch) -> None:
        if bronze.is_repeat(batch):
            return
        with cached(
            parsing.parse_lines(rebalance_scan(batch_df), entity).select(*columns)
        ) as parsed:
            extra_fields = evolution.discover_fields(
                parsed, evolution.added_fields(bronze.schema())
            )
            bronze.append(evolution.widen(parsed, extra_fields), batch)

    run_available_batches(
        raw_lines.filter(~parsing.is_blank()), bronze, write_batch, on_stored
    )


def enrich_orders(
    changes: DataFrame,
    dimension: DataFrame,
    table: Table,
    on_stored: BatchListener = log_batch,
) -> None:
    """Append each silver order row, enriched with the buyer's membership level and region as of ingestion time.

    Rows with no matching customer version at that time are kept, with null customer attributes.
    """
    facts = changes.select(
        "order_id", "customer_id", "total_amount", "status", "_ingested_at"
    )
    versions = dimension.withColumn("version_start", dimension[scd.START_AT])
    dimension_columns = ["membership_level", "region", "version_start"]

    def write_batch(batch_df: DataFrame, batch: Batch) -> None:
        with cached(batch_df), cached(
            filter_by_changed_keys(versions, batch_df, ["customer_id"])
        ) as buyer_versions:
            use_slicing = needs_slicing(buyer_versions, scd.START_AT)
            table.append(
                as_of_join(
                    batch_df,
                    buyer_versions,
                    ["customer_id"],
                    "_ingested_at",
                    dimension_columns,
                    long=use_slicing,
                ),
                batch,
            )

    run_available_batches(facts, table, write_batch, on_stored)
