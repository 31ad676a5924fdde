"""Streaming jobs that monitor the source feeds for data quality issues."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, floor, lit, struct

from tillhouse.domain import ORDERS, Entity
from tillhouse.functions.categories import first_match, translate
from tillhouse.functions.dates import (
    MICROS_PER_HOUR,
    MICROS_PER_SECOND,
    micros_between,
    to_utc_date,
)
from tillhouse.functions.numbers import coalesce_zero
from tillhouse.operators import cleaning
from tillhouse.operators.frames import cached, union_all
from tillhouse.operators.parsing import RESCUED_DATA
from tillhouse.operators.timelines import annotate, needs_slicing, aggregate_preceding
from tillhouse.parallel import parallel_map
from tillhouse.sources.tables import Batch, Table
from tillhouse.streaming.runner import (
    BatchListener,
    run_available_batches,
    log_batch,
    state_table,
)
from tillhouse.streaming.upserts import maintain_current, maintain_derived

# Position of each status in the order lifecycle.
_STATUS_RANKS = {
    "Pending": 1,
    "Processing": 2,
    "Shipped": 3,
    "Delivered": 4,
    "Cancelled": 5,
    "Returned": 5,
}


def status_regressions(versions: DataFrame) -> DataFrame:
    """Return order versions ranked below the order's highest prior status, and when that status was first reached.

    Versions with an unknown status are ignored.
    """
    ranked = versions.withColumn(
        "stage", translate(col("status"), _STATUS_RANKS)
    ).filter(col("stage").isNotNull())
    stage_desc_key = struct(
        (-col("stage")).alias("minus_stage"), "_ingested_at", "status"
    )
    window_aggs = {"reached": aggregate_preceding(F.min, stage_desc_key)}
    return (
        annotate(
            ranked,
            ["order_id"],
            ["_ingested_at"],
            window_aggs,
            long=needs_slicing(versions),
        )
        .filter(col("stage") < -col("reached.minus_stage"))
        .select(
            "order_id",
            "_ingested_at",
            "status",
            "_source_file",
            col("reached.status").alias("reached_status"),
            col("reached._ingested_at").alias("reached_at"),
        )
    )


def maintain_status_regressions(
    changes: DataFrame, table: Table, on_stored: BatchListener = log_batch
) -> None:
    """Incrementally maintain `status_regressions` from a stream of silver order rows."""
    order_versions = changes.select(ORDERS.key, *ORDERS.precedence)
    maintain_derived(
        order_versions,
        table,
        [ORDERS.key],
        ORDERS.precedence,
        status_regressions,
        on_stored,
    )


def maintain_latest_by_source_and_ingest(
    changes: DataFrame, sequence: str, by_source: Table, by_ingest: Table
) -> None:
    """Upsert each order's latest record into two tables: by the source's `sequence` column and by ingestion time."""
    precedence_by_table = {
        by_source: list(dict.fromkeys([sequence, *ORDERS.precedence])),
        by_ingest: ORDERS.precedence,
    }

    def upsert_latest(table: Table) -> None:
        maintain_current(
            changes.select(ORDERS.key, *precedence_by_table[table]),
            table,
            [ORDERS.key],
            precedence_by_table[table],
        )

    parallel_map(by_source.spark, upsert_latest, precedence_by_table)


def flag_late_changes(
    by_source: DataFrame, by_ingest: DataFrame, sequence: str
) -> DataFrame:
    """Return each order's latest state by source time, flagged if it differs from the latest by ingestion time."""
    state = struct(*ORDERS.attributes)
    return by_source.join(
        by_ingest.select(ORDERS.key, state.alias("by_ingest")), ORDERS.key
    ).select(
        *ORDERS.fields,
        sequence,
        (state != col("by_ingest")).alias("differs_from_current")
    )


def maintain_order_line_match(
    order_changes: DataFrame,
    line_changes: DataFrame,
    table: Table,
    on_stored: BatchListener = log_batch,
    on_time_hours: int = 36,
) -> None:
    """Track when each order's header and line items first arrived, and whether the gap is within `on_time_hours`.

    A stream-stream join would pair every header with every line item, and needs a watermark to emit unmatched
    rows. Instead, both streams are aggregated into one row per order, which is updated when the other side arrives.
    """
    line_key = ["order_id", "line_item_id"]
    seen_lines = state_table(table, "lines", ["order_id"])
    first_seen_aggs = [
        F.min(name).alias(name) for name in ("order_seen_at", "lines_seen_at")
    ]

    def compute_match_state(arrivals: DataFrame) -> DataFrame:
        gap_micros = F.abs(micros_between("order_seen_at", "lines_seen_at"))
        match_rules = [
            (col("order_seen_at").isNull(), "no_order"),
            (col("lines_seen_at").isNull(), "no_lines"),
            (gap_micros <= on_time_hours * MICROS_PER_HOUR, "on_time"),
        ]
        return (
            arrivals.groupBy("order_id")
            .agg(
                *first_seen_aggs, coalesce_zero(F.sum("line_count")).alias("line_count")
            )
            .withColumn("match_state", first_match(match_rules, "late"))
        )

    def write_batch(batch_df: DataFrame, batch: Batch) -> None:
        with cached(batch_df.groupBy(*line_key).agg(*first_seen_aggs)) as arrivals:
            lines = arrivals.filter(col("line_item_id").isNotNull()).select(*line_key)
            with cached(
                lines.join(seen_lines.matching(lines, line_key), line_key, "left_anti")
            ) as new_lines:
                line_counts = new_lines.select(
                    "order_id", lit(1).cast("long").alias("line_count")
                )
                updates = union_all(
                    [arrivals.drop("line_item_id"), line_counts], fill_missing=True
                )
                table.merge(updates, ["order_id"], compute_match_state, batch)
                seen_lines.replace(new_lines, new_lines, batch)

    header_arrivals = order_changes.select(
        "order_id", col("_ingested_at").alias("order_seen_at")
    )
    line_arrivals = line_changes.select(
        *line_key, col("_ingested_at").alias("lines_seen_at")
    )
    run_available_batches(
        union_all([header_arrivals, line_arrivals], fill_missing=True),
        table,
        write_batch,
        on_stored,
    )


def maintain_ingest_monitor(
    bronze_streams: Mapping[Entity, DataFrame],
    table: Table,
    on_stored: BatchListener = log_batch,
    late_hours: int = 48,
) -> None:
    """Track volume, rescued and rejected record counts, and ingestion delay per bronze stream and UTC source date.

    The state is only one row per entity and day, so this uses Spark's built-in streaming aggregation.
    """
    record_metrics = union_all(
        stream.select(
            lit(entity.name).alias("entity"),
            "_file_modified_at",
            col(RESCUED_DATA).isNotNull().alias("is_rescued"),
            cleaning.is_valid(entity).alias("is_valid"),
            micros_between("_file_modified_at", "_ingested_at").alias("delay"),
        )
        for entity, stream in bronze_streams.items()
    )
    daily_metrics = record_metrics.groupBy(
        "entity", to_utc_date("_file_modified_at").alias("source_day")
    ).agg(
        count("*").alias("record_count"),
        count_if("is_rescued").alias("rescued_count"),
        count_if(~col("is_valid")).alias("rejected_count"),
        count_if(col("delay") > late_hours * MICROS_PER_HOUR).alias("late_count"),
        floor(F.max("delay") / MICROS_PER_SECOND).alias("max_delay_seconds"),
    )

    def write_batch(batch_df: DataFrame, _: Batch) -> None:
        # Rewrite a replayed batch instead of skipping it: Spark only commits the state when the batch is evaluated.
        with cached(batch_df):
            table.overwrite(batch_df)

    run_available_batches(
        daily_metrics, table, write_batch, on_stored, output_mode="complete"
    )
