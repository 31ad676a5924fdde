"""Helpers for writing a stream to a table with the `availableNow` trigger."""

import logging
from collections.abc import Callable, Iterator
from contextlib import ExitStack, contextmanager

from pyspark.sql import DataFrame

from tillhouse.operators.frames import empty_dataframe
from tillhouse.sources.filesystem import FileSystem
from tillhouse.sources.tables import Batch, Table

_log = logging.getLogger(__name__)

_WRITER = "stream"
_PARTITION_SETTINGS = (
    "spark.sql.shuffle.partitions",
    "spark.sql.adaptive.coalescePartitions.initialPartitionNum",
)

# Called after a batch is written to the table, before it is committed to the checkpoint. Raising stops the query.
BatchListener = Callable[[Table, Batch], None]


def log_batch(table: Table, batch: Batch) -> None:
    """Log that a batch was written. This is the default `BatchListener`."""
    _log.info("%s: stored batch %d", table.name, batch.number)


def run_available_batches(
    stream: DataFrame,
    target: Table,
    write_batch: Callable[[DataFrame, Batch], None],
    on_stored: BatchListener = log_batch,
    output_mode: str = "append",
) -> None:
    """Pass each currently available micro-batch to `write_batch`, which writes it to `target`.

    On restart, Spark replays the uncommitted batch with the same batch ID, and tables that already committed
    it skip it. The checkpoint is stored in the target's directory so that the two move together. If the source
    has never had any files, an empty target table is created.

    Raises:
        FileNotFoundError: The target has committed batches but no checkpoint. Batch IDs would restart from
            zero, and the target would mistake new batches for replays.
    """
    checkpoint = f"{target.folder}/_checkpoint"
    if not FileSystem(target.spark, checkpoint).exists(checkpoint) and target.is_repeat(
        Batch(_WRITER, 0)
    ):
        raise FileNotFoundError(
            f"{checkpoint} is gone; restore it, or fill a new table from the start"
        )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        batch = Batch(_WRITER, batch_id)
        with _scale_shuffle_partitions(batch_df):
            write_batch(batch_df, batch)
        on_stored(target, batch)

    query = (
        stream.writeStream.foreachBatch(process_batch)
        .outputMode(output_mode)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    try:
        query.awaitTermination()
    finally:
        query.stop()
    if not target.exists():
        write_batch(
            empty_dataframe(stream.sparkSession, stream.schema), Batch(_WRITER, -1)
        )


@contextmanager
def _scale_shuffle_partitions(rows: DataFrame) -> Iterator[None]:
    """Temporarily use at least one shuffle partition per input partition, so task size does not grow with batch size.

    This only affects the stream's cloned session. Adaptive query execution coalesces small partitions.
    """
    conf = rows.sparkSession.conf
    input_partitions = rows.rdd.getNumPartitions()
    with ExitStack() as stack:
        for key in _PARTITION_SETTINGS:
            if (original_value := conf.get(key)) and int(
                original_value
            ) < input_partitions:
                stack.callback(conf.set, key, original_value)
                conf.set(key, input_partitions)
        yield


def state_table(target: Table, name: str, cluster_by: list[str]) -> Table:
    """Return a state table for the job that writes to `target`.

    A job must write derived tables before updating the state they depend on. A batch replayed after a
    restart then sees the original state for every table that has not yet committed that batch.
    """
    return Table(target.spark, f"{target.folder}/state-{name}", cluster_by)
