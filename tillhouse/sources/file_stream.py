"""File sources for Structured Streaming."""

import re
import uuid
from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader
from pyspark.sql.types import StructType

from tillhouse.session import with_settings

_MAX_PARTITION_BYTES_KEY = "spark.sql.files.maxPartitionBytes"

# Rows take about 20x their Parquet size in memory, and a task that selects the latest rows sorts its entire split.
MAX_PARQUET_SPLIT_BYTES = 16 * 2**20


@dataclass(frozen=True)
class BatchSize:
    """Input limit per micro-batch. Set at most one of the two fields; the default is unlimited."""

    max_files: int | None = None
    max_bytes: int | None = None


UNLIMITED_BATCH_SIZE = BatchSize()


def file_stream(
    spark: SparkSession, batch_size: BatchSize = UNLIMITED_BATCH_SIZE
) -> DataStreamReader:
    """Return a stream reader that processes each file once, regardless of its age.

    By default, Spark silently ignores files that are over a week older than the latest one it has seen.
    """
    limits = {
        "maxFilesPerTrigger": batch_size.max_files,
        "maxBytesPerTrigger": batch_size.max_bytes,
    }
    limit_options = {
        option: limit for option, limit in limits.items() if limit is not None
    }
    return spark.readStream.options(maxFileAge="36500d", **limit_options)


def no_file_packing_settings(spark: SparkSession) -> dict[str, str]:
    """Return settings that prevent a scan from packing multiple files into one partition."""
    return {"spark.sql.files.openCostInBytes": spark.conf.get(_MAX_PARTITION_BYTES_KEY)}


def parquet_stream(
    spark: SparkSession,
    path: str,
    schema: StructType | str,
    batch_size: BatchSize = UNLIMITED_BATCH_SIZE,
    settings: Mapping[str, str] | None = None,
) -> DataFrame:
    """Stream Parquet files using `file_stream` with a capped split size. `settings` apply only to this scan."""
    split_bytes = min(
        _parse_byte_size(spark.conf.get(_MAX_PARTITION_BYTES_KEY)),
        MAX_PARQUET_SPLIT_BYTES,
    )
    scan_session = with_settings(
        spark, {_MAX_PARTITION_BYTES_KEY: str(split_bytes), **(settings or {})}
    )
    # Pass the stream back to the caller's session through a global temp view, so its listeners see the queries.
    view_name = f"stream_{uuid.uuid4().hex}"
    file_stream(scan_session, batch_size).schema(schema).parquet(
        path
    ).createGlobalTempView(view_name)
    try:
        return spark.readStream.table(
            f"{spark.conf.get('spark.sql.globalTempDatabase')}.{view_name}"
        )
    finally:
        spark.catalog.dropGlobalTempView(view_name)


def _parse_byte_size(size: str) -> int:
    """Convert a Spark size string, such as `128m`, to bytes."""
    number, unit = re.fullmatch(r"(\d+)([kmgtp]?)b?", size.strip().lower()).groups()
    return int(number) * 1024 ** ["", *"kmgtp"].index(unit)
