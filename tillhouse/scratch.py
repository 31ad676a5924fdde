"""Scratch storage that is shared by all executors and survives executor loss."""

import functools
import tempfile
import uuid
from pathlib import Path
from weakref import WeakKeyDictionary

from pyspark.sql import DataFrame, SparkSession

from tillhouse.sources.filesystem import FileSystem

_CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"

# Maps each DataFrame returned by `materialize` to its directory. `release` only ever deletes these paths.
_MATERIALIZED_PATHS: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()


@functools.cache
def _local_root() -> tempfile.TemporaryDirectory:
    """Return this process's temporary directory, which is deleted on exit."""
    return tempfile.TemporaryDirectory(prefix="tillhouse-", ignore_cleanup_errors=True)


def scratch_folder(spark: SparkSession, prefix: str) -> str:
    """A new path inside the shared folder named by `spark.checkpoint.dir`.

    Only a session on a single machine may leave that setting out, and then gets a temporary folder.
    """
    root = (
        spark.conf.get(_CHECKPOINT_DIR_KEY, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if not root:
        if spark.sparkContext.master.partition("[")[0] != "local":
            raise ValueError(
                f"set {_CHECKPOINT_DIR_KEY} to a folder that all executors share"
            )
        root = Path(_local_root().name).as_uri()
    return f"{root.rstrip('/')}/{prefix}-{uuid.uuid4().hex[:12]}"


def materialize(df: DataFrame, prefix: str) -> DataFrame:
    """Write a DataFrame to scratch storage and read it back, to truncate its lineage and survive executor loss."""
    spark = df.sparkSession
    path = scratch_folder(spark, prefix)
    df.write.parquet(path)
    materialized_df = spark.read.schema(df.schema).parquet(path)
    _MATERIALIZED_PATHS[materialized_df] = path
    return materialized_df


def release(*dfs: DataFrame) -> None:
    """Delete the scratch files backing DataFrames returned by `materialize`. They must not be read afterwards."""
    for df in dfs:
        path = _MATERIALIZED_PATHS.pop(df)
        FileSystem(df.sparkSession, path).remove(path)
