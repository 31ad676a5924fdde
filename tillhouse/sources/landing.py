"""The landing zone, where the shop delivers JSON Lines files to one subfolder per entity.

Files may be nested at any depth under the entity's folder, and file names must not be reused. Records are tagged
with the ingestion time and source file path. Archived files keep their original timestamp and file name
instead, which are encoded in their path: `<entity>/landed_at=<microseconds>/source_file=@<name>@/`.
"""

import re

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    concat,
    current_timestamp,
    lit,
    replace,
    substring_index,
    timestamp_micros,
    translate,
    unix_micros,
    url_decode,
    url_encode,
    when,
)

from tillhouse.domain import Entity
from tillhouse.scratch import scratch_folder
from tillhouse.sources.file_stream import UNLIMITED_BATCH_SIZE, BatchSize, file_stream
from tillhouse.sources.filesystem import FileSystem

_LANDED_AT_PREFIX = "/landed_at="
_SOURCE_FILE_PREFIX = "/source_file=@"

# Matches the output of Spark's JSON writer, from both complete and incomplete writes.
_SPARK_OUTPUT_PATTERN = re.compile(
    r"part-\d+-[0-9a-f-]{36}-c\d+\.json|_SUCCESS|_temporary"
)


def _substring_between(path: Column, start: str, end: str) -> Column:
    return substring_index(substring_index(path, start, -1), end, 1)


def _encode_folder_name(file_name: Column) -> Column:
    """Encode any string, even an empty one, as a folder name that needs no escaping and is not treated as hidden."""
    encoded = replace(url_encode(file_name), lit("*"), lit("%2A"))
    return concat(lit("@"), translate(encoded, "%", "~"), lit("@"))


def _decode_folder_name(encoded: Column) -> Column:
    return url_decode(replace(encoded, lit("~"), lit("%")))


class LandingZone:
    """A landing zone on any file system the session can access."""

    def __init__(self, spark: SparkSession, root: str) -> None:
        self.spark = spark
        self._files = FileSystem(spark, root)
        self.root = self._files.absolute(root)

    @classmethod
    def scratch(cls, spark: SparkSession) -> "LandingZone":
        """Create an empty landing zone in scratch storage."""
        return cls(spark, scratch_folder(spark, "landing"))

    def folder(self, entity: Entity) -> str:
        """Return the path of the entity's subfolder."""
        return f"{self.root}/{entity.name}"

    def land_lines(self, entity: Entity, lines_df: DataFrame) -> None:
        """Append archived files, given as rows of `source_file`, `landed_at` and `json_line`.

        The rebalance hint splits a large source file into several part files and keeps a small one in a single file.
        """
        rebalanced_df = lines_df.select(
            unix_micros("landed_at").alias("landed_at"),
            _encode_folder_name(col("source_file")).alias("source_file"),
            "json_line",
        ).hint("rebalance", "landed_at", "source_file")
        rebalanced_df.write.mode("append").partitionBy("landed_at", "source_file").text(
            self.folder(entity)
        )

    def write_records(self, entity: Entity, df: DataFrame) -> None:
        """Export the entity's business columns as JSON Lines, overwriting any previous export.

        Raises:
            FileExistsError: The entity's folder contains other files, which may be source data.
        """
        self.check_overwritable(entity)
        df.select(*entity.fields).write.mode("overwrite").json(self.folder(entity))

    def check_overwritable(self, entity: Entity) -> None:
        """Raise `FileExistsError` unless the entity's folder is empty or contains only export output."""
        folder = self.folder(entity)
        for name in self._files.names(f"{folder}/*"):
            if not _SPARK_OUTPUT_PATTERN.fullmatch(name):
                raise FileExistsError(
                    f"{folder} holds {name}, which is not part of an export"
                )

    def read_records(self, entity: Entity) -> DataFrame:
        """Read the output of `write_records`, failing on any line that does not match the entity's schema."""
        return self.spark.read.json(
            self.folder(entity), schema=entity.ddl, mode="FAILFAST"
        )

    def read_lines(self, entity: Entity) -> DataFrame:
        """Read every line in the entity's folder as an unparsed `json_line`."""
        return self.spark.read.text(self.folder(entity), recursiveFileLookup=True).toDF(
            "json_line"
        )

    def stream_lines(
        self, entity: Entity, batch_size: BatchSize = UNLIMITED_BATCH_SIZE
    ) -> DataFrame:
        """Stream each `json_line` with its ingestion time and its source file's name, modification time and size."""
        # A feed may not have delivered any files yet, but a file stream requires the folder to exist.
        self._files.make_folder(self.folder(entity))
        lines_df = file_stream(self.spark, batch_size).text(
            self.folder(entity), recursiveFileLookup=True
        )
        path = col("_metadata.file_path")
        is_archived = path.contains(_SOURCE_FILE_PREFIX)
        landed_at = timestamp_micros(
            _substring_between(path, _LANDED_AT_PREFIX, "/").try_cast("long")
        )
        original_name = _decode_folder_name(
            _substring_between(path, _SOURCE_FILE_PREFIX, "@")
        )
        return lines_df.select(
            col("value").alias("json_line"),
            when(is_archived, landed_at)
            .otherwise(current_timestamp())
            .alias("_ingested_at"),
            when(is_archived, original_name).otherwise(path).alias("_source_file"),
            col("_metadata.file_modification_time").alias("_file_modified_at"),
            col("_metadata.file_size").alias("_file_size_bytes"),
        )
