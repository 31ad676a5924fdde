"""Parquet tables with atomic commits and snapshot isolation for readers.

Overwriting Parquet in place exposes partial writes. Instead, every write goes to a draft folder, along with a small
pointer file that records the table's folders and last micro-batch. Renaming the draft to the next sequence number
commits it atomically for both batch and streaming readers. Committed folders are immutable, so a DataFrame always
reflects the snapshot it was read from.

A table supports one writer at a time. Like streaming checkpoints, it requires a file system with atomic renames.
"""

import dataclasses
import json
import math
import uuid
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, field
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import isnotnull, lit, split_part
from pyspark.sql.types import StructType

from tillhouse.operators import patches
from tillhouse.operators.clustering import cluster_by_range
from tillhouse.operators.frames import cached
from tillhouse.session import with_settings
from tillhouse.sources import catalog
from tillhouse.sources.file_stream import (
    UNLIMITED_BATCH_SIZE,
    BatchSize,
    no_file_packing_settings,
    parquet_stream,
)
from tillhouse.sources.filesystem import FileSystem

TARGET_FILE_BYTES = 256 * 2**20

# Upserts trigger compaction above this folder count. Compaction keeps including the next older folder while it is at
# most _COMPACTION_RATIO times the size selected so far, so a row is rewritten only a logarithmic number of times.
MAX_PATCHED_FOLDERS = 8
_COMPACTION_RATIO = 4

# Patch keys are broadcast when the total size of the patch files does not exceed this threshold.
MAX_UNSIEVED_BYTES = 2**18

# Batches below this row count are always written as patches, without counting the existing rows.
MIN_BULK_ROWS = 100_000

# Folders committed by this process. Only these are ever deleted.
_OWN_FOLDERS: set[str] = set()

Transform = Callable[[DataFrame], DataFrame]


@dataclass(frozen=True)
class Batch:
    """Idempotency key for a write. Batch numbers must be strictly increasing for each writer."""

    writer: str
    number: int


@dataclass(frozen=True)
class Pointer:
    """Metadata for a table snapshot.

    Attributes:
        number: The sequence number of the latest folder, or 0 if the table does not exist yet.
        version: The number of writes that may have changed data, which excludes compactions.
        schema: The table schema in Spark's JSON format.
        folders: The data folders, oldest first.
        keys: The key columns on which later folders patch earlier ones, if any.
        batches: The last committed batch number for each writer.
    """

    number: int = 0
    version: int = 0
    schema: dict = field(default_factory=lambda: StructType().jsonValue())
    folders: Sequence[str] = ()
    keys: Sequence[str] = ()
    batches: Mapping[str, int] = field(default_factory=dict)

    def after(self, batch: Batch | None, **changes: object) -> "Pointer":
        """Return the next version's pointer with `changes` applied. The new folder is added later, on commit."""
        batches = (
            {**self.batches, batch.writer: batch.number} if batch else self.batches
        )
        return dataclasses.replace(
            self, version=self.version + 1, batches=batches, **changes
        )

    def rewritten_with(self, folders: Sequence[str]) -> Sequence[str]:
        """Return the folders to rewrite: `folders`, plus all later ones if keyed, since patches apply in order."""
        return (
            self.folders[min(map(self.folders.index, folders)) :]
            if folders and self.keys
            else folders
        )


class Table:
    """A versioned Parquet table.

    Args:
        spark: The session used for reads and writes.
        folder: The location of the table's data and the checkpoints of streams that write to it.
        cluster_by: Columns by which every write is range-partitioned and sorted.
        catalog_name: If set, every write refreshes a view with this name for SQL access.
        comment: The table's description in the catalog.
        evolving: Whether appends may add new columns (schema evolution).
        files_per_write: A fixed number of clustered files per write. By default it depends on the data size.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        cluster_by: Sequence[str] = (),
        *,
        catalog_name: str | None = None,
        comment: str = "",
        evolving: bool = False,
        files_per_write: int | None = None,
    ) -> None:
        self.spark = spark
        self._files = FileSystem(spark, folder)
        self.folder = self._files.absolute(folder)
        self.name = self.folder.rpartition("/")[2]
        self.cluster_by = tuple(cluster_by)
        self.catalog_name = catalog_name
        self.comment = comment
        self.evolving = evolving
        self.files_per_write = files_per_write

    def pointer(self) -> Pointer:
        """Load the latest pointer. The search starts from a marker file to avoid listing the full history."""
        candidates = self._files.names(f"{self.folder}/_newest/*") or self._files.names(
            f"{self.folder}/{{append,write}}-*"
        )
        latest = max(candidates, key=_parse_folder_number, default=None)
        while next_folders := self._files.names(
            f"{self.folder}/{{append,write}}-{_parse_folder_number(latest) + 1:08d}"
        ):
            [latest] = next_folders
        return (
            Pointer(
                **json.loads(self._files.read_text(f"{self.folder}/{latest}/_pointer"))
            )
            if latest
            else Pointer()
        )

    def version(self) -> int:
        """Return the number of committed writes that may have changed data."""
        return self.pointer().version

    def exists(self) -> bool:
        """Return whether any write has been committed."""
        return self.version() > 0

    def is_repeat(self, batch: Batch | None) -> bool:
        """Return whether the batch is already committed. If so, rerun `register` in case it was interrupted."""
        is_committed = batch is not None and batch.number <= self.pointer().batches.get(
            batch.writer, -math.inf
        )
        if is_committed:
            self.register()
        return is_committed

    def schema(self) -> StructType:
        """Return the table schema, which is empty if the table does not exist."""
        return StructType.fromJson(self.pointer().schema)

    def read(self) -> DataFrame:
        """Read the current snapshot. Columns added later are null for rows from older files."""
        return self.read_with_pointer()[0]

    def read_with_pointer(self) -> tuple[DataFrame, Pointer]:
        """Return the current snapshot and its pointer."""
        pointer = self._existing()
        return (
            patches.drop_patch_metadata(self._scan(pointer, pointer.folders)),
            pointer,
        )

    def matching(self, changes_df: DataFrame, keys: Sequence[str]) -> DataFrame:
        """Return the rows whose keys are in `changes_df`, projected to its columns; empty if the table is missing."""
        return (
            patches.filter_by_changed_keys(self.read(), changes_df, keys)[
                changes_df.columns
            ]
            if self.exists()
            else changes_df.limit(0)
        )

    def read_stream(self, batch_size: BatchSize = UNLIMITED_BATCH_SIZE) -> DataFrame:
        """Stream the appended rows, excluding folders written by `compact` and `revise`.

        Partitions never span multiple files, so each covers a single range of the clustering columns.
        """
        schema = StructType.fromJson(self._existing().schema)
        return parquet_stream(
            self.spark,
            f"{self.folder}/append-*",
            schema,
            batch_size,
            no_file_packing_settings(self.spark),
        )

    def obsolete_folders(self) -> list[str]:
        """List superseded folders and uncommitted drafts.

        A retention job may delete them between writes, once no reader is using an older snapshot and all streams
        reading the table have caught up.
        """
        return sorted(
            set(self._files.names(f"{self.folder}/{{append,write,draft}}-*"))
            - set(self.pointer().folders)
        )

    def discard_own_obsolete(self) -> list[str]:
        """Delete the obsolete folders committed by this process and return the remaining obsolete paths."""
        obsolete_paths = {f"{self.folder}/{name}" for name in self.obsolete_folders()}
        owned_paths = obsolete_paths & _OWN_FOLDERS
        for path in owned_paths:
            self._files.remove(path)
            _OWN_FOLDERS.remove(path)
        return sorted(obsolete_paths - owned_paths)

    def layout(self) -> dict[str, tuple[int, int]]:
        """Return the file count and size in bytes of each current folder, oldest first."""
        paths = {name: f"{self.folder}/{name}" for name in self.pointer().folders}
        return {
            name: (self._files.count(f"{path}/part-*"), self._files.size(path))
            for name, path in paths.items()
        }

    def append(self, df: DataFrame, batch: Batch, *, ranged: bool = False) -> None:
        """Append rows. If `ranged` (already range-partitioned by the first clustering column), they are only sorted."""
        if not self.is_repeat(batch):
            pointer = self.pointer()
            next_pointer = pointer.after(
                batch, schema=self._schema_after_append(pointer, df.schema)
            )
            self._commit(df, next_pointer, "append", ranged=ranged)

    def overwrite(
        self, df: DataFrame, batch: Batch | None = None, keys: Sequence[str] = ()
    ) -> None:
        """Overwrite the table's data and schema. Pass `keys` if upserts will follow."""
        if not self.is_repeat(batch):
            self._commit(
                df,
                self.pointer().after(
                    batch, schema=df.schema.jsonValue(), folders=(), keys=keys
                ),
            )

    def merge(
        self,
        changes_df: DataFrame,
        keys: Sequence[str],
        resolve: Transform,
        batch: Batch | None = None,
    ) -> None:
        """Upsert `changes_df`, replacing the rows for each of its non-null keys with `resolve(existing + changes)`.

        `resolve` must process each key independently and return the existing rows as is for keys with no changes.
        """
        if not self.exists():
            self.overwrite(resolve(changes_df), batch, keys)
        elif not self.is_repeat(batch) and not self.merge_if_bulk(
            changes_df, keys, resolve, batch
        ):
            with cached(changes_df), cached(
                self.matching(changes_df, keys)
            ) as matched_df:
                self.replace(
                    matched_df.select(*keys),
                    resolve(changes_df.union(matched_df)),
                    batch,
                )

    def merge_if_bulk(
        self,
        changes_df: DataFrame,
        keys: Sequence[str],
        resolve: Transform,
        batch: Batch | None = None,
    ) -> bool:
        """Merge a bulk batch by full rewrite if it is at least as large as the table. Return whether it was merged.

        The rewrite processes at most twice the batch size, which is cheaper than a key lookup plus merge-on-read.
        """
        pointer = self.pointer()
        if not pointer.number or list(pointer.keys or keys) != list(keys):
            return False
        raw_df = self._scan(dataclasses.replace(pointer, keys=()), pointer.folders)
        if (
            num_changes := changes_df.count()
        ) < MIN_BULK_ROWS or num_changes < raw_df.count():
            return False
        existing_df = self.read()
        has_key = reduce(and_, map(isnotnull, keys))
        resolved_df = resolve(
            changes_df.union(existing_df.filter(has_key)[changes_df.columns])
        )
        self.overwrite(
            resolved_df.to(existing_df.schema).union(existing_df.filter(~has_key)),
            batch,
            keys,
        )
        return True

    def replace(
        self, keys: DataFrame, df: DataFrame, batch: Batch | None = None
    ) -> None:
        """Replace all rows for `keys` with `df` by adding a patch, which needs no read or rewrite of existing rows.

        Keys that are not yet in the table may be omitted from `keys`, which saves readers from looking them up.
        """
        pointer = self.pointer()
        if not pointer.number:
            self.overwrite(df, batch, keys.columns)
        elif pointer.keys and list(pointer.keys) != keys.columns:
            raise ValueError(
                f"{self.name} is keyed by {pointer.keys}, not {keys.columns}"
            )
        elif not self.is_repeat(batch):
            with cached(df):
                conformed_df = df.to(StructType.fromJson(pointer.schema).toNullable())
                self._commit(
                    patches.build_patch(keys, conformed_df),
                    pointer.after(batch, keys=keys.columns),
                )
            if len(pointer.folders) >= MAX_PATCHED_FOLDERS:
                self._fold_newest()

    def revise(self, row_filter: Transform, change: Transform) -> None:
        """Apply `change` to only the folders where `row_filter` matches a row, including rows superseded by a patch.

        Both functions must preserve unknown columns. Streams do not see the rewrite, so let them catch up first.
        """
        pointer = self._existing()
        raw_df = self._scan(dataclasses.replace(pointer, keys=()), pointer.folders)
        with_folder_df = raw_df.withColumn(
            "_folder", split_part("_metadata.file_path", lit("/"), lit(-2))
        )
        if matched_folders := [
            name
            for (name,) in row_filter(with_folder_df)
            .select("_folder")
            .distinct()
            .collect()
        ]:
            self._fold(
                pointer.after(None),
                pointer.rewritten_with(matched_folders),
                change=change,
            )

    def delete(self, condition: Column) -> None:
        """Delete the rows matching `condition` using `revise`. The condition must never evaluate to null.

        Filtering preserves each file's sort order, so an unkeyed table is rewritten file by file without reclustering.
        """
        table = (
            self
            if self.pointer().keys
            else Table(
                with_settings(self.spark, no_file_packing_settings(self.spark)),
                self.folder,
            )
        )
        table.revise(lambda df: df.filter(condition), lambda df: df.filter(~condition))
        self.register()

    def compact(self, target_bytes: int = TARGET_FILE_BYTES) -> None:
        """Compact folders whose files average under half the target size into clustered files near the target size."""
        pointer, layout = self.pointer(), self.layout()
        folders_to_compact = [
            name
            for name, (files, size_bytes) in layout.items()
            if size_bytes < files * target_bytes / 2
        ]
        folders_to_compact = pointer.rewritten_with(folders_to_compact)
        files, size_bytes = (
            sum(layout[name][stat_index] for name in folders_to_compact)
            for stat_index in (0, 1)
        )
        if files > 1:
            self._fold(
                pointer, folders_to_compact, math.ceil(size_bytes / target_bytes)
            )

    def register(self) -> None:
        """Register the current folders in the catalog. Runs on every write; call it once for a new catalog."""
        if self.catalog_name is not None:
            pointer = self._existing()
            folders = {
                _parse_folder_number(name): f"{self.folder}/{name}"
                for name in pointer.folders
            }
            schema = StructType.fromJson(pointer.schema)
            catalog.register_view(
                self.spark,
                self.catalog_name,
                self.comment,
                self.folder,
                schema,
                folders,
                pointer.keys,
            )

    def _fold_newest(self) -> None:
        pointer, num_folders = self.pointer(), 2
        sizes = [size for _, size in self.layout().values()]
        while num_folders < len(sizes) and sizes[
            -num_folders - 1
        ] <= _COMPACTION_RATIO * sum(sizes[-num_folders:]):
            num_folders += 1
        self._fold(pointer, pointer.folders[-num_folders:])

    def _fold(
        self,
        pointer: Pointer,
        folders: Sequence[str],
        files: int | None = None,
        change: Transform = lambda df: df,
    ) -> None:
        retained_folders = [name for name in pointer.folders if name not in folders]
        df = self._scan(pointer, folders)
        df = df if retained_folders else patches.drop_patch_metadata(df)
        self._commit(
            change(df),
            dataclasses.replace(pointer, folders=retained_folders),
            files=files,
        )

    def _commit(
        self,
        df: DataFrame,
        pointer: Pointer,
        kind: str = "write",
        files: int | None = None,
        *,
        ranged: bool = False,
    ) -> None:
        name = f"{kind}-{pointer.number + 1:08d}"
        pointer = dataclasses.replace(
            pointer, number=pointer.number + 1, folders=[*pointer.folders, name]
        )
        draft_path = f"{self.folder}/draft-{uuid.uuid4().hex[:16]}"
        options = patches.lookup_options(pointer.keys, self.cluster_by)
        files = files or self.files_per_write
        clustered_df = (
            df.sortWithinPartitions(*self.cluster_by)
            if ranged
            else cluster_by_range(df, self.cluster_by, files)
        )
        clustered_df.write.options(**options).parquet(draft_path, compression="zstd")
        self._files.write_text(
            f"{draft_path}/_pointer", json.dumps(dataclasses.asdict(pointer))
        )
        self._files.rename(draft_path, f"{self.folder}/{name}")
        _OWN_FOLDERS.add(f"{self.folder}/{name}")
        self._files.move_marker(f"{self.folder}/_newest", name)
        self.register()

    def _schema_after_append(
        self, pointer: Pointer, incoming_schema: StructType
    ) -> dict:
        columns = {
            column.name: column for column in StructType.fromJson(pointer.schema)
        }
        for column in incoming_schema:
            existing = columns.get(column.name)
            if existing is None and pointer.number and not self.evolving:
                raise ValueError(f"{self.name} has no column {column.name}")
            if (
                existing is not None
                and existing.dataType.simpleString() != column.dataType.simpleString()
            ):
                raise ValueError(
                    f"{self.name} stores {existing.simpleString()}, not {column.simpleString()}"
                )
            columns[column.name] = column
        return StructType(list(columns.values())).jsonValue()

    def _existing(self) -> Pointer:
        pointer = self.pointer()
        if not pointer.number:
            raise FileNotFoundError(f"nothing has been written to {self.folder}")
        return pointer

    def _scan(self, pointer: Pointer, folders: Sequence[str]) -> DataFrame:
        reader = self.spark.read.schema(
            patches.with_action_field(StructType.fromJson(pointer.schema))
        )
        paths = [f"{self.folder}/{name}" for name in folders]
        if not pointer.keys:
            return reader.parquet(*paths)
        has_large_patches = sum(map(self._files.size, paths[1:])) > MAX_UNSIEVED_BYTES
        return patches.apply_patches(
            [reader.parquet(path) for path in paths],
            pointer.keys,
            sieved=has_large_patches,
        )


def _parse_folder_number(folder: str | None) -> int:
    return int(folder.rpartition("-")[2]) if folder else 0
