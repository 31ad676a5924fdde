"""Tests for table storage: atomic writes, batch replay, upserts, compaction and catalog registration."""

from functools import partial
from urllib.parse import unquote, urlparse

import pyarrow.parquet as pq
import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, raise_error, when

from tests.support import create_df, measure_io_records, collect_rows
from tillhouse.operators import scd
from tillhouse.sources import tables
from tillhouse.sources.filesystem import FileSystem
from tillhouse.sources.namespaces import Namespace
from tillhouse.sources.tables import Batch, Table
from tillhouse.streaming.appends import append_stream

SCHEMA = "key long, version int"
get_latest_records = partial(scd.latest, keys=["key"], precedence=["version"])


@pytest.fixture
def table(spark, tmp_path):
    return Table(spark, str(tmp_path / "a table"), ["key"])


def keys(spark, start, end, version=0):
    return spark.range(start, end).select(
        col("id").alias("key"), lit(version).alias("version")
    )


def overwrite_table(table, df, files):
    Table(table.spark, table.folder, table.cluster_by, files_per_write=files).overwrite(
        df
    )


def read_sorted_rows(table):
    return sorted(collect_rows(table.read()))


def test_reading_missing_table_raises(table):
    assert not table.exists()
    with pytest.raises(FileNotFoundError):
        table.read()


def test_append_is_idempotent_per_writer_and_batch(spark, table):
    for batch in [
        Batch("a", 0),
        Batch("a", 1),
        Batch("a", 1),
        Batch("a", 0),
        Batch("b", 0),
    ]:
        table.append(keys(spark, 0, 1), batch)
    assert (table.read().count(), table.version()) == (3, 3)


def test_failed_write_is_not_visible_to_batch_or_stream_readers(spark, table, tmp_path):
    table.append(keys(spark, 0, 2), Batch("a", 0))
    failing_df = keys(spark, 0, 1000).withColumn(
        "version", when(col("key") < 999, 1).otherwise(raise_error("lost"))
    )
    unclustered_table = Table(spark, table.folder)
    for write in (unclustered_table.append, unclustered_table.overwrite):
        with pytest.raises(PySparkException, match="lost"):
            write(failing_df, Batch("a", 1))
    sink = Table(spark, str(tmp_path / "copy"))
    append_stream(table.read_stream(), sink)
    assert read_sorted_rows(table) == read_sorted_rows(sink) == [(0, 0), (1, 0)]


@pytest.mark.parametrize(
    ("step", "is_committed"),
    [("write_text", False), ("rename", False), ("move_marker", True)],
)
def test_batch_and_stream_reads_match_after_interrupted_append(
    spark, table, tmp_path, monkeypatch, step, is_committed
):
    def raise_interrupted(*_):
        raise InterruptedError

    sink = Table(spark, str(tmp_path / "copy"))
    table.append(keys(spark, 0, 1), Batch("a", 0))
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(FileSystem, step, raise_interrupted)
        table.append(keys(spark, 1, 2), Batch("a", 1))
    append_stream(table.read_stream(), sink)
    assert (
        read_sorted_rows(table)
        == read_sorted_rows(sink)
        == [(0, 0), (1, 0)][: 1 + is_committed]
    )
    assert [name.partition("-")[0] for name in table.obsolete_folders()] == [
        "draft"
    ] * (not is_committed)

    for batch_id in (1, 2):
        table.append(keys(spark, batch_id, batch_id + 1), Batch("a", batch_id))
    append_stream(table.read_stream(), sink)
    assert read_sorted_rows(table) == read_sorted_rows(sink) == [(0, 0), (1, 0), (2, 0)]


def test_reads_have_snapshot_isolation(spark, table):
    table.overwrite(keys(spark, 0, 2))
    snapshot_df = table.read()
    table.merge(keys(spark, 1, 3, version=1), ["key"], get_latest_records)
    assert sorted(collect_rows(snapshot_df)) == [(0, 0), (1, 0)]
    assert read_sorted_rows(table) == [(0, 0), (1, 1), (2, 1)]


@pytest.mark.parametrize("changed", [3, 3000], ids=["listed keys", "key ranges"])
def test_merge_does_not_rewrite_existing_files(spark, table, changed):
    overwrite_table(table, keys(spark, 0, 5000), files=10)
    files_before = set(table.read().inputFiles())
    updates_df = keys(spark, 0, changed, version=1).withColumn("key", 2 * col("key"))
    table.merge(
        updates_df.union(create_df(spark, SCHEMA, [(1, -1), (4999, -1), (9000, 0)])),
        ["key"],
        get_latest_records,
    )
    table.merge(
        create_df(spark, SCHEMA, [(999, 2), (0, 2), (2, 0)]),
        ["key"],
        get_latest_records,
    )
    assert files_before < set(table.read().inputFiles())
    expected = (
        dict.fromkeys([*range(5000), 9000], 0)
        | dict.fromkeys(range(0, 2 * changed, 2), 1)
        | {0: 2, 999: 2}
    )
    assert read_sorted_rows(table) == sorted(expected.items())


@pytest.mark.parametrize("cluster_by", ["key", "scattered"])
def test_merge_io_does_not_grow_with_table_size(spark, tmp_path, cluster_by):
    def measure_merge_io(num_rows):
        table = Table(
            spark,
            str(tmp_path / str(num_rows)),
            [cluster_by],
            files_per_write=num_rows // 2000,
        )
        initial_df = keys(spark, 0, num_rows).withColumn("scattered", F.hash("key"))
        table.merge(initial_df, ["key"], get_latest_records)
        updates_df = create_df(
            spark, f"{SCHEMA}, scattered int", [(num_rows // 2, 1, 0)]
        )
        return measure_io_records(
            spark, lambda: table.merge(updates_df, ["key"], get_latest_records)
        )

    (read_small, written_small), (read_large, written_large) = measure_merge_io(
        4000
    ), measure_merge_io(40_000)
    assert written_small == written_large == 1
    assert 0 < read_large < 1.5 * read_small


def test_merging_batch_larger_than_table_triggers_full_rewrite(
    spark, table, monkeypatch
):
    monkeypatch.setattr(tables, "MIN_BULK_ROWS", 1)
    table.overwrite(
        create_df(spark, SCHEMA, [(None, 0), (0, 0), (1, 0), (2, 5), (3, 0)])
    )
    table.merge(keys(spark, 0, 1, version=2), ["key"], get_latest_records)
    assert len(table.pointer().folders) == 2
    for _ in range(2):
        table.merge(
            keys(spark, 2, 8, version=1), ["key"], get_latest_records, Batch("a", 0)
        )
    assert (len(table.pointer().folders), table.version()) == (1, 3)
    expected = [(None, 0), (0, 2), (1, 0), (2, 5), *((key, 1) for key in range(3, 8))]
    assert collect_rows(table.read().orderBy("key")) == expected


def test_patches_are_compacted_without_rewriting_large_base_files(
    spark, table, monkeypatch
):
    monkeypatch.setattr(tables, "MAX_PATCHED_FOLDERS", 3)
    overwrite_table(table, keys(spark, 0, 50_000), files=1)
    base_files = set(table.read().inputFiles())
    table.replace(keys(spark, 0, 2).select("key"), keys(spark, 0, 0))
    for version in range(1, 5):
        table.merge(keys(spark, version, 5, version), ["key"], get_latest_records)
        assert len(table.pointer().folders) <= 3
    expected = [(key, key if key < 5 else 0) for key in range(1, 50_000)]
    assert base_files < set(table.read().inputFiles())
    assert read_sorted_rows(table) == expected
    table.compact()
    assert (len(table.read().inputFiles()), table.version()) == (1, 6)
    assert read_sorted_rows(table) == expected


def test_clustered_write_scans_source_once(spark, table, tmp_path):
    keys(spark, 0, 5000).write.parquet(source := str(tmp_path / "source"))
    rows_read, rows_written = measure_io_records(
        spark,
        lambda: append_stream(spark.readStream.schema(SCHEMA).parquet(source), table),
    )
    assert rows_written == 5000 <= rows_read < 5100


def test_every_folder_is_either_current_or_obsolete(spark, table, tmp_path):
    table.overwrite(keys(spark, 0, 5))
    overwrite_table(table, keys(spark, 0, 100), files=3)
    table.merge(keys(spark, 0, 1, version=1), ["key"], get_latest_records)
    assert table.obsolete_folders() == ["write-00000001"]
    assert {path.parent.name for path in tmp_path.rglob("part-*")} == {
        "write-00000001",
        *table.pointer().folders,
    }


def test_replace_rejects_mismatched_key_columns(spark, table):
    table.merge(keys(spark, 0, 1), ["key"], get_latest_records)
    with pytest.raises(ValueError, match="keyed by"):
        table.replace(keys(spark, 0, 1).select("version"), keys(spark, 0, 1))


def test_replace_can_delete_all_rows_then_insert(spark, table):
    table.overwrite(keys(spark, 0, 3))
    table.replace(keys(spark, 0, 3).select("key"), keys(spark, 0, 0))
    assert read_sorted_rows(table) == []
    table.replace(keys(spark, 7, 8).select("key"), keys(spark, 7, 8))
    assert read_sorted_rows(table) == [(7, 0)]


def test_new_columns_require_schema_evolution_and_type_changes_are_rejected(
    spark, table
):
    table.append(keys(spark, 0, 1), Batch("a", 0))
    extra_column_df = keys(spark, 1, 2).withColumn("note", lit("new"))
    with pytest.raises(ValueError, match="no column note"):
        table.append(extra_column_df, Batch("a", 1))
    evolving_table = Table(spark, table.folder, evolving=True)
    with pytest.raises(ValueError, match="stores version:int"):
        evolving_table.append(
            extra_column_df.withColumn("version", lit("1")), Batch("a", 1)
        )
    evolving_table.append(extra_column_df, Batch("a", 1))
    assert read_sorted_rows(table) == [(0, 0, None), (1, 0, "new")]


def test_compaction_clusters_across_batches_without_affecting_streams(
    spark, table, tmp_path
):
    sink = Table(spark, str(tmp_path / "copy"))
    table.append(keys(spark, 0, 50), Batch("a", 0))
    append_stream(table.read_stream(), sink)
    table.append(keys(spark, 0, 50, version=1), Batch("a", 1))
    rows_before = read_sorted_rows(table)

    table.compact()
    [path] = table.read().inputFiles()
    stored_keys = pq.read_table(unquote(urlparse(path).path))["key"].to_pylist()
    assert stored_keys == sorted(stored_keys)
    table.append(keys(spark, 0, 50, version=1), Batch("a", 1))
    assert read_sorted_rows(table) == rows_before

    table.append(keys(spark, 0, 50, version=2), Batch("a", 2))
    append_stream(table.read_stream(), sink)
    assert len(read_sorted_rows(sink)) == 150
    assert read_sorted_rows(sink) == read_sorted_rows(table)


def test_compaction_skips_files_at_target_size(spark, table):
    overwrite_table(table, keys(spark, 0, 5000), files=2)
    pointer_before = table.pointer()
    [(num_files, total_bytes)] = table.layout().values()
    table.compact(target_bytes=total_bytes // num_files)
    assert table.pointer() == pointer_before


def test_catalog_reflects_every_write_and_table_comment(spark, tmp_path):
    comment = "The shop's \\ keys."
    table = Namespace(spark, "listed", str(tmp_path / "a b")).table(
        "keys", ["key"], comment, evolving=True
    )
    overwrite_table(table, keys(spark, 0, 100), files=4)
    table.merge(keys(spark, 0, 1, version=1), ["key"], get_latest_records)
    table.replace(keys(spark, 1, 2).select("key"), keys(spark, 0, 0))
    table.append(
        keys(spark, 99, 101, version=1).withColumn("note", lit("new")), Batch("a", 0)
    )
    table.append(keys(spark, 0, 1, version=2), Batch("a", 1))
    assert sorted(
        collect_rows(spark.sql("SELECT * FROM listed.keys"))
    ) == read_sorted_rows(table)
    assert spark.catalog.getTable("listed.keys").description == comment
    table.overwrite(keys(spark, 0, 1, version="first"))
    assert collect_rows(spark.table("listed.keys")) == [(0, "first")]


def test_catalog_registration_triggers_no_spark_job(spark):
    table = Namespace.scratch(spark).table("keys", ["key"], "Keys.", evolving=True)
    table.append(keys(spark, 0, 1), Batch("a", 0))
    get_job_ids = spark.sparkContext.statusTracker().getJobIdsForGroup
    last_job_id = max(get_job_ids())
    assert measure_io_records(spark, table.register) == (0, 0)
    assert max(get_job_ids()) == last_job_id


def test_replayed_batch_refreshes_stale_catalog_entry(spark):
    table = Namespace.scratch(spark).table("keys", ["key"], "Keys.")
    table.append(keys(spark, 0, 1), Batch("a", 0))
    Table(spark, table.folder).append(keys(spark, 1, 2), Batch("a", 1))
    assert spark.table(table.catalog_name).count() == 1
    table.append(keys(spark, 1, 2), Batch("a", 1))
    assert spark.table(table.catalog_name).count() == 2


def test_staging_tables_are_dropped_on_error(spark):
    namespace = Namespace(spark, "staging_area")
    with pytest.raises(ZeroDivisionError), namespace.staging() as stage:
        assert stage("keys", keys(spark, 0, 3)).count() == 3
        assert len(spark.catalog.listTables("staging_area")) == 1
        raise ZeroDivisionError
    assert spark.catalog.listTables("staging_area") == []
