"""Compact the small files produced by frequent refreshes."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count_if, lit

from tillhouse.operators.frames import union_all
from tillhouse.parallel import parallel_map
from tillhouse.plans.warehouse import Warehouse
from tillhouse.sources.tables import TARGET_FILE_BYTES, Table


def compact_warehouse(
    warehouse: Warehouse, target_bytes: int = TARGET_FILE_BYTES
) -> DataFrame:
    """Compact each existing table's small files into larger files clustered across batches.

    Run this between refreshes. Streams reading bronze and silver track the originally appended files, which
    are left in place, so no rows are reprocessed or skipped.

    Returns:
        One row per table with its file, byte and row counts before and after compaction.
    """

    def compact_table(table: Table) -> DataFrame:
        before_df = table.read()
        layout_before = table.layout().values()
        table.compact(target_bytes)
        after_df = table.read()
        layout_after = table.layout().values()
        file_stats = {
            "files_before": sum(num_files for num_files, _ in layout_before),
            "files_after": sum(num_files for num_files, _ in layout_after),
            "bytes_before": sum(num_bytes for _, num_bytes in layout_before),
            "bytes_after": sum(num_bytes for _, num_bytes in layout_after),
        }
        combined_df = before_df.select(lit(False).alias("is_after")).union(
            after_df.select(lit(True))
        )
        return combined_df.agg(
            lit(table.name).alias("dataset"),
            *(
                lit(value).cast("long").alias(name)
                for name, value in file_stats.items()
            ),
            count_if(~col("is_after")).alias("rows_before"),
            count_if("is_after").alias("rows_after"),
        )

    tables = [table for table in warehouse.tables() if table.exists()]
    if not tables:
        raise FileNotFoundError("the warehouse has no tables yet")
    return union_all(parallel_map(warehouse.spark, compact_table, tables))
