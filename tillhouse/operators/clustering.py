"""Range clustering: co-locate similar values in the same files so that filters can skip row groups elsewhere."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import regexp_extract, row_number, spark_partition_id


def cluster_by_range(
    df: DataFrame, columns: Sequence[str], num_partitions: int | None = None
) -> DataFrame:
    """Range-partition rows by `columns` and sort within each partition.

    If `num_partitions` is omitted, adaptive query execution chooses it from the data size. The source partition
    ID is the last range key, so a hot value can span several adjacent partitions.
    """
    if not columns:
        return df if num_partitions is None else df.coalesce(num_partitions)
    count_arg = () if num_partitions is None else (num_partitions,)
    tagged_df = df.withColumn("_origin", spark_partition_id())
    return (
        tagged_df.repartitionByRange(*count_arg, *columns, "_origin")
        .drop("_origin")
        .sortWithinPartitions(*columns)
    )


def file_layout(
    stored_df: DataFrame, columns: Sequence[str], metrics: Mapping[str, Column]
) -> DataFrame:
    """Return the additive `metrics`, `first_file` and `last_file` per value of `columns` in one clustered write.

    Files are numbered from 1 in range order.
    """
    partition_id = (
        regexp_extract("_metadata.file_name", r"^part-(\d+)", 1)
        .cast("int")
        .alias("_partition")
    )
    subtotals_df = stored_df.groupBy(partition_id, *columns).agg(
        *(expr.alias(name) for name, expr in metrics.items())
    )
    # Empty partitions write no file, so renumber the files with a window over one row per file.
    file_number = row_number().over(Window.orderBy("_partition"))
    files_df = (
        subtotals_df.select("_partition").distinct().withColumn("_file", file_number)
    )
    return (
        subtotals_df.join(files_df, "_partition")
        .groupBy(*columns)
        .agg(
            *(
                F.sum(name).cast(subtotals_df.schema[name].dataType).alias(name)
                for name in metrics
            ),
            F.min("_file").alias("first_file"),
            F.max("_file").alias("last_file"),
        )
    )
