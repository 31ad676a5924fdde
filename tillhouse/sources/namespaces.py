"""Namespaces, which pair a database in the session's catalog with the folder that stores its tables."""

import uuid
from collections.abc import Callable, Iterator, Sequence
from contextlib import ExitStack, contextmanager

from pyspark.sql import DataFrame, SparkSession

from tillhouse.scratch import scratch_folder
from tillhouse.sources.catalog import quoted
from tillhouse.sources.filesystem import FileSystem
from tillhouse.sources.tables import Table


class Namespace:
    """A catalog database, created if it does not exist.

    Args:
        spark: The session whose catalog the tables are registered in.
        name: The database name, such as `gold` or `gold_staging`.
        folder: The storage location for tables. Defaults to the database location in the catalog.
    """

    def __init__(
        self, spark: SparkSession, name: str, folder: str | None = None
    ) -> None:
        self.spark = spark
        self.name = name
        create_sql = f"CREATE DATABASE IF NOT EXISTS {quoted(name)}"
        if folder is None:
            spark.sql(create_sql)
            self.folder = spark.catalog.getDatabase(quoted(name)).locationUri
        else:
            self.folder = FileSystem(spark, folder).absolute(folder)
            spark.sql(f"{create_sql} LOCATION :folder", {"folder": self.folder})

    @classmethod
    def scratch(cls, spark: SparkSession) -> "Namespace":
        """Create an empty namespace in scratch storage, for a run with no prior state."""
        return cls(
            spark,
            f"scratch_{uuid.uuid4().hex[:12]}",
            scratch_folder(spark, "namespace"),
        )

    def table(
        self,
        name: str,
        cluster_by: Sequence[str],
        comment: str,
        *,
        evolving: bool = False,
        files_per_write: int | None = None,
    ) -> Table:
        """Return a table that is registered in the catalog, with its comment, on first write."""
        return Table(
            self.spark,
            f"{self.folder}/{name}",
            cluster_by,
            catalog_name=f"{self.name}.{name}",
            comment=comment,
            evolving=evolving,
            files_per_write=files_per_write,
        )

    @contextmanager
    def staging(self) -> Iterator[Callable[[str, DataFrame], DataFrame]]:
        """Yield `stage(name, df)`, which materializes a DataFrame as a staging table and reads it back.

        The tables are dropped when the context exits. Their names are suffixed with a run ID, so concurrent
        or killed runs never interfere with each other's tables.
        """
        run_id = uuid.uuid4().hex[:8]
        with ExitStack() as cleanup:

            def stage(name: str, df: DataFrame) -> DataFrame:
                table_name = quoted(f"{self.name}.{name}_staging_{run_id}")
                cleanup.callback(self.spark.sql, f"DROP TABLE IF EXISTS {table_name}")
                df.write.format("parquet").mode("overwrite").saveAsTable(table_name)
                return self.spark.table(table_name)

            yield stage
