"""Register stored tables in the catalog for SQL access.

A table's folders are registered as partitions of an external table `<name>_writes`, with an explicit schema to avoid
schema inference. A view `<name>` selects the current folders, and replacing it switches readers over atomically.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import SparkSession
from pyspark.sql.types import StructType

from tillhouse.operators.patches import ACTION, REMOVE, with_action_field


def quoted(name: str) -> str:
    """Backtick-quote each part of a dotted SQL identifier."""
    return ".".join("`" + part.replace("`", "``") + "`" for part in name.split("."))


def register_view(
    spark: SparkSession,
    name: str,
    comment: str,
    location: str,
    schema: StructType,
    folders: Mapping[int, str],
    keys: Sequence[str],
) -> None:
    """Create or replace the view `name` over the numbered `folders`. Later folders patch earlier ones on `keys`."""
    writes_table = quoted(f"{name}_writes")
    writes_schema = with_action_field(schema).toNullable()
    if spark.catalog.tableExists(writes_table):
        existing_fields = {
            field.name: field.simpleString()
            for field in spark.table(writes_table).schema
        }
        if any(
            existing_fields.get(field.name) not in (None, field.simpleString())
            for field in writes_schema
        ):
            spark.sql(f"DROP TABLE {writes_table}")
        elif new_fields := [
            field for field in writes_schema if field.name not in existing_fields
        ]:
            spark.sql(
                f"ALTER TABLE {writes_table} ADD COLUMNS ({StructType(new_fields).toDDL()})"
            )
    spark.sql(
        f"CREATE TABLE IF NOT EXISTS {writes_table} ({writes_schema.toDDL()}, _write INT) USING parquet PARTITIONED BY (_write) "
        f"COMMENT {_quote_sql_string(f'The folders behind the view {name}.')} LOCATION {_quote_sql_string(location)}"
    )
    partitions = (
        f"PARTITION (_write = {number}) LOCATION {_quote_sql_string(folder)}"
        for number, folder in folders.items()
    )
    spark.sql(f"ALTER TABLE {writes_table} ADD IF NOT EXISTS {' '.join(partitions)}")

    source_sql = f"(SELECT * FROM {writes_table} WHERE _write IN ({', '.join(map(str, folders))})) AS stored"
    if keys and len(folders) > 1:
        patch_filter = f"_write IN ({', '.join(map(str, sorted(folders)[1:]))}) AND {ACTION} IS NOT NULL"
        join_condition = " AND ".join(
            f"stored.{quoted(key)} = patched.{quoted(key)}" for key in keys
        )
        source_sql += (
            f" ANTI JOIN (SELECT * FROM {writes_table} WHERE {patch_filter}) AS patched"
            f" ON {join_condition} AND stored._write < patched._write WHERE {ACTION} IS DISTINCT FROM '{REMOVE}'"
        )
    select_list = ", ".join(map(quoted, schema.names))
    spark.sql(
        f"CREATE OR REPLACE VIEW {quoted(name)} COMMENT {_quote_sql_string(comment)} AS SELECT {select_list} FROM {source_sql}"
    )


def _quote_sql_string(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"
