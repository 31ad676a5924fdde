"""Erase the PII (names and email addresses) of long-inactive customers."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    array_contains,
    col,
    isnotnull,
    isnull,
    lit,
    when,
)

from tillhouse.domain import CUSTOMERS, ORDERS
from tillhouse.operators.frames import union_all
from tillhouse.operators.joins import lookup
from tillhouse.operators.parsing import RESCUED_DATA
from tillhouse.parallel import parallel_map
from tillhouse.plans.refresh import drain_downstream_streams, refresh_aggregates
from tillhouse.plans.warehouse import Warehouse
from tillhouse.scratch import materialize, release
from tillhouse.sources.tables import Table

# Replacement value for each PII column. Nulls are preserved so that erasure never changes a record's validity.
ERASED_VALUES = {"name": "", "email": "", RESCUED_DATA: "{}"}


def erase_inactive_customers(warehouse: Warehouse, cutoff: datetime) -> list[str]:
    """Erase the names, email addresses and rescued data of inactive customers in every layer and the quarantine.

    A customer ID is active if it appears in any customer or order record, valid or not, ingested at or after `cutoff`.
    Records with a null ID are erased if they were ingested before the cutoff. No rows are added or removed, and sales
    figures do not change. Landing files and columns added by schema evolution are not modified.

    Run this between refreshes and re-read the tables afterwards, because obsolete directories written by this process
    are deleted. The operation is idempotent; rerun it if it is interrupted.

    Returns:
        Obsolete directories written by other processes, which the library never deletes. They may still contain PII,
        so the erasure is not complete until they are deleted. The tables and streams no longer depend on them.
    """
    drain_downstream_streams(warehouse, CUSTOMERS)
    active_ids = materialize(_active_ids(warehouse, cutoff), "active-customers")

    def erase_table_pii(table: Table) -> list[str]:
        table.revise(
            lambda df: _filter_pending_erasure(df, active_ids, cutoff),
            lambda df: _erase_pii(df, active_ids, cutoff),
        )
        return table.discard_own_obsolete()

    obsolete_paths = parallel_map(
        warehouse.spark,
        erase_table_pii,
        [*customer_tables(warehouse), warehouse.silver.quarantine(CUSTOMERS)],
    )
    release(active_ids)
    # Publishing the dashboard requires aggregates computed from the latest version of the customer dimension.
    refresh_aggregates(warehouse.gold)
    return [path for paths in obsolete_paths for path in paths]


def customer_tables(warehouse: Warehouse) -> list[Table]:
    """Return the bronze, silver and gold customer tables."""
    return [
        warehouse.bronze.records(CUSTOMERS),
        warehouse.silver.records(CUSTOMERS),
        warehouse.gold.keyed(CUSTOMERS),
    ]


def _active_ids(warehouse: Warehouse, cutoff: datetime) -> DataFrame:
    """Return active customer IDs. Fails without the bronze orders table, since buyers would then appear inactive."""
    bronze_dfs = (
        warehouse.bronze.records(entity).read() for entity in (CUSTOMERS, ORDERS)
    )
    recent_ids = union_all(
        df.filter(col("_ingested_at") >= cutoff).select(CUSTOMERS.key)
        for df in bronze_dfs
    )
    return recent_ids.dropna().distinct().withColumn("_is_active", lit(True))


def _flag_due_for_erasure(
    df: DataFrame, active_ids: DataFrame, cutoff: datetime
) -> DataFrame:
    """Add the `_is_due` erasure flag. Null IDs bypass the join to avoid skewing a single partition."""
    has_id = isnotnull(CUSTOMERS.key)
    joined = union_all(
        [lookup(df.filter(has_id), active_ids, [CUSTOMERS.key]), df.filter(~has_id)],
        fill_missing=True,
    )
    return joined.withColumn(
        "_is_due", (col("_ingested_at") < cutoff) & isnull("_is_active")
    )


def _filter_pending_erasure(
    df: DataFrame, active_ids: DataFrame, cutoff: datetime
) -> DataFrame:
    pii_flags = array(
        *(
            col(name) != replacement
            for name, replacement in ERASED_VALUES.items()
            if name in df.columns
        )
    )
    return _flag_due_for_erasure(
        df.filter(array_contains(pii_flags, True)), active_ids, cutoff
    ).filter("_is_due")


def _erase_pii(df: DataFrame, active_ids: DataFrame, cutoff: datetime) -> DataFrame:
    erased_columns = {
        name: when(col("_is_due") & isnotnull(name), replacement).otherwise(col(name))
        for name, replacement in ERASED_VALUES.items()
        if name in df.columns
    }
    return (
        _flag_due_for_erasure(df, active_ids, cutoff)
        .withColumns(erased_columns)
        .select(df.columns)
    )
