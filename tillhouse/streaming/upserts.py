"""Streaming upserts into keyed tables: current state, full history, or results derived from history.

`precedence` names the sequence column and its tie-breakers; see `tillhouse.operators.scd`.
"""

from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from functools import partial

from pyspark.sql import DataFrame

from tillhouse.domain import ORDERS
from tillhouse.operators import scd
from tillhouse.operators.frames import cached
from tillhouse.sources.tables import Batch, Table
from tillhouse.streaming.runner import (
    BatchListener,
    run_available_batches,
    log_batch,
    state_table,
)


def maintain_current(
    changes: DataFrame,
    table: Table,
    keys: Sequence[str],
    precedence: Sequence[str],
    on_stored: BatchListener = log_batch,
) -> None:
    """Upsert the latest row for each key (SCD Type 1). Changes older than the stored row are ignored."""
    merge_fn = partial(scd.latest, keys=keys, precedence=precedence)
    run_available_batches(
        changes,
        table,
        lambda batch_df, batch: table.merge(batch_df, keys, merge_fn, batch),
        on_stored,
    )


def maintain_history(
    changes: DataFrame,
    table: Table,
    keys: Sequence[str],
    precedence: Sequence[str],
    on_stored: BatchListener = log_batch,
) -> None:
    """Maintain each key's full history (SCD Type 2). A late change splits the validity interval it falls into."""
    merge_fn = partial(scd.history, keys=keys, precedence=precedence)
    run_available_batches(
        changes,
        table,
        lambda batch_df, batch: table.merge(batch_df, keys, merge_fn, batch),
        on_stored,
    )


def maintain_tracked_history(
    changes: DataFrame,
    table: Table,
    keys: Sequence[str],
    precedence: Sequence[str],
    tracked: Sequence[str],
    on_stored: BatchListener = log_batch,
) -> None:
    """Maintain an SCD Type 2 history that adds a version only when one of the `tracked` columns changes."""
    derive = partial(scd.runs, keys=keys, tracked=tracked, sequence=precedence[0])
    maintain_derived(changes, table, keys, precedence, derive, on_stored)


def maintain_derived(
    changes: DataFrame,
    table: Table,
    keys: Sequence[str],
    precedence: Sequence[str],
    derive: Callable[[DataFrame], DataFrame],
    on_stored: BatchListener = log_batch,
) -> None:
    """Incrementally maintain `derive(all versions)`. Each key's output must depend only on that key's versions.

    A late change can insert, update or delete rows anywhere in its key's history. All versions are therefore
    kept as state, and the output is recomputed for each key in a batch.
    """
    version_state = state_table(table, "versions", list(keys))

    def write_batch(batch_df: DataFrame, batch: Batch) -> None:
        with (
            cached(batch_df),
            cached(
                scd.deduplicate_versions(
                    batch_df.union(version_state.matching(batch_df, keys)),
                    keys,
                    precedence,
                )
            ) as versions,
        ):
            changed_keys = versions.select(*keys)
            table.replace(changed_keys, derive(versions), batch)
            version_state.replace(changed_keys, versions, batch)

    run_available_batches(changes, table, write_batch, on_stored)


@contextmanager
def order_transition(
    orders: Table, changes: DataFrame
) -> Iterator[tuple[DataFrame, DataFrame]]:
    """Yield cached DataFrames of the affected orders before and after applying `changes`."""
    with (
        cached(changes),
        cached(orders.matching(changes, [ORDERS.key])) as before,
        cached(
            scd.latest(changes.union(before), [ORDERS.key], ORDERS.precedence)
        ) as after,
    ):
        yield before, after
