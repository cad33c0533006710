"""Upserts into stored tables that rewrite only the affected partitions."""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lodgestar.session import materialize
from lodgestar.sources.store import TableStore

MergeFunction = Callable[[DataFrame, DataFrame], DataFrame]


def merge_into(
    store: TableStore,
    table: str,
    changes: DataFrame,
    merge_fn: MergeFunction,
    partition_by: str,
) -> None:
    """Overwrite the partitions affected by ``changes`` with ``merge_fn(existing, changes)``.

    ``partition_by`` must be a low-cardinality, non-null part of the table's key, such as the year.
    """
    changes = materialize(changes)
    with store.transaction() as txn:
        if table in txn:
            affected_partitions = changes.agg(F.collect_set(partition_by)).first()[0]
            existing = txn.read(table).filter(
                F.col(partition_by).isin(affected_partitions)
            )
        else:
            existing = changes.filter(F.lit(False))
        txn.write(
            table,
            merge_fn(existing, changes),
            "replace_partitions",
            partition_by=partition_by,
        )


def upsert(
    store: TableStore,
    table: str,
    changes: DataFrame,
    keys: Sequence[str],
    partition_by: str,
) -> None:
    """Insert ``changes``, replacing existing rows with the same keys. The operation is idempotent."""

    def apply_changes(existing: DataFrame, incoming: DataFrame) -> DataFrame:
        return incoming.unionByName(existing.join(incoming, list(keys), "left_anti"))

    merge_into(store, table, changes, apply_changes, partition_by)
