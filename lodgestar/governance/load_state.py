"""A load-state table with one row per source and target pair, upserted from logged loads."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lodgestar.governance.reports import log_position
from lodgestar.session import run_concurrently, materialize
from lodgestar.sources.store import TableStore

LOAD_STATE_TABLE = "load_state"
APPLIED_ENTRIES_TABLE = "load_state_entries"


def upsert_load_state(store: TableStore, entries: DataFrame) -> None:
    """Upsert a batch of log entries into the state table, keyed by source and target table.

    Each value is stored with the log position it came from, and the IDs of applied entries are
    committed with the state. The upsert is idempotent: batches may overlap, repeat or arrive out of order.
    """
    loads = entries.filter(
        "kind = 'load' AND source_table IS NOT NULL AND target_table IS NOT NULL"
    )
    with store.transaction() as txn:
        if LOAD_STATE_TABLE in txn:
            loads = materialize(
                loads.join(txn.read(APPLIED_ENTRIES_TABLE), "entry_id", "left_anti")
            )
            states = txn.read(LOAD_STATE_TABLE).unionByName(_loads_to_states(loads))
        else:
            states = _loads_to_states(loads)
        writes = [
            (LOAD_STATE_TABLE, _merge_states(states), "replace"),
            (APPLIED_ENTRIES_TABLE, loads.select("entry_id"), "append"),
        ]
        run_concurrently(txn.spark, lambda write_args: txn.write(*write_args), writes)


def read_logged_load_state(store: TableStore) -> DataFrame:
    return store.read(LOAD_STATE_TABLE).drop(
        "load_position", "id_position", "date_position"
    )


def _loads_to_states(loads: DataFrame) -> DataFrame:
    """Convert each load to a state row. A null watermark gets a null position, so the merge ignores it."""
    position = log_position()
    rows_loaded = F.zeroifnull("rows_loaded")
    return loads.select(
        "source_table",
        "target_table",
        F.col("logged_at").alias("last_load_date"),
        rows_loaded.alias("last_load_rows"),
        rows_loaded.alias("total_rows_loaded"),
        F.col("max_id").alias("last_load_max_id"),
        F.col("max_date").alias("last_load_max_date"),
        position.alias("load_position"),
        F.when(F.isnotnull("max_id"), position).alias("id_position"),
        F.when(F.isnotnull("max_date"), position).alias("date_position"),
    )


def _merge_states(states: DataFrame) -> DataFrame:
    return states.groupBy("source_table", "target_table").agg(
        F.max("last_load_date").alias("last_load_date"),
        F.max_by("last_load_rows", "load_position").alias("last_load_rows"),
        F.sum("total_rows_loaded").alias("total_rows_loaded"),
        F.max_by("last_load_max_id", "id_position").alias("last_load_max_id"),
        F.max_by("last_load_max_date", "date_position").alias("last_load_max_date"),
        *[
            F.max(position).alias(position)
            for position in ("load_position", "id_position", "date_position")
        ],
    )
