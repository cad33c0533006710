"""Detection of new and late-arriving rows in an append-only source.

Every processed source row is written to a fact table or to its backlog or quarantine table. Each table's
load state records its maximum id (the high watermark) and a checksum of all its ids. Rows above the watermark
are new. If the remaining source ids match the combined checksum, there are no late arrivals; this check
scans one column without shuffling rows. Individual ids are compared only on a checksum mismatch.
"""

from collections.abc import Callable, Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lodgestar.operators.aggregates import union_all
from lodgestar.warehouse.tables import Warehouse, id_checksum, is_first_per_source_row

Comparison = Callable[[DataFrame, str, DataFrame], DataFrame]


def find_unloaded_rows(
    warehouse: Warehouse,
    df: DataFrame,
    id_column: str,
    target_id_columns: Mapping[str, str],
    find_late: Comparison,
) -> DataFrame | None:
    """Return the rows of ``df`` absent from all target tables, or None if no rows have been loaded yet.

    ``target_id_columns`` maps each table to its column for the source's ``id_column``. ``find_late`` returns
    late-arriving rows, given the rows at or below the watermark, their id column and the loaded ids.
    """
    states = [warehouse.state(table) for table in target_id_columns]
    watermarks = {state.last_load_max_id for state in states} - {None}
    if not watermarks:
        return None
    row_id = F.col(id_column)
    old_df = df.filter(row_id <= max(watermarks))
    new_df = df.filter(row_id > max(watermarks))
    min_id, max_id, checksum = old_df.agg(
        F.min(row_id), F.max(row_id), id_checksum(id_column, F.lit(True))
    ).first()
    if min_id is None or checksum == sum(state.id_checksum for state in states):
        return new_df

    tables = (
        (warehouse.read(table), column) for table, column in target_id_columns.items()
    )
    loaded_ids_df = union_all(
        table.filter(is_first_per_source_row(table)).select(
            F.col(column).alias(id_column)
        )
        for table, column in tables
    )
    return new_df.unionByName(
        find_late(
            old_df, id_column, loaded_ids_df.filter(row_id.between(min_id, max_id))
        )
    )
