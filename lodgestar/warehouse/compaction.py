"""Compaction of the small files produced by frequent loads, preserving all rows, keys and load state."""

import math
from collections.abc import Iterable, Mapping
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lodgestar.operators.aggregates import union_all
from lodgestar.session import run_concurrently
from lodgestar.warehouse.schemas import DATED_FACT_SCHEMAS, LOADED_TABLE_SCHEMAS
from lodgestar.warehouse.tables import Warehouse, get_write_options

TARGET_FILE_BYTES = 256 * 2**20
# Hashes are split into chunks of this many bits and summed as longs, which is much faster than one decimal sum.
PIECE_BITS = 22


class CompactionError(RuntimeError):
    """The compacted files don't contain exactly the same rows as the originals. Nothing was committed."""


def compact_warehouse(
    warehouse: Warehouse, target_bytes: int = TARGET_FILE_BYTES
) -> list[str]:
    """Compact every fact, dimension and auxiliary table, verifying and committing each independently.

    Obsolete directories written by this ``warehouse`` instance are deleted. Those from other runs
    may still have readers, so their paths are returned for a retention job to delete.
    """
    tables = [table for table in warehouse.names() if table in LOADED_TABLE_SCHEMAS]
    if not tables:
        warehouse.require(*DATED_FACT_SCHEMAS)
    run_concurrently(
        warehouse.spark,
        lambda table: compact_table(warehouse, table, target_bytes),
        tables,
    )
    return warehouse.free_own_obsolete()


def compact_table(
    warehouse: Warehouse, table: str, target_bytes: int = TARGET_FILE_BYTES
) -> None:
    """Rewrite partitions with too many files for their size, skipping those unchanged since the last compaction."""
    with warehouse.transaction() as txn:
        compacted = txn.notes(table).get("compacted", {})
        folders = txn.partitions(table)
        target_counts = {
            value: count
            for value, sizes in _get_file_sizes(txn, table).items()
            if len(sizes) > (count := math.ceil(sum(sizes) / target_bytes))
            and folders[value] != compacted.get(value)
        }
        if not target_counts:
            return
        partition = F.col("month_key") if table in DATED_FACT_SCHEMAS else F.lit(0)
        file_counts = {int(value or 0): count for value, count in target_counts.items()}
        old_df = txn.read(table).filter(partition.isin(*file_counts))
        txn.drop_partitions(table, target_counts)
        txn.write(
            table,
            repartition_by_file_counts(old_df, partition, file_counts),
            "append",
            **get_write_options(table),
        )

        new_df = txn.read(table).filter(partition.isin(*file_counts))
        old_fingerprint, new_fingerprint = union_all(
            df.agg(fingerprint(df)) for df in (old_df, new_df)
        ).collect()
        if old_fingerprint != new_fingerprint:
            raise CompactionError(
                f"the merged files of {table} differ from the stored ones"
            )
        txn.annotate(table, compacted=txn.partitions(table))


def repartition_by_file_counts(
    df: DataFrame, partition: Column, file_counts: Mapping[int, int]
) -> DataFrame:
    """Repartition to one task per output file. Hash partitioning would give some tasks several and others none."""
    offsets = accumulate(file_counts.values(), initial=0)
    entries = (
        f"{value}, array({offset}, {count})"
        for (value, count), offset in zip(file_counts.items(), offsets)
    )
    offset_and_count = F.expr(f"map({', '.join(entries)})")[partition]
    file_index = F.when(
        offset_and_count[1] > 1, F.pmod(F.hash(*df.columns), offset_and_count[1])
    ).otherwise(0)
    return df.repartitionById(
        sum(file_counts.values()), offset_and_count[0] + file_index
    )


def storage_summary(
    warehouse: Warehouse, tables: Iterable[str], *measures: Column
) -> DataFrame:
    """Return each table's row count, additional ``measures``, fingerprint, file count and partition count."""
    snapshot = warehouse.snapshot()

    def summarize_table(table: str) -> DataFrame:
        df = snapshot.read(table)
        sizes = _get_file_sizes(snapshot, table) if table in snapshot else {}
        return df.agg(
            F.lit(table).alias("target_table"),
            F.count("*").alias("row_count"),
            *measures,
            fingerprint(df),
            F.lit(sum(map(len, sizes.values()))).cast("long").alias("data_files"),
            F.lit(len(sizes) if table in DATED_FACT_SCHEMAS else 1)
            .cast("long")
            .alias("partitions"),
        )

    return union_all(run_concurrently(warehouse.spark, summarize_table, tables))


def fingerprint(df: DataFrame) -> Column:
    """Return an aggregate expression that checksums all rows and columns, independent of row order."""
    row_hash = F.xxhash64(*df.columns, *map(F.isnull, df.columns))
    low, middle, high = (F.shiftright(row_hash, i * PIECE_BITS) for i in range(3))
    mask = 2**PIECE_BITS - 1
    total = F.sum(high).cast("decimal(38,0)")
    for chunk in (middle, low):
        total = total * 2**PIECE_BITS + F.sum(chunk.bitwiseAND(mask))
    return F.concat_ws(":", F.count("*"), total).alias("fingerprint")


def _get_file_sizes(warehouse: Warehouse, table: str) -> dict[str, list[int]]:
    return {
        value: [
            size
            for folder in folders
            for size in warehouse.folder.file_sizes(f"{folder}/part-*")
        ]
        for value, folders in warehouse.partitions(table).items()
    }
