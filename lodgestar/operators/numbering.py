"""Consecutive row numbers without moving a large table into a single partition."""

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lodgestar.functions.columns import ColumnOrName
from lodgestar.operators.sizes import broadcast_limit, estimate_size_bytes
from lodgestar.session import materialize

# monotonically_increasing_id() stores the per-partition row index in its low bits, below the partition id.
ROW_BITS = 33
# Up to this size, sorting in one task is faster than launching the jobs for a distributed sort.
SINGLE_TASK_MAX_BYTES = 2 * 2**20


def add_row_numbers(
    df: DataFrame, order_by: Sequence[ColumnOrName], column: str, first: int = 1
) -> DataFrame:
    """Add consecutive row numbers as ``column``, starting at ``first`` and ordered by ``order_by``.

    Rows are range-partitioned, sorted and numbered per partition, then offset by the row counts of
    earlier partitions. The sorted rows are checkpointed before counting, so losing an executor
    cannot move a row to another partition. Only one count per partition is collected.
    """
    monotonic_id = F.monotonically_increasing_id()
    if estimate_size_bytes(df) <= min(
        SINGLE_TASK_MAX_BYTES, broadcast_limit(df.sparkSession)
    ):
        return (
            df.coalesce(1)
            .sortWithinPartitions(*order_by)
            .withColumn(column, monotonic_id + first)
        )

    sorted_df = materialize(df.orderBy(*order_by).withColumn(column, monotonic_id))
    partition_id = F.shiftright(column, ROW_BITS).cast("int")
    row_counts = dict(sorted_df.groupBy(partition_id).count().collect())
    offsets = accumulate(
        (row_counts.get(index, 0) for index in range(max(row_counts, default=0))),
        initial=first,
    )
    partition_offset = F.from_json(F.lit(str(list(offsets))), "array<bigint>")[
        partition_id
    ]
    return sorted_df.withColumn(
        column, partition_offset + F.col(column).bitwiseAND((1 << ROW_BITS) - 1)
    )
