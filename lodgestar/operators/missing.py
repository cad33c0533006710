"""Anti-joins and set differences between large tables that differ in only a few rows."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lodgestar.operators.joins import salted_join, prune_to_ids
from lodgestar.operators.sizes import can_broadcast_ids, never_broadcast
from lodgestar.session import materialize, spool

COPIES_PER_LOT = 10_000


def find_missing_ids(ids: DataFrame, stored_ids: DataFrame) -> DataFrame:
    """Return the values of the single-column ``ids`` that are not in ``stored_ids``, as column ``id``.

    Each block of 64 adjacent ids is aggregated into a bitmap on the map side. This greatly reduces
    shuffle size for sequentially assigned ids and needs no sort.
    """

    def to_bitmasks(df: DataFrame, mask_column: str) -> DataFrame:
        return df.toDF("id").selectExpr(
            "id >> 6 AS block", f"1L << int(id & 63) AS {mask_column}"
        )

    return (
        to_bitmasks(ids, "present")
        .unionByName(to_bitmasks(stored_ids, "stored"), allowMissingColumns=True)
        .groupBy("block")
        .agg(F.expr("bit_or(present) & ~coalesce(bit_or(stored), 0) AS missing"))
        .filter("missing <> 0")
        .selectExpr("block", "missing", "explode(sequence(0, 63)) AS bit")
        .filter("getbit(missing, bit) = 1")
        .selectExpr("(block << 6) + bit AS id")
    )


def without_stored(rows: DataFrame, id_column: str, stored_ids: DataFrame) -> DataFrame:
    """Return rows whose id is not in ``stored_ids``. ``rows`` is not shuffled if few or all are new."""
    missing_ids = materialize(
        find_missing_ids(rows.select(id_column), stored_ids)
    ).toDF(id_column)
    if can_broadcast_ids(missing_ids):
        return rows.join(F.broadcast(missing_ids), id_column, "left_semi")
    if missing_ids.count() == rows.count():
        return rows
    # Duplicates are identical in every column, so they can only be salted by input partition id,
    # which is stable across task retries.
    rows = prune_to_ids(rows, id_column, missing_ids)
    return salted_join(
        rows,
        never_broadcast(missing_ids),
        id_column,
        "left_semi",
        spread_by=F.spark_partition_id(),
    )


def surplus_copies(rows: DataFrame, id_column: str, stored_ids: DataFrame) -> DataFrame:
    """Return the rows in excess of each id's stored count. Rows that share an id must be identical.

    Blocks of 1,024 adjacent ids are compared by count and checksum; only mismatches are compared per id.
    """
    incoming = rows.selectExpr(f"{id_column} AS id", "1L AS copies")
    signed_counts = incoming.union(stored_ids.toDF("id").selectExpr("id", "-1L"))
    block_diffs = signed_counts.groupBy(F.expr("id >> 10")).agg(
        F.sum("copies"), F.expr("try_sum(copies * hash(id))")
    )
    mismatched_blocks = block_diffs.toDF("block", "copies", "checksum").filter(
        "copies <> 0 OR NOT checksum <=> 0"
    )
    candidates = prune_to_ids(
        signed_counts, "shiftright(id, 10)", spool(mismatched_blocks.select("block"))
    )
    surplus_counts = candidates.groupBy(F.col("id").alias(id_column)).agg(
        F.sum("copies").alias("_copies")
    )
    surplus_counts = spool(surplus_counts.filter("_copies > 0"))
    deduplicated = prune_to_ids(
        rows, id_column, surplus_counts.select(id_column)
    ).dropDuplicates([id_column])
    return repeat_rows(deduplicated.join(surplus_counts, id_column), "_copies").select(
        rows.columns
    )


def repeat_rows(rows: DataFrame, times: str) -> DataFrame:
    """Replicate each row by the count in its ``times`` column, splitting large counts across tasks."""
    chunks = rows.filter(F.col(times) > 1).selectExpr(
        "*", f"explode(sequence({times}, 1, -{COPIES_PER_LOT})) AS _left"
    )
    chunks = chunks.repartition(F.hash("_left", *rows.columns))
    copies = chunks.selectExpr(
        "*", f"explode(sequence(1, least(_left, {COPIES_PER_LOT}))) AS _copy"
    )
    return (
        rows.filter(F.col(times) == 1).union(copies.drop("_left", "_copy")).drop(times)
    )
