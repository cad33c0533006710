"""Helpers for reading and selecting documents, shared by all corpus operators.

A corpus is a DataFrame with an integer ``doc_id`` and a ``text`` column. IDs may be null or duplicated.
Other columns may have any name, because operators select the columns they need before adding new ones.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lodgestar.operators.sizes import estimate_size_bytes, is_broadcastable
from lodgestar.session import spool

MIN_BYTES_PER_TASK = 2**20
MAX_REPARTITION_BYTES = 64 * 2**20


def doc_id() -> Column:
    return F.col("doc_id").cast("long").alias("doc_id")


def text_or_empty() -> Column:
    """Return the ``text`` column with nulls replaced by empty strings."""
    return F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text")


def text_digest() -> Column:
    """Return the 32-byte SHA-256 digest of the text."""
    return F.unhex(F.sha2(text_or_empty(), 256)).alias("digest")


def repartition_if_small(df: DataFrame) -> DataFrame:
    """Repartition a small input, often a single split, to increase parallelism. Larger inputs are unchanged."""
    size_bytes = estimate_size_bytes(df)
    num_partitions = min(
        size_bytes // MIN_BYTES_PER_TASK,
        df.sparkSession.sparkContext.defaultParallelism,
    )
    return (
        df.repartition(num_partitions)
        if num_partitions > 1 and size_bytes <= MAX_REPARTITION_BYTES
        else df
    )


def join_texts_by_digest(digests: DataFrame, texts: DataFrame) -> DataFrame:
    """Join one ``text`` to each row of ``digests``, a materialized table with unique ``digest`` values.

    Texts are deduplicated map-side, so even a heavily duplicated text is shuffled only once per split.
    If ``digests`` is small enough to broadcast, a semi join drops unmatched texts before the shuffle.
    """
    if is_broadcastable(digests):
        texts = texts.join(digests.select("digest"), "digest", "left_semi")
    return (
        texts.groupBy("digest")
        .agg(F.first("text").alias("text"))
        .join(digests, "digest")
    )


def exclude_documents(docs: DataFrame, rejected: DataFrame) -> DataFrame:
    """Anti-join ``docs`` against ``rejected`` on ID and text digest, preserving all columns."""
    keys = spool(
        rejected.select(
            _row_key(F.col("digest")).alias(_unused_column_name(docs))
        ).distinct()
    )
    return docs.join(keys, _row_key(text_digest()) == keys[0], "left_anti")


def select_documents(docs: DataFrame, selected: DataFrame) -> DataFrame:
    """Return one row of ``docs`` for each ID and text digest in ``selected``, preserving all columns."""
    join_key = _unused_column_name(docs)
    keys = spool(selected.select(_row_key(F.col("digest")).alias(join_key)).distinct())
    deduplicated = docs.withColumn(join_key, _row_key(text_digest())).dropDuplicates(
        [join_key]
    )
    return deduplicated.join(keys, join_key).drop(join_key)


def _row_key(digest: Column) -> Column:
    return F.concat(
        digest, F.coalesce(doc_id().cast("string"), F.lit("")).cast("binary")
    )


def _unused_column_name(df: DataFrame) -> str:
    return "key".ljust(max(map(len, df.columns)) + 1, "_")
