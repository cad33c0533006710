"""Bottom-k MinHash fingerprints: the k smallest hashes of a text's word shingles (Broder, 1997).

A sketch is an ascending array of at most ``k`` non-negative longs, and a uniform sample of the text's
distinct shingles. Estimates are exact for sketches shorter than ``k``; otherwise the standard error is
at most about ``1 / sqrt(k)``. Sketches are only compatible if they use the same ``k`` and shingle size.
"""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lodgestar.llm.arrays import distinct
from lodgestar.llm.corpus import doc_id, repartition_if_small, text_or_empty
from lodgestar.llm.jobs import arrow_column
from lodgestar.llm.words import iter_shingle_sets

SKETCH_SIZE = 128
SHINGLE_WORDS = 5
LARGEST_HASH = 2**63 - 1
HEX_DIGITS = 16


def fingerprint_documents(
    docs: DataFrame, k: int = SKETCH_SIZE, width: int = SHINGLE_WORDS
) -> DataFrame:
    """Return ``doc_id``, the full-text ``sketch`` and the estimated ``n_shingles`` for each input row.

    Null and duplicate IDs are preserved. See ``sketch`` for how short, empty and null texts are handled.
    """
    texts = repartition_if_small(docs.select(doc_id(), text_or_empty()))
    sketches = texts.select("doc_id", sketch(F.col("text"), k, width).alias("sketch"))
    return sketches.withColumn(
        "n_shingles", estimate_distinct_shingles(F.col("sketch"), k)
    )


def sketch(
    text: Column,
    k: int = SKETCH_SIZE,
    width: int = SHINGLE_WORDS,
    repeats: bool = False,
) -> Column:
    """Compute a text's sketch. Text shorter than ``width`` words is one shingle; null or blank text has none.

    If ``repeats`` is set, each occurrence of a shingle counts separately (multiset semantics).
    """

    def compute_bottom_k(texts: pa.Array) -> pa.Array:
        sketches = (
            distinct(hashes[:k] >> 1).view(np.int64)
            for hashes in iter_shingle_sets(texts, width, repeats)
        )
        return pa.array(sketches, pa.list_(pa.int64()))

    return arrow_column(compute_bottom_k, "array<long>", text)


def merge(left: Column, right: Column, k: int = SKETCH_SIZE) -> Column:
    """Merge two sketches into the sketch of the union of their shingle sets.

    Merging the sketches of chunks that overlap by ``width - 1`` words gives exactly the full text's sketch.
    """
    return F.slice(F.sort_array(F.array_union(left, right)), 1, k)


def merge_sketches_by_key(
    sketches: DataFrame, keys: Sequence[str], k: int = SKETCH_SIZE
) -> DataFrame:
    """Return one merged ``sketch`` for each combination of ``keys``, including null keys.

    Each task emits at most ``k`` hashes per group, regardless of how many sketches the group has.
    """
    hashes = sketches.select(
        F.struct(*keys).alias("group"), F.explode_outer("sketch").alias("hash")
    ).distinct()
    rank = F.row_number().over(
        Window.partitionBy("group").orderBy(F.asc_nulls_last("hash"))
    )
    bottom_k = hashes.withColumn("place", rank).filter(F.col("place") <= k)
    merged = bottom_k.groupBy("group").agg(
        F.sort_array(F.collect_list("hash")).alias("sketch")
    )
    return merged.select("group.*", "sketch")


def estimate_jaccard(left: Column, right: Column, k: int = SKETCH_SIZE) -> Column:
    """Estimate the Jaccard similarity of two shingle sets from their sketches. Return 1 if both are empty."""
    merged = merge(left, right, k)
    overlap = F.array_size(F.array_intersect(F.array_intersect(left, right), merged))
    return F.when(F.array_size(left) + F.array_size(right) == 0, 1.0).otherwise(
        overlap / F.array_size(merged)
    )


def estimate_containment(
    query: Column, reference: Column, k: int = SKETCH_SIZE
) -> Column:
    """Estimate the fraction of ``query`` shingles contained in ``reference``. Return 1 if ``query`` is empty.

    A full ``reference`` sketch can only be checked for hashes up to its maximum. The result is null if
    the ``query`` set is so much smaller that none of its hashes fall in that range.
    """
    max_hash = F.coalesce(F.get(reference, k - 1), F.lit(LARGEST_HASH))
    num_comparable = F.array_size(F.filter(query, lambda value: value <= max_hash))
    containment = F.try_divide(
        F.array_size(F.array_intersect(query, reference)), num_comparable
    )
    return F.when(F.array_size(query) == 0, 1.0).otherwise(containment)


def estimate_distinct_shingles(hashes: Column, k: int = SKETCH_SIZE) -> Column:
    """Estimate the distinct shingle count with the unbiased KMV estimator of Beyer et al. (2007)."""
    estimate = (k - 1) * float(LARGEST_HASH) / F.get(hashes, k - 1)
    return F.coalesce(estimate, F.array_size(hashes).cast("double"))


def sketch_to_hex(hashes: Column) -> Column:
    """Serialize a sketch to a lowercase hex string, for stores that do not support arrays."""
    return F.lower(
        F.array_join(
            F.transform(hashes, lambda value: F.lpad(F.hex(value), HEX_DIGITS, "0")), ""
        )
    )


def sketch_from_hex(hex_string: Column) -> Column:
    """Deserialize a sketch from the hex string produced by ``sketch_to_hex``."""
    values = F.regexp_extract_all(hex_string, F.lit(f".{{{HEX_DIGITS}}}"), 0)
    return F.transform(values, lambda value: F.conv(value, 16, 10).cast("long"))
