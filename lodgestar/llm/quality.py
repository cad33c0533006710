"""Per-language quality filtering by perplexity under a model trained on trusted text.

As in CCNet (Wenzek et al., 2020), each language's perplexities are split at their terciles into head,
middle and tail buckets. Dropping a fixed fraction would remove good documents from a clean corpus, so a
document is dropped only if its perplexity is well above its language's quantile.
"""

import math

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lodgestar.llm.arrays import (
    lengths_to_offsets,
    to_byte_buffer,
    from_byte_buffer,
    find_run_starts,
)
from lodgestar.llm.corpus import (
    doc_id,
    repartition_if_small,
    text_digest,
    text_or_empty,
    exclude_documents,
)
from lodgestar.llm.fingerprints import estimate_jaccard, sketch
from lodgestar.llm.jobs import arrow_column, scratch_space
from lodgestar.llm.kneser_ney import PASSES, KneserNeyModel, compute_perplexities
from lodgestar.llm.language import UNDETERMINED
from lodgestar.llm.words import HASH_MULTIPLIER
from lodgestar.operators.aggregates import union_all
from lodgestar.operators.joins import salted_join
from lodgestar.operators.sizes import (
    broadcast_catalog,
    is_catalog_sized,
    never_broadcast,
)
from lodgestar.session import spool

QUANTILE = 0.5
TOLERANCE = 10.0
# About two standard deviations of one token's log-probability.
TOKEN_NOISE = 10.0
# Quantiles are exact over log-perplexities rounded up to a multiple of 1 / LEVELS, which bounds memory use.
LEVELS = 256
# Minimum sample size for reliable per-language quantiles.
MIN_TEXTS = 10
# Minimum shingle similarity of near duplicates. Repeated shingles count, as repetition also affects perplexity.
MIN_JACCARD = 0.8
# Sketch hashes are banded modulo BANDS. Texts are candidates if a band's first BAND_HASHES hashes match.
BANDS, BAND_HASHES = 16, 3
# Number of leading digest hex digits in a text's node id, a long that preserves the digest's sort order.
NODE_DIGITS = 15


def select_trusted_documents(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Return the rows of ``docs`` that have a label with ``quality`` 1 and none with ``quality`` 0 or ``toxic`` 1."""
    is_clean = F.expr("min(quality) = 1 AND coalesce(max(toxic), 0) = 0").alias("clean")
    trusted_ids = spool(
        labels.groupBy(doc_id()).agg(is_clean).filter("clean").select("doc_id")
    )
    return docs.join(broadcast_catalog(trusted_ids), "doc_id", "left_semi")


def assess_quality(
    docs: DataFrame,
    model: KneserNeyModel,
    quantile: float = QUANTILE,
    tolerance: float = TOLERANCE,
    token_noise: float = TOKEN_NOISE,
) -> DataFrame:
    """Return each row's ``compute_perplexities`` columns plus ``lang``, ``bucket``, ``cutoff`` and ``kept``.

    The cutoff is ``tolerance`` times the language's perplexity ``quantile``, counting each group of exact or
    near duplicates once regardless of size. Short texts have higher variance, so the log cutoff is raised by
    ``token_noise`` divided by the square root of the token count. With a tolerance of 1 and no noise, this
    is a plain quantile threshold that keeps ties.

    A null ``lang`` becomes ``und``. Those rows, and languages with fewer than ``MIN_TEXTS`` texts, fall back
    to corpus-wide quantiles. Texts without tokens, including nulls, are rejected, assigned to the tail
    bucket and excluded from the quantiles. Null and duplicate ids are preserved.
    """
    language = F.coalesce(F.col("lang").cast("string"), F.lit(UNDETERMINED)).alias(
        "lang"
    )
    log_perplexity = F.log("perplexity")
    has_tokens = F.col("n_tokens") > 0
    quantile_levels = F.percentile(
        F.ceil(log_perplexity * LEVELS), [1 / 3, 2 / 3, float(quantile)]
    ).alias("levels")
    with scratch_space(docs.sparkSession) as materialize:
        scored = materialize(compute_perplexities(docs, model, carry=[language]))
        distinct_texts = (
            scored.filter(has_tokens).select("lang", "digest", "perplexity").distinct()
        )
        distinct_texts = distinct_texts.join(
            _find_near_duplicates(docs, language), ["digest", "lang"], "left_anti"
        )
        quantiles = materialize(
            distinct_texts.rollup("lang").agg(
                quantile_levels, F.count("*").alias("texts")
            )
        )

    language_quantiles = quantiles.filter(
        (F.col("lang") != UNDETERMINED) & (F.col("texts") >= MIN_TEXTS)
    )
    global_levels = F.lit(
        quantiles.filter("lang IS NULL").agg(F.first("levels")).first()[0]
    )
    head_max, middle_max, log_quantile = (
        F.coalesce("levels", global_levels)[index] / LEVELS for index in range(3)
    )
    log_cutoff = (
        log_quantile + math.log(tolerance) + token_noise / F.sqrt(F.col("n_tokens") + 1)
    )
    bucket = F.when(has_tokens & (log_perplexity <= head_max), "head").when(
        has_tokens & (log_perplexity <= middle_max), "middle"
    )
    return scored.join(broadcast_catalog(language_quantiles), "lang", "left").select(
        *scored.columns,
        bucket.otherwise("tail").alias("bucket"),
        F.exp(log_cutoff).alias("cutoff"),
        (has_tokens & (log_perplexity <= log_cutoff)).alias("kept"),
    )


def filter_by_perplexity(
    docs: DataFrame, model: KneserNeyModel, **cutoff_options: float
) -> DataFrame:
    """Return the input rows that pass ``assess_quality``, unchanged.

    Rows with the same id and text are filtered together: if their languages differ, one rejection drops them all.
    """
    return exclude_documents(
        docs, assess_quality(docs, model, **cutoff_options).filter("NOT kept")
    )


def _find_near_duplicates(docs: DataFrame, language: Column) -> DataFrame:
    """Return ``lang`` and ``digest`` of texts that have a same-language near duplicate with a smaller digest.

    The text with the smallest digest in a band is its representative, and the others are compared with it
    using their full sketches. Each text therefore needs at most ``BANDS`` comparisons, regardless of group
    size. Sketches don't compress, so the candidates' sketches are selected in passes and the rest are freed.
    """
    # Spark sorts are fast only when the leading key distinguishes the rows, so the language comes last.
    join_keys = ["node", "lang"]
    texts = repartition_if_small(docs.select(language, text_or_empty()))
    node_id = F.conv(F.substring(F.hex("digest"), 1, NODE_DIGITS), 16, 10).cast("long")
    with scratch_space(docs.sparkSession) as materialize:
        sketches = texts.select(
            "lang",
            text_digest(),
            _pack_and_band_sketch(sketch(F.col("text"), repeats=True)).alias("sketch"),
        )
        sketches = spool(sketches.select("lang", "digest", "sketch.*")).withColumn(
            "node", node_id
        )
        candidate_pairs = materialize(_pair_with_band_representatives(sketches))
        candidate_nodes = spool(
            candidate_pairs.select(
                "lang", F.explode(F.array("node", "owner")).alias("node")
            ).distinct()
        )
        num_passes = 1 if is_catalog_sized(sketches) else PASSES
        packed_sketches = sketches.drop("bands")
        partitions = (
            packed_sketches.filter(F.col("node") % num_passes == index).dropDuplicates(
                join_keys
            )
            for index in range(num_passes)
        )
        candidate_sketches = union_all(
            materialize(partition.join(candidate_nodes, join_keys, "left_semi"))
            for partition in partitions
        )
    sketches = candidate_sketches.select(
        *join_keys, "digest", _unpack_sketch(F.col("packed")).alias("hashes")
    )
    members = candidate_pairs.join(never_broadcast(sketches), join_keys)
    representatives = never_broadcast(
        sketches.selectExpr("lang", "node AS owner", "hashes AS their_hashes")
    )
    sketch_pairs = salted_join(
        members,
        representatives,
        ["owner", "lang"],
        spread_by="node",
        keys_from=candidate_pairs,
    )
    is_near_duplicate = (
        estimate_jaccard(F.col("hashes"), F.col("their_hashes")) >= MIN_JACCARD
    )
    return sketch_pairs.filter(is_near_duplicate).select("lang", "digest")


def _pair_with_band_representatives(sketches: DataFrame) -> DataFrame:
    """Pair each text (``lang``, ``node``) with its bands' representatives (``owner``), excluding self-pairs."""
    node_bands = spool(sketches.select("lang", "node", "bands").distinct())
    postings = node_bands.select("lang", "node", F.explode("bands").alias("band"))
    representatives = postings.groupBy("lang", "band").agg(
        F.min("node").alias("owner"), F.count("*").alias("texts")
    )
    candidate_pairs = salted_join(
        postings,
        spool(representatives.filter("texts > 1")),
        ["band", "lang"],
        spread_by="node",
    )
    return (
        candidate_pairs.filter("node <> owner")
        .select("lang", "node", "owner")
        .distinct()
    )


def _pack_and_band_sketch(hashes: Column) -> Column:
    """Return the sketch ``packed`` as bytes, and ``bands``, a key for the leading hashes of each non-empty band.

    Most sketches are only stored and sorted, which Spark does much faster with a binary value than with an array.
    """

    def pack_and_band(sketches: pa.Array) -> pa.Array:
        values = sketches.flatten().to_numpy()
        band_ids = pc.list_parent_indices(sketches).to_numpy() * BANDS + values % BANDS
        order = np.argsort(band_ids, kind="stable")
        band_starts = find_run_starts(band_ids[order])
        band_sizes = np.diff(band_starts, append=len(order))
        band_keys = np.zeros(len(band_starts), np.uint64)
        for index in range(BAND_HASHES):
            band_keys += (
                values[order.take(band_starts + index, mode="clip")]
                * (index < band_sizes)
            ).view(np.uint64)
            band_keys *= HASH_MULTIPLIER
        offsets = np.searchsorted(
            band_ids[order[band_starts]], np.arange(len(sketches) + 1) * BANDS
        )
        band_key_lists = pa.ListArray.from_arrays(
            offsets.astype(np.int32), band_keys.view(np.int64)
        )
        packed = from_byte_buffer(
            values, lengths_to_offsets(sketches.value_lengths()) * values.itemsize
        )
        return pa.StructArray.from_arrays([packed, band_key_lists], ["packed", "bands"])

    return arrow_column(
        pack_and_band, "struct<packed: binary, bands: array<long>>", hashes
    )


def _unpack_sketch(packed: Column) -> Column:
    def unpack_hashes(sketches: pa.Array) -> pa.Array:
        data, offsets = to_byte_buffer(sketches)
        values = data.view(np.int64)
        return pa.ListArray.from_arrays(offsets // values.itemsize, values)

    return arrow_column(unpack_hashes, "array<long>", packed)
