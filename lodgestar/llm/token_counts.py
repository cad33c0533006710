"""Exact token counts backed by a persistent cache, so each distinct text is encoded only once."""

import hashlib

import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from lodgestar.llm.corpus import (
    doc_id,
    text_digest,
    join_texts_by_digest,
    text_or_empty,
)
from lodgestar.llm.jobs import Batches, arrow_column, map_batches, scratch_space
from lodgestar.llm.tokenizing import TokenizerFile
from lodgestar.operators.joins import salted_join
from lodgestar.session import spool
from lodgestar.sources.store import TableStore

CACHE_TABLE = "token_counts"
CACHE_SCHEMA = "digest binary, n_tokens long, tokenizer string"


def count_tokens(docs: DataFrame, tokenizer_file: str, cache: TableStore) -> DataFrame:
    """Return each row's ``doc_id``, UTF-8 size (``n_bytes``) and full-text token count (``n_tokens``).

    The cache is keyed by digests of the tokenizer version and of the text as normalised by that tokenizer.
    Cache misses are deduplicated, encoded and appended atomically; a run with no misses scans the texts once
    and never shuffles them. No special tokens are added and nothing is truncated. Null and empty texts have
    a count of 0; null and duplicate ids are preserved.
    """
    spark = docs.sparkSession
    tokenizer = spark.sparkContext.broadcast(TokenizerFile.read(tokenizer_file))
    tokenizer_version = tokenizer.value.version_digest()
    digest = _content_digest(tokenizer).alias("digest")
    cache.create(CACHE_TABLE, StructType.fromDDL(CACHE_SCHEMA))

    def read_cached_counts() -> DataFrame:
        return (
            cache.read(CACHE_TABLE)
            .filter(F.col("tokenizer") == tokenizer_version)
            .select("digest", "n_tokens")
        )

    def count_batch_tokens(batches: Batches) -> Batches:
        for batch in batches:
            lengths = [
                ids.value_lengths()
                for ids in tokenizer.value.encoder().encode(batch["text"])
            ]
            yield pa.record_batch(
                {
                    "digest": batch["digest"],
                    "n_tokens": pa.concat_arrays(lengths).cast("int64"),
                }
            )

    with scratch_space(spark) as materialize:
        doc_digests = materialize(
            docs.select(
                doc_id(),
                F.octet_length(text_or_empty()).cast("long").alias("n_bytes"),
                digest,
            )
        )
        cache_misses = spool(
            doc_digests.select("digest")
            .distinct()
            .join(read_cached_counts(), "digest", "left_anti")
        )
        if not cache_misses.isEmpty():
            uncached_texts = join_texts_by_digest(
                cache_misses, docs.select(digest, text_or_empty())
            )
            new_counts = map_batches(
                uncached_texts, count_batch_tokens, "digest binary, n_tokens long"
            ).withColumn("tokenizer", F.lit(tokenizer_version))
            cache.write(CACHE_TABLE, new_counts, "append", partition_by="tokenizer")
    return salted_join(
        doc_digests, read_cached_counts(), "digest", spread_by="doc_id"
    ).select("doc_id", "n_bytes", "n_tokens")


def _content_digest(tokenizer: Broadcast) -> Column:
    if not tokenizer.value.encoder().normalizes:
        return text_digest()

    def hash_normalized_texts(texts: pa.Array) -> pa.Array:
        normalize = tokenizer.value.encoder().normal_form
        return pa.array(
            [hashlib.sha256(normalize(text.as_py())).digest() for text in texts],
            pa.binary(),
        )

    return arrow_column(hash_normalized_texts, "binary", text_or_empty())
