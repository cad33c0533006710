"""Queries that run the corpus operators with production settings on a directory of Parquet tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lodgestar.llm import kneser_ney, pieces
from lodgestar.llm.language import identify_languages, learn_profiles
from lodgestar.llm.minhash import MinHashSimilarity
from lodgestar.llm.near_duplicates import find_near_duplicate_groups
from lodgestar.llm.packing import pack_documents
from lodgestar.llm.quality import assess_quality, select_trusted_documents
from lodgestar.llm.token_counts import count_tokens
from lodgestar.llm.tokenizing import tokenizer_path
from lodgestar.llm.top_k import quantize, top_k
from lodgestar.llm.urls import ALLOW, BLOCK, Rule, filter_urls
from lodgestar.sources.store import TableStore

PIECE_MODEL = "piece_bpe_32k.model"
COUNTING_TOKENIZER = "byte_bpe_50k.json"
PACKING_TOKENIZER = "word_bpe_49k.json"
END_OF_DOCUMENT = 1
TOKEN_LIMIT = 1024
LANGUAGE_FOLDS, HELD_OUT_FOLD = 4, 2
VECTOR_SCALE = 1024
QUERY_EVERY = 100
NEIGHBOURS = 10
URL_RULES = (
    Rule(BLOCK, "net", "/"),
    Rule(ALLOW, "example.net", "/en/"),
    Rule(BLOCK, "example.com", "/de/"),
    Rule(ALLOW, "org", "/fr/"),
)


def language_id(spark: SparkSession, source_dir: str) -> DataFrame:
    """Predict each document's language. A quarter are ``held_out`` from training to measure accuracy."""
    docs = spark.read.parquet(f"{source_dir}/documents.parquet")
    is_held_out = (F.crc32(F.col("doc_id").cast("string")) % LANGUAGE_FOLDS).eqNullSafe(
        HELD_OUT_FOLD
    )
    predictions = identify_languages(docs, learn_profiles(docs.filter(~is_held_out)))
    return predictions.select(
        "doc_id", is_held_out.alias("held_out"), "lang_pred", "score", "margin"
    )


def sentencepiece_round_trip(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return each document's token count and the SHA-256 digests of its token ids and decoded text."""
    docs = spark.read.parquet(f"{source_dir}/documents.parquet")
    return pieces.encode(docs, tokenizer_path(PIECE_MODEL), round_trip=True).select(
        "doc_id",
        F.array_size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.btrim(F.to_json("ids"), F.lit("[]")), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def perplexity_quality(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return each document's perplexity and filter decision, using a model trained on documents labelled clean."""
    docs = spark.read.parquet(f"{source_dir}/documents.parquet")
    model = kneser_ney.train(
        select_trusted_documents(
            docs, spark.read.parquet(f"{source_dir}/labels.parquet")
        )
    )
    return assess_quality(docs, model).drop("digest")


def token_counts(
    spark: SparkSession, source_dir: str, cache_dir: str | None = None
) -> DataFrame:
    """Return each document's byte and token counts. Without a ``cache_dir``, the cache starts empty."""
    docs = spark.read.parquet(f"{source_dir}/documents.parquet")
    counts = count_tokens(
        docs, tokenizer_path(COUNTING_TOKENIZER), TableStore(spark, cache_dir)
    )
    return counts.withColumn("over_limit", F.col("n_tokens") > TOKEN_LIMIT)


def exact_top_k(spark: SparkSession, source_dir: str) -> DataFrame:
    """For every 100th embedding, find the top 10 matches among all embeddings by integer inner product."""
    embeddings = spark.read.parquet(f"{source_dir}/embeddings.parquet")
    vectors = quantize(embeddings, "vec_id", "embedding", VECTOR_SCALE)
    return top_k(
        vectors.filter(F.col("vec_id") % QUERY_EVERY == 0), vectors, NEIGHBOURS
    )


def url_filter(spark: SparkSession, source_dir: str) -> DataFrame:
    """Classify each page using the URL rules, falling back to its similarity to URLs that match a rule."""
    return filter_urls(spark.read.parquet(f"{source_dir}/pages.parquet"), URL_RULES)


def near_duplicates(spark: SparkSession, source_dir: str) -> DataFrame:
    """Group near-duplicate documents by word bigram similarity and flag the one to keep in each group."""
    docs = spark.read.parquet(f"{source_dir}/documents.parquet")
    return find_near_duplicate_groups(docs, MinHashSimilarity(width=2)).drop("digest")


def tiered_packing(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return each document piece's position in the training sequences, with a checksum of its token ids."""
    docs = spark.read.parquet(f"{source_dir}/documents.parquet")
    packed = pack_documents(docs, tokenizer_path(PACKING_TOKENIZER), END_OF_DOCUMENT)
    placement_columns = (
        "doc_tokens",
        "sequence_id",
        "offset",
        "tier",
        "step_id",
        "device",
    )
    return packed.select(
        "doc_id",
        "start",
        "length",
        F.crc32("ids").alias("ids_crc32"),
        *placement_columns,
    )
