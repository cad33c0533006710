"""Corpus preparation pipeline: language filtering, quality filtering, near-deduplication and sequence packing."""

from pyspark.sql import DataFrame, SparkSession

from lodgestar.llm import kneser_ney
from lodgestar.llm.corpus import repartition_if_small
from lodgestar.llm.jobs import scratch_space
from lodgestar.llm.language import filter_by_language, learn_profiles
from lodgestar.llm.near_duplicates import drop_near_duplicates
from lodgestar.llm.packing import pack_documents
from lodgestar.llm.quality import filter_by_perplexity, select_trusted_documents
from lodgestar.llm.queries import END_OF_DOCUMENT, PACKING_TOKENIZER
from lodgestar.llm.tokenizing import tokenizer_path


def filter_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that match none of the language profiles learned from the corpus labels."""
    return filter_by_language(repartition_if_small(docs), learn_profiles(docs))


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop high-perplexity outliers per language, using a model trained on documents labelled clean."""
    trusted_docs = select_trusted_documents(
        docs, spark.read.parquet(f"{sf_dir}/labels.parquet")
    )
    return filter_by_perplexity(docs, kneser_ney.train(trusted_docs))


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first document in each near-duplicate cluster (80% overlap of five-word shingles)."""
    return drop_near_duplicates(docs)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize documents and split the token ids into segments of packed training sequences."""
    return pack_documents(docs, tokenizer_path(PACKING_TOKENIZER), END_OF_DOCUMENT)


STAGES = [
    ("language_id", filter_languages),
    ("quality", filter_quality),
    ("near_dedup", deduplicate),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materializing each stage's output as Parquet."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    *filter_stages, (_, final_stage) = STAGES
    with scratch_space(spark) as materialize_result:
        for _, stage in filter_stages:
            with scratch_space(spark) as materialize:
                docs = materialize(stage(spark, docs, sf_dir))
        return materialize_result(final_stage(spark, docs, sf_dir))
