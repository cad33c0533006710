"""Test token counts against reference tokenizers and check that caching avoids re-encoding."""

import shutil

import pytest
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from lodgestar.llm import queries
from lodgestar.llm.token_counts import CACHE_TABLE, count_tokens
from lodgestar.llm.tokenizing import tokenizer_path
from lodgestar.sources.store import TableStore
from tests.llm.support import create_corpus_df, in_order, make_edge_case_rows
from tests.support import read_rows, collect_sorted_rows

BYTES = tokenizer_path(queries.COUNTING_TOKENIZER)
WORDS = tokenizer_path(queries.PACKING_TOKENIZER)


@pytest.mark.parametrize(
    "name", [queries.COUNTING_TOKENIZER, queries.PACKING_TOKENIZER, queries.PIECE_MODEL]
)
def test_counts_match_reference_tokenizer(spark, at_scale, name):
    path = tokenizer_path(name)
    tokenizer = (
        Tokenizer.from_file(path)
        if name.endswith(".json")
        else SentencePieceProcessor(model_file=path)
    )
    rows = [
        *make_edge_case_rows(),
        (1, "<|endoftext|>"),
        (2, "<|ENDOFTEXT|>"),
        *((n, "a hot text") for n in range(100)),
    ]
    expected = [
        (doc_id, len((text or "").encode()), len(tokenizer.encode(text or "")))
        for doc_id, text in rows
    ]
    assert in_order(
        count_tokens(create_corpus_df(spark, rows), path, TableStore(spark)).collect()
    ) == in_order(expected)


def test_only_distinct_cache_misses_are_encoded_and_appended(spark):
    cache = TableStore(spark)
    count_tokens(
        create_corpus_df(spark, [(1, "old text"), (2, "old text"), (3, None), (4, "")]),
        BYTES,
        cache,
    )
    assert cache.read(CACHE_TABLE).count() == 2

    modified_cache_df = cache.read(CACHE_TABLE).withColumn(
        "n_tokens", F.col("n_tokens") + 100
    )
    cache.write(CACHE_TABLE, modified_cache_df, partition_by="tokenizer")
    next_batch_df = create_corpus_df(
        spark, [(5, "old text"), (6, "new text"), (7, "new text")]
    )
    assert collect_sorted_rows(count_tokens(next_batch_df, BYTES, cache)) == [
        (5, 8, 102),
        (6, 8, 2),
        (7, 8, 2),
    ]
    files = cache.paths(CACHE_TABLE)
    count_tokens(next_batch_df, BYTES, cache)
    assert cache.paths(CACHE_TABLE) == files and cache.read(CACHE_TABLE).count() == 3


def test_cache_is_keyed_by_tokenizer_content_and_normalized_text(spark, tmp_path):
    cache = TableStore(spark)
    docs_df = create_corpus_df(spark, [(1, "Two  Words"), (2, "two\nwords")])
    cache_sizes = []
    for path in (BYTES, shutil.copy(BYTES, tmp_path / "renamed.json"), WORDS):
        count_tokens(docs_df, str(path), cache)
        cache_sizes.append(cache.read(CACHE_TABLE).count())
    assert cache_sizes == [2, 2, 3]


def test_handles_empty_input_and_rejects_unknown_tokenizer_format(spark):
    assert count_tokens(create_corpus_df(spark, []), BYTES, TableStore(spark)).isEmpty()
    with pytest.raises(ValueError, match="known kinds"):
        count_tokens(create_corpus_df(spark, []), "vocabulary.txt", TableStore(spark))


def test_query_flags_long_documents(spark, sample_dir):
    tokenizer = Tokenizer.from_file(BYTES)
    expected = []
    for row in read_rows(sample_dir, "documents"):
        count = len(tokenizer.encode(row["text"]))
        expected.append((row["doc_id"], len(row["text"].encode()), count, count > 1024))
    assert in_order(queries.token_counts(spark, sample_dir).collect()) == in_order(
        expected
    )
