"""Test SentencePiece IDs from the chunk table against the reference tokenizer run on full texts."""

from hashlib import sha256
from pathlib import Path

import pytest
from pyspark import TaskContext
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from lodgestar.llm import pieces, queries
from lodgestar.llm.blocks import DocumentBlocks
from lodgestar.llm.tokenizing import tokenizer_path
from tests.llm.support import create_corpus_df, in_order, make_edge_case_rows
from tests.support import create_df, get_query_plan, read_rows, collect_sorted_rows

MODEL_PATH = tokenizer_path(queries.PIECE_MODEL)
REFERENCE_TOKENIZER = SentencePieceProcessor(model_file=MODEL_PATH)


@pytest.mark.parametrize(
    "block_bytes", [40_000, 2**24], ids=["many blocks", "one block"]
)
def test_encode_and_decode_match_reference_tokenizer(spark, block_bytes):
    encoded_df = pieces.encode(
        create_corpus_df(spark, make_edge_case_rows()), MODEL_PATH, block_bytes
    )
    actual = encoded_df.withColumn("text", pieces.decode("ids", MODEL_PATH)).collect()
    expected_ids = [
        (doc_id, REFERENCE_TOKENIZER.encode(text or ""))
        for doc_id, text in make_edge_case_rows()
    ]
    assert in_order(actual) == in_order(
        (doc_id, ids, REFERENCE_TOKENIZER.decode(ids)) for doc_id, ids in expected_ids
    )


def test_encodes_full_texts_when_pieces_span_word_boundaries(spark, tmp_path):
    # Replace the piece "▁their" with a synthetic piece of the same byte length.
    patched_path = tmp_path / "crossing.model"
    patched_path.write_bytes(
        Path(MODEL_PATH)
        .read_bytes()
        .replace("\b▁their\x15".encode(), "\b▁a▁b\x15".encode())
    )
    tokenizer = SentencePieceProcessor(model_file=str(patched_path))
    rows = [(1, "a b c"), (2, ""), (3, "a b c")]
    assert tokenizer.encode("a b", out_type=str) == ["▁a▁b"]
    actual = pieces.encode(create_corpus_df(spark, rows), str(patched_path)).collect()
    assert in_order(actual) == [
        (doc_id, tokenizer.encode(text)) for doc_id, text in rows
    ]


def test_decode_matches_reference_tokenizer_on_malformed_id_sequences(spark):
    malformed_ids = [1, 0, REFERENCE_TOKENIZER.piece_to_id("<0xE6>"), 2]
    decoded_df = create_df(spark, "ids array<int>", [(malformed_ids,), (None,)]).select(
        pieces.decode("ids", MODEL_PATH)
    )
    assert collect_sorted_rows(decoded_df) == [
        (REFERENCE_TOKENIZER.decode(malformed_ids),),
        (None,),
    ]


def test_handles_empty_input_and_null_or_empty_text(spark):
    assert pieces.encode(create_corpus_df(spark, []), MODEL_PATH).isEmpty()
    assert collect_sorted_rows(
        pieces.encode(create_corpus_df(spark, [(1, None), (2, "")]), MODEL_PATH)
    ) == [(1, []), (2, [])]


def test_documents_are_shuffled_once(spark, sample_dir):
    encoded_df = pieces.encode(
        spark.read.parquet(f"{sample_dir}/documents.parquet"), MODEL_PATH
    )
    encoded_df.collect()
    final_plan = get_query_plan(encoded_df).partition("Initial Plan")[0]
    assert (final_plan.count("- Exchange"), final_plan.count("ReusedExchange")) == (
        3,
        1,
    )


def test_task_retry_does_not_change_output(spark):
    @F.udf("string")
    def fail_on_first_attempt(text):
        if text == "far" and TaskContext.get().attemptNumber() == 0:
            raise OSError("lost the machine")
        return text

    flaky_df = create_corpus_df(spark, make_edge_case_rows()).withColumn(
        "text", fail_on_first_attempt("text")
    )
    expected = [
        (doc_id, REFERENCE_TOKENIZER.encode(text or ""))
        for doc_id, text in make_edge_case_rows()
    ]
    assert in_order(pieces.encode(flaky_df, MODEL_PATH, 100_000).collect()) == in_order(
        expected
    )


def test_duplicate_rows_are_distributed_evenly_across_blocks(spark):
    duplicates_df = spark.range(900, numPartitions=3).selectExpr(
        "7 AS doc_id", "'hot' AS text"
    )
    blocks = DocumentBlocks(
        duplicates_df, lambda texts: [b""] * len(texts), block_bytes=12_000
    )
    block_sizes_df = (
        blocks.apply(lambda _, rows: rows.select(["block"]), "block int")
        .groupBy("block")
        .count()
    )
    assert [row["count"] for row in block_sizes_df.collect()] == [90] * 10


def test_round_trip_query_matches_reference_ids_and_original_text(spark, sample_dir):
    expected = []
    for row in read_rows(sample_dir, "documents"):
        ids = REFERENCE_TOKENIZER.encode(row["text"])
        digests = (
            sha256(text.encode()).hexdigest()
            for text in (",".join(map(str, ids)), row["text"])
        )
        expected.append((row["doc_id"], len(ids), *digests))
    assert in_order(
        queries.sentencepiece_round_trip(spark, sample_dir).collect()
    ) == in_order(expected)
