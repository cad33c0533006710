"""Test production settings on sample tables, using many scan and shuffle partitions to simulate a cluster."""

import hashlib
import zlib
from collections import defaultdict

import numpy as np
import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from lodgestar.llm import queries
from lodgestar.llm.tokenizing import tokenizer_path
from lodgestar.session import settings
from tests.support import get_data_dir, read_rows


@pytest.fixture
def folder(spark, at_scale):
    with settings(
        spark,
        {
            "spark.sql.shuffle.partitions": "11",
            "spark.sql.execution.arrow.maxRecordsPerBatch": "97",
        },
    ):
        yield get_data_dir("sf0.01")


@pytest.fixture
def texts(folder):
    return {row["doc_id"]: row["text"] or "" for row in read_rows(folder, "documents")}


def sha256(text):
    return hashlib.sha256(text.encode()).hexdigest()


def encode_with_reference_tokenizer(name, texts):
    tokenizer = Tokenizer.from_file(tokenizer_path(name))
    return {
        doc_id: tokenizer.encode(text, add_special_tokens=False).ids
        for doc_id, text in texts.items()
    }


def test_sentencepiece_round_trip_matches_reference_tokenizer(spark, folder, texts):
    tokenizer = SentencePieceProcessor(model_file=tokenizer_path(queries.PIECE_MODEL))
    expected = []
    for doc_id, text in texts.items():
        ids = tokenizer.encode(text)
        expected.append(
            (
                doc_id,
                len(ids),
                sha256(",".join(map(str, ids))),
                sha256(tokenizer.decode(ids)),
            )
        )
    assert sorted(
        map(tuple, queries.sentencepiece_round_trip(spark, folder).collect())
    ) == sorted(expected)


def test_token_counts_match_reference_tokenizer(spark, folder, texts):
    expected = sorted(
        (doc_id, len(ids))
        for doc_id, ids in encode_with_reference_tokenizer(
            queries.COUNTING_TOKENIZER, texts
        ).items()
    )
    assert (
        sorted(
            (row.doc_id, row.n_tokens)
            for row in queries.token_counts(spark, folder).collect()
        )
        == expected
    )


def test_packs_every_token_exactly_once(spark, folder, texts):
    encoded = encode_with_reference_tokenizer(queries.PACKING_TOKENIZER, texts)
    ids_by_doc = {
        doc_id: np.array([*ids, queries.END_OF_DOCUMENT], "<u4")
        for doc_id, ids in encoded.items()
    }
    pieces = queries.tiered_packing(spark, folder).collect()
    doc_offsets = defaultdict(int)
    sequence_offsets = defaultdict(int)
    for piece in sorted(pieces, key=lambda piece: piece.start):
        assert piece.start == doc_offsets[piece.doc_id]
        assert piece.ids_crc32 == zlib.crc32(
            ids_by_doc[piece.doc_id][piece.start : piece.start + piece.length]
        )
        doc_offsets[piece.doc_id] += piece.length
    assert doc_offsets == {doc_id: len(ids) for doc_id, ids in ids_by_doc.items()}
    for piece in sorted(pieces, key=lambda piece: piece.offset):
        assert (
            piece.offset
            == sequence_offsets[piece.sequence_id]
            <= piece.tier - piece.length
        )
        sequence_offsets[piece.sequence_id] += piece.length
