"""Test that sequence packing preserves all tokens, fills context windows and balances training steps."""

import random
import zlib
from collections import Counter, defaultdict
from itertools import accumulate

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from lodgestar.llm import queries
from lodgestar.llm.packing import TIERS, balance_steps, fill_windows, pack_documents
from lodgestar.llm.tokenizing import tokenizer_path
from tests.llm.support import create_corpus_df, make_edge_case_rows
from tests.support import read_rows, collect_sorted_rows

TOKENIZER_PATH = tokenizer_path(queries.PACKING_TOKENIZER)
REFERENCE_TOKENIZER = Tokenizer.from_file(TOKENIZER_PATH)


def encode_with_eos(text):
    return [*REFERENCE_TOKENIZER.encode(text or "", add_special_tokens=False).ids, 1]


def sequence_lengths(pieces):
    """Return the length of each sequence, asserting that its pieces are contiguous."""
    sequences = defaultdict(list)
    for piece in sorted(pieces, key=lambda piece: piece.offset):
        sequences[piece.sequence_id, piece.tier].append(piece)
    lengths = {}
    for key, sequence_pieces in sequences.items():
        *offsets, lengths[key] = accumulate(
            (piece.length for piece in sequence_pieces), initial=0
        )
        assert offsets == [piece.offset for piece in sequence_pieces]
    return lengths


def test_fills_long_windows_from_shorter_tiers_and_splits_documents_to_fit():
    windows = fill_windows([22, 11, 5, 3, 3, 2, 1], [4, 8, 16])
    assert [
        (tier, [(piece.document, piece.length) for piece in pieces])
        for tier, pieces in windows
    ] == [
        (16, [(0, 16)]),
        (16, [(1, 11), (2, 5)]),
        (8, [(0, 6), (5, 2)]),
        (4, [(4, 3), (6, 1)]),
        (16, [(3, 3)]),
    ]
    assert [
        [piece.length for piece in pieces] for _, pieces in fill_windows([7, 7], [8])
    ] == [[7, 1], [6]]
    assert [
        [piece.length for piece in pieces] for _, pieces in fill_windows([7, 7], [8], 1)
    ] == [[7], [7]]


@settings(deadline=None, derandomize=True, database=None)
@given(st.lists(st.integers(1, 70)))
def test_every_token_is_packed_once_and_only_last_window_is_partial(lengths):
    windows = list(fill_windows(lengths, [4, 8, 32]))
    positions = [
        (doc, start + i)
        for _, pieces in windows
        for length, doc, start in pieces
        for i in range(length)
    ]
    assert sorted(positions) == [
        (doc, i) for doc, length in enumerate(lengths) for i in range(length)
    ]
    assert all(
        sum(piece.length for piece in pieces) == tier for tier, pieces in windows[:-1]
    )


def test_steps_balance_tokens_and_attention_cost_across_devices():
    rng = random.Random(1)
    windows = list(
        fill_windows([1 + int(rng.lognormvariate(6, 1)) for _ in range(6000)], TIERS)
    )
    tokens = defaultdict(Counter)
    costs = defaultdict(Counter)
    tiers = defaultdict(set)
    for window, step, device in balance_steps(windows, 2048, devices=8):
        tokens[step][device] += window.tier
        costs[step][device] += window.attention_cost()
        tiers[step].add(window.tier)
    assert set(map(frozenset, tiers.values())) == {frozenset([tier]) for tier in TIERS}
    assert sum(
        device_tokens != dict.fromkeys(range(8), 2048)
        for device_tokens in tokens.values()
    ) <= len(TIERS)
    synchronized_cost = sum(
        8 * max(device_costs.values()) for device_costs in costs.values()
    )
    assert (
        sum(device_costs.total() for device_costs in costs.values())
        > 0.98 * synchronized_cost
    )


def test_packing_edge_cases_is_lossless_and_independent_of_partitioning(spark):
    docs_df = create_corpus_df(spark, make_edge_case_rows())
    packed_df = pack_documents(docs_df, TOKENIZER_PATH, 1, block_bytes=100_000)
    pieces = packed_df.collect()
    actual = Counter(
        (piece.doc_id, piece.doc_tokens, *indexed_token)
        for piece in pieces
        for indexed_token in enumerate(
            np.frombuffer(piece.ids, "<u4").tolist(), piece.start
        )
    )
    encoded = [
        (doc_id, encode_with_eos(text)) for doc_id, text in make_edge_case_rows()
    ]
    assert actual == Counter(
        (doc_id, len(ids), *indexed_token)
        for doc_id, ids in encoded
        for indexed_token in enumerate(ids)
    )
    assert (
        sum(length != tier for (_, tier), length in sequence_lengths(pieces).items())
        <= 5
    )
    unique_df = docs_df.dropDuplicates(["doc_id", "text"])
    single_partition_df, multi_partition_df = (
        pack_documents(
            unique_df.repartition(count), TOKENIZER_PATH, 1, block_bytes=100_000
        )
        for count in (1, 5)
    )
    assert collect_sorted_rows(single_partition_df) == collect_sorted_rows(
        multi_partition_df
    )


def test_handles_empty_input_and_rejects_non_divisible_tiers(spark):
    assert pack_documents(create_corpus_df(spark, []), TOKENIZER_PATH, 1).isEmpty()
    with pytest.raises(ValueError, match="divisors"):
        pack_documents(
            create_corpus_df(spark, []), TOKENIZER_PATH, 1, tiers=[300, 2048]
        )


def test_packing_query_has_correct_checksums_and_minimal_padding(spark, sample_dir):
    ids_by_doc = {
        row["doc_id"]: np.array(encode_with_eos(row["text"]), "<u4")
        for row in read_rows(sample_dir, "documents")
    }
    pieces = queries.tiered_packing(spark, sample_dir).collect()
    assert all(
        row.ids_crc32 == zlib.crc32(ids_by_doc[row.doc_id][row.start :][: row.length])
        for row in pieces
    )
    lengths = sequence_lengths(pieces)
    assert (
        sum(lengths.values())
        == sum(map(len, ids_by_doc.values()))
        > sum(tier for _, tier in lengths) - 2048
    )
