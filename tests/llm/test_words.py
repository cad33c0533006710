"""Tests for executor-side text routines against pure Python references and the tokenizer libraries."""

import json
import sys
from itertools import groupby, pairwise

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer
from xxhash import xxh3_64_intdigest

from lodgestar.llm import vocabulary, words
from lodgestar.llm.arrays import compress, decompress, iter_text_slices
from lodgestar.llm.tokenizing import (
    PLAIN_LETTERS,
    JsonEncoder,
    TokenizerFile,
    tokenizer_path,
)
from tests.llm.support import EDGE_CASE_TEXTS, shingles

FRAGMENTS = [
    *"aB1.'sé\u0301 \n\t\r\u00a0\u2003\u3000\x1c\x85Σ漢",
    "  ",
    "'ll",
    "<|endoftext|>",
    "<|startoftext|>",
]
TEXTS = st.lists(
    st.none()
    | st.lists(st.sampled_from(FRAGMENTS), max_size=25).map("".join)
    | st.text(),
    max_size=8,
)
hypothesis_settings = settings(
    max_examples=300, deadline=None, derandomize=True, database=None
)


@hypothesis_settings
@given(
    st.lists(st.integers(-(2**63), 2**63 - 1)),
    st.sampled_from([np.uint8, np.uint16, np.int32, np.int64]),
)
def test_integer_compression_round_trips(numbers, dtype):
    array = np.array(numbers, np.int64).astype(dtype)
    assert decompress(compress(array), dtype).tolist() == array.tolist()


@hypothesis_settings
@given(TEXTS, st.integers(1, 30))
def test_slices_contain_each_text_once_in_order(texts, size):
    slices = iter_text_slices(pa.array(["skipped", *texts], pa.string())[1:], size)
    assert [text for text_slice in slices for text in text_slice.to_pylist()] == [
        text or "" for text in texts
    ]


@hypothesis_settings
@given(TEXTS, st.integers(1, 5))
@example(["a b c", "A  b\nc ", "b a", "a b", "ab", "É", "é"], 2)
def test_shingle_hashing_preserves_intersection_sizes(texts, width):
    hash_sets = [
        set(hashes)
        for hashes in words.iter_shingle_sets(pa.array(texts, pa.string()), width)
    ]
    shingle_sets = [shingles(text, width) for text in texts]
    assert [len(a & b) for a in hash_sets for b in hash_sets] == [
        len(a & b) for a in shingle_sets for b in shingle_sets
    ]


@pytest.mark.parametrize("cached", [1, 4, 1000])
def test_repeated_shingles_are_counted_regardless_of_hash_batch_size(
    monkeypatch, cached
):
    monkeypatch.setattr(words, "CACHED_HASHES", cached)
    thrice, twice, once = words.iter_shingle_sets(
        pa.array(["a b a b a b", "a b a b c", "a b c"]), 2, repeats=True
    )
    assert all(
        hashes.tolist() == sorted(set(hashes.tolist()))
        for hashes in (thrice, twice, once)
    )
    intersection_sizes = [
        len({*left} & {*right})
        for left in (thrice, twice, once)
        for right in (thrice, twice, once)
    ]
    assert intersection_sizes == [5, 3, 1, 3, 4, 2, 1, 2, 2]


def test_only_long_words_are_hashed_individually(monkeypatch):
    hashed_words = []

    def spy_hash(word):
        hashed_words.append(bytes(word))
        return xxh3_64_intdigest(word)

    for name, module in list(sys.modules.items()):
        if name.startswith("lodgestar.") and hasattr(module, "xxh3_64_intdigest"):
            monkeypatch.setattr(module, "xxh3_64_intdigest", spy_hash)
    texts = pa.array([" ".join("w" * length for length in range(1, 18))])
    assert [len(hashes) for hashes in words.iter_shingle_sets(texts, 1)] == [17]
    assert [len(set(ids)) for batch in vocabulary.encode(texts) for ids in batch] == [
        17
    ]
    assert set(hashed_words) == {b"w" * 17}


@hypothesis_settings
@given(TEXTS)
@example([None])
@example(EDGE_CASE_TEXTS)
@example([" ".join(map(str, range(words.CACHED_HASHES + 1)))])
def test_byte_class_runs_and_hashes_match_reference(texts):
    column = pa.array([text or "" for text in texts], pa.string())
    byte_classes = vocabulary.BYTE_CLASSES
    runs = words.split_by_byte_class(column, byte_classes)
    decoded = runs.distinct.take(runs.codes).to_pylist()
    expected = [
        [
            bytes(run)
            for byte_class, run in groupby(
                (text or "").encode(), byte_classes.__getitem__
            )
            if byte_class
        ]
        for text in texts
    ]
    assert [decoded[start:end] for start, end in pairwise(runs.bounds)] == expected
    for split_result in (
        runs,
        words.split_at_boundaries(column, (words.all_bytes_except(b" "), b" ")),
    ):
        assert split_result.hashes().tolist() == list(
            map(xxh3_64_intdigest, split_result.distinct.to_pylist())
        )


@hypothesis_settings
@given(TEXTS, TEXTS)
@example(EDGE_CASE_TEXTS, ["The the the the THE", ""])
def test_marked_adds_boundary_tokens_and_dictionary_encodes_ids(
    first_texts, second_texts
):
    batches = [
        batch
        for texts in ([None, *first_texts], second_texts)
        for batch in vocabulary.encode(pa.array(texts, pa.string()))
    ]
    ids, codes = vocabulary.marked(batches)
    expected = [
        token
        for batch in batches
        for token_ids in batch
        for token in (vocabulary.BEGIN, *token_ids, vocabulary.END)
    ]
    assert ids[codes].tolist() == expected and codes.dtype == np.int32
    assert ids.tolist() == list(
        dict.fromkeys([*range(vocabulary.RESERVED_IDS), *expected])
    )


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_per_word_encoding_matches_reference_tokenizer(name):
    reference = Tokenizer.from_file(tokenizer_path(name))
    encoder = TokenizerFile.read(tokenizer_path(name)).encoder()

    @hypothesis_settings
    @given(TEXTS)
    @example(EDGE_CASE_TEXTS)
    @example(
        [
            f"{letter} {letter}{letter}, x{letter}.\n{letter}x"
            for letter in PLAIN_LETTERS
        ]
        + [PLAIN_LETTERS]
    )
    def assert_same_token_ids(texts):
        actual = [
            ids
            for batch in encoder.encode(pa.array(texts, pa.string()))
            for ids in batch.to_pylist()
        ]
        assert actual == [
            reference.encode(text or "", add_special_tokens=False).ids for text in texts
        ]

    assert_same_token_ids()


def test_context_dependent_tokenizer_encodes_full_texts_without_truncation():
    definition = json.loads(
        TokenizerFile.read(tokenizer_path("byte_bpe_50k.json")).content
    )
    definition["pre_tokenizer"]["add_prefix_space"] = True
    reference = Tokenizer.from_str(json.dumps(definition))
    text = "one\ntwo\tthree four five"
    expected = reference.encode(text).ids
    reference.enable_truncation(2)
    assert next(
        JsonEncoder(reference.to_str().encode()).encode(pa.array([text]))
    ).to_pylist() == [expected]


def test_word_cache_segments_each_word_once_until_full(monkeypatch):
    segmented_words = []

    def segment(uncached_words):
        segmented_words.extend(uncached_words.to_pylist())
        return pa.array(
            [list(word) for word in uncached_words.to_pylist()], pa.list_(pa.int32())
        )

    monkeypatch.setattr(words, "REMEMBERED_WORDS", 3)
    cache = words.WordCache(segment)
    for batch in ([b"a", b"bc"], [b"d", b"bc"], [b"e", b"a"], [b"a"], []):
        assert cache.ids(pa.array(batch, pa.binary())).to_pylist() == [
            list(word) for word in batch
        ]
    assert segmented_words == [b"a", b"bc", b"d", b"e", b"a"]
