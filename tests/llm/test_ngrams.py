"""Test packed n-grams against plain dictionaries, including IDs too wide to pack into a single long."""

from collections import Counter

import numpy as np
import pytest

from lodgestar.llm import ngrams


@pytest.mark.parametrize("rows", [0, 1, 3000])
@pytest.mark.parametrize("largest", [50, 2**32 - 1])
@pytest.mark.parametrize("length", [1, 3, 5])
def test_ngram_counting_lookup_and_partitioning_are_lossless(length, largest, rows):
    word_ids = np.array(
        [0, 1, 7, largest // 2, largest - 1, largest], ngrams.WORD_ID_DTYPE
    )
    ids, query_ids = np.random.default_rng(0).choice(word_ids, (2, rows, length))
    counts = ngrams.aggregate_ngrams(
        ngrams.make_ngram_records(ids, count=np.full(rows, 2**33))
    )
    expected = sorted(Counter(map(tuple, ids.tolist())).items())
    assert [(tuple(gram), count / 2**33) for gram, count in counts] == expected
    assert [
        (tuple(gram), count) for gram, count in zip(*ngrams.count_distinct_rows(ids))
    ] == expected

    index_by_ngram = {gram: index for index, (gram, _) in enumerate(expected)}
    assert ngrams.find(counts["ids"], query_ids).tolist() == [
        index_by_ngram.get(tuple(gram), -1) for gram in query_ids.tolist()
    ]

    for records in (counts, ngrams.make_ngram_records(ids)):
        shards = ngrams.assign_shards(records["ids"], 7)
        deserialized, _ = ngrams.deserialize_ngrams(
            ngrams.partition_ngrams(records, shards).values(), records.dtype
        )
        assert np.array_equal(deserialized, records[np.argsort(shards, kind="stable")])


def test_serialization_omits_zero_bytes_and_supports_mixed_widths(monkeypatch):
    sizes, original_compress = [], ngrams.compress
    monkeypatch.setattr(
        ngrams,
        "compress",
        lambda values: sizes.append(values.nbytes) or original_compress(values),
    )
    ids = np.arange(240, dtype=ngrams.WORD_ID_DTYPE).reshape(-1, 3)
    counts = np.arange(80)
    narrow = ngrams.make_ngram_records(ids, count=counts)
    wide = ngrams.make_ngram_records(ids << 24, count=-counts)
    payloads = [
        ngrams.to_shard_row(records, 0)["parcel"][0].as_py()
        for records in (narrow, wide, narrow)
    ]
    assert sizes == [4 * 80, 20 * 80, 4 * 80]
    assert np.array_equal(
        ngrams.deserialize_ngrams(payloads, narrow.dtype)[0],
        np.concatenate([narrow, wide, narrow]),
    )
    assert not len(ngrams.to_shard_row(narrow[:0], 0))


@pytest.mark.parametrize("words", [1, 4, 2**21])
def test_grouping_is_stable_regardless_of_high_bit_ties(words):
    ids = np.random.default_rng(0).integers(
        2**21 - words, 2**21, (5000, 3), ngrams.WORD_ID_DTYPE
    )
    order, starts = ngrams.group(ids)
    assert np.array_equal(order, np.lexsort(ids.T[::-1]))
    assert np.array_equal(ids[order[starts]], np.unique(ids, axis=0))


@pytest.mark.parametrize("rows", [0, 1, 300])
@pytest.mark.parametrize("largest", [50, 2**32 - 1])
def test_prefix_lookup_returns_first_matching_ngram(largest, rows):
    word_ids = np.array(
        [0, 1, 7, largest // 2, largest - 1, largest], ngrams.WORD_ID_DTYPE
    )
    ids, query_ids = np.random.default_rng(0).choice(word_ids, (2, 500, 5))
    known_ngrams, _ = ngrams.count_distinct_rows(ids[:rows])
    first_indices = {}
    for index, gram in enumerate(known_ngrams.tolist()):
        for length in range(2, 6):
            first_indices.setdefault(tuple(gram[:length]), index)
    prefixes = {
        (row, length): tuple(gram[:length])
        for row, gram in enumerate(query_ids.tolist())
        for length in range(2, 6)
    }
    matches_by_length = enumerate(
        ngrams.iter_prefix_matches(known_ngrams, query_ids), 2
    )
    actual = {
        (row, length): index
        for length, matches in matches_by_length
        for row, index in zip(*matches)
    }
    assert actual == {
        key: first_indices[prefix]
        for key, prefix in prefixes.items()
        if prefix in first_indices
    }
