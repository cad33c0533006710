"""Word tokenization with dictionary encoding, so that each distinct word is processed only once."""

from collections.abc import Callable, Iterator
from itertools import pairwise
from typing import NamedTuple, Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from lodgestar.llm.arrays import (
    to_byte_buffer,
    from_byte_buffer,
    distinct,
    find_run_starts,
    iter_text_slices,
)
from lodgestar.llm.hashing import hash_spans

ASCII_SPACES = b" \t\n\v\f\r"
SEGMENTED_BYTES = 2**16
REMEMBERED_WORDS = 2**21
MAX_CACHE_BYTES = 64 * 2**20
# Hashes per batch, sized to stay in the CPU cache during mixing.
CACHED_HASHES = 2**14
# Bytes of text per batch, sized to stay in the CPU cache during tokenization and hashing.
CACHED_BYTES = 2**18
# An odd number near 2**64 divided by the golden ratio, the usual choice for multiplicative hashing.
HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


class TokenizedTexts(NamedTuple):
    """Texts split into words: ``codes`` are indices into ``distinct``, and ``bounds`` are the text offsets."""

    distinct: pa.Array
    codes: np.ndarray
    bounds: np.ndarray

    @classmethod
    def cut(cls, data: np.ndarray, word_bounds: np.ndarray, bounds: np.ndarray) -> Self:
        encoded = pc.dictionary_encode(from_byte_buffer(data, word_bounds))
        return cls(encoded.dictionary, encoded.indices.to_numpy(), bounds)

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each distinct word."""
        data, bounds = to_byte_buffer(self.distinct)
        return hash_spans(data, bounds[:-1], bounds[1:])

    def join(self, ids: pa.ListArray) -> pa.ListArray:
        """Build each text's token ids from the ids of each distinct word."""
        ids_by_position = ids.take(self.codes)
        return pa.ListArray.from_arrays(
            ids_by_position.offsets.take(self.bounds), ids_by_position.values
        )


class WordCache:
    """A cache of the token ids that ``segment`` returns for each word, cleared whenever it is full."""

    def __init__(self, segment: Callable[[pa.Array], pa.ListArray]) -> None:
        self._segment = segment
        self._forget()

    def ids(self, words: pa.Array) -> pa.ListArray:
        """Return the token ids of each word, segmenting cache misses. ``words`` must be distinct."""
        if (
            len(self._words) > REMEMBERED_WORDS
            or self._words.nbytes + self._ids.nbytes > MAX_CACHE_BYTES
        ):
            self._forget()
        input_indices = pc.index_in(self._words, words).fill_null(-1).to_numpy()
        hit_indices = np.flatnonzero(input_indices >= 0)
        cache_indices = np.full(len(words), -1)
        cache_indices[input_indices[hit_indices]] = hit_indices
        uncached_words = words.filter(cache_indices < 0)
        cache_indices[cache_indices < 0] = len(self._words) + np.arange(
            len(uncached_words)
        )
        self._ids = pa.concat_arrays(
            [
                self._ids,
                *map(self._segment, iter_text_slices(uncached_words, SEGMENTED_BYTES)),
            ]
        )
        self._words = pa.concat_arrays([self._words, uncached_words])
        return self._ids.take(cache_indices)

    def _forget(self) -> None:
        self._words, self._ids = pa.array([], pa.binary()), pa.array(
            [], pa.list_(pa.int32())
        )


def split_at_boundaries(
    texts: pa.Array, *boundary_rules: tuple[bytes, bytes]
) -> TokenizedTexts:
    """Split between adjacent bytes that match a rule's ``(before, after)`` byte sets, preserving all bytes."""
    is_boundary = np.zeros((256, 256), bool)
    for before, after in boundary_rules:
        is_boundary[np.ix_(list(before), list(after))] = True
    data, text_bounds = to_byte_buffer(texts)
    candidate_offsets = np.flatnonzero(
        data <= max(byte for _, after in boundary_rules for byte in after)
    )
    split_offsets = candidate_offsets[
        is_boundary[data[candidate_offsets - 1], data[candidate_offsets]]
    ]
    word_bounds = distinct(np.concatenate([split_offsets, text_bounds], dtype=np.int32))
    return TokenizedTexts.cut(
        data, word_bounds, np.searchsorted(word_bounds, text_bounds)
    )


def all_bytes_except(excluded: bytes) -> bytes:
    return bytes(range(256)).translate(None, excluded)


def split_by_byte_class(texts: pa.Array, byte_classes: bytes) -> TokenizedTexts:
    """Split texts into runs of bytes of the same class, dropping class 0. Runs are dictionary-encoded by hash."""
    data, text_bounds = to_byte_buffer(texts)
    starts, ends, bounds = _find_byte_runs(data, text_bounds, byte_classes)
    hashes = np.empty(len(starts), np.uint64)
    for batch_start in range(0, len(starts), CACHED_HASHES):
        batch = slice(batch_start, batch_start + CACHED_HASHES)
        hashes[batch] = hash_spans(data, starts[batch], ends[batch])
    codes = pc.dictionary_encode(hashes).indices.to_numpy()
    first_indices = find_run_starts(np.maximum.accumulate(codes))
    words_and_gaps = from_byte_buffer(
        data,
        np.append(
            np.column_stack([starts[first_indices], ends[first_indices]]), len(data)
        ),
    )
    return TokenizedTexts(
        words_and_gaps.take(np.arange(0, len(words_and_gaps), 2)), codes, bounds
    )


def iter_shingle_sets(
    texts: pa.Array, width: int, repeats: bool = False
) -> Iterator[np.ndarray]:
    """Yield each text's distinct shingles of ``width`` words as 64-bit hashes in ascending order.

    Texts are ASCII-lowercased and split on ASCII whitespace. A text with fewer than ``width`` words has one
    shingle; a null text, or one without words, has none. With ``repeats``, each occurrence has its own hash.
    """
    byte_classes = bytes(byte not in ASCII_SPACES for byte in range(256))
    for batch in iter_text_slices(texts, CACHED_BYTES):
        data, text_bounds = to_byte_buffer(pc.ascii_lower(batch))
        starts, ends, bounds = _find_byte_runs(data, text_bounds, byte_classes)
        hashes = hash_spans(data, starts, ends)
        shingles = _rolling_hashes(hashes, width)
        for start, end in pairwise(bounds.tolist()):
            if end - start >= width:
                yield (_hash_occurrences if repeats else distinct)(
                    shingles[start : end - width + 1]
                )
            else:
                yield _rolling_hashes(hashes[start:end], max(end - start, 1))


def _find_byte_runs(
    data: np.ndarray, text_bounds: np.ndarray, byte_classes: bytes
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the start and end offsets of each run of a nonzero byte class, and the text bounds as run indices."""
    classes = np.frombuffer(bytearray(data).translate(byte_classes), np.uint8)
    is_boundary = np.ones(len(classes) + 1, bool)
    is_token_byte = classes != 0
    np.not_equal(classes[1:], classes[:-1], out=is_boundary[1:-1])
    is_boundary[text_bounds] = True
    starts = np.flatnonzero(is_boundary[:-1] & is_token_byte)
    ends = np.flatnonzero(is_boundary[1:] & is_token_byte)
    ends += 1
    return starts, ends, np.searchsorted(starts, text_bounds)


def _hash_occurrences(shingles: np.ndarray) -> np.ndarray:
    sorted_hashes = np.sort(shingles)
    duplicate_indices = (sorted_hashes[1:] == sorted_hashes[:-1]).nonzero()[0] + 1
    if not len(duplicate_indices):
        return sorted_hashes
    prior_counts = duplicate_indices - sorted_hashes.searchsorted(
        sorted_hashes[duplicate_indices]
    )
    sorted_hashes[duplicate_indices] += prior_counts.astype(np.uint64) * HASH_MULTIPLIER
    return distinct(sorted_hashes)


def _rolling_hashes(hashes: np.ndarray, width: int) -> np.ndarray:
    num_windows = max(len(hashes) - width + 1, 0)
    window_hashes = np.zeros(num_windows, np.uint64)
    for start in range(0, num_windows, CACHED_HASHES):
        batch = window_hashes[start : start + CACHED_HASHES]
        for offset in range(start, start + width):
            batch += hashes[offset : offset + len(batch)]
            batch *= HASH_MULTIPLIER
            batch ^= batch >> 32
    return window_hashes
