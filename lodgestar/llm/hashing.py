"""Vectorized 64-bit XXH3 hashing of words.

The overhead of calling ``xxhash`` far exceeds the cost of hashing one word. For inputs of up to 16 bytes, the hash is
a short formula over the leading and trailing bytes, applied here to whole arrays. Constants come from the XXH3 spec.
"""

import numpy as np
from xxhash import xxh3_64_intdigest

LOW_32_MASK = 2**32 - 1


def hash_spans(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Return the ``xxh3_64_intdigest`` hash of each ``data[start:end]`` span."""
    hashes = np.empty(len(starts), np.uint64)
    lengths = (ends - starts).astype(np.int64, copy=False)
    for min_length, max_length, hash_func in (
        (1, 3, _hash_byte_spans),
        (4, 8, _hash_int_spans),
        (9, 16, _hash_long_spans),
    ):
        indices = np.flatnonzero((lengths >= min_length) & (lengths <= max_length))
        if len(indices):
            hashes[indices] = hash_func(
                data, starts.take(indices), lengths.take(indices)
            )
    fallback_indices = np.flatnonzero((lengths == 0) | (lengths > max_length))
    view = memoryview(data)
    spans = zip(starts[fallback_indices].tolist(), ends[fallback_indices].tolist())
    hashes[fallback_indices] = np.fromiter(
        (xxh3_64_intdigest(view[start:end]) for start, end in spans), np.uint64
    )
    return hashes


def _hash_byte_spans(
    data: np.ndarray, starts: np.ndarray, lengths: np.ndarray
) -> np.ndarray:
    first, middle, last = (
        _read_little_endian(data, starts + offset, 1)
        for offset in (0, lengths >> 1, lengths - 1)
    )
    acc = (
        middle << 24 | first << 16 | lengths.view(np.uint64) << 8 | last
    ) ^ 0x87275A9B
    acc *= 0xC2B2AE3D27D4EB4F
    acc ^= acc >> 29
    acc *= 0x165667B19E3779F9
    return acc ^ acc >> 32


def _hash_int_spans(
    data: np.ndarray, starts: np.ndarray, lengths: np.ndarray
) -> np.ndarray:
    acc = (
        _read_little_endian(data, starts, 4) << 32
        | _read_little_endian(data, starts + lengths - 4, 4)
    ) ^ 0xC73AB174C5ECD5A2
    acc ^= (acc << 49 | acc >> 15) ^ (acc << 24 | acc >> 40)
    acc *= 0x9FB21C651E98DF25
    acc ^= (acc >> 35) + lengths.view(np.uint64)
    acc *= 0x9FB21C651E98DF25
    return acc ^ acc >> 28


def _hash_long_spans(
    data: np.ndarray, starts: np.ndarray, lengths: np.ndarray
) -> np.ndarray:
    first = _read_little_endian(data, starts, 8) ^ 0x6782737BEA4239B9
    last = _read_little_endian(data, starts + lengths - 8, 8) ^ 0xAF56BC3B0996523A
    acc = (
        lengths.view(np.uint64)
        + first.byteswap()
        + last
        + (first * last ^ _multiply_high_64(first, last))
    )
    acc ^= acc >> 37
    acc *= 0x165667919E3779F9
    return acc ^ acc >> 32


def _read_little_endian(data: np.ndarray, offsets: np.ndarray, size: int) -> np.ndarray:
    """Read a little-endian unsigned integer of ``size`` bytes at each offset."""
    strided_view = np.ndarray(len(data) - size + 1, f"<u{size}", data, strides=1)
    return strided_view[offsets].astype(np.uint64, copy=False)


def _multiply_high_64(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Return the upper 64 bits of each 128-bit product."""
    left_low = left & LOW_32_MASK
    left_high = left >> 32
    right_low = right & LOW_32_MASK
    right_high = right >> 32
    cross_term = left_high * right_low + (left_low * right_low >> 32)
    return (
        left_high * right_high
        + (cross_term >> 32)
        + (left_low * right_high + (cross_term & LOW_32_MASK) >> 32)
    )
