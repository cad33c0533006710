"""Small NumPy and Arrow routines that the operators use inside their tasks."""

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.typing import ArrayLike, DTypeLike

SLICE_BYTES = 4 * 2**20
SIZE_BYTES = 4

_CODEC = pa.Codec("zstd", 1)


def iter_text_slices(texts: pa.Array, size: int = SLICE_BYTES) -> Iterator[pa.Array]:
    """Consecutive runs of whole texts of about ``size`` bytes, with nulls as empty texts."""
    texts = texts.fill_null("")
    starts = lengths_to_offsets(pc.binary_length(texts).to_numpy())[:-1]
    for first, end in pairwise([*find_run_starts(starts // size), len(texts)]):
        yield texts[first:end]


def to_byte_buffer(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of non-null strings end to end, and the bounds between the strings."""
    values = values.cast(pa.binary())
    _, offsets, data = values.buffers()
    bounds = np.frombuffer(offsets, np.int32, len(values) + 1, 4 * values.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[bounds[0] : bounds[-1]],
        bounds - bounds[0],
    )


def from_byte_buffer(data: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """The inverse of ``bytes_of``, without copying the bytes."""
    buffers = [None, pa.py_buffer(bounds.astype(np.int32)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.binary(), len(bounds) - 1, buffers)


def lengths_to_offsets(lengths: ArrayLike) -> np.ndarray:
    """Where each of consecutive runs starts, followed by where the last one ends."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def find_run_starts(values: np.ndarray) -> np.ndarray:
    """The positions at which a value differs from the one before."""
    changes = np.ones(len(values), bool)
    np.not_equal(values[1:], values[:-1], out=changes[1:])
    return changes.nonzero()[0]


def distinct(values: np.ndarray) -> np.ndarray:
    """The distinct values in ascending order. Sorting integers is several times faster than ``np.unique``."""
    ordered = np.sort(values)
    return ordered[find_run_starts(ordered)]


def sum_by_key(keys: np.ndarray, amounts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The distinct keys in ascending order, and the sum of the amounts of each."""
    order = np.argsort(keys, kind="stable")
    starts = find_run_starts(keys[order])
    return keys[order[starts]], np.add.reduceat(amounts[order], starts)


def compress(numbers: np.ndarray) -> bytes:
    """Integers in few bytes. Like bytes of all numbers are put together, so small numbers cost little."""
    planes = (
        np.ascontiguousarray(numbers)
        .view(np.uint8)
        .reshape(-1, numbers.itemsize)
        .T.copy()
        .tobytes()
    )
    return len(planes).to_bytes(SIZE_BYTES) + _CODEC.compress(planes, asbytes=True)


def decompress(compressed: bytes, dtype: DTypeLike) -> np.ndarray:
    """The inverse of ``compress``."""
    planes = _CODEC.decompress(
        compressed[SIZE_BYTES:], int.from_bytes(compressed[:SIZE_BYTES])
    )
    by_plane = np.frombuffer(planes, np.uint8).reshape(np.dtype(dtype).itemsize, -1)
    return np.stack(list(by_plane), axis=1).view(dtype).ravel()


def compress_each(lists: pa.ListArray) -> list[bytes]:
    """``compress`` for every list of integers."""
    values = lists.values.to_numpy()
    return [
        compress(values[start:end])
        for start, end in pairwise(lists.offsets.to_pylist())
    ]
