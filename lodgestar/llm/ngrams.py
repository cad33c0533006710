"""Compact n-gram tables that Spark stores and shuffles in a few bytes per n-gram.

Within a task, n-grams are structured arrays of word ``ids`` (last token first) and numeric value fields.
They are shuffled as binary payloads (``PAYLOAD_SCHEMA``) holding sorted, delta-encoded runs. One Spark row
per n-gram would take several times the space of the source text.
"""

import math
from collections.abc import Callable, Iterable, Iterator, Mapping
from itertools import pairwise

import numpy as np
import pyarrow as pa
from numpy.typing import DTypeLike
from pyspark.sql import DataFrame

from lodgestar.llm.arrays import (
    lengths_to_offsets,
    compress,
    decompress,
    find_run_starts,
)
from lodgestar.llm.jobs import Batches, map_batches
from lodgestar.llm.words import HASH_MULTIPLIER

PAYLOAD_SCHEMA = "receiver long, sender long, topic string, parcel binary"
WORD_ID_DTYPE = np.uint32
KEY_BITS = 63


def ngram_dtype(length: int, **values: DTypeLike) -> np.dtype:
    return np.dtype([("ids", WORD_ID_DTYPE, (length,)), *values.items()])


def make_ngram_records(ids: np.ndarray, **values: np.ndarray) -> np.ndarray:
    """Build a structured array with one record per row of ``ids``."""
    ngrams = np.empty(
        len(ids),
        ngram_dtype(
            ids.shape[1], **{name: column.dtype for name, column in values.items()}
        ),
    )
    for field, column in zip(_to_columns(ngrams), [*ids.T, *values.values()]):
        field[:] = column
    return ngrams


def assign_shards(ids: np.ndarray, n_shards: int) -> np.ndarray:
    hashes = np.zeros(len(ids), np.uint64)
    for column in ids.T:
        hashes ^= column
        hashes *= HASH_MULTIPLIER
    hashes >>= 32
    hashes *= n_shards
    return (hashes >> 32).astype(np.min_scalar_type(n_shards))


def group(ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices that sort the rows of ``ids`` and the start of each run of equal rows in that order."""
    order, is_run_start = _argsort(_build_sort_keys(ids))
    return order, np.flatnonzero(is_run_start)


def count_distinct_rows(ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted distinct rows and their counts. Rows that fit in an int64 are sorted as packed keys."""
    widths = [_max_bit_length(column) for column in ids.T]
    if sum(widths) > KEY_BITS:
        order, starts = group(ids)
        return ids[order[starts]], np.diff(starts, append=len(ids))
    keys = np.sort(_build_sort_keys(ids))
    starts = find_run_starts(keys)
    keys = keys.take(starts)
    columns = np.empty((len(widths), len(starts)), WORD_ID_DTYPE)
    for column, width in zip(columns[::-1], widths[::-1]):
        column[:] = keys & (1 << width) - 1
        keys >>= width
    return columns.T, np.diff(starts, append=len(ids))


def aggregate_ngrams(ngrams: np.ndarray) -> np.ndarray:
    """Return the distinct n-grams in ascending order, summing their value fields."""
    order, starts = group(ngrams["ids"])
    ngrams = ngrams.take(order)
    if len(starts) == len(ngrams):
        return ngrams
    totals = ngrams.take(starts)
    for name in ngrams.dtype.names[1:]:
        totals[name] = np.add.reduceat(ngrams[name], starts)
    return totals


def find(reference: np.ndarray, queries: np.ndarray) -> np.ndarray:
    """Return the index of each row of ``queries`` in the sorted ``reference`` rows, or -1 if it is missing."""
    columns = np.array(
        [np.concatenate(column_pair) for column_pair in zip(reference.T, queries.T)]
    )
    reference, queries = np.split(_build_sort_keys(columns.T), [len(reference)])
    positions = np.searchsorted(reference, queries)
    return np.where(np.append(reference, -1)[positions] == queries, positions, -1)


def iter_prefix_matches(
    reference: np.ndarray, queries: np.ndarray
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each prefix length from 2, yield the indices of matching ``queries`` and of their first matches.

    ``reference`` must be sorted in ascending order. Queries with no match are skipped for longer prefixes.
    """
    if not len(reference):
        return
    query_indices, _ = _argsort(_build_sort_keys(queries[:, :2]))
    prefix_ids = reference[:, 0]
    positions = queries[:, 0].take(query_indices)
    for column in range(1, reference.shape[1]):
        keys = _combine_keys(prefix_ids, reference[:, column])
        query_keys = _combine_keys(positions, queries[:, column].take(query_indices))
        positions = np.searchsorted(keys, query_keys)
        matched = np.flatnonzero(keys.take(positions, mode="clip") == query_keys)
        query_indices = query_indices.take(matched)
        positions = positions.take(matched)
        yield query_indices, positions
        if column + 1 < reference.shape[1]:
            prefix_ids = np.zeros(len(keys), np.int64)
            starts = find_run_starts(keys)
            prefix_ids[starts] = starts
            np.maximum.accumulate(prefix_ids, out=prefix_ids)


def partition_ngrams(ngrams: np.ndarray, receivers: np.ndarray) -> dict[int, bytes]:
    """Serialize n-grams into one payload per receiver, preserving their order. Sorted input compresses best."""
    order = np.argsort(receivers, kind="stable")
    sizes = np.bincount(receivers)
    columns = [column.take(order) for column in _to_columns(ngrams)]
    active_receivers = np.flatnonzero(sizes)
    return dict(
        zip(
            active_receivers.tolist(),
            _serialize_columns(
                columns,
                ngrams["ids"].shape[1],
                lengths_to_offsets(sizes[active_receivers]),
            ),
        )
    )


def deserialize_ngrams(
    payloads: Iterable[bytes], kind: np.dtype
) -> tuple[np.ndarray, np.ndarray]:
    """Decode payloads, returning the concatenated n-grams and the row offsets of the payloads."""
    planes, plane_mask, offsets = _opened(payloads, kind.itemsize)
    ngrams = np.empty(offsets[-1], kind)
    is_segment_start = np.zeros(offsets[-1], bool)
    byte_offset = 0
    is_segment_start[offsets[:-1]] = True
    for column in _to_columns(ngrams):
        values = np.zeros(len(ngrams), column.dtype)
        for byte in np.flatnonzero(
            plane_mask[byte_offset : byte_offset + column.itemsize]
        ):
            _byte_plane(values, byte)[:] = planes[byte_offset + byte]
        if byte_offset < kind["ids"].itemsize:
            values, is_segment_start = _segmented_cumsum(
                values, is_segment_start
            ), is_segment_start | (values != 0)
        column[:] = values
        byte_offset += column.itemsize
    return ngrams, offsets


def to_payload_batch(
    payloads: Mapping[int, bytes], sender: int, topic: str = ""
) -> pa.RecordBatch:
    """Build ``PAYLOAD_SCHEMA`` rows from a mapping of receiver to payload."""
    return pa.record_batch(
        {
            "receiver": pa.array(payloads.keys(), pa.int64()),
            "sender": np.full(len(payloads), sender, np.int64),
            "topic": pa.repeat(topic, len(payloads)),
            "parcel": pa.array(payloads.values(), pa.binary()),
        }
    )


def returned(requests: pa.Table, responses: list[bytes]) -> pa.Table:
    """Build ``PAYLOAD_SCHEMA`` rows that route each response back to the sender of its request."""
    routing = {
        "receiver": requests["sender"],
        "sender": requests["receiver"],
        "topic": requests["topic"],
    }
    return pa.table({**routing, "parcel": pa.array(responses, pa.binary())})


def to_shard_row(ngrams: np.ndarray, shard: int) -> pa.Table:
    """Serialize a shard as a single payload row, with the shard as both sender and receiver."""
    [payload] = _serialize_columns(
        [column.copy() for column in _to_columns(ngrams)],
        ngrams["ids"].shape[1],
        lengths_to_offsets([len(ngrams)]),
    )
    return pa.table(to_payload_batch({shard: payload} if len(ngrams) else {}, shard))


def aggregate_shards(payloads: DataFrame, kind: np.dtype) -> DataFrame:
    """Group payloads by receiver and merge each group into a shard with ``aggregate_ngrams``."""

    def merge_payloads(shard_payloads: pa.Table) -> pa.Table:
        ngrams, _ = deserialize_ngrams(shard_payloads["parcel"].to_pylist(), kind)
        return to_shard_row(
            aggregate_ngrams(ngrams), shard_payloads["receiver"][0].as_py()
        )

    return payloads.groupBy("receiver").applyInArrow(merge_payloads, PAYLOAD_SCHEMA)


def map_shards(
    table: DataFrame,
    kind: np.dtype,
    function: Callable[[int, np.ndarray], Iterator[pa.RecordBatch]],
    schema: str = PAYLOAD_SCHEMA,
) -> DataFrame:
    """Apply ``function`` to the id and n-grams of each shard in a table."""

    def process_shards(batches: Batches) -> Batches:
        for batch in batches:
            for shard, payload in zip(batch["receiver"], batch["parcel"]):
                yield from function(
                    shard.as_py(), deserialize_ngrams([payload.as_py()], kind)[0]
                )

    return map_batches(table, process_shards, schema)


def _to_columns(ngrams: np.ndarray) -> list[np.ndarray]:
    return [*ngrams["ids"].T, *(ngrams[name] for name in ngrams.dtype.names[1:])]


def _serialize_columns(
    columns: list[np.ndarray], length: int, offsets: np.ndarray
) -> list[bytes]:
    """Serialize each row range to a payload. The first ``length`` columns hold ids and are delta-encoded in place.

    Each column is split into byte planes, omitting the high-order planes that its largest value doesn't need.
    Each payload starts with a bitmap of the planes that are present.
    """
    same_prefix = np.ones(offsets[-1] + 1, bool)
    same_prefix[offsets] = False
    for deltas in columns[:length]:
        deltas[1:] -= deltas[:-1] * same_prefix[1:-1]
        same_prefix[:-1] &= deltas == 0
    planes, plane_mask = [], []
    for column in columns:
        width = math.ceil(_max_bit_length(column.view(f"u{column.itemsize}")) / 8) or 1
        planes += [_byte_plane(column, byte) for byte in range(width)]
        plane_mask += [byte < width for byte in range(column.itemsize)]
    header, planes = np.packbits(plane_mask).tobytes(), np.array(planes)
    return [header + compress(planes[:, start:end]) for start, end in pairwise(offsets)]


def _opened(
    payloads: Iterable[bytes], row_bytes: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Decompress payloads into concatenated byte planes, a mask of planes present in any, and row offsets."""
    header_size = math.ceil(row_bytes / 8)
    plane_masks = []
    chunks = []
    for payload in payloads:
        plane_masks.append(
            np.unpackbits(
                np.frombuffer(payload, np.uint8, header_size), count=row_bytes
            ).view(bool)
        )
        chunks.append(
            decompress(payload[header_size:], np.uint8).reshape(
                np.count_nonzero(plane_masks[-1]), -1
            )
        )
    offsets = lengths_to_offsets([chunk.shape[1] for chunk in chunks])
    planes = np.zeros((row_bytes, offsets[-1]), np.uint8)
    for mask, chunk, (start, end) in zip(plane_masks, chunks, pairwise(offsets)):
        planes[mask, start:end] = chunk
    return planes, np.reshape(plane_masks, (-1, row_bytes)).any(axis=0), offsets


def _byte_plane(values: np.ndarray, byte: int) -> np.ndarray:
    return values.view(np.uint8)[byte :: values.itemsize]


def _segmented_cumsum(deltas: np.ndarray, is_segment_start: np.ndarray) -> np.ndarray:
    """Compute per-segment cumulative sums from one global cumsum by subtracting the total before each segment."""
    sums = deltas.astype(np.int64)
    sums.cumsum(out=sums)
    preceding_sums = sums - deltas
    preceding_sums *= is_segment_start
    sums -= np.maximum.accumulate(preceding_sums, out=preceding_sums)
    return sums.astype(WORD_ID_DTYPE)


def _max_bit_length(values: np.ndarray) -> int:
    return int(values.max(initial=0)).bit_length()


def _combine_keys(high: np.ndarray, low: np.ndarray) -> np.ndarray:
    keys = high.astype(np.uint64)
    keys <<= 32
    keys |= low
    return keys


def _argsort(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the stable sort order of the keys and a mask of sorted keys that differ from their predecessor.

    Sorting keys packed with their indices is faster than ``np.argsort``. If low bits must be dropped to fit
    the indices, only the keys that tie without those bits are sorted again.
    """
    index_bits = len(keys).bit_length()
    shift = max(_max_bit_length(keys) + index_bits - KEY_BITS, 0)
    order = keys >> shift
    is_run_start = np.ones(len(keys) + 1, bool)
    order <<= index_bits
    order |= np.arange(len(keys))
    order.sort()
    np.greater_equal(order[1:] ^ order[:-1], 1 << index_bits, out=is_run_start[1:-1])
    order &= (1 << index_bits) - 1
    if shift:
        tied = np.flatnonzero(~(is_run_start[1:] & is_run_start[:-1]))
        positions = order.take(tied)
        tiebreak_keys = is_run_start.take(tied).cumsum()
        tiebreak_keys <<= shift
        tiebreak_keys |= keys.take(positions) & (1 << shift) - 1
        tiebreak_order, is_run_start[tied] = _argsort(tiebreak_keys)
        order[tied] = positions.take(tiebreak_order)
    return order, is_run_start[:-1]


def _build_sort_keys(ids: np.ndarray) -> np.ndarray:
    """Pack rows into order-preserving int64 keys, replacing partial keys with dense ranks to avoid overflow."""
    keys = np.zeros(len(ids), np.int64)
    for column in map(np.ascontiguousarray, ids.T):
        bits = _max_bit_length(column)
        if _max_bit_length(keys) + bits > KEY_BITS:
            _, keys = np.unique(keys, return_inverse=True)
        keys <<= bits
        keys |= column
    return keys
