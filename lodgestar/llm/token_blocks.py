"""Tokenize documents once into size-bounded blocks and join their words to a lookup table.

Each block is dictionary-encoded: it stores its distinct words once and references them by index. A word therefore
costs one lookup per block regardless of its frequency, and the table is never broadcast.
"""

import math
from collections.abc import Iterator, Sequence
from itertools import pairwise
from typing import NamedTuple, Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.typing import DTypeLike
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lodgestar.llm.arrays import (
    lengths_to_offsets,
    compress,
    decompress,
    find_run_starts,
)
from lodgestar.llm.blocks import ROW_BYTES, group_indices_by_shard
from lodgestar.llm.corpus import repartition_if_small, text_or_empty
from lodgestar.llm.jobs import Batches, map_batches
from lodgestar.llm.ngrams import PAYLOAD_SCHEMA, to_payload_batch, returned
from lodgestar.llm.vocabulary import CLASS_MASK, encode, marked
from lodgestar.session import spool

# Target size of a lookup task: the number of table rows, and the number of blocks or shards whose requests it serves.
WORDS_PER_TASK = 250_000
REQUESTERS_PER_TASK = 16


class WordLookup(NamedTuple):
    """A sharded join of word lists to a table with one row per ``word``, fetching the fields in the ``kind`` dtype."""

    shards: int
    kind: np.dtype

    @classmethod
    def sized(cls, words: int, requesters: int, **fields: DTypeLike) -> Self:
        num_shards = math.ceil(
            max(words / WORDS_PER_TASK, requesters / REQUESTERS_PER_TASK, 1)
        )
        return cls(num_shards, np.dtype(list(fields.items())))

    def ask(self, requester_id: int, words: np.ndarray) -> pa.RecordBatch:
        words = words.astype(np.int64)
        return to_payload_batch(
            {
                shard: compress(words[indices])
                for shard, indices in group_indices_by_shard(self._owners(words))
            },
            requester_id,
        )

    def answer(self, requests: DataFrame, lookup_df: DataFrame) -> DataFrame:
        """Return a response payload for each request. Words missing from the table get zero-filled records."""

        def build_responses(shard_requests: pa.Table, shard_rows: pa.Table) -> pa.Table:
            values = np.zeros(len(shard_rows) + 1, self.kind)
            for name in self.kind.names:
                values[name][:-1] = shard_rows[name].to_numpy()
            word_lists = [
                decompress(payload, np.int64)
                for payload in shard_requests["parcel"].to_pylist()
            ]
            indices = pc.index_in(
                pa.chunked_array(word_lists, pa.int64()),
                shard_rows["word"].combine_chunks(),
            )
            results = values.take(indices.fill_null(-1).to_numpy())
            responses = [
                compress(results[start:end])
                for start, end in pairwise(
                    lengths_to_offsets(list(map(len, word_lists)))
                )
            ]
            return returned(shard_requests, responses)

        # Unlike a join, a cogroup doesn't widen its key types: an int and a long of equal value would hash differently.
        shard_id = (
            F.pmod(F.expr("word ^ shiftright(word, 32)"), self.shards)
            .cast("long")
            .alias("owner")
        )
        rows_by_shard = lookup_df.select(shard_id, "word", *self.kind.names).groupBy(
            "owner"
        )
        return (
            requests.groupBy("receiver")
            .cogroup(rows_by_shard)
            .applyInArrow(build_responses, PAYLOAD_SCHEMA)
        )

    def read(self, words: np.ndarray, responses: pa.Table) -> np.ndarray:
        """Decode the responses into one record per requested word, in the order of ``words``."""
        values = np.empty(len(words), self.kind)
        payloads = responses.sort_by("sender")["parcel"].to_pylist()
        for (_, indices), payload in zip(
            group_indices_by_shard(self._owners(words.astype(np.int64))),
            payloads,
            strict=True,
        ):
            values.put(indices, decompress(payload, self.kind))
        return values

    def _owners(self, words: np.ndarray) -> np.ndarray:
        """Return each word's shard. Mix in the high 32 bits to avoid skew, as most tokens share the low class bits."""
        return (words ^ words >> 32) % self.shards


def build_token_blocks(
    docs: DataFrame, block_bytes: int, carry: Sequence[Column] = ()
) -> DataFrame:
    """Tokenize documents and materialize one row per ``block`` of about ``block_bytes`` of text.

    Documents are never split across blocks, and null text is treated as empty. ``words`` holds the reserved ids
    followed by the block's distinct tokens. ``codes`` holds an index into that list for each of the block's
    ``positions``, including begin and end markers. ``carried`` holds each document's pass-through ``carry`` columns.
    """

    def tokenize_batches(batches: Batches) -> Batches:
        for rows in _batch_by_size(batches, block_bytes):
            words, codes = marked(
                [part for chunk in rows["text"].chunks for part in encode(chunk)]
            )
            block = {
                "positions": [len(codes)],
                "words": [compress(words)],
                "codes": [compress(codes)],
            }
            for name in rows.column_names[1:]:
                block[name] = pa.ListArray.from_arrays(
                    [0, len(rows)], rows[name].combine_chunks()
                )
            yield pa.record_batch(block)

    texts = repartition_if_small(
        docs.select(
            text_or_empty(), *([F.struct(*carry).alias("carried")] if carry else [])
        )
    )
    fields_ddl = ", ".join(
        f"`{name}` {dtype}" for name, dtype in docs.select(*carry).dtypes
    )
    carried_ddl = f", carried array<struct<{fields_ddl}>>" if carry else ""
    blocks = map_batches(
        texts,
        tokenize_batches,
        f"positions long, words binary, codes binary{carried_ddl}",
    )
    return spool(blocks.withColumn("block", F.monotonically_increasing_id()))


def with_word_values(
    blocks: DataFrame, lookup_df: DataFrame, lookup: WordLookup
) -> DataFrame:
    """Replace each block's ``words`` with their ``lookup_df`` records. A word with no ``id`` gets its class's record."""

    def build_requests(batches: Batches) -> Batches:
        for block_id, words in iter_rows(batches):
            yield lookup.ask(block_id, decompress(words, np.int64))

    def replace_words(block: pa.Table, block_responses: pa.Table) -> pa.Table:
        words = decompress(block["words"][0].as_py(), np.int64)
        values = lookup.read(words, block_responses)
        oov_indices = np.flatnonzero(values["id"] == 0)
        values[oov_indices] = values[words[oov_indices] & CLASS_MASK]
        return block.set_column(
            block.column_names.index("words"), "words", pa.array([compress(values)])
        )

    responses = lookup.answer(
        map_batches(blocks.select("block", "words"), build_requests, PAYLOAD_SCHEMA),
        lookup_df,
    )
    return (
        blocks.groupBy("block")
        .cogroup(responses.groupBy("receiver"))
        .applyInArrow(replace_words, blocks.schema)
    )


def iter_rows(batches: Batches) -> Iterator[list]:
    """Yield each row as a list of Python values, converting one row at a time. Intended for large rows."""
    for batch in batches:
        for row in zip(*batch.columns):
            yield [value.as_py() for value in row]


def _batch_by_size(batches: Batches, block_bytes: int) -> Iterator[pa.Table]:
    """Group consecutive rows whose texts start within the same ``block_bytes`` range of the task's input."""
    buffer, current_block_id, byte_offset = [], 0, 0
    for batch in batches:
        offsets = byte_offset + lengths_to_offsets(
            pc.binary_length(batch["text"]).to_numpy() + ROW_BYTES
        )
        block_ids = offsets[:-1] // block_bytes
        byte_offset = offsets[-1]
        for start, end in pairwise([*find_run_starts(block_ids), len(batch)]):
            if buffer and block_ids[start] != current_block_id:
                yield pa.Table.from_batches(buffer)
                buffer = []
            buffer.append(batch[start:end])
            current_block_id = block_ids[start]
    if buffer:
        yield pa.Table.from_batches(buffer)
