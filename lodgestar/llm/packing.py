"""Pack documents into training sequences of several lengths and group them into load-balanced steps.

Based on Yao et al., "Hierarchical Balance Packing" (2025). Each document is assigned to the shortest tier
whose window fits it; longer documents are first split into full windows of the longest tier. Tiers are
packed longest first using best fit, so gaps in long windows are filled from the shorter tiers. If no whole
piece fits a gap, one is split to fill it. Sequences of the same tier with similar attention cost are then
grouped into a step, in which every device gets the same number of tokens.

Documents are randomly partitioned into blocks of bounded size, which are packed independently.
"""

from bisect import bisect_left, bisect_right, insort
from collections import defaultdict
from collections.abc import Iterator, Sequence
from itertools import accumulate
from typing import NamedTuple, Self

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from lodgestar.llm.arrays import (
    lengths_to_offsets,
    compress_each,
    from_byte_buffer,
    decompress,
)
from lodgestar.llm.blocks import BLOCK_BYTES, DocumentBlocks
from lodgestar.llm.tokenizing import TokenizerFile

TIERS = (256, 512, 1024, 2048)
DEVICES = 8
# Sequence and step ids are prefixed with the block id, shifted left by this many bits.
BLOCK_BITS = 32
NUMERIC_COLUMNS = (
    "start",
    "length",
    "doc_tokens",
    "sequence_id",
    "offset",
    "tier",
    "step_id",
    "device",
)


class Piece(NamedTuple):
    length: int
    document: int
    start: int

    def split(self, length: int) -> tuple[Self, Self]:
        return self._replace(length=length), Piece(
            self.length - length, self.document, self.start + length
        )


class Window(NamedTuple):
    tier: int
    pieces: list[Piece]

    def attention_cost(self) -> int:
        return sum(piece.length**2 for piece in self.pieces)


def pack_documents(
    docs: DataFrame,
    tokenizer_file: str,
    eos_id: int,
    tiers: Sequence[int] = TIERS,
    devices: int = DEVICES,
    max_padding: int = 0,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Return one row per piece: ``doc_id``, the ``NUMERIC_COLUMNS``, and ``ids`` as little-endian int32 bytes.

    Each document is tokenized in full and terminated with ``eos_id``, so a null or empty text has one token.
    Every token belongs to exactly one piece, located at ``start`` in its document and ``offset`` in its
    sequence. Sequences have exactly ``tier`` tokens, with two exceptions: gaps up to ``max_padding`` are left
    for padding rather than filled by splitting a piece, and each block may end with one partial sequence of
    the longest tier. A block's last step of each tier may also be partial. Sequence and step ids are unique
    but not consecutive. Ties are broken by ``doc_id``, so the result depends only on the input's content.
    Every input row is packed, including those with a null or duplicate ``doc_id``.
    """
    tiers = sorted(set(tiers))
    if (
        not tiers
        or tiers[0] < 1
        or any(tiers[-1] % tier for tier in tiers)
        or devices < 1
    ):
        raise ValueError(
            "tiers must be positive divisors of the longest one, and devices at least 1"
        )
    tokenizer = docs.sparkSession.sparkContext.broadcast(
        TokenizerFile.read(tokenizer_file)
    )

    def tokenize_and_compress(texts: pa.Array) -> list[bytes]:
        return [
            content
            for token_ids in tokenizer.value.encoder().encode(texts)
            for content in compress_each(token_ids)
        ]

    def pack_block(block_id: int, rows: pa.Table) -> pa.Table:
        token_ids = [
            np.append(decompress(content, np.int32), np.int32(eos_id))
            for content in rows["content"].to_pylist()
        ]
        windows = list(fill_windows(list(map(len, token_ids)), tiers, max_padding))
        return _build_piece_table(
            rows["doc_id"],
            token_ids,
            balance_steps(windows, tiers[-1], devices),
            block_id << BLOCK_BITS,
        )

    schema = f"doc_id long, {', '.join(f'{name} long' for name in NUMERIC_COLUMNS)}, ids binary"
    return DocumentBlocks(docs, tokenize_and_compress, block_bytes).apply(
        pack_block, schema
    )


def fill_windows(
    doc_lengths: Sequence[int], tiers: Sequence[int], max_padding: int = 0
) -> Iterator[Window]:
    """Pack documents into windows. ``doc_lengths`` must be positive and ``tiers`` sorted in ascending order."""
    max_tier = tiers[-1]
    pending = sorted(
        Piece(min(max_tier, length - start), doc_index, start)
        for doc_index, length in enumerate(doc_lengths)
        for start in range(0, length, max_tier)
    )
    while pending:
        tier = tiers[bisect_left(tiers, pending[-1].length)]
        pieces, gap = [], tier
        while pending and gap:
            num_fitting = bisect_right(pending, gap, key=lambda piece: piece.length)
            if num_fitting:
                piece = pending.pop(num_fitting - 1)
            elif gap > max_padding:
                piece, remainder = pending.pop().split(gap)
                insort(pending, remainder)
            else:
                break
            pieces.append(piece)
            gap -= piece.length
        yield Window(tier if gap <= max_padding else max_tier, pieces)


def balance_steps(
    windows: Sequence[Window], max_tier: int, devices: int
) -> Iterator[tuple[Window, int, int]]:
    """Yield ``(window, step, device)``, assigning each step's windows in snake order by descending attention cost."""
    windows_by_tier = defaultdict(list)
    for window in sorted(windows, key=Window.attention_cost, reverse=True):
        windows_by_tier[window.tier].append(window)
    steps = []
    for tier, tier_windows in windows_by_tier.items():
        batch_size = devices * max_tier // tier
        steps += [
            tier_windows[start : start + batch_size]
            for start in range(0, len(tier_windows), batch_size)
        ]
    for step, step_windows in enumerate(steps):
        for index, window in enumerate(step_windows):
            round_index, device = divmod(index, devices)
            yield window, step, devices - 1 - device if round_index % 2 else device


def _build_piece_table(
    doc_ids: pa.ChunkedArray,
    token_ids: list[np.ndarray],
    assignments: Iterator[tuple[Window, int, int]],
    base_id: int,
) -> pa.Table:
    doc_indices = []
    numeric_rows = []
    token_slices = []
    for sequence_id, ((tier, pieces), step, device) in enumerate(assignments, base_id):
        offsets = accumulate((piece.length for piece in pieces), initial=0)
        for (length, doc_index, start), offset in zip(pieces, offsets):
            doc_indices.append(doc_index)
            numeric_rows.append(
                (
                    start,
                    length,
                    len(token_ids[doc_index]),
                    sequence_id,
                    offset,
                    tier,
                    base_id + step,
                    device,
                )
            )
            token_slices.append(token_ids[doc_index][start : start + length])
    columns = dict(zip(NUMERIC_COLUMNS, np.array(numeric_rows, np.int64).T))
    token_bytes = np.concatenate(token_slices).astype("<i4", copy=False).view(np.uint8)
    piece_token_ids = from_byte_buffer(
        token_bytes, 4 * lengths_to_offsets(columns["length"])
    )
    return pa.table(
        {"doc_id": doc_ids.take(doc_indices), **columns, "ids": piece_token_ids}
    )
