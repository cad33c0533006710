"""Join every word or n-gram in a corpus to a lookup table that is too large to broadcast.

Exploding to one row per position would shuffle many times the corpus size and skew on hot keys like "the".
Instead, documents are partitioned into blocks of bounded size. Each block sends one lookup request per
table shard for its distinct keys, then maps the responses back to positions. A key costs one entry per
block regardless of frequency. Documents are shuffled compressed, and the request and assembly stages
reuse that shuffle.

Results depend only on content, so task retries produce the same rows.
"""

import math
from collections import Counter
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from lodgestar.llm.arrays import find_run_starts
from lodgestar.llm.corpus import (
    doc_id,
    repartition_if_small,
    text_digest,
    text_or_empty,
)
from lodgestar.llm.jobs import Batches, map_batches

BLOCK_BYTES = 16 * 2**20
# Per-document overhead excluding text, so that a block of empty texts is also bounded.
ROW_BYTES = 128
MESSAGE_SCHEMA = "block int, shard long, message binary"


class DocumentBlocks:
    """Documents partitioned into blocks of about ``block_bytes`` of text.

    Each row has ``doc_id``, the text's ``digest``, the passthrough columns in ``carry``, and the output
    of ``encode_texts`` as ``content``. Duplicate rows are assigned to blocks round-robin.
    """

    def __init__(
        self,
        docs: DataFrame,
        encode_texts: Callable[[pa.Array], Iterable[bytes]],
        block_bytes: int = BLOCK_BYTES,
        carry: Sequence[Column] = (),
    ) -> None:
        total_bytes = (
            docs.agg(
                F.sum(F.octet_length(text_or_empty()).cast("long") + ROW_BYTES)
            ).first()[0]
            or 1
        )
        self.count = num_blocks = math.ceil(total_bytes / block_bytes)

        def assign_blocks(batches: Batches) -> Batches:
            occurrences = Counter()
            for batch in batches:
                block_ids = []
                for document_id, digest in zip(
                    batch["doc_id"].to_pylist(), batch["digest"].to_pylist()
                ):
                    row_hash = xxh3_64_intdigest(digest + str(document_id).encode())
                    occurrences[row_hash] += 1
                    block_ids.append((row_hash + occurrences[row_hash]) % num_blocks)
                contents = pa.array(encode_texts(batch["text"]), pa.binary())
                encoded_batch = batch.drop_columns("text").append_column(
                    "content", contents
                )
                yield encoded_batch.append_column(
                    "block", pa.array(block_ids, pa.int32())
                )

        texts = repartition_if_small(
            docs.select(doc_id(), text_digest(), *carry, text_or_empty())
        )
        self._carried = ", ".join(
            f"`{name}` {dtype}" for name, dtype in texts.drop("text").dtypes
        )
        self._grouped = self._by(
            map_batches(
                texts, assign_blocks, f"{self._carried}, content binary, block int"
            ),
            "block",
        )

    def apply(
        self, func: Callable[[int, pa.Table], pa.Table], schema: str
    ) -> DataFrame:
        """Call ``func`` with each block's ID and sorted rows."""
        return self._grouped.applyInArrow(
            lambda key, rows: func(key[0].as_py(), _sort_rows(rows)), schema
        )

    def ask(
        self, build_requests: Callable[[list[bytes]], Mapping[int, bytes]]
    ) -> DataFrame:
        """Build per-shard lookup requests from each block's contents, as ``MESSAGE_SCHEMA`` rows."""

        def build_messages(block_id: int, rows: pa.Table) -> pa.Table:
            requests = build_requests(rows["content"].to_pylist())
            shards = pa.array(requests.keys(), pa.int64())
            payloads = pa.array(requests.values(), pa.binary())
            return pa.table(
                {
                    "block": np.full(len(requests), block_id, np.int32),
                    "shard": shards,
                    "message": payloads,
                }
            )

        return self.apply(build_messages, MESSAGE_SCHEMA)

    def assemble(
        self,
        responses: DataFrame,
        build_columns: Callable[[list[bytes], list[bytes]], Mapping[str, pa.Array]],
        schema: str,
    ) -> DataFrame:
        """Replace ``content`` with columns built from each block's contents and its responses, sorted by shard."""

        def assemble_block(rows: pa.Table, messages: pa.Table) -> pa.Table:
            rows = _sort_rows(rows)
            new_columns = build_columns(
                rows["content"].to_pylist(),
                messages.sort_by("shard")["message"].to_pylist(),
            )
            passthrough = rows.drop_columns(["content", "block"])
            return pa.table(
                {
                    **dict(zip(passthrough.column_names, passthrough.columns)),
                    **new_columns,
                }
            )

        responses_by_block = self._by(
            responses.toDF("asker", "shard", "message"), "asker"
        )
        return self._grouped.cogroup(responses_by_block).applyInArrow(
            assemble_block, f"{self._carried}, {schema}"
        )

    def _by(self, df: DataFrame, block_col: str) -> GroupedData:
        """Group with exactly one block per partition. Hash partitioning would distribute blocks unevenly."""
        return df.repartitionById(self.count, block_col).groupBy(block_col)


def group_indices_by_shard(shards: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    """Yield each distinct shard ID with the indices where it occurs, both in ascending order."""
    order = np.argsort(
        shards.astype(np.min_scalar_type(shards.max(initial=0))), kind="stable"
    )
    for start, end in pairwise([*find_run_starts(shards[order]), len(order)]):
        yield int(shards[order[start]]), order[start:end]


def _sort_rows(rows: pa.Table) -> pa.Table:
    """Sort by document ID and digest, since row order after a shuffle is nondeterministic."""
    return rows.sort_by([("doc_id", "ascending"), ("digest", "ascending")])
