"""SentencePiece encoding using a lookup table of distinct chunks, and decoding.

If no piece in the model spans a word and the next word's boundary marker, a text can be split before every
run of markers, and each chunk has the same token ids regardless of context. The corpus's distinct chunks
are hash-partitioned into shards, encoded once per shard, and joined back by position.
"""

from collections.abc import Iterator
from functools import cached_property, lru_cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from sentencepiece import SentencePieceProcessor

from lodgestar.llm.arrays import (
    lengths_to_offsets,
    to_byte_buffer,
    compress,
    from_byte_buffer,
    decompress,
    iter_text_slices,
)
from lodgestar.llm.blocks import (
    BLOCK_BYTES,
    MESSAGE_SCHEMA,
    DocumentBlocks,
    group_indices_by_shard,
)
from lodgestar.llm.jobs import Batches, arrow_column, map_batches
from lodgestar.llm.words import (
    WordCache,
    TokenizedTexts,
    all_bytes_except,
    split_at_boundaries,
)

WORD_BOUNDARY_MARKER = "▁"
# With more shards, a block would request too few chunks from each to justify the per-row overhead.
MAX_SHARDS = 8192
# Terminates each chunk in a message; this byte never occurs in UTF-8 text.
END_OF_CHUNK = b"\xff"
ID_LIST_TYPE = pa.list_(pa.int32())


class _Model:
    """A SentencePiece model. If its pieces can span word boundaries, each text is treated as a single chunk."""

    def __init__(self, content: bytes) -> None:
        self.processor = SentencePieceProcessor(model_proto=content, num_threads=1)

    @cached_property
    def has_word_chunks(self) -> bool:
        pieces = self.processor.id_to_piece(
            list(range(self.processor.get_piece_size()))
        )
        marks_word_starts = (
            self.processor.normalize("a b")
            == f"{WORD_BOUNDARY_MARKER}a{WORD_BOUNDARY_MARKER}b"
            and WORD_BOUNDARY_MARKER in pieces
        )
        return marks_word_starts and not any(
            WORD_BOUNDARY_MARKER in piece.lstrip(WORD_BOUNDARY_MARKER)
            for piece in pieces
        )

    def marked(self, text: str) -> bytes:
        """Return the text as UTF-8. With word chunks, normalise it first and replace each marker with a space."""
        return (
            self.processor.normalize(text).replace(WORD_BOUNDARY_MARKER, " ")
            if self.has_word_chunks
            else text
        ).encode()

    def chunks(self, contents: list[bytes]) -> TokenizedTexts:
        texts = pa.array(
            (decompress(content, np.uint8).tobytes() for content in contents),
            pa.binary(),
        )
        if self.has_word_chunks:
            return split_at_boundaries(texts, (all_bytes_except(b" "), b" "))
        return TokenizedTexts.cut(*to_byte_buffer(texts), np.arange(len(texts) + 1))

    def segment(self, chunks: pa.Array) -> pa.ListArray:
        """Encode chunks as token ids. SentencePiece adds the leading marker itself, unless nothing follows it."""
        texts = chunks.cast(pa.string()).to_pylist()
        if not self.has_word_chunks:
            return pa.array(self.processor.encode(texts), ID_LIST_TYPE)
        marker_only_ids = [self.processor.piece_to_id(WORD_BOUNDARY_MARKER)]
        encoded = self.processor.encode([text[1:] for text in texts])
        return pa.array([ids or marker_only_ids for ids in encoded], ID_LIST_TYPE)

    def decode(self, id_lists: pa.ListArray) -> pa.Array:
        texts = (
            (
                self.processor.decode(ids.values.to_numpy().tolist())
                if ids.is_valid
                else None
            )
            for ids in id_lists
        )
        return pa.array(texts, pa.string())


def encode(
    docs: DataFrame,
    model_path: str,
    block_bytes: int = BLOCK_BYTES,
    round_trip: bool = False,
) -> DataFrame:
    """Return each row's ``doc_id`` and the SentencePiece token ``ids`` of its full text, without sampling.

    No BOS or EOS token is added. Null and empty texts have no tokens; null and duplicate document ids are
    preserved. The model file is read only on the driver. ``round_trip`` adds a ``decoded`` text column,
    using half as many Python workers as a separate ``decode`` call.
    """
    model_bytes = docs.sparkSession.sparkContext.broadcast(
        Path(model_path).read_bytes()
    )

    def normalize_and_compress(texts: pa.Array) -> Iterator[bytes]:
        normalize = _load_model(model_bytes.value).marked
        return (
            compress(np.frombuffer(normalize(text.as_py()), np.uint8)) for text in texts
        )

    blocks = DocumentBlocks(docs, normalize_and_compress, block_bytes)
    num_shards = min(blocks.count, MAX_SHARDS)

    def build_requests(contents: list[bytes]) -> dict[int, bytes]:
        chunks = _load_model(model_bytes.value).chunks(contents)
        shard_groups = group_indices_by_shard(chunks.hashes() % num_shards)
        return {
            shard: _serialize_chunks(chunks.distinct.take(indices))
            for shard, indices in shard_groups
        }

    def handle_requests(batches: Batches) -> Batches:
        cache = WordCache(_load_model(model_bytes.value).segment)
        for batch in batches:
            responses = [
                response
                for messages in iter_text_slices(batch["message"])
                for response in _lookup_chunk_ids(messages, cache)
            ]
            yield batch.set_column(2, "message", pa.array(responses, pa.binary()))

    def assemble_token_ids(
        contents: list[bytes], responses: list[bytes]
    ) -> dict[str, pa.Array]:
        chunks = _load_model(model_bytes.value).chunks(contents)
        request_order = np.concatenate(
            [
                np.arange(0),
                *(
                    indices
                    for _, indices in group_indices_by_shard(
                        chunks.hashes() % num_shards
                    )
                ),
            ]
        )
        chunk_token_ids = pa.concat_arrays(
            [pa.array([], ID_LIST_TYPE), *map(_deserialize_ids, responses)]
        )
        token_ids = chunks.join(chunk_token_ids.take(np.argsort(request_order)))
        return (
            {
                "ids": token_ids,
                "decoded": _load_model(model_bytes.value).decode(token_ids),
            }
            if round_trip
            else {"ids": token_ids}
        )

    sharded_requests = (
        blocks.ask(build_requests)
        .repartition(num_shards, "shard")
        .sortWithinPartitions("shard")
    )
    schema = "ids array<int>, decoded string" if round_trip else "ids array<int>"
    return blocks.assemble(
        map_batches(sharded_requests, handle_requests, MESSAGE_SCHEMA),
        assemble_token_ids,
        schema,
    ).drop("digest")


def decode(ids: Column | str, model_path: str) -> Column:
    """Decode an array of SentencePiece token ids to text. A null array decodes to null."""
    model_bytes = SparkSession.active().sparkContext.broadcast(
        Path(model_path).read_bytes()
    )
    return arrow_column(
        lambda id_lists: _load_model(model_bytes.value).decode(id_lists), "string", ids
    )


@lru_cache(maxsize=2)
def _load_model(content: bytes) -> _Model:
    return _Model(content)


def _lookup_chunk_ids(messages: pa.Array, cache: WordCache) -> Iterator[bytes]:
    requests = pc.dictionary_encode(
        pa.chunked_array(map(_deserialize_chunks, messages.to_pylist()))
    )
    ids = cache.ids(requests.chunks[-1].dictionary)
    return (_serialize_ids(ids.take(request.indices)) for request in requests.chunks)


def _serialize_chunks(chunks: pa.Array) -> bytes:
    return compress(
        to_byte_buffer(pc.binary_join_element_wise(chunks, b"", END_OF_CHUNK))[0]
    )


def _deserialize_chunks(message: bytes) -> pa.Array:
    data = decompress(message, np.uint8)
    ends = np.flatnonzero(data == ord(END_OF_CHUNK))
    return from_byte_buffer(
        np.delete(data, ends), np.append(0, ends - np.arange(len(ends)))
    )


def _serialize_ids(id_lists: pa.ListArray) -> bytes:
    return compress(
        np.concatenate(
            [[len(id_lists)], id_lists.value_lengths(), id_lists.flatten()],
            dtype=np.int32,
        )
    )


def _deserialize_ids(message: bytes) -> pa.ListArray:
    values = decompress(message, np.int32)
    lengths, ids = np.split(values[1:], values[:1])
    return pa.ListArray.from_arrays(lengths_to_offsets(lengths), ids)
