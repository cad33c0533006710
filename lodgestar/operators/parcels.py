"""Aggregation over wide, high-cardinality keys, where a map-side combine barely reduces the data.

A wide row takes about four times as many bytes in a shuffle as in a columnar file. Each task therefore
shuffles a bucket's rows as a compressed Arrow table (``parcel``), and these are summed per bucket (``lot``).
"""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

BUFFER_BYTES = 64 * 2**20


def sum_by_bucket(
    df: DataFrame, keys: Sequence[str], num_buckets: int, subtotal_keys: Sequence[str]
) -> DataFrame:
    """The exact sums of the other columns, all non-null longs, per ``lot`` and ``keys``. Null is a key too.

    Each sum has a ``<name>_subtotal`` beside it: on one row of each group by ``lot`` and ``subtotals_by``,
    which are some of the keys, that of the whole group, and 0 on its other rows.

    ``lot`` is an int below ``lots``. Each lot is one task, in whose memory its distinct rows must fit.
    """
    keys, buffer_bytes = ["lot", *keys], BUFFER_BYTES
    measures = [column for column in df.columns if column not in keys]
    df = df.select(*keys, *measures)

    def sum_by_keys(table: pa.Table) -> pa.Table:
        sums = table.group_by(keys, use_threads=False).aggregate(
            [(name, "sum") for name in measures]
        )
        return sums.select(
            [*keys, *(f"{name}_sum" for name in measures)]
        ).rename_columns(table.column_names)

    def buffer_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
        for first_batch in batches:
            buffer, size = [first_batch], first_batch.nbytes
            while size < buffer_bytes and (batch := next(batches, None)) is not None:
                buffer.append(batch)
                size += batch.nbytes
            yield pa.Table.from_batches(buffer)

    def serialize_partial_sums(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        options = pa.ipc.IpcWriteOptions(compression="zstd", use_threads=False)
        for table in buffer_batches(batches):
            table = sum_by_keys(table).sort_by("lot")
            for bucket in table["lot"].value_counts().to_pylist():
                sink = pa.BufferOutputStream()
                with pa.ipc.new_stream(sink, table.schema, options=options) as writer:
                    writer.write_table(table[: bucket["counts"]])
                yield pa.record_batch(
                    {
                        "lot": table["lot"][:1].combine_chunks(),
                        "parcel": [bytes(sink.getvalue())],
                    }
                )
                table = table[bucket["counts"] :]

    def merge_partial_sums(payloads: pa.Table) -> pa.Table:
        tables = [
            pa.ipc.open_stream(payload.as_buffer()).read_all()
            for payload in payloads["parcel"]
        ]
        table = sum_by_keys(pa.concat_tables(tables))
        indexed = table.append_column("_place", pa.array(np.arange(len(table))))
        groups = indexed.group_by(["lot", *subtotal_keys], use_threads=False)
        groups = groups.aggregate(
            [("_place", "min"), *((name, "sum") for name in measures)]
        )
        for name in measures:
            subtotals = np.zeros(len(table), np.int64)
            subtotals[groups["_place_min"].to_numpy()] = groups[
                f"{name}_sum"
            ].to_numpy()
            table = table.append_column(f"{name}_subtotal", pa.array(subtotals))
        return table

    payloads = df.mapInArrow(
        serialize_partial_sums, "lot int, parcel binary"
    ).repartitionById(num_buckets, "lot")
    schema = df.withColumns({f"{name}_subtotal": df[name] for name in measures}).schema
    return payloads.groupBy("lot").applyInArrow(merge_partial_sums, schema.toNullable())
