import gzip
import json
from datetime import date, datetime
from decimal import Decimal
from pathlib import Path

from lodgestar.documents.ingest import (
    ingest_receipts,
    summarize_receipts,
    read_staged_receipts,
    read_corrupt_records,
)
from lodgestar.documents.mirror import mirror_tables, verify_mirror
from lodgestar.sources.store import TableStore
from tests.support import create_df, collect_sorted_rows


def test_mirror_converts_types_and_omits_null_fields_recursively(spark, at_scale):
    part_type = "struct<price: decimal(10,2), day: date, raw: binary>"
    schema = f"id bigint, note string, scan binary, parts array<{part_type}>"
    parts = [
        {"price": Decimal("0.10"), "day": date(2024, 3, 10), "raw": b"x"},
        {},
        None,
    ]
    mirror = TableStore(spark)
    mirror_tables(
        mirror, {"things": create_df(spark, schema, [(2**63 - 1, None, b"x", parts)])}
    )
    (document,) = spark.read.text(mirror.paths("things")).collect()
    assert json.loads(document.value) == {
        "id": 2**63 - 1,
        "parts": [{"price": 0.1, "day": "2024-03-10T00:00:00.000000"}, {}, None],
    }


def test_mirrored_collections_are_gzip_compressed(spark, tmp_path):
    mirror = TableStore(spark, str(tmp_path))
    mirror_tables(mirror, {"bills": spark.range(5000).toDF("transaction_id")})
    compressed_parts = [
        path.read_bytes() for path in Path(*mirror.paths("bills")).glob("part-*")
    ]
    decompressed = b"".join(map(gzip.decompress, compressed_parts))
    assert sorted(
        json.loads(line)["transaction_id"] for line in decompressed.splitlines()
    ) == list(range(5000))
    assert sum(map(len, compressed_parts)) < len(decompressed) / 4


def test_duplicate_append_is_detected_and_fixed_by_clean_mirror(spark):
    mirror = TableStore(spark)
    tables = {"full": spark.range(3), "void": spark.range(0)}
    for _ in range(2):
        mirror_tables(mirror, tables)
    assert collect_sorted_rows(verify_mirror(mirror, tables)) == [
        ("full", 3, 6, 6, False, False),
        ("void", 0, 0, 0, True, False),
    ]
    mirror_tables(mirror, tables, clean=True)
    assert collect_sorted_rows(verify_mirror(mirror, tables)) == [
        ("full", 3, 3, 3, True, True),
        ("void", 0, 0, 0, True, True),
    ]


def test_receipts_round_trip_through_export_and_ingestion(spark, at_scale, awkward):
    receipts_df = awkward["gift_transactions"]
    export_store = TableStore(spark)
    staging_store = TableStore(spark)
    export_store.write("receipts", receipts_df, file_format="json")
    assert (
        ingest_receipts(staging_store, export_store.paths("receipts")[0])["unreadable"]
        == 0
    )
    assert sorted(map(repr, read_staged_receipts(staging_store).collect())) == sorted(
        map(repr, receipts_df.collect())
    )


def test_corrupt_records_are_quarantined_with_raw_text(spark, tmp_path):
    # Synthetic records that are intentionally invalid.
    corrupt_lines = [
        '{"doc_id": 2, ',
        "not json",
        '{"doc_id": 3, "total": "much"}',
        '{"id": 4}',
        "[]",
        "null",
    ]
    valid_line = '{"doc_id": 1, "sold_at": "2024-01-01T10:00:00", "extra": 1, "line_items": [{}, null]}'
    (tmp_path / "export.json").write_text("\n".join([valid_line, "", *corrupt_lines]))
    store = TableStore(spark)
    assert ingest_receipts(store, str(tmp_path)) == {"row_count": 7, "unreadable": 6}
    assert sorted(row.line for row in read_corrupt_records(store).collect()) == sorted(
        corrupt_lines
    )
    summary_rows = collect_sorted_rows(summarize_receipts(read_staged_receipts(store)))
    assert summary_rows == [
        (1, None, None, datetime(2024, 1, 1, 10), None, None, None, 2, 2)
    ]
