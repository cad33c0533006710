"""Ingest point-of-sale JSON Lines exports into a typed staging table."""

import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from lodgestar.sources.schemas import GIFT_COLLECTIONS, TEXT
from lodgestar.sources.store import TableStore

logger = logging.getLogger(__name__)

STAGING_TABLE = "staged_gift_transactions"
RECEIPT_SCHEMA = GIFT_COLLECTIONS["gift_transactions"]


def ingest_receipts(store: TableStore, export_path: str) -> dict[str, int]:
    """Overwrite the staging table with an export's receipts, and return the total and corrupt record counts.

    A record is corrupt unless it is a JSON object that matches the schema and has a ``doc_id``. Corrupt
    records are quarantined with their raw text in a separate partition, so the export is parsed only once.
    """
    schema = StructType([*RECEIPT_SCHEMA, StructField("_malformed", TEXT)])
    receipt = F.from_json("value", schema, {"columnNameOfCorruptRecord": "_malformed"})
    lines = store.spark.read.text(export_path).filter("trim(value) <> ''")
    # Unpacking with a generator keeps the optimizer from repeating the parse for each field.
    parsed = lines.select("value", F.inline_outer(F.array(receipt))).selectExpr(
        *RECEIPT_SCHEMA.names,
        "_malformed IS NULL AND doc_id IS NOT NULL AS readable",
        "if(readable, NULL, value) AS line",
    )
    corrupt_count = F.expr("count_if(NOT readable) AS unreadable")
    counts = store.write(
        STAGING_TABLE, parsed, partition_by="readable", measures=[corrupt_count]
    )
    logger.info(
        "ingested %(row_count)d lines, of which %(unreadable)d were set aside", counts
    )
    return counts


def read_staged_receipts(store: TableStore) -> DataFrame:
    """Return the valid receipts with their nested source schema and no defaults applied."""
    return store.read(STAGING_TABLE).filter("readable").select(*RECEIPT_SCHEMA.names)


def read_corrupt_records(store: TableStore) -> DataFrame:
    """Return the raw text of the quarantined records."""
    return store.read(STAGING_TABLE).filter("NOT readable").select("line")


def summarize_receipts(receipts: DataFrame) -> DataFrame:
    """Flatten each receipt into one row, with counts of its total and incomplete line items."""
    return receipts.selectExpr(
        "doc_id",
        "id AS transaction_id",
        "store_id",
        "sold_at",
        "total",
        "payment.method AS payment_method",
        "payment.status AS payment_status",
        "array_size(line_items) AS item_count",
        """coalesce(array_size(filter(line_items, item ->
               item.description IS NULL OR item.amount_per IS NULL OR item.quantity IS NULL
           )), 0) AS incomplete_items""",
    )
