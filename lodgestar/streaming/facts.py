"""Streaming fact table loads.

Each micro-batch uses the same loader as a batch run, which skips source ids that are already
loaded. Replayed batches, redelivered files and overlaps with a batch run therefore create no
duplicates, and the stream needs neither unbounded state nor a watermark.
"""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from lodgestar.session import spool
from lodgestar.sources.systems import Sources
from lodgestar.streaming.feeds import Feed, start_sink
from lodgestar.warehouse.loads import GIFT_SALES, REVENUE, load_star
from lodgestar.warehouse.tables import Warehouse


def start_revenue_load(
    warehouse: Warehouse, sources: Sources, lines: Feed, interval: str | None = None
) -> StreamingQuery:
    """Stream bill lines into ``fact_revenue``, loading any new products, hotels and customers first.

    Each micro-batch sees the bills available in ``sources`` at that time. A line that arrives before
    its bill stays in the backlog until the next batch run.
    """

    def load_batch(batch_df: DataFrame) -> None:
        batch_sources = sources.reopened().replacing(
            transaction_line=spool(batch_df.dropDuplicates(["id"]))
        )
        load_star(warehouse, batch_sources, REVENUE, retry=False)

    stream_df = lines.read(warehouse.spark, "transaction_line")
    return start_sink(
        stream_df, warehouse, REVENUE.table, load_batch, interval=interval
    )


def start_gift_sales_load(
    warehouse: Warehouse, sources: Sources, receipts: Feed, interval: str | None = None
) -> StreamingQuery:
    """Append arriving receipts to ``fact_gift_shop_sales`` or its rejects, each document once."""

    def load_batch(batch_df: DataFrame) -> None:
        deduped_df = spool(batch_df.dropDuplicates(["doc_id"]))
        load_star(
            warehouse,
            sources.reopened().replacing(gift_transactions=deduped_df),
            GIFT_SALES,
        )

    stream_df = receipts.read(warehouse.spark, "gift_transactions")
    return start_sink(
        stream_df, warehouse, GIFT_SALES.table, load_batch, interval=interval
    )
