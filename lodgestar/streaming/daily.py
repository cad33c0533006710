"""Streaming daily aggregates per hotel.

The streams have no watermark because late and misdated rows must count towards their recorded date.
State still stays small: one row per hotel and day, regardless of input volume. Each micro-batch
upserts the running totals for the days it changed, so replays are idempotent.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from lodgestar.functions.dates import day_type
from lodgestar.functions.money import sum_money
from lodgestar.operators.aggregates import union_all
from lodgestar.operators.merge import upsert
from lodgestar.operators.sizes import broadcast_catalog, get_shuffle_partitions
from lodgestar.session import create_isolated_session
from lodgestar.sources.store import TableStore
from lodgestar.sources.systems import Sources
from lodgestar.streaming.feeds import Feed, start_sink
from lodgestar.warehouse.facts import CHECKIN, CHECKOUT
from lodgestar.warehouse.gifts import receipt_total, extract_shop_locations

DAILY_MOVEMENTS = "daily_movements"
DAILY_TAKINGS = "daily_takings"
# A stream permanently keeps one state store per shuffle partition and checkpoints each after every batch.
# State keyed by hotel and day fits in a few partitions, regardless of how many the batch jobs use.
STATE_PARTITIONS = 8


def start_daily_movements(
    store: TableStore, sources: Sources, events: Feed, interval: str | None = None
) -> StreamingQuery:
    """Start a stream that maintains daily check-in and check-out counts per hotel, for staffing."""
    event_code = F.col("event_code")
    events_df = events.read(_create_stream_session(store), "hotel_event")
    daily_df = (
        _filter_known_hotels(
            events_df.filter(event_code.isin(CHECKIN, CHECKOUT)), sources
        )
        .groupBy("property_id", "event_date")
        .agg(
            day_type("event_date").alias("day_type"),
            F.count_if(event_code == CHECKIN).alias("checkins"),
            F.count_if(event_code == CHECKOUT).alias("checkouts"),
        )
    )
    return _start_upsert_sink(store, DAILY_MOVEMENTS, daily_df, "event_date", interval)


def start_daily_takings(
    store: TableStore,
    sources: Sources,
    bills: Feed,
    receipts: Feed,
    interval: str | None = None,
) -> StreamingQuery:
    """Start a stream that maintains daily billing and gift shop revenue per hotel.

    The feeds are unioned and aggregated rather than joined, so neither stream waits for the other.
    """
    spark = _create_stream_session(store)
    bills_df = bills.read(spark, "transact").selectExpr(
        "hotel_id AS property_id",
        "date(transaction_date) AS sale_day",
        "true AS is_bill",
        "amount",
    )
    gift_sales_df = (
        receipts.read(spark, "gift_transactions")
        .filter("sold_at IS NOT NULL")
        .join(
            broadcast_catalog(extract_shop_locations(sources["gift_shops"])), "store_id"
        )
        .withColumn("till_total", receipt_total())
        .selectExpr(
            "property_id", "date(sold_at) AS sale_day", "false AS is_bill", "till_total"
        )
    )
    daily_df = (
        _filter_known_hotels(union_all([bills_df, gift_sales_df]), sources)
        .groupBy("property_id", "sale_day")
        .agg(
            F.expr("count_if(is_bill) AS bills"),
            sum_money("amount").alias("hotel_revenue"),
            F.expr("count_if(NOT is_bill) AS receipts"),
            sum_money("till_total").alias("gift_revenue"),
        )
    )
    return _start_upsert_sink(store, DAILY_TAKINGS, daily_df, "sale_day", interval)


def read_daily(store: TableStore, table: str) -> DataFrame:
    """Read a daily aggregate table as of the last completed micro-batch."""
    return store.read(table).drop("year")


def _filter_known_hotels(df: DataFrame, sources: Sources) -> DataFrame:
    hotel_ids_df = sources["hotel_property"].selectExpr("id AS property_id")
    return df.join(broadcast_catalog(hotel_ids_df), "property_id")


def _start_upsert_sink(
    store: TableStore,
    table: str,
    days: DataFrame,
    date_column: str,
    interval: str | None,
) -> StreamingQuery:
    days = days.withColumn("year", F.year(date_column))
    store.create(table, days.schema)

    def upsert_batch(batch_df: DataFrame) -> None:
        upsert(
            store, table, batch_df, ["property_id", date_column], partition_by="year"
        )

    return start_sink(
        days, store, table, upsert_batch, output_mode="update", interval=interval
    )


def _create_stream_session(store: TableStore) -> SparkSession:
    num_partitions = min(STATE_PARTITIONS, get_shuffle_partitions(store.spark))
    return create_isolated_session(
        store.spark, {"spark.sql.shuffle.partitions": str(num_partitions)}
    )
