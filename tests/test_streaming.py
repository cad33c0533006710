"""Tests for streaming loads under restarts, batch replays and duplicate input."""

from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from lodgestar.reports.daily import daily_gift_sales, daily_revenue
from lodgestar.session import get_checkpoint_dir
from lodgestar.sources.files import Folder
from lodgestar.sources.systems import Sources
from lodgestar.streaming import daily, facts
from lodgestar.streaming.feeds import Feed
from lodgestar.warehouse.schemas import GIFT_REJECTS
from lodgestar.warehouse.star import SourceStarSchema, StoredStarSchema
from lodgestar.warehouse.tables import Warehouse
from tests.support import assert_same_rows, collect_sorted_rows, run_sql_spec


@pytest.fixture
def warehouse(spark, tmp_path):
    return Warehouse(spark, str(tmp_path / "warehouse"))


def write_feed(df, feed_dir: Path) -> Feed:
    df.coalesce(1).write.mode("append").parquet(str(feed_dir))
    return Feed(str(feed_dir), files_per_batch=1)


def crash_after(monkeypatch, module, function_name):
    """Force a replay by failing the stream after a batch is written but before its checkpoint commit."""
    write_batch = getattr(module, function_name)

    def write_then_fail(*args, **kwargs):
        write_batch(*args, **kwargs)
        raise OSError("lost the machine")

    monkeypatch.setattr(module, function_name, write_then_fail)


def test_revenue_stream_loads_lines_and_new_products_exactly_once(
    warehouse, awkward, tmp_path
):
    for batch_filter in ("id >= 1000", "id < 1500"):
        feed = write_feed(
            awkward["transaction_line"].filter(batch_filter), tmp_path / "lines"
        )
        facts.start_revenue_load(warehouse, awkward, feed).awaitTermination()
    state = warehouse.state("fact_revenue")
    facts.start_revenue_load(warehouse, awkward, feed).awaitTermination()

    assert warehouse.state("fact_revenue") == state and state.load_count == 2
    assert collect_sorted_rows(
        daily_revenue(StoredStarSchema(warehouse))
    ) == collect_sorted_rows(daily_revenue(SourceStarSchema(awkward)))
    joined_df = warehouse.read("fact_revenue").join(
        warehouse.read("dim_product"), "product_key"
    )
    expected = run_sql_spec(awkward.folder, "streaming", "line_descriptions")
    assert_same_rows(
        collect_sorted_rows(joined_df.select("line_id", "description")), expected
    )


def test_micro_batches_clean_up_temp_files(
    spark, at_scale, warehouse, awkward, tmp_path
):
    checkpoint_dir = Folder(spark, get_checkpoint_dir(spark))
    initial_entries = set(checkpoint_dir.names("*"))
    for batch_filter in ("id >= 1000", "id < 1500"):
        feed = write_feed(
            awkward["transaction_line"].filter(batch_filter), tmp_path / "lines"
        )
    facts.start_revenue_load(warehouse, awkward, feed).awaitTermination()
    assert set(checkpoint_dir.names("*")) <= initial_entries
    assert collect_sorted_rows(
        daily_revenue(StoredStarSchema(warehouse))
    ) == collect_sorted_rows(daily_revenue(SourceStarSchema(awkward)))


def test_running_stream_reads_transactions_added_after_start(
    spark, warehouse, awkward, tmp_path
):
    static_tables = awkward.tables(["hotel_property", "hotel_customer"])
    sources = Sources(spark, str(tmp_path)).replacing(**static_tables)
    (tmp_path / "lines").mkdir()
    feed = Feed(str(tmp_path / "lines"))
    query = facts.start_revenue_load(
        warehouse, sources, feed, interval="200 milliseconds"
    )
    try:
        for id_condition in ("< 100", ">= 100"):
            write_feed(
                awkward["transact"].filter(f"id {id_condition}"),
                tmp_path / "transact.parquet",
            )
            staging_dir = tmp_path / "staged"
            write_feed(
                awkward["transaction_line"].filter(f"transaction_id {id_condition}"),
                staging_dir,
            )
            for file in staging_dir.glob("*.parquet"):
                file.rename(tmp_path / "lines" / file.name)
            query.processAllAvailable()
    finally:
        query.stop()
    assert collect_sorted_rows(
        daily_revenue(StoredStarSchema(warehouse))
    ) == collect_sorted_rows(daily_revenue(SourceStarSchema(awkward)))


def test_gift_sales_stream_deduplicates_repeated_and_replayed_receipts(
    warehouse, awkward, tmp_path, monkeypatch
):
    receipts_df = awkward["gift_transactions"]
    feed = write_feed(receipts_df.filter("doc_id < 250"), tmp_path / "receipts")
    crash_after(monkeypatch, facts, "load_star")
    with pytest.raises(StreamingQueryException, match="lost the machine"):
        facts.start_gift_sales_load(warehouse, awkward, feed).awaitTermination()
    monkeypatch.undo()
    write_feed(receipts_df, tmp_path / "receipts")
    facts.start_gift_sales_load(warehouse, awkward, feed).awaitTermination()

    deduplicated_star = SourceStarSchema(
        awkward.replacing(gift_transactions=receipts_df.dropDuplicates(["doc_id"]))
    )
    assert collect_sorted_rows(
        daily_gift_sales(StoredStarSchema(warehouse))
    ) == collect_sorted_rows(daily_gift_sales(deduplicated_star))
    expected_rejects = list(
        set(run_sql_spec(awkward.folder, "warehouse", "gift_load_rejects"))
    )
    assert_same_rows(
        collect_sorted_rows(warehouse.read(GIFT_REJECTS).drop("load_run", "receipt")),
        expected_rejects,
    )


def test_daily_movements_include_late_events_and_are_idempotent_on_replay(
    warehouse, awkward, tmp_path, monkeypatch
):
    events_df = awkward["hotel_event"]
    feed = write_feed(events_df.filter("id >= 300"), tmp_path / "events")
    daily.start_daily_movements(warehouse, awkward, feed).awaitTermination()
    write_feed(events_df.filter("id < 300"), tmp_path / "events")
    crash_after(monkeypatch, daily, "upsert")
    with pytest.raises(StreamingQueryException, match="lost the machine"):
        daily.start_daily_movements(warehouse, awkward, feed).awaitTermination()
    monkeypatch.undo()
    daily.start_daily_movements(warehouse, awkward, feed).awaitTermination()

    actual_df = daily.read_daily(warehouse, daily.DAILY_MOVEMENTS)
    assert_same_rows(
        collect_sorted_rows(actual_df),
        run_sql_spec(awkward.folder, "streaming", "daily_movements"),
    )


def test_daily_takings_are_independent_of_feed_arrival_order(
    warehouse, awkward, tmp_path
):
    for transaction_filter, receipt_filter in (
        ("id < 100", "false"),
        ("id >= 100", "true"),
    ):
        feeds = (
            write_feed(
                awkward["transact"].filter(transaction_filter), tmp_path / "bills"
            ),
            write_feed(
                awkward["gift_transactions"].filter(receipt_filter),
                tmp_path / "receipts",
            ),
        )
        daily.start_daily_takings(warehouse, awkward, *feeds).awaitTermination()

    actual_df = daily.read_daily(warehouse, daily.DAILY_TAKINGS)
    assert_same_rows(
        collect_sorted_rows(actual_df),
        run_sql_spec(awkward.folder, "streaming", "daily_takings"),
    )
