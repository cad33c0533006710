"""Tests for incremental loads, restarts and rebuilds when sources change between runs."""

from datetime import date, datetime
from decimal import Decimal
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark import TaskContext
from pyspark.sql import functions as F

from lodgestar.operators.missing import without_stored
from lodgestar.plans.refresh import (
    LoadRefusedError,
    RunOptions,
    rebuild_gift_star,
    rebuild_hotel_stars,
    refresh_warehouse,
)
from lodgestar.reports.daily import daily_gift_sales, daily_revenue
from lodgestar.sources.store import ConcurrentWriteError, TableStore
from lodgestar.sources.systems import Sources
from lodgestar.warehouse import facts, loads
from lodgestar.warehouse.audit import (
    calendar_with_billing,
    latest_run_outcome,
    revenue_by_load,
)
from lodgestar.warehouse.dimensions import (
    CUSTOMER,
    PRODUCT,
    load_calendar,
    load_dimension,
)
from lodgestar.warehouse.gifts import count_rejects_by_reason
from lodgestar.warehouse.schemas import FACT_SCHEMAS, GIFT_REJECTS, STAR_TABLE_SCHEMAS
from lodgestar.warehouse.star import SourceStarSchema, StoredStarSchema
from lodgestar.warehouse.summary import merge_batch, read_monthly_summary
from lodgestar.warehouse.tables import (
    Warehouse,
    repartition_if_small,
    drop_audit_columns,
)
from tests.support import (
    assert_same_rows,
    get_query_plan,
    collect_sorted_rows,
    run_sql_spec,
    write_sources,
)

NO_VALIDATION_OPTIONS = RunOptions(validate=False)


@pytest.fixture
def warehouse(spark, tmp_path):
    return Warehouse(spark, str(tmp_path / "warehouse"))


def filter_sources(sources, **conditions):
    """Filter each named source table by its condition to simulate a partial extract."""
    return sources.replacing(
        **{
            name: sources[name].filter(condition)
            for name, condition in conditions.items()
        }
    )


def with_malformed_receipts(sources):
    failing_col = F.expr(
        "if(doc_id = 300, raise_error('till export broke off'), sold_at)"
    )
    return sources.replacing(
        gift_transactions=sources["gift_transactions"].withColumn(
            "sold_at", failing_col
        )
    )


def totals(warehouse, tables=FACT_SCHEMAS):
    return [warehouse.state(table).total_rows_loaded for table in tables]


def get_full_load_totals(sources):
    star = SourceStarSchema(sources)
    line_count = star.revenue().agg(F.sum("line_count")).first()[0]
    other_facts = (
        star.checkins(),
        star.gift_sales(),
        star.payroll(),
        star.property_amenities(),
    )
    return [line_count, *(fact_df.count() for fact_df in other_facts)]


def test_load_calendar_appends_only_new_dates(warehouse, awkward):
    assert load_calendar(warehouse, date(2020, 2, 29)).last_load_rows == 60
    assert load_calendar(warehouse).last_load_rows == 4018 - 60
    assert load_calendar(warehouse) is None
    days = calendar_with_billing(warehouse, awkward["transact"]).collect()
    billed_dates = {
        bill.transaction_date.date() for bill in awkward["transact"].collect()
    }
    assert len({day.date_key for day in days}) == len(days) == 4018
    assert all(day.has_bills == (day.full_date in billed_dates) for day in days)


@pytest.mark.parametrize(
    ("dimension", "early"),
    [(CUSTOMER, "id < 120"), (PRODUCT, "description > 'S'")],
    ids=["by id", "by key"],
)
def test_surrogate_keys_are_sequential_and_stable(warehouse, awkward, dimension, early):
    load_dimension(
        warehouse, filter_sources(awkward, **{dimension.source_table: early}), dimension
    )
    initial_rows = warehouse.read(dimension.table).collect()
    load_dimension(warehouse, awkward, dimension)
    assert load_dimension(warehouse, awkward, dimension).last_load_rows == 0

    final_rows = (
        warehouse.read(dimension.table)
        .orderBy("load_run", dimension.natural_key)
        .collect()
    )
    assert set(initial_rows) < set(final_rows)
    member_count = dimension.members(awkward[dimension.source_table]).count()
    assert [row[dimension.key] for row in final_rows] == list(
        range(1, member_count + 1)
    )


def test_out_of_order_rows_are_loaded_exactly_once(warehouse, awkward):
    partial_sources = filter_sources(
        awkward,
        hotel_property="id < 12",
        hotel_customer="id < 120",
        employee="id < 4",
        gift_shops="id < 5",
        gift_products="id < 7",
        gift_transactions="hash(doc_id) > 0",
        **dict.fromkeys(
            ["transact", "transaction_line", "hotel_event", "payroll"], "hash(id) > 0"
        ),
    )
    refresh_warehouse(warehouse, partial_sources, NO_VALIDATION_OPTIONS)
    watermarks = warehouse.load_states().select(
        "target_table", "last_load_max_id", "last_load_max_date"
    )
    initial_totals = totals(warehouse)
    assert all(initial_totals)

    refresh_warehouse(warehouse, partial_sources, NO_VALIDATION_OPTIONS)
    assert totals(warehouse) == initial_totals
    assert collect_sorted_rows(
        warehouse.load_states().select(watermarks.columns)
    ) == collect_sorted_rows(watermarks)

    refresh_warehouse(warehouse, awkward, NO_VALIDATION_OPTIONS)
    assert totals(warehouse) == get_full_load_totals(awkward)
    assert totals(warehouse) == [
        warehouse.read(table).count() for table in FACT_SCHEMAS
    ]
    for report in (daily_revenue, daily_gift_sales):
        assert collect_sorted_rows(
            report(StoredStarSchema(warehouse))
        ) == collect_sorted_rows(report(SourceStarSchema(awkward)))


def test_history_is_rechecked_only_for_late_arriving_rows(
    warehouse, awkward, monkeypatch
):
    min_compared_ids = []

    def spy_without_stored(df, id_column, stored_ids):
        min_compared_ids.append(min(row[0] for row in stored_ids.collect()))
        return without_stored(df, id_column, stored_ids)

    monkeypatch.setattr(loads, "without_stored", spy_without_stored)
    gap_filter = "id NOT BETWEEN 50 AND 70"
    for event_filter, customer_filter in (
        (f"id < 200 AND {gap_filter}", "id < 100"),
        (f"id < 400 AND {gap_filter}", "id < 100"),
        (f"id < 500 AND {gap_filter}", "true"),
        ("true", "true"),
    ):
        sources = filter_sources(
            awkward, hotel_event=event_filter, hotel_customer=customer_filter
        )
        loads.load_star(warehouse, sources, loads.CHECKINS)
        expected_df = SourceStarSchema(sources).checkins().select("event_id")
        assert collect_sorted_rows(
            warehouse.read("fact_checkin").select("event_id")
        ) == collect_sorted_rows(expected_df)
        assert len(min_compared_ids) == (event_filter == "true")
    assert min_compared_ids[0] < 50
    assert {
        row.event_code for row in warehouse.read("fact_checkin_backlog").collect()
    } == {"checkin"}


@pytest.mark.parametrize(
    "fact", [loads.CHECKINS, loads.GIFT_SALES], ids=lambda fact: fact.table
)
def test_mixing_partial_and_full_extracts_does_not_drop_or_duplicate_rows(
    warehouse, awkward, fact
):
    id_column = "doc_id" if fact is loads.GIFT_SALES else "id"
    for min_id, max_id in (
        (0, 150),
        (0, 200),
        (120, 260),
        (0, 300),
        (290, 330),
        (0, 9999),
    ):
        conditions = {fact.source_table: f"{id_column} BETWEEN {min_id} AND {max_id}"}
        if max_id < 250:
            conditions |= {"hotel_customer": "id < 100", "gift_products": "id < 7"}
        loads.load_star(warehouse, filter_sources(awkward, **conditions), fact)
    star = SourceStarSchema(awkward)
    expected_df = star.gift_sales() if fact is loads.GIFT_SALES else star.checkins()
    stored_df = warehouse.read(fact.table)
    assert collect_sorted_rows(stored_df.select(fact.id_column)) == collect_sorted_rows(
        expected_df.select(fact.id_column)
    )


def test_watermark_load_defers_late_rows_to_next_regular_load(warehouse, awkward):
    checkins = SourceStarSchema(awkward).checkins()
    loads.load_star(
        warehouse,
        filter_sources(awkward, hotel_event="id BETWEEN 200 AND 400"),
        loads.CHECKINS,
    )
    watermark_load = loads.load_fact(
        warehouse, loads.filter_sources_by_watermark(warehouse, awkward), loads.CHECKINS
    )
    regular_load = loads.load_fact(warehouse, awkward, loads.CHECKINS)
    assert (
        watermark_load.state.last_load_rows == checkins.filter("event_id > 400").count()
    )
    assert (
        regular_load.state.last_load_rows == checkins.filter("event_id < 200").count()
    )


def test_lines_missed_by_date_watermark_are_counted_as_late(spark, warehouse, tmp_path):
    charge = {"description": "Room", "amount_per": Decimal(1), "quantity": 1}
    hour_by_bill_id = {1: 13, 2: 9, 3: 13, 4: 14}
    source_dir = write_sources(
        tmp_path / "sources",
        {
            "hotel_property": [{"id": 0}],
            "hotel_customer": [{"id": 0}],
            "transact": [
                {
                    "id": bill_id,
                    "hotel_id": 0,
                    "customer_id": 0,
                    "transaction_date": datetime(2024, 5, 1, hour),
                }
                for bill_id, hour in hour_by_bill_id.items()
            ],
            "transaction_line": [
                {"id": line_id, "transaction_id": bill_id, **charge}
                for line_id, bill_id in enumerate([2, 1, 3, 4, 1])
            ],
        },
    )
    sources = Sources(spark, source_dir)
    initial_sources = filter_sources(
        sources, transact="id = 1", transaction_line="id < 2"
    )
    initial_load = loads.load_star(warehouse, initial_sources, loads.REVENUE)
    assert initial_load.state.last_load_max_date == datetime(2024, 5, 1, 13)
    loads.load_star(warehouse, sources, loads.REVENUE)
    assert collect_sorted_rows(revenue_by_load(warehouse)) == [
        (1, 20240501, 1, 1, 0),
        (2, 20240501, 4, 4, 3),
    ]


def test_every_gift_item_is_either_loaded_or_quarantined(warehouse, awkward):
    result = loads.load_star(warehouse, awkward, loads.GIFT_SALES)
    rejects = warehouse.read(GIFT_REJECTS)
    item_count = sum(
        len(receipt.line_items or ())
        for receipt in awkward["gift_transactions"].collect()
    )
    assert (
        result.state.last_load_rows + sum(row.items_lost for row in rejects.collect())
        == item_count
    )
    reject_counts = count_rejects_by_reason(rejects)
    assert reject_counts.keys() == {
        "no_timestamp",
        "unknown_shop",
        "no_property",
        "unknown_product",
        "total",
    }
    assert reject_counts["total"] == result.rejected
    assert loads.load_fact(warehouse, awkward, loads.GIFT_SALES).rejected == 0


def test_quarantined_items_load_once_their_shop_or_product_arrives(
    warehouse, awkward, at_scale
):
    for shop_filter, product_filter in (
        ("id < 5", "id < 7"),
        ("true", "id < 7"),
        ("true", "true"),
    ):
        sources = filter_sources(
            awkward, gift_shops=shop_filter, gift_products=product_filter
        )
        loads.load_star(warehouse, sources, loads.GIFT_SALES)
    columns = [
        "doc_id",
        "item_no",
        "transaction_id",
        "sold_at",
        "line_total",
        "payment_status",
    ]
    stored_df = warehouse.read("fact_gift_shop_sales")
    assert collect_sorted_rows(stored_df.select(columns)) == collect_sorted_rows(
        SourceStarSchema(awkward).gift_sales().select(columns)
    )
    rejects = drop_audit_columns(warehouse.read(GIFT_REJECTS), ["receipt"])
    assert_same_rows(
        collect_sorted_rows(rejects),
        run_sql_spec(awkward.folder, "warehouse", "gift_load_rejects"),
    )


def test_duplicate_receipts_are_counted_across_loads(warehouse, awkward, at_scale):
    receipts = awkward["gift_transactions"]
    rejected_count = 0
    for extract_df in (
        receipts.dropDuplicates(["doc_id"]),
        receipts,
        receipts.union(receipts),
    ):
        sources = awkward.replacing(gift_transactions=extract_df)
        rejected_count += loads.load_star(warehouse, sources, loads.GIFT_SALES).rejected
        assert collect_sorted_rows(
            daily_gift_sales(StoredStarSchema(warehouse))
        ) == collect_sorted_rows(daily_gift_sales(SourceStarSchema(sources)))
    assert rejected_count == 2 * len(
        run_sql_spec(awkward.folder, "warehouse", "gift_load_rejects")
    )
    assert loads.PendingBatch.find(
        warehouse, sources, loads.GIFT_SALES
    ).pending.isEmpty()


def test_unrelated_new_product_does_not_rewrite_quarantine(warehouse, awkward):
    loads.load_star(warehouse, awkward, loads.GIFT_SALES)
    quarantine_paths = warehouse.paths(GIFT_REJECTS)
    products = awkward["gift_products"]
    unsold_df = products.limit(1).withColumns(
        {"doc_id": F.lit(9000), "id": F.lit(9000), "name": F.lit("Unsold")}
    )
    result = loads.load_star(
        warehouse,
        awkward.replacing(gift_products=products.union(unsold_df)),
        loads.GIFT_SALES,
    )
    assert (
        result.state.last_load_rows,
        result.rejected,
        warehouse.paths(GIFT_REJECTS),
    ) == (0, 0, quarantine_paths)


def test_small_batch_joins_only_referenced_bills_and_customers(
    warehouse, awkward, at_scale, monkeypatch
):
    loads.load_star(warehouse, awkward, loads.REVENUE)
    lines = awkward["transaction_line"]
    join_input_counts = []
    original_keyed_bills = facts.keyed_bills
    last_line_df = lines.filter(
        F.col("id") == warehouse.state("fact_revenue").last_load_max_id
    )

    def spy_keyed_bills(bills, hotels, customers):
        join_input_counts.append((bills.count(), customers.count()))
        return original_keyed_bills(bills, hotels, customers)

    monkeypatch.setattr(facts, "keyed_bills", spy_keyed_bills)
    updated_sources = awkward.replacing(
        transaction_line=lines.union(last_line_df.withColumn("id", F.lit(2**50)))
    )
    assert (
        loads.load_star(
            warehouse, updated_sources, loads.REVENUE, retry=False
        ).state.last_load_rows
        == 1
    )
    assert join_input_counts == [(1, 1)]


def test_only_small_loads_are_repartitioned_by_month(spark):
    small_df, large_df = (
        spark.range(count).selectExpr("id", "int(20240101 + id % 9) date_key")
        for count in (9, 10**7)
    )
    assert "hashpartitioning(month_key" in get_query_plan(
        repartition_if_small(small_df, small_df)
    )
    assert "Exchange" not in get_query_plan(repartition_if_small(large_df, large_df))


def test_sequential_ids_compress_to_under_one_byte_each(spark, warehouse):
    warehouse.write("ids", spark.range(10**9, 10**9 + 100_000, numPartitions=1))
    [path] = Path(*warehouse.paths("ids")).glob("part-*")
    assert pq.read_table(path)["id"].to_pylist() == list(range(10**9, 10**9 + 100_000))
    assert path.stat().st_size < 100_000


def test_stale_batch_raises_concurrent_write_error(warehouse, awkward):
    stale_batch = loads.PendingBatch.find(warehouse, awkward, loads.CHECKINS)
    loads.load_star(warehouse, awkward, loads.CHECKINS)
    with pytest.raises(ConcurrentWriteError):
        stale_batch.load(warehouse, awkward)


def test_failed_run_is_logged_and_resumes_on_restart(spark, warehouse, awkward):
    expected_totals = get_full_load_totals(awkward)
    initial_count = sum(expected_totals[:2])
    restart_count = sum(expected_totals[2:])
    with pytest.raises(Exception, match="till export broke off"):
        refresh_warehouse(
            warehouse, with_malformed_receipts(awkward), RunOptions(facts_in_order=True)
        )
    assert collect_sorted_rows(latest_run_outcome(warehouse)) == [
        (1, "Failure", initial_count, 0, 0, initial_count)
    ]
    assert "till export broke off" in warehouse.log.runs().first().notes

    refresh_warehouse(Warehouse(spark, warehouse.root), awkward)
    rejected_count = warehouse.read(GIFT_REJECTS).count()
    assert collect_sorted_rows(latest_run_outcome(warehouse)) == [
        (2, "Success", restart_count, rejected_count, 4, initial_count + restart_count)
    ]


def test_task_retries_do_not_duplicate_rows_or_inflate_counts(
    warehouse, awkward, at_scale
):
    @F.udf("bigint")
    def fail_first_attempt(line_id):
        if line_id == 2001 and TaskContext.get().attemptNumber() == 0:
            raise OSError("lost the machine")
        return line_id

    flaky_sources = awkward.replacing(
        transaction_line=awkward["transaction_line"].withColumn(
            "id", fail_first_attempt("id")
        )
    )
    loaded_count = loads.load_star(
        warehouse, flaky_sources, loads.REVENUE
    ).state.last_load_rows
    stored_rows = collect_sorted_rows(
        drop_audit_columns(warehouse.read("fact_revenue"), ["transaction_date"])
    )
    assert_same_rows(
        stored_rows, run_sql_spec(awkward.folder, "warehouse", "load_fact_revenue")
    )
    assert loaded_count == len(stored_rows)


def test_full_refresh_is_atomic(warehouse, awkward):
    refresh_warehouse(
        warehouse,
        filter_sources(awkward, hotel_customer="id > 0"),
        NO_VALIDATION_OPTIONS,
    )
    initial_states = collect_sorted_rows(warehouse.load_states())
    with pytest.raises(Exception, match="till export broke off"):
        refresh_warehouse(
            warehouse, with_malformed_receipts(awkward), RunOptions(full=True)
        )
    assert collect_sorted_rows(warehouse.load_states()) == initial_states

    refresh_warehouse(warehouse, awkward, RunOptions(full=True, validate=False))
    assert totals(warehouse) == get_full_load_totals(awkward)
    assert {warehouse.state(table).load_count for table in STAR_TABLE_SCHEMAS} == {1}
    assert (
        warehouse.read("dim_customer").filter("customer_key = 1").first().customer_id
        == -3
    )


def test_partial_rebuilds_are_idempotent_and_do_not_orphan_other_facts(
    warehouse, awkward
):
    with pytest.raises(LoadRefusedError, match="dim_property is empty"):
        rebuild_gift_star(warehouse, awkward)
    counts = []
    for _ in range(2):
        rebuild_hotel_stars(warehouse, awkward)
        counts.append(
            (
                rebuild_gift_star(warehouse, awkward),
                collect_sorted_rows(warehouse.status(STAR_TABLE_SCHEMAS)),
            )
        )
    assert counts[0] == counts[1]
    assert warehouse.state("dim_date").load_count == 1

    with pytest.raises(LoadRefusedError, match="keys used by fact_gift_shop_sales"):
        rebuild_hotel_stars(warehouse, filter_sources(awkward, hotel_property="id > 0"))
    assert collect_sorted_rows(warehouse.status(STAR_TABLE_SCHEMAS)) == counts[0][1]


def test_partial_rebuild_does_not_extend_existing_calendar(warehouse, awkward):
    load_calendar(warehouse, date(2020, 1, 31))
    rebuild_hotel_stars(warehouse, awkward)
    assert warehouse.read("dim_date").count() == 31


def test_incremental_summary_merge_matches_full_recompute(spark, awkward):
    lines = awkward["transaction_line"]
    incremental_store = TableStore(spark)
    full_store = TableStore(spark)
    merge_batch(incremental_store, awkward, lines.filter("id < 900"), "monday")
    initial_line_counts = {
        row[:3]: row.line_count
        for row in read_monthly_summary(incremental_store).collect()
    }
    for _ in range(2):
        merge_batch(incremental_store, awkward, lines.filter("id >= 900"), "tuesday")
    merge_batch(full_store, awkward, lines, "everything")

    summary_df = read_monthly_summary(incremental_store)
    assert collect_sorted_rows(summary_df.drop("last_action")) == collect_sorted_rows(
        read_monthly_summary(full_store).drop("last_action")
    )
    for row in summary_df.collect():
        action_by_initial_count = {None: "inserted", row.line_count: "kept"}
        assert row.last_action == action_by_initial_count.get(
            initial_line_counts.get(row[:3]), "updated"
        )
