"""Tests for reports, using small inputs with hand-calculated results."""

from datetime import date, datetime
from decimal import Decimal

import pytest

from lodgestar.governance.queries import load_stage_throughput
from lodgestar.reports import queries
from tests.support import collect_sorted_rows, write_sources


@pytest.mark.parametrize("unit", [1e-20, 1.0, 1e16, 1e300])
def test_correlation_is_scale_invariant_and_ignores_non_finite_totals(
    spark, tmp_path, unit
):
    totals = [
        (1, unit),
        (2, 3 * unit),
        (3, 2 * unit),
        (1, float("nan")),
        (1, float("inf")),
        (1, None),
    ]
    tables = {
        "hotel_property": [{"id": hotel_id} for hotel_id in (1, 2, 3)],
        "gift_shops": [
            {"doc_id": hotel_id, "id": hotel_id, "located_at": hotel_id}
            for hotel_id in (1, 2, 3)
        ],
        "transact": [
            {"hotel_id": hotel_id, "amount": Decimal(hotel_id)}
            for hotel_id in (1, 2, 3)
        ],
        "gift_transactions": [
            {"store_id": shop_id, "total": total} for shop_id, total in totals
        ],
    }
    assert collect_sorted_rows(
        queries.revenue_correlation(spark, write_sources(tmp_path, tables))
    ) == [(3, pytest.approx(0.5))]


def test_time_between_stays_starts_at_checkout_and_ignores_invalid_dates(
    spark, tmp_path
):
    dates_by_code = {
        "checkin": [
            date(2015, 1, 1),
            date(2024, 1, 1),
            date(2024, 1, 15),
            date(2024, 1, 30),
        ],
        "checkout": [date(2024, 1, 11)],
    }
    events = [
        {
            "customer_id": 1,
            "property_id": 1,
            "event_code": code,
            "event_date": event_date,
        }
        for code in dates_by_code
        for event_date in dates_by_code[code]
    ]
    tables = {
        "hotel_property": [{"id": 1, "name": "Inn"}],
        "hotel_event": [*events, events[1] | {"customer_id": 2}],
    }
    rates_df = queries.repeat_stay_rates(spark, write_sources(tmp_path, tables))
    assert collect_sorted_rows(rates_df) == [(1, "Inn", 4, 2, 1, 4.0, 50.0)]


def test_large_basket_is_counted_without_generating_all_pairs(spark, tmp_path):
    all_products = [f"item {i}" for i in range(20_000)]
    baskets = [
        all_products,
        ["item 1", "item 2", "item 2", "rare"],
        *([product] for product in all_products),
    ]
    lines = [
        {"transaction_id": txn_id, "description": name}
        for txn_id, names in enumerate(baskets)
        for name in names
    ]
    pairs_df = queries.products_bought_together(
        spark, write_sources(tmp_path, {"transaction_line": lines})
    )
    assert collect_sorted_rows(pairs_df) == [
        ("hotel", "item 1", "item 2", 2, 3, 3, pytest.approx(2 * 20_002 / 9))
    ]


def test_stage_duration_is_measured_from_previous_log_entry(spark, tmp_path):
    log_events = [
        ("start", 1, 31, 23, 57),
        ("load", 1, 31, 23, 59),
        ("load", 2, 1, 0, 0),
        ("load", 2, 1, 0, 0),
    ]
    entries = [
        {
            "entry_id": entry_id,
            "run_id": 1,
            "kind": kind,
            "logged_at": datetime(2024, *datetime_parts),
        }
        | {"target_table": "fact", "rows_loaded": 60}
        for entry_id, (kind, *datetime_parts) in enumerate(log_events)
    ]
    throughput_df = load_stage_throughput(
        spark, write_sources(tmp_path, {"etl_log": entries})
    )
    assert throughput_df.orderBy("month_num").collect() == [
        ("fact", 2024, 1, 1, 60, 120.0, 120.0, 0.5, None),
        ("fact", 2024, 2, 2, 120, 60.0, 30.0, 2.0, 4.0),
    ]
