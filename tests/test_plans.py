"""Tests for the physical plan properties that keep reports and loads efficient on large tables."""

import inspect
import re
from datetime import date

import pytest

from lodgestar.functions.dates import DateRange
from lodgestar.operators import sizes
from lodgestar.reports import queries
from lodgestar.warehouse.dimensions import CUSTOMER, PROPERTY
from lodgestar.warehouse.facts import resolve_lines
from lodgestar.warehouse.star import SourceStarSchema
from tests.support import get_query_plan

REPORTS = [
    report
    for name, report in inspect.getmembers(queries, inspect.isfunction)
    if report.__module__ == queries.__name__ and not name.startswith("_")
]


@pytest.mark.parametrize("report", REPORTS, ids=lambda report: report.__name__)
def test_reports_do_not_require_broadcasts_cross_joins_or_python_udfs(
    spark, at_scale, empty_dir, monkeypatch, report
):
    monkeypatch.setattr(sizes, "CATALOG_BYTES", -1)
    assert not re.search(
        "Broadcast|CartesianProduct|Python|InPandas",
        get_query_plan(report(spark, empty_dir)),
    )


def test_scan_uses_predicate_pushdown_and_column_pruning(spark, sample_dir):
    plan = get_query_plan(queries.checkin_heatmap(spark, sample_dir))
    assert (
        "EqualTo(event_code,checkin)" in plan
        and "LessThan(event_date,2026-01-01)" in plan
    )
    assert plan.count("ReadSchema: struct<id:bigint>\n") == 2


def test_lines_are_partially_aggregated_per_bill_before_shuffle(spark, sample_dir):
    plan = get_query_plan(queries.dw_monthly_revenue(spark, sample_dir))
    assert (
        "ReadSchema: struct<transaction_id:bigint,amount_per:decimal(10,2),quantity:int>"
        in plan
    )
    assert re.search(
        r"Keys \[1\]: \[transaction_id#\w+\]\nFunctions \[\d\]: \[partial_count", plan
    )


def test_narrow_date_range_pushes_down_transaction_id_filter(
    spark, at_scale, sample_dir
):
    june_df = queries.monthly_revenue_trend(
        spark, sample_dir, DateRange(date(2024, 6, 1), date(2024, 6, 30))
    )
    assert "GreaterThanOrEqual(transaction_id," in get_query_plan(june_df)
    assert (
        june_df.collect()
        == queries.monthly_revenue_trend(spark, sample_dir)
        .where("period = '2024-06'")
        .collect()
    )


def test_large_revenue_load_salts_hot_key_and_shuffles_only_rare_descriptions(
    at_scale, awkward, monkeypatch
):
    monkeypatch.setattr(sizes, "CATALOG_BYTES", -1)
    star = SourceStarSchema(awkward)
    lines = awkward["transaction_line"]
    products = lines.selectExpr(
        "description", "xxhash64(description) AS product_key"
    ).distinct()
    dimensions = star.dimension(PROPERTY), star.dimension(CUSTOMER), products
    plan = get_query_plan(resolve_lines(lines, awkward["transact"], *dimensions))
    assert len(re.findall(r"hashpartitioning\(transaction_id#\w+, _salt", plan)) == 2
    assert re.search(r"Condition : .*NOT xxhash64\(description", plan)
    assert not re.search(
        r"description.*\nArguments: hashpartitioning\(transaction_id", plan
    )


def test_receipts_are_resolved_without_a_shuffle(spark, sample_dir):
    plan = get_query_plan(queries.gift_by_category(spark, sample_dir))
    assert "SortMergeJoin" not in plan and "payment" not in plan
