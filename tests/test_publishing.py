"""Tests for the dashboards, stored reports and open dataset, using a shared warehouse."""

import json
from collections import Counter
from datetime import date
from pathlib import Path
from statistics import correlation

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from lodgestar.functions.dates import DateRange
from lodgestar.plans import dashboards, queries
from lodgestar.plans.open_dataset import publish_gift_sales
from lodgestar.plans.refresh import RunOptions, refresh_warehouse
from lodgestar.quality.privacy import PrivacyError, validate_no_pii_names
from lodgestar.reports.filters import Filters
from lodgestar.reports.stored import (
    STORED_REPORTS,
    UnknownReportError,
    run_stored_report,
)
from lodgestar.session import run_concurrently
from lodgestar.sources.store import MissingTableError, TableStore
from lodgestar.sources.systems import Sources
from lodgestar.warehouse.star import SourceStarSchema, StoredStarSchema
from lodgestar.warehouse.tables import Warehouse
from tests.support import (
    assert_same_rows,
    get_query_plan,
    collect_sorted_rows,
    run_sql_spec,
)

MARCH = DateRange(date(2024, 3, 1), date(2024, 3, 10))
TABLES = ("properties", "products", "transactions")


@pytest.fixture(scope="module")
def warehouse(spark, awkward_dir):
    loaded = Warehouse(spark)
    refresh_warehouse(loaded, Sources(spark, awkward_dir), RunOptions(validate=False))
    return loaded


def test_filtered_dashboard_matches_source_reports(spark, warehouse, awkward):
    output = TableStore(spark)
    property_names = ["Pine Lodge", "O'Hara's", "no such hotel"]
    output.write("top_properties", spark.range(99))
    dashboards.refresh_dashboard(warehouse, output, MARCH, property_names, top_n=5)

    filters = Filters(MARCH, property_names, top_n=5, whole_dollars=True)
    for name, report in (dashboards.PANELS | dashboards.CARDS).items():
        assert_same_rows(
            collect_sorted_rows(output.read(name)),
            collect_sorted_rows(report(SourceStarSchema(awkward), filters)),
        )
    expected = Counter()
    for name, day, dollars in run_sql_spec(
        awkward.folder, "plans", "daily_whole_dollars"
    ):
        if name in property_names and MARCH.first <= day <= MARCH.last:
            expected[name] += dollars
    assert dict(output.read("top_properties").drop("place").collect()) == dict(expected)


def test_bi_report_writes_all_panels_unfiltered_with_cents(spark, warehouse):
    output = TableStore(spark)
    dashboards.refresh_bi_report(warehouse, output)
    assert output.names() == sorted([*dashboards.PANELS, dashboards.YEARLY_MEASURES])
    overall = output.read(dashboards.YEARLY_MEASURES).filter("period = 'all'").first()
    totals = {row.panel: row.total for row in dashboards.panel_totals(output).collect()}
    assert (
        totals["monthly_revenue_trend"]
        == totals["payment_distribution"]
        == overall.revenue
    )
    assert (totals["gift_by_category"], totals["checkin_heatmap"]) == (
        overall.gift_revenue,
        overall.checkins,
    )


@pytest.mark.parametrize("top_n", [4, 31])
def test_dashboard_rejects_out_of_range_top_n(spark, warehouse, top_n):
    with pytest.raises(ValueError, match="from 5 to 30"):
        dashboards.refresh_dashboard(warehouse, TableStore(spark), top_n=top_n)


def test_publishing_from_empty_warehouse_raises_missing_table_error(spark, tmp_path):
    with pytest.raises(MissingTableError, match="fact_gift_shop_sales"):
        dashboards.refresh_dashboard(Warehouse(spark), TableStore(spark))
    with pytest.raises(MissingTableError, match="fact_gift_shop_sales"):
        publish_gift_sales(Warehouse(spark), str(tmp_path))


def test_stored_reports_match_source_reports(spark, warehouse, awkward_dir):
    def assert_report_matches(name):
        assert_same_rows(
            collect_sorted_rows(run_stored_report(warehouse, name)),
            collect_sorted_rows(STORED_REPORTS[name](spark, awkward_dir)),
        )

    run_concurrently(
        spark, assert_report_matches, STORED_REPORTS.keys() - {"approx_guest_counts"}
    )
    with pytest.raises(UnknownReportError):
        run_stored_report(warehouse, "revenue_by_product")
    with pytest.raises(MissingTableError):
        run_stored_report(Warehouse(spark), "top_properties")


def test_date_range_prunes_fact_partitions(warehouse):
    plan = get_query_plan(StoredStarSchema(warehouse).revenue(MARCH).select("revenue"))
    assert "PartitionFilters: [isnotnull(month_key" in plan
    assert "GreaterThanOrEqual(date_key,20240301)" in plan
    assert "ReadSchema: struct<date_key:int,line_total:decimal(21,2)>" in plan


def test_open_dataset_contains_all_in_calendar_sales_with_new_ids(spark, source_dir):
    published_df = queries.publish_open_dataset(spark, source_dir)
    expected = run_sql_spec(source_dir, "plans", "published_sales")
    assert_same_rows(collect_sorted_rows(published_df.drop("transaction_id")), expected)

    sales = published_df.orderBy("transaction_id").collect()
    assert [sale.transaction_id for sale in sales] == list(range(1, len(sales) + 1))
    if sales:
        date_ordinals = [sale.transaction_date.toordinal() for sale in sales]
        assert abs(correlation(range(len(sales)), date_ordinals)) < 0.2


def test_each_publication_writes_self_contained_directory(
    warehouse, awkward_dir, tmp_path
):
    first, second = (
        publish_gift_sales(warehouse, str(tmp_path), scan_values=True) for _ in range(2)
    )
    assert [tuple(second.counts.values())] == run_sql_spec(
        awkward_dir, "plans", "published_counts"
    )
    output_dir = Path(second.path)
    assert first.path < second.path
    assert {path.name for path in output_dir.glob("[!.]*")} == {
        *TABLES,
        "schema.json",
        "README.md",
    }
    schema = json.loads((output_dir / "schema.json").read_text())
    for name in TABLES:
        table = pq.read_table(output_dir / name)
        assert (table.num_rows, table.column_names) == (
            second.counts[name],
            list(schema[name]["columns"]),
        )
    assert schema["transactions"]["references"]["product_id"] == "products.product_id"
    assert (
        f"{min(table['transaction_date'].to_pylist())} to "
        in (output_dir / "README.md").read_text()
    )


def test_sales_without_published_hotel_are_counted_as_skipped(warehouse, tmp_path):
    snapshot = warehouse.snapshot()
    snapshot.rewrite(
        "dim_shop",
        snapshot.read("dim_shop").withColumn("located_at", F.lit(None).cast("long")),
    )
    counts = publish_gift_sales(snapshot, str(tmp_path)).counts
    assert counts["skipped"] == snapshot.read("fact_gift_shop_sales").count()
    assert counts["transactions"] == counts["outside_calendar"] == 0


def test_pii_blocks_publication(spark, warehouse, tmp_path):
    with pytest.raises(PrivacyError, match="sales.Customer_Id"):
        validate_no_pii_names({"sales": spark.range(1).toDF("Customer_Id")})

    # The email address is synthetic test data.
    snapshot = warehouse.snapshot()
    products_df = snapshot.read("dim_gift_product").withColumn(
        "name", F.lit("for ann@example.test")
    )
    snapshot.rewrite("dim_gift_product", products_df)
    with pytest.raises(PrivacyError, match="products.name") as exc_info:
        publish_gift_sales(snapshot, str(tmp_path), scan_values=True)
    assert not any(tmp_path.iterdir()) and "ann@" not in str(exc_info.value)
