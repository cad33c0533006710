"""Refresh jobs for the dashboard and BI report tables. Both read only from the warehouse."""

from collections.abc import Callable, Mapping, Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lodgestar.functions.dates import BUSINESS_YEARS, CALENDAR, DateRange
from lodgestar.functions.money import sum_money
from lodgestar.operators.aggregates import union_all
from lodgestar.reports import cards, panels
from lodgestar.reports.filters import Filters
from lodgestar.session import run_concurrently
from lodgestar.sources.store import TableStore
from lodgestar.warehouse.schemas import FACT_SCHEMAS
from lodgestar.warehouse.star import DailyAggregateStarSchema, StarSchema
from lodgestar.warehouse.tables import Warehouse

TOP_N_CHOICES = range(5, 31)
YEARLY_MEASURES = "yearly_measures"

PANELS = {
    "monthly_revenue_trend": panels.revenue_by_month,
    "payment_distribution": panels.revenue_by_payment_method,
    "top_properties": panels.top_hotels,
    "labor_pct_by_property": panels.highest_labor_shares,
    "top_weekend_checkins": panels.busiest_hotels_by_day_type,
    "top_hotel_vs_gift": panels.top_revenue_streams,
    "gift_by_category": panels.gift_revenue_by_category,
    "revenue_vs_amenities": panels.revenue_with_amenity_count,
    "checkin_heatmap": panels.checkins_by_year_and_month,
}
CARDS = {
    "kpi_executive": cards.executive,
    "kpi_yoy_revenue": cards.year_over_year,
    "kpi_staffing": cards.staffing,
    "kpi_gift_share": cards.gift_share,
}
# SQL expression summed for each panel's control total. Panels not listed use revenue.
CONTROL_TOTALS = {
    "labor_pct_by_property": "payroll",
    "top_weekend_checkins": "checkins",
    "top_hotel_vs_gift": "gift_shop_revenue",
    "checkin_heatmap": " + ".join(f"`{month}`" for month in panels.MONTH_COLUMNS),
}


def refresh_dashboard(
    warehouse: Warehouse,
    output: TableStore,
    period: DateRange | None = None,
    hotel_names: Sequence[str] = (),
    top_n: int = 10,
) -> None:
    """Overwrite the dashboard's nine panels and four KPI cards, with hotel revenue in whole dollars.

    ``period`` defaults to all calendar days with revenue. An empty ``hotel_names`` selects all hotels.
    """
    if top_n not in TOP_N_CHOICES:
        raise ValueError(
            f"top N must be from {TOP_N_CHOICES[0]} to {TOP_N_CHOICES[-1]}, not {top_n}"
        )
    warehouse.require(*FACT_SCHEMAS)
    star = DailyAggregateStarSchema(warehouse, period or CALENDAR)
    filters = Filters(
        period or _get_revenue_date_range(star), hotel_names, top_n, whole_dollars=True
    )
    _publish_reports(
        output,
        {
            name: partial(report, star, filters)
            for name, report in (PANELS | CARDS).items()
        },
    )


def refresh_bi_report(warehouse: Warehouse, output: TableStore) -> None:
    """Overwrite the BI report's yearly measures and nine panels, unfiltered and exact to the cent."""
    warehouse.require(*FACT_SCHEMAS)
    star = DailyAggregateStarSchema(warehouse)
    reports = {
        name: partial(report, star, Filters(period=None))
        for name, report in PANELS.items()
    }
    _publish_reports(
        output, {YEARLY_MEASURES: partial(cards.yearly_measures, star)} | reports
    )


def panel_totals(output: TableStore) -> DataFrame:
    """Return each stored panel's row count and control total, to sanity-check a refresh."""
    return union_all(
        output.read(panel).agg(
            F.lit(panel).alias("panel"),
            F.count("*").alias("row_count"),
            sum_money(F.expr(CONTROL_TOTALS.get(panel, "revenue"))).alias("total"),
        )
        for panel in PANELS
    )


def _get_revenue_date_range(star: StarSchema) -> DateRange:
    first_day, last_day = panels.revenue_date_range(star).first()
    return DateRange(first_day, last_day) if first_day else BUSINESS_YEARS


def _publish_reports(
    output: TableStore, reports: Mapping[str, Callable[[], DataFrame]]
) -> None:
    """Publish all reports atomically, so readers never see panels from different refreshes."""
    with output.transaction() as txn:
        run_concurrently(
            output.spark, lambda name: txn.write(name, reports[name]()), reports
        )
