"""Queries for the dashboard's charts and filter widgets."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lodgestar.functions.dates import (
    CALENDAR,
    day_type,
    date_from_key,
    month_from_key,
    year_from_key,
    month_label,
    month_name,
)
from lodgestar.functions.money import sum_counts, sum_money, percent, rounded_percent
from lodgestar.operators.aggregates import (
    drill_across,
    rank_top_n,
    top_groups,
    with_totals,
)
from lodgestar.reports.filters import (
    Filters,
    checkins_by,
    gift_categories,
    payroll_by,
    revenue_by,
)
from lodgestar.reports.performance import revenue_streams
from lodgestar.warehouse.star import StarSchema

LABOR_BENCHMARK_PCT = 30
MONTH_COLUMNS = (
    "jan",
    "feb",
    "mar",
    "apr",
    "may",
    "jun",
    "jul",
    "aug",
    "sep",
    "oct",
    "nov",
    "dec",
)


def revenue_date_range(star: StarSchema) -> DataFrame:
    """Return one row with the first and last calendar dates that have revenue, or nulls if there are none."""
    return star.revenue(CALENDAR).agg(
        date_from_key(F.min("date_key")).alias("first_day"),
        date_from_key(F.max("date_key")).alias("last_day"),
    )


def filter_options(star: StarSchema) -> DataFrame:
    """Return the selectable hotel names, each with the overall selectable date range."""
    date_range = (
        revenue_date_range(star).select(F.struct("first_day", "last_day")).scalar()
    )
    names = star.hotels().select("property_name").distinct()
    return (
        names.withColumn("span", date_range)
        .select("property_name", "span.*")
        .orderBy("property_name")
    )


def revenue_by_month(star: StarSchema, filters: Filters) -> DataFrame:
    """Return chain-wide revenue per month, omitting months with no revenue rows."""
    by_month = revenue_by(
        star,
        filters,
        year_from_key().alias("year"),
        month_from_key().alias("month_num"),
    )
    return by_month.select(
        "year",
        "month_num",
        month_name("month_num").alias("month_name"),
        month_label("year", "month_num").alias("period"),
        "revenue",
    ).orderBy("year", "month_num")


def revenue_by_payment_method(star: StarSchema, filters: Filters) -> DataFrame:
    """Return line count, revenue and share of total revenue per payment method."""
    by_method = with_totals(
        revenue_by(star, filters, "payment_method"), total=F.sum("revenue")
    )
    shares = by_method.withColumn("share_pct", percent("revenue", "total", 0.0)).drop(
        "total"
    )
    return shares.orderBy(F.desc("revenue"), "payment_method")


def top_hotels(star: StarSchema, filters: Filters) -> DataFrame:
    """Return the top N hotel names by revenue, with their rank in ``place``."""
    by_hotel_name = (
        revenue_by(star, filters, "property_key")
        .join(filters.hotels(star), "property_key")
        .groupBy("property_name")
        .agg(sum_money("revenue").alias("revenue"))
    )
    return rank_top_n(by_hotel_name, "revenue", "property_name", filters.top_n)


def highest_labor_shares(star: StarSchema, filters: Filters) -> DataFrame:
    """Return the top N hotels by payroll-to-revenue ratio, flagging those above the industry benchmark.

    Hotels with the same name and revenue are indistinguishable on the chart, so they are grouped into one bar.
    """
    hotel_totals = drill_across(
        ["property_key"],
        revenue_by(star, filters, "property_key"),
        payroll_by(star, filters, "property_key"),
    )
    labor_costs = (
        hotel_totals.filter("revenue > 0")
        .join(filters.hotels(star), "property_key")
        .groupBy("property_name", "revenue")
        .agg(sum_money("payroll").alias("payroll"))
    )
    return (
        labor_costs.orderBy(
            percent("payroll", "revenue").desc(), "property_name", F.desc("revenue")
        )
        .limit(filters.top_n)
        .withColumn("labor_pct", rounded_percent("payroll", "revenue"))
        .withColumn("above_benchmark", F.col("labor_pct") > LABOR_BENCHMARK_PCT)
    )


def busiest_hotels_by_day_type(star: StarSchema, filters: Filters) -> DataFrame:
    """Return weekend and weekday check-ins for the top N hotel names by total check-ins."""
    checkin_counts = (
        checkins_by(
            star, filters, "property_key", day_type(date_from_key()).alias("day_type")
        )
        .join(filters.hotels(star), "property_key")
        .groupBy("property_name", "day_type")
        .agg(F.sum("checkins").alias("checkins"))
    )
    return top_groups(checkin_counts, "property_name", "checkins", filters.top_n)


def top_revenue_streams(star: StarSchema, filters: Filters) -> DataFrame:
    """Return hotel and gift revenue for the top N hotels by combined revenue."""
    return (
        revenue_streams(star, filters)
        .filter("combined_revenue > 0")
        .orderBy(F.desc("combined_revenue"), "property_id")
        .limit(filters.top_n)
        .select("property_id", "property_name", "hotel_revenue", "gift_shop_revenue")
    )


def gift_revenue_by_category(star: StarSchema, filters: Filters) -> DataFrame:
    """Return gift revenue and lines sold per product category for the selected hotels."""
    return (
        gift_categories(star, filters)
        .join(filters.hotels(star), "property_key", "left_semi")
        .groupBy("category")
        .agg(
            sum_money("revenue").alias("revenue"),
            F.sum("items_sold").alias("items_sold"),
        )
        .orderBy(F.desc("revenue"), "category")
    )


def revenue_with_amenity_count(star: StarSchema, filters: Filters) -> DataFrame:
    """Return revenue and distinct amenity count for each hotel with positive revenue.

    Hotels with the same name and revenue are grouped into one row that combines their amenities.
    """
    return (
        revenue_by(star, filters, "property_key")
        .filter("revenue > 0")
        .join(star.hotels(), "property_key")
        .join(star.property_amenities(), "property_key", "left")
        .groupBy("property_name", "revenue")
        .agg(F.count_distinct("amenity_key").alias("amenity_count"))
    )


def checkins_by_year_and_month(star: StarSchema, filters: Filters) -> DataFrame:
    """Pivot check-ins to one row per year, always with all twelve month columns."""
    daily_checkins = checkins_by(star, filters, "date_key").withColumn(
        "month_num", month_from_key()
    )
    monthly_sums = [
        sum_counts(F.expr(f"if(month_num = {month_num}, checkins, 0)")).alias(name)
        for month_num, name in enumerate(MONTH_COLUMNS, 1)
    ]
    return (
        daily_checkins.groupBy(year_from_key().alias("year"))
        .agg(*monthly_sums)
        .orderBy("year")
    )
