"""Dashboard filters and the shared aggregations that reports build on."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lodgestar.functions.columns import ColumnOrName
from lodgestar.functions.dates import BUSINESS_YEARS, DateRange
from lodgestar.functions.money import cents_to_dollars, sum_counts, sum_money
from lodgestar.operators.sizes import broadcast_catalog
from lodgestar.warehouse.dimensions import GIFT_PRODUCT
from lodgestar.warehouse.star import StarSchema


@dataclass(frozen=True)
class Filters:
    """Filter settings for a report.

    ``period=None`` disables date filtering. ``hotel_names`` is a list or a single-column DataFrame, and
    empty means all hotels; it applies to reports that rank or group by hotel, while chain-wide metrics
    ignore it. ``whole_dollars`` truncates each hotel revenue line to whole dollars before summing.
    """

    period: DateRange | None = BUSINESS_YEARS
    hotel_names: Sequence[str] | DataFrame = ()
    top_n: int = 10
    whole_dollars: bool = False

    @property
    def revenue_column(self) -> str:
        return "whole_dollars" if self.whole_dollars else "revenue"

    def hotels(self, star: StarSchema) -> DataFrame:
        """Return the hotels matching ``hotel_names``, or all hotels if it is empty."""
        hotels, names = star.hotels(), self.hotel_names
        if not isinstance(names, DataFrame):
            return (
                hotels.filter(F.col("property_name").isin(*names)) if names else hotels
            )
        if names.isEmpty():
            return hotels
        return hotels.join(names.toDF("property_name"), "property_name", "left_semi")


ALL_TIME = Filters(period=None)


def revenue_by(star: StarSchema, filters: Filters, *keys: ColumnOrName) -> DataFrame:
    """Sum hotel ``revenue`` and ``line_count`` by ``keys``."""
    return (
        star.revenue(filters.period)
        .groupBy(*keys)
        .agg(
            sum_counts("line_count").alias("line_count"),
            sum_money(filters.revenue_column).alias("revenue"),
        )
    )


def checkins_by(star: StarSchema, filters: Filters, *keys: ColumnOrName) -> DataFrame:
    """Sum ``checkins`` by ``keys``."""
    return (
        star.checkins(filters.period)
        .groupBy(*keys)
        .agg(sum_counts("checkins").alias("checkins"))
    )


def gift_revenue_by(
    star: StarSchema, filters: Filters, *keys: ColumnOrName
) -> DataFrame:
    """Sum ``gift_revenue`` by ``keys``. Amounts are never truncated to whole dollars."""
    return (
        star.gift_sales(filters.period)
        .groupBy(*keys)
        .agg(sum_money("line_total").alias("gift_revenue"))
    )


def payroll_by(star: StarSchema, filters: Filters, *keys: ColumnOrName) -> DataFrame:
    """Sum gross ``payroll`` in dollars by ``keys``."""
    return (
        star.payroll(filters.period)
        .groupBy(*keys)
        .agg(gross_payroll_sum().alias("payroll"))
    )


def gross_payroll_sum() -> Column:
    return cents_to_dollars(sum_counts("gross_pay"))


def gift_categories(star: StarSchema, filters: Filters) -> DataFrame:
    """Return ``items_sold`` (lines, not units) and ``revenue`` per ``property_key`` and gift ``category``."""
    categories = star.dimension(GIFT_PRODUCT).select("gift_product_key", "category")
    return (
        star.gift_sales(filters.period)
        .join(broadcast_catalog(categories), "gift_product_key")
        .groupBy("property_key", "category")
        .agg(
            F.sum("line_count").alias("items_sold"),
            sum_money("line_total").alias("revenue"),
        )
    )
