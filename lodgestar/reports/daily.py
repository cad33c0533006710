"""Daily control totals from the fact tables, for reconciling a load with the source systems."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lodgestar.functions.money import sum_money
from lodgestar.warehouse.dimensions import SHOP
from lodgestar.warehouse.star import StarSchema


def daily_revenue(star: StarSchema) -> DataFrame:
    """Return line count, bill count and revenue per hotel and day."""
    daily_totals = (
        star.billed_revenue()
        .groupBy("property_key", "date_key")
        .agg(
            F.sum("line_count").alias("line_count"),
            star.bill_count().alias("transactions"),
            sum_money("revenue").alias("revenue"),
        )
    )
    enriched = daily_totals.join(star.hotels(), "property_key")
    return enriched.select(
        "property_id", "date_key", "line_count", "transactions", "revenue"
    )


def daily_gift_sales(star: StarSchema) -> DataFrame:
    """Return line count, units sold and revenue per shop and day."""
    daily_totals = (
        star.gift_sales()
        .groupBy("shop_key", "date_key")
        .agg(
            F.sum("line_count").alias("line_count"),
            F.sum("quantity").alias("units"),
            sum_money("line_total").alias("revenue"),
        )
    )
    enriched = daily_totals.join(star.dimension(SHOP), "shop_key")
    return enriched.select("shop_id", "date_key", "line_count", "units", "revenue")
