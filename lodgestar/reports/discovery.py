"""Exploratory queries on the hotel system's raw tables."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lodgestar.functions.money import sum_money, ratio, sum_line_amounts
from lodgestar.warehouse.facts import CHECKIN

# Default payment methods for the card revenue report.
CARD_METHODS = ("American", "Discover")


def hotel_names(hotels: DataFrame, id_column: str) -> DataFrame:
    return hotels.selectExpr(f"id AS {id_column}", "name AS property_name")


def monthly_billed_revenue(
    bills: DataFrame, hotels: DataFrame, payment_methods: Sequence[str] = CARD_METHODS
) -> DataFrame:
    """Sum billed amounts per hotel name and month for the given payment methods."""
    by_hotel = (
        bills.filter(F.col("payment_method").isin(*payment_methods))
        .groupBy(
            "hotel_id",
            F.year("transaction_date").alias("yr"),
            F.month("transaction_date").alias("mo"),
        )
        .agg(F.sum("amount").alias("amount"))
    )
    return (
        by_hotel.join(hotel_names(hotels, "hotel_id"), "hotel_id")
        .groupBy("property_name", "yr", "mo")
        .agg(sum_money("amount").alias("total_revenue"))
        .orderBy("yr", "mo", F.desc("total_revenue"), "property_name")
    )


def product_revenue(lines: DataFrame) -> DataFrame:
    """Return total revenue per line description, highest first."""
    totals = lines.groupBy("description").agg(sum_line_amounts().alias("total_revenue"))
    return totals.orderBy(F.desc("total_revenue"), "description")


def monthly_checkins(events: DataFrame, hotels: DataFrame) -> DataFrame:
    """Count check-in events per hotel name and month."""
    by_hotel = (
        events.filter(F.col("event_code") == CHECKIN)
        .groupBy(
            "property_id",
            F.year("event_date").alias("yr"),
            F.month("event_date").alias("mo"),
        )
        .count()
    )
    return (
        by_hotel.join(hotel_names(hotels, "property_id"), "property_id")
        .groupBy("property_name", "yr", "mo")
        .agg(F.sum("count").alias("checkin_count"))
        .orderBy("yr", "mo", F.desc("checkin_count"), "property_name")
    )


def customer_spending(bills: DataFrame, customers: DataFrame) -> DataFrame:
    """Return lifetime spend per billed customer, highest first."""
    totals = bills.groupBy(F.col("customer_id").alias("id")).agg(
        sum_money("amount").alias("total_spent")
    )
    enriched = customers.select("id", "first_name", "last_name").join(totals, "id")
    return enriched.orderBy(F.desc("total_spent"), "id")


def room_prices(hotels: DataFrame) -> DataFrame:
    """Return the average nightly price per room type across hotels, not weighted by room count."""
    rooms = hotels.select(F.inline("rooms")).filter("description IS NOT NULL")
    return (
        rooms.groupBy(F.col("description").alias("room_type"))
        .agg(ratio(F.sum("price"), F.count("price")).alias("average_price"))
        .orderBy(F.desc("average_price"), "room_type")
    )


def payment_methods(bills: DataFrame) -> DataFrame:
    """Return bill count, total and average amount per payment method, most used first."""
    return (
        bills.groupBy("payment_method")
        .agg(
            F.count("*").alias("transaction_count"),
            sum_money("amount").alias("total_revenue"),
        )
        .withColumn(
            "avg_transaction_amount", ratio("total_revenue", "transaction_count")
        )
        .orderBy(F.desc("transaction_count"), "payment_method")
    )
