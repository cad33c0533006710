"""Derive stays and nightly occupancy from the event log, since the hotel system doesn't record them."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lodgestar.functions.dates import (
    BUSINESS_YEARS,
    DateRange,
    month_from_key,
    year_from_key,
)
from lodgestar.functions.money import percent, ratio
from lodgestar.operators.aggregates import drill_across
from lodgestar.reports.discovery import hotel_names
from lodgestar.reports.filters import Filters, revenue_by
from lodgestar.reports.rooms import hotel_inventory
from lodgestar.warehouse.facts import CHECKIN, CHECKOUT
from lodgestar.warehouse.star import StarSchema


def pair_events_into_stays(events: DataFrame) -> DataFrame:
    """Pair check-in and checkout events into one stay per customer, hotel and check-in date.

    A stay ends at the customer's first checkout from that hotel on a later date. If they check in there
    again before that date, ``checkout_date`` is null. Events are first aggregated to daily grain, which
    deduplicates repeated scans and limits each window partition to one row per day, even for skewed keys.
    """
    code = F.col("event_code")
    daily_events = (
        events.filter(code.isin(CHECKIN, CHECKOUT))
        .groupBy("customer_id", "property_id", "event_date")
        .agg(
            F.bool_or(code == CHECKIN).alias("arrives"),
            F.bool_or(code == CHECKOUT).alias("leaves"),
        )
    )
    guest_window = Window.partitionBy("customer_id", "property_id").orderBy(
        "event_date"
    )
    next_checkout = F.lead(F.expr("if(leaves, event_date, NULL)")).over(guest_window)
    return (
        daily_events.withColumn("checkout_date", next_checkout)
        .filter("arrives")
        .selectExpr(
            "customer_id",
            "property_id",
            "event_date AS checkin_date",
            "checkout_date",
            "datediff(checkout_date, event_date) AS nights",
        )
    )


def nightly_occupancy(
    stays: DataFrame, source_hotels: DataFrame, period: DateRange = BUSINESS_YEARS
) -> DataFrame:
    """Count occupied rooms per hotel and night, assuming one room per stay with a known checkout.

    Each stay contributes +1 on its check-in date and -1 on its checkout date. Occupancy is the
    running sum of these deltas, so processing cost does not depend on length of stay.
    """
    deltas = stays.filter("checkout_date IS NOT NULL").selectExpr(
        "property_id", "stack(2, checkin_date, 1, checkout_date, -1) AS (day, change)"
    )
    nightly_deltas = deltas.groupBy(
        "property_id", F.greatest("day", F.lit(period.first)).alias("night")
    ).agg(F.sum("change").alias("change"))
    date_spine = hotel_inventory(source_hotels).select(
        "property_id", "room_total", F.explode(period.days()).alias("night")
    )
    occupied = F.sum(F.zeroifnull("change")).over(
        Window.partitionBy("property_id").orderBy("night")
    )
    return (
        date_spine.join(nightly_deltas, ["property_id", "night"], "left")
        .select("property_id", "night", occupied.alias("occupied"), "room_total")
        .withColumn("occupancy_pct", ratio(100 * F.col("occupied"), "room_total"))
    )


def monthly_room_yield(
    star: StarSchema,
    stays: DataFrame,
    source_hotels: DataFrame,
    period: DateRange = BUSINESS_YEARS,
) -> DataFrame:
    """Return occupancy and revenue per available and per occupied room night, by hotel and month."""
    room_nights = (
        nightly_occupancy(stays, source_hotels, period)
        .groupBy(
            "property_id",
            F.year("night").alias("year"),
            F.month("night").alias("month_num"),
        )
        .agg(
            F.sum("room_total").alias("available_nights"),
            F.sum("occupied").alias("occupied_nights"),
        )
    )
    join_keys = ["property_id", "year", "month_num"]
    month_cols = [year_from_key().alias("year"), month_from_key().alias("month_num")]
    revenue = revenue_by(star, Filters(period), "property_key", *month_cols).join(
        star.hotels(), "property_key"
    )
    return drill_across(
        join_keys, room_nights, revenue.select(*join_keys, "revenue")
    ).withColumns(
        {
            "occupancy_pct": percent("occupied_nights", "available_nights"),
            "revenue_per_available": ratio("revenue", "available_nights"),
            "revenue_per_occupied": ratio("revenue", "occupied_nights"),
        }
    )


def returning_guests(
    stays: DataFrame, source_hotels: DataFrame, period: DateRange = BUSINESS_YEARS
) -> DataFrame:
    """Return repeat guest metrics for each hotel with stays that begin in ``period``.

    ``days_between_stays`` is the average gap from a known checkout to the guest's next check-in there.
    """
    guest_window = Window.partitionBy("customer_id", "property_id").orderBy(
        "checkin_date"
    )
    gap_days = F.datediff(F.lead("checkin_date").over(guest_window), "checkout_date")
    guest_stats = (
        stays.filter(period.holds("checkin_date"))
        .withColumn("away", gap_days)
        .groupBy("customer_id", "property_id")
        .agg(
            F.count("*").alias("stays"),
            F.sum("away").alias("days_away"),
            F.count("away").alias("absences"),
        )
    )
    hotel_stats = guest_stats.groupBy("property_id").agg(
        F.sum("stays").alias("stays"),
        F.count("*").alias("guests"),
        F.expr("count_if(stays > 1) AS returning_guests"),
        ratio(F.sum("days_away"), F.sum("absences")).alias("days_between_stays"),
    )
    stats_with_names = hotel_names(source_hotels, "property_id").join(
        hotel_stats, "property_id"
    )
    return stats_with_names.withColumn(
        "returning_pct", percent("returning_guests", "guests")
    )
