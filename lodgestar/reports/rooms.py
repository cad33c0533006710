"""Revenue per room and its relationship to amenities. Room inventory comes from the hotel source table."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lodgestar.functions.money import TOTAL_TYPE, ratio
from lodgestar.operators.aggregates import with_totals
from lodgestar.reports.filters import ALL_TIME, revenue_by
from lodgestar.warehouse.star import StarSchema


def hotel_inventory(source_hotels: DataFrame) -> DataFrame:
    """Return each hotel's room count, distinct amenity IDs in ascending order, and amenity groups."""
    return source_hotels.selectExpr(
        "id AS property_id",
        "name AS property_name",
        "aggregate(rooms.room_count, 0L, (total, rooms) -> total + coalesce(rooms, 0)) AS room_total",
        "sort_array(array_distinct(array_compact(amenities.amenity_id))) AS amenity_ids",
        "array_distinct(array_compact(amenities.group_key)) AS amenity_groups",
    )


def inventory_with_revenue(star: StarSchema, source_hotels: DataFrame) -> DataFrame:
    """Join ``hotel_inventory`` to each hotel's all-time revenue, defaulting to 0."""
    hotel_revenue = revenue_by(star, ALL_TIME, "property_key").join(
        star.hotels(), "property_key"
    )
    hotels = hotel_inventory(source_hotels).join(
        hotel_revenue.select("property_id", "revenue"), "property_id", "left"
    )
    return hotels.withColumn("revenue", F.zeroifnull("revenue").cast(TOTAL_TYPE))


def per_room_revenue(star: StarSchema, source_hotels: DataFrame) -> DataFrame:
    """Return revenue per room and amenity count for each hotel."""
    return inventory_with_revenue(star, source_hotels).select(
        "property_id",
        "property_name",
        "room_total",
        F.array_size("amenity_ids").cast("bigint").alias("amenity_count"),
        "revenue",
        ratio("revenue", "room_total").alias("revenue_per_room"),
    )


def amenity_pairs(hotels: DataFrame) -> DataFrame:
    """Explode each hotel's small amenity array into one row per pair with ``amenity_a <= amenity_b``."""
    exploded = hotels.selectExpr(
        "*", "posexplode(amenity_ids) AS (position, amenity_a)"
    )
    amenity_slice = F.expr("slice(amenity_ids, position + 1, size(amenity_ids))")
    return exploded.withColumn("amenity_b", F.explode(amenity_slice)).drop(
        "position", "amenity_ids"
    )


def per_room_revenue_by_amenities(
    star: StarSchema, source_hotels: DataFrame
) -> DataFrame:
    """Compare revenue per room at hotels with and without each amenity or amenity pair."""
    return _compare_revenue_per_room(
        amenity_pairs(_with_chain_totals(star, source_hotels)), "amenity_a", "amenity_b"
    )


def per_room_revenue_by_group(star: StarSchema, source_hotels: DataFrame) -> DataFrame:
    """Compare revenue per room at hotels with and without any amenity in a group, such as dining."""
    amenity_groups = _with_chain_totals(star, source_hotels).withColumn(
        "group_key", F.explode("amenity_groups")
    )
    return _compare_revenue_per_room(amenity_groups, "group_key")


def _with_chain_totals(star: StarSchema, source_hotels: DataFrame) -> DataFrame:
    """Filter to hotels with rooms and add their combined revenue and room count to each row."""
    hotels = inventory_with_revenue(star, source_hotels).filter("room_total > 0")
    return with_totals(
        hotels, chain_revenue=F.sum("revenue"), chain_rooms=F.sum("room_total")
    )


def _compare_revenue_per_room(
    hotel_amenities: DataFrame, *group_cols: str
) -> DataFrame:
    total_revenue = F.sum("revenue")
    total_rooms = F.sum("room_total")
    return hotel_amenities.groupBy(*group_cols).agg(
        F.count("*").alias("hotel_count"),
        ratio(total_revenue, total_rooms).alias("per_room_with"),
        ratio(
            F.max("chain_revenue") - total_revenue, F.max("chain_rooms") - total_rooms
        ).alias("per_room_without"),
    )
