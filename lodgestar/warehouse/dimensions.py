"""Dimension definitions and insert-only loads. Existing rows and their surrogate keys never change."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from datetime import date, timedelta
from functools import partial
from operator import call

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lodgestar.functions.dates import CALENDAR, DateRange, date_key, is_weekend
from lodgestar.functions.money import round_to_cents
from lodgestar.functions.text import or_default
from lodgestar.operators.aggregates import first_per_key, last_per_key
from lodgestar.operators.numbering import add_row_numbers
from lodgestar.operators.sizes import broadcast_catalog
from lodgestar.session import run_concurrently
from lodgestar.sources.systems import Sources
from lodgestar.warehouse.tables import LoadState, Warehouse


@dataclass(frozen=True)
class Dimension:
    """Defines how a dimension is derived from a source table.

    ``members`` transforms source rows into one row per ``natural_key``. With ``by_watermark``, a load
    reads only ids above the high watermark; otherwise it finds missing keys with an anti-join.
    """

    table: str
    source_table: str
    key: str
    natural_key: str
    members: Callable[[DataFrame], DataFrame]
    by_watermark: bool = False


def get_latest_documents(documents_df: DataFrame) -> DataFrame:
    """Return the latest document for each ``id`` in a collection. Documents with a null id are dropped."""
    return last_per_key(documents_df, "id", "doc_id")


def build_calendar(spark: SparkSession, date_range: DateRange) -> DataFrame:
    dates_df = spark.range(1, numPartitions=1).select(
        F.explode(date_range.days()).alias("full_date")
    )
    return dates_df.select(
        date_key("full_date").alias("date_key"),
        "full_date",
        F.date_format("full_date", "EEEE").alias("day_of_week"),
        F.dayofmonth("full_date").alias("day_of_month"),
        F.month("full_date").alias("month_num"),
        F.date_format("full_date", "MMMM").alias("month_name"),
        F.quarter("full_date").alias("quarter"),
        F.year("full_date").alias("year"),
        is_weekend("full_date").alias("is_weekend"),
    )


def _build_hotel_members(hotels: DataFrame) -> DataFrame:
    return hotels.selectExpr(
        "id AS property_id", "name", "street_address", "city", "state", "zip"
    )


def _build_customer_members(customers: DataFrame) -> DataFrame:
    return customers.selectExpr(
        "id AS customer_id", "first_name", "last_name", "email", "city", "state", "zip"
    )


def _build_product_members(lines: DataFrame) -> DataFrame:
    return (
        lines.select("description")
        .distinct()
        .withColumn("category", F.lit(None).cast("string"))
    )


def _build_employee_members(employees: DataFrame) -> DataFrame:
    """Select employee attributes, keeping social security number, phone and home address out of the warehouse."""
    return employees.selectExpr(
        "id AS employee_id",
        "first_name",
        "last_name",
        "email",
        "job_title",
        "employment_type",
        "bigint(base_salary) AS base_salary",
        "property_id",
    )


def _build_amenity_members(hotels: DataFrame) -> DataFrame:
    """Deduplicate amenities by ``amenity_id``, keeping the first entry from the hotel with the lowest id."""
    exploded_df = hotels.select("id", F.posexplode("amenities")).select(
        "id", "pos", "col.*"
    )
    return first_per_key(exploded_df, "amenity_id", F.struct("id", "pos")).selectExpr(
        "amenity_id",
        "display_name AS amenity_name",
        "amenity_code AS amenity_key_code",
        "group_key",
        "group_display_name",
    )


def _build_shop_members(shops: DataFrame) -> DataFrame:
    return get_latest_documents(shops).select(
        F.col("id").alias("shop_id"),
        or_default("name", "Unknown").alias("name"),
        *[or_default(column).alias(column) for column in ("city", "state", "zip")],
        "located_at",
        "date_opened",
    )


def _build_gift_product_members(products: DataFrame) -> DataFrame:
    """Build gift product rows. ``till_name`` is the receipt join key; unlike ``name``, it is empty when missing."""
    return get_latest_documents(products).select(
        F.col("id").alias("product_id"),
        or_default("name", "Unknown").alias("name"),
        round_to_cents("price").alias("price"),
        or_default("category", "Uncategorized").alias("category"),
        or_default("name").alias("till_name"),
    )


PROPERTY = Dimension(
    "dim_property",
    "hotel_property",
    "property_key",
    "property_id",
    _build_hotel_members,
    True,
)
CUSTOMER = Dimension(
    "dim_customer",
    "hotel_customer",
    "customer_key",
    "customer_id",
    _build_customer_members,
    True,
)
EMPLOYEE = Dimension(
    "dim_employee",
    "employee",
    "employee_key",
    "employee_id",
    _build_employee_members,
    True,
)
PRODUCT = Dimension(
    "dim_product",
    "transaction_line",
    "product_key",
    "description",
    _build_product_members,
)
AMENITY = Dimension(
    "dim_amenity", "hotel_property", "amenity_key", "amenity_id", _build_amenity_members
)
SHOP = Dimension("dim_shop", "gift_shops", "shop_key", "shop_id", _build_shop_members)
GIFT_PRODUCT = Dimension(
    "dim_gift_product",
    "gift_products",
    "gift_product_key",
    "product_id",
    _build_gift_product_members,
)
DIMENSIONS = (PROPERTY, CUSTOMER, PRODUCT, EMPLOYEE, AMENITY, SHOP, GIFT_PRODUCT)


def load_calendar(
    warehouse: Warehouse, last_day: date = CALENDAR.last
) -> LoadState | None:
    """Extend ``dim_date`` through ``last_day``. Return None without writing if that date is already covered."""
    with warehouse.transaction() as txn:
        max_loaded_date = txn.state("dim_date").last_load_max_date
        first_day = (
            max_loaded_date.date() + timedelta(days=1)
            if max_loaded_date
            else CALENDAR.first
        )
        if first_day > last_day:
            return None
        dates_df = build_calendar(txn.spark, DateRange(first_day, last_day))
        return txn.append_load(
            "dim_date", "calendar", dates_df, time_column="full_date"
        )


def load_dimension(
    warehouse: Warehouse, sources: Sources, dimension: Dimension
) -> LoadState:
    """Append new dimension members, continuing the surrogate key sequence in natural-key order."""
    with warehouse.transaction() as txn:
        state = txn.state(dimension.table)
        members_df = dimension.members(sources[dimension.source_table])
        if dimension.by_watermark:
            members_df = members_df.filter(state.is_beyond(dimension.natural_key))
        elif state.total_rows_loaded:
            existing_keys_df = broadcast_catalog(
                txn.read(dimension.table).select(dimension.natural_key)
            )
            members_df = members_df.join(
                existing_keys_df, dimension.natural_key, "left_anti"
            )
        keyed_df = add_row_numbers(
            members_df,
            [dimension.natural_key],
            dimension.key,
            state.total_rows_loaded + 1,
        )
        return txn.append_load(
            dimension.table,
            dimension.source_table,
            keyed_df.select(dimension.key, *members_df.columns),
            id_column=dimension.natural_key if dimension.by_watermark else None,
        )


def load_dimensions(
    warehouse: Warehouse,
    sources: Sources,
    dimensions: Sequence[Dimension],
    extend_calendar: bool = True,
) -> list[LoadState]:
    """Load the given dimensions concurrently in one transaction. An empty ``dim_date`` is always populated."""
    with warehouse.transaction() as txn:
        loads = [
            partial(load_dimension, txn, sources, dimension) for dimension in dimensions
        ]
        if extend_calendar or not txn.state("dim_date").total_rows_loaded:
            loads.append(partial(load_calendar, txn))
        states = run_concurrently(txn.spark, call, loads)
    return [state for state in states if state]
