"""Reports over mirrored documents. Grouping by hotel ID keeps hotels with the same name separate."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lodgestar.functions.money import line_total, round_to_cents
from lodgestar.reports.discovery import CARD_METHODS, hotel_names
from lodgestar.sources.store import TableStore
from lodgestar.warehouse.facts import CHECKIN


def monthly_revenue(
    store: TableStore, payment_methods: Sequence[str] = CARD_METHODS
) -> DataFrame:
    """Sum billed amounts per hotel and month for the given payment methods. Unknown hotels are dropped."""
    bills = store.read("transact").filter(
        F.col("payment_method").isin(*payment_methods)
    )
    totals = bills.groupBy("hotel_id", *_year_month_columns("transaction_date")).agg(
        _decimal_sum(round_to_cents("amount"))
    )
    return (
        totals.join(hotel_names(store.read("hotel_property"), "hotel_id"), "hotel_id")
        .select("hotel_id", "property_name", "year", "month", "total_revenue")
        .orderBy("year", "month", F.desc("total_revenue"), "hotel_id")
    )


def revenue_by_product(store: TableStore) -> DataFrame:
    """Sum line item revenue by description, sorted by descending revenue."""
    line_amount = line_total(round_to_cents("amount_per"))
    totals = (
        store.read("transaction_line")
        .groupBy("description")
        .agg(_decimal_sum(line_amount))
    )
    return totals.orderBy(F.desc("total_revenue"), "description")


def monthly_checkins(store: TableStore) -> DataFrame:
    """Count check-ins per hotel ID and month. Unmatched IDs are kept with a null hotel name."""
    checkins = store.read("hotel_event").filter(F.col("event_code") == CHECKIN)
    counts = checkins.groupBy("property_id", *_year_month_columns("event_date")).agg(
        F.count("*").alias("checkin_count")
    )
    return (
        counts.join(
            hotel_names(store.read("hotel_property"), "property_id"),
            "property_id",
            "left",
        )
        .select("property_id", "property_name", "year", "month", "checkin_count")
        .orderBy("year", "month", F.desc("checkin_count"), "property_id")
    )


def _year_month_columns(date_col: str) -> list[Column]:
    return [F.year(date_col).alias("year"), F.month(date_col).alias("month")]


def _decimal_sum(amount: Column) -> Column:
    """Sum as decimals to avoid floating-point drift at scale, then cast to double to match the documents."""
    return F.sum(amount).cast("double").alias("total_revenue")
