"""Transformations that build the hotel system's fact tables from source rows and dimensions.

A row with an unknown hotel, customer, employee or bill cannot be loaded yet. The ``resolve`` functions
store its source row in the ``UNRESOLVED`` column, which the load uses to route it to the backlog. Dates
are not validated against the date dimension: out-of-range rows load, and the date coverage rule reports them.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lodgestar.functions.dates import date_key
from lodgestar.functions.money import line_total, sum_line_amounts, whole_dollars
from lodgestar.operators.joins import salted_join, long_tail_join
from lodgestar.operators.sizes import broadcast_catalog
from lodgestar.warehouse.tables import UNRESOLVED

CHECKIN = "checkin"
CHECKOUT = "checkout"
BILL_COLUMNS = ("id", "transaction_date", "customer_id", "hotel_id", "payment_method")
DEDUCTIONS = ("federal_tax", "state_tax", "social_security", "medicare")
DIMENSION_KEYS = ("property_key", "customer_key", "employee_key", "product_key")


def filter_resolved(df: DataFrame) -> DataFrame:
    """Keep the resolved rows of a ``resolve`` function's output. Spark then plans its joins as inner joins."""
    return df.filter(_has_all_keys(df)).drop(UNRESOLVED)


def _has_all_keys(df: DataFrame) -> Column:
    return F.expr(
        " AND ".join(
            f"{column} IS NOT NULL" for column in DIMENSION_KEYS if column in df.columns
        )
    )


def _unresolved_source_struct(df: DataFrame, source_columns: Sequence[str]) -> Column:
    return F.when(~_has_all_keys(df), F.struct(*source_columns)).alias(UNRESOLVED)


def _with_property_key(
    df: DataFrame, hotels: DataFrame, how: str = "inner"
) -> DataFrame:
    return df.join(
        broadcast_catalog(hotels.select("property_id", "property_key")),
        "property_id",
        how,
    )


def keyed_bills(bills: DataFrame, hotels: DataFrame, customers: DataFrame) -> DataFrame:
    """Return bills with their date, hotel and customer dimension keys."""
    bills = bills.withColumnsRenamed(
        {"id": "transaction_id", "hotel_id": "property_id"}
    )
    matched_bills = salted_join(
        bills,
        customers.select("customer_id", "customer_key"),
        "customer_id",
        spread_by="transaction_id",
    )
    return _with_property_key(matched_bills, hotels).select(
        "transaction_id",
        date_key("transaction_date").alias("date_key"),
        "property_key",
        "customer_key",
        "payment_method",
        "transaction_date",
    )


def aggregate_bill_totals(lines: DataFrame) -> DataFrame:
    """Aggregate line count and revenue per bill. Map-side aggregation limits skew from very large bills."""
    return lines.groupBy("transaction_id").agg(
        F.count("*").alias("line_count"),
        sum_line_amounts().alias("revenue"),
        F.sum(whole_dollars(line_total())).alias("whole_dollars"),
    )


def resolve_lines(
    lines: DataFrame,
    bills: DataFrame,
    hotels: DataFrame,
    customers: DataFrame,
    products: DataFrame,
) -> DataFrame:
    """Resolve dimension keys, returning one row per bill line.

    Hotel and customer keys are looked up on the bills, and descriptions are replaced with product keys,
    before lines are joined to bills. This shuffles the largest table only once, without its text column: an
    unresolved line keeps its ``product_key``, and ``unlisted_product`` is set only when that key is null.
    """
    keyed_lines = long_tail_join(
        lines, products.select("description", "product_key"), "description", "left"
    )
    keyed_lines = keyed_lines.selectExpr(
        "* EXCEPT (description)",
        "if(product_key IS NULL, description, NULL) unlisted_product",
    )
    joined = salted_join(
        keyed_lines,
        keyed_bills(bills, hotels, customers),
        "transaction_id",
        "left",
        spread_by="id",
        keys_from=lines,
    )
    return joined.select(
        F.col("id").alias("line_id"),
        "date_key",
        "property_key",
        "customer_key",
        "product_key",
        "transaction_id",
        "amount_per",
        "quantity",
        line_total().alias("line_total"),
        "payment_method",
        "transaction_date",
        _unresolved_source_struct(joined, keyed_lines.columns),
    )


def resolve_checkins(
    events: DataFrame, hotels: DataFrame, customers: DataFrame
) -> DataFrame:
    """Resolve dimension keys, returning one row per check-in event. Repeated scans are not deduplicated."""
    checkins = events.filter(F.col("event_code") == CHECKIN)
    lookup = customers.select("customer_id", "customer_key")
    joined = _with_property_key(
        salted_join(checkins, lookup, "customer_id", "left", spread_by="id"),
        hotels,
        "left",
    )
    return joined.select(
        F.col("id").alias("event_id"),
        date_key("event_date").alias("date_key"),
        "property_key",
        "customer_key",
        "event_code",
        "event_date",
        _unresolved_source_struct(joined, events.columns),
    )


def resolve_paychecks(
    payroll: DataFrame, hotels: DataFrame, employees: DataFrame
) -> DataFrame:
    """Return one row per paycheck, keyed to the paying hotel. Amounts stay in cents, cast to bigint for summing."""
    lookup = employees.select("employee_id", "employee_key")
    joined = _with_property_key(
        salted_join(payroll, lookup, "employee_id", "left", spread_by="id"),
        hotels,
        "left",
    )
    cents = {
        name: F.col(name).cast("bigint")
        for name in ("gross_pay", *DEDUCTIONS, "net_pay")
    }
    return joined.select(
        F.col("id").alias("payroll_id"),
        date_key("pay_date").alias("date_key"),
        "property_key",
        "employee_key",
        "pay_period_start",
        "pay_period_end",
        "hours_regular",
        "hours_overtime",
        *[amount.alias(name) for name, amount in cents.items()],
        sum(cents[name] for name in DEDUCTIONS).alias("total_deductions"),
        "pay_date",
        _unresolved_source_struct(joined, payroll.columns),
    )


def extract_property_amenities(hotel_rows: DataFrame) -> DataFrame:
    """Explode the hotels' amenity lists into distinct ``property_id`` and ``amenity_id`` pairs."""
    return hotel_rows.selectExpr(
        "id AS property_id",
        "explode(array_distinct(array_compact(amenities.amenity_id))) AS amenity_id",
    )


def amenity_facts(
    hotel_rows: DataFrame, hotels: DataFrame, amenities: DataFrame
) -> DataFrame:
    """Build the bridge table between hotels and the amenities they offer."""
    pairs = _with_property_key(extract_property_amenities(hotel_rows), hotels)
    return pairs.join(amenities, "amenity_id").select("property_key", "amenity_key")
