"""A common star schema interface for all reports, backed by either the sources or a loaded warehouse.

Measures are additive, so an implementation may return a fact at any grain that includes the columns
documented below. Reports must sum the measures rather than count rows.
"""

from abc import ABC, abstractmethod
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lodgestar.functions.dates import DateRange
from lodgestar.functions.money import sum_money, whole_dollars
from lodgestar.operators.joins import prune_to_ids
from lodgestar.session import run_concurrently, materialize
from lodgestar.sources.systems import Sources
from lodgestar.warehouse import facts, gifts
from lodgestar.warehouse.dimensions import (
    AMENITY,
    CUSTOMER,
    EMPLOYEE,
    GIFT_PRODUCT,
    PROPERTY,
    SHOP,
    Dimension,
)
from lodgestar.warehouse.tables import Warehouse

# For periods shorter than this, it is cheaper to filter lines to the period's bills before aggregating.
NARROW_PERIOD = timedelta(days=366)


class StarSchema(ABC):
    """Access to dimensions and to facts keyed by ``date_key`` and ``property_key``.

    Omitting ``period`` selects all dates.
    """

    @abstractmethod
    def dimension(self, dimension: Dimension) -> DataFrame:
        """Return a dimension table, including its key column."""

    @abstractmethod
    def billed_revenue(self, period: DateRange | None = None) -> DataFrame:
        """``revenue`` at a grain that also keeps ``transaction_id`` and ``customer_key``."""

    def bill_count(self) -> Column:
        """Return an aggregate expression that counts the distinct bills in ``billed_revenue``."""
        return F.count_distinct("transaction_id")

    def revenue(self, period: DateRange | None = None) -> DataFrame:
        """Return ``line_count``, ``revenue`` and ``whole_dollars`` by ``payment_method``."""
        return self.billed_revenue(period)

    @abstractmethod
    def checkins(self, period: DateRange | None = None) -> DataFrame:
        """Return check-in facts with the ``checkins`` measure."""

    @abstractmethod
    def payroll(self, period: DateRange | None = None) -> DataFrame:
        """Return ``gross_pay`` in cents, ``hours_regular`` and ``hours_overtime`` by ``employee_key``."""

    @abstractmethod
    def gift_sales(self, period: DateRange | None = None) -> DataFrame:
        """Return ``line_count``, ``quantity`` and ``line_total`` by shop, gift product and payment status."""

    @abstractmethod
    def property_amenities(self) -> DataFrame:
        """Return the (``property_key``, ``amenity_key``) pairs."""

    def hotels(self) -> DataFrame:
        """Return the hotel dimension with ``name`` aliased to ``property_name``."""
        return self.dimension(PROPERTY).selectExpr(
            "property_key", "property_id", "name AS property_name", "city", "state"
        )


class SourceStarSchema(StarSchema):
    """A star schema computed directly from the sources, using natural keys as dimension keys.

    Nothing is persisted, and Spark reads only the columns and dates that a report needs. Bill lines
    are aggregated per bill before any join, to avoid shuffling every row of the largest table.
    """

    def __init__(self, sources: Sources) -> None:
        self.sources = sources

    def dimension(self, dimension: Dimension) -> DataFrame:
        members = dimension.members(self.sources[dimension.source_table])
        return members.withColumn(dimension.key, F.col(dimension.natural_key))

    def billed_revenue(self, period: DateRange | None = None) -> DataFrame:
        bills = self._dated("transact", "transaction_date", period)
        lines = self.sources["transaction_line"]
        if period and period.last - period.first < NARROW_PERIOD:
            lines = prune_to_ids(lines, "transaction_id", bills.select("id"))
        bills = facts.keyed_bills(
            bills, self.dimension(PROPERTY), self.dimension(CUSTOMER)
        )
        return bills.join(facts.aggregate_bill_totals(lines), "transaction_id")

    def bill_count(self) -> Column:
        return F.count("*")

    def checkins(self, period: DateRange | None = None) -> DataFrame:
        events = self._dated("hotel_event", "event_date", period)
        checkins = facts.resolve_checkins(
            events, self.dimension(PROPERTY), self.dimension(CUSTOMER)
        )
        return facts.filter_resolved(checkins).selectExpr("*", "1L AS checkins")

    def payroll(self, period: DateRange | None = None) -> DataFrame:
        paychecks = self._dated("payroll", "pay_date", period)
        keyed_paychecks = facts.resolve_paychecks(
            paychecks, self.dimension(PROPERTY), self.dimension(EMPLOYEE)
        )
        return facts.filter_resolved(keyed_paychecks)

    def gift_sales(self, period: DateRange | None = None) -> DataFrame:
        receipts = self._dated("gift_transactions", "sold_at", period)
        items = gifts.resolved_items(
            receipts, *map(self.dimension, (SHOP, PROPERTY, GIFT_PRODUCT))
        )
        return gifts.build_gift_sale_facts(items).selectExpr("*", "1L AS line_count")

    def property_amenities(self) -> DataFrame:
        hotels = self.sources["hotel_property"]
        return facts.amenity_facts(
            hotels, self.dimension(PROPERTY), self.dimension(AMENITY)
        )

    def _dated(
        self, table: str, time_column: str, period: DateRange | None
    ) -> DataFrame:
        df = self.sources[table]
        return df.filter(period.holds(time_column)) if period else df


class StoredStarSchema(StarSchema):
    """A star schema read from a loaded warehouse. Period filters prune month partitions and row groups."""

    def __init__(self, warehouse: Warehouse) -> None:
        self.warehouse = warehouse.snapshot()

    def dimension(self, dimension: Dimension) -> DataFrame:
        return self.warehouse.read(dimension.table).drop("load_run")

    def billed_revenue(self, period: DateRange | None = None) -> DataFrame:
        lines = self._fact("fact_revenue", period).withColumn(
            "whole_dollars", whole_dollars("line_total")
        )
        return lines.selectExpr("*", "1L AS line_count", "line_total AS revenue")

    def checkins(self, period: DateRange | None = None) -> DataFrame:
        return self._fact("fact_checkin", period).selectExpr("*", "1L AS checkins")

    def payroll(self, period: DateRange | None = None) -> DataFrame:
        return self._fact("fact_payroll", period)

    def gift_sales(self, period: DateRange | None = None) -> DataFrame:
        return self._fact("fact_gift_shop_sales", period).selectExpr(
            "*", "1L AS line_count"
        )

    def property_amenities(self) -> DataFrame:
        return self._fact("fact_property_amenity", None)

    def _fact(self, table: str, period: DateRange | None) -> DataFrame:
        df = self.warehouse.read(table)
        if period:
            df = df.filter(period.holds_month() & period.holds_key())
        return df.drop("load_run", "month_key")


class DailyAggregateStarSchema(StoredStarSchema):
    """A stored star schema that pre-aggregates its two largest facts by hotel and day for reuse by reports.

    Only dates within ``period`` are aggregated, so reports must not query outside it.
    """

    def __init__(self, warehouse: Warehouse, period: DateRange | None = None) -> None:
        super().__init__(warehouse)
        revenue = (
            super()
            .revenue(period)
            .groupBy("date_key", "property_key", "payment_method")
        )
        checkins = super().checkins(period).groupBy("date_key", "property_key")
        daily_aggregates = [
            revenue.agg(
                F.sum("line_count").alias("line_count"),
                sum_money("revenue").alias("revenue"),
                F.sum("whole_dollars").alias("whole_dollars"),
            ),
            checkins.agg(F.sum("checkins").alias("checkins")),
        ]
        self._revenue, self._checkins = run_concurrently(
            warehouse.spark, materialize, daily_aggregates
        )

    def revenue(self, period: DateRange | None = None) -> DataFrame:
        return self._revenue.filter(period.holds_key()) if period else self._revenue

    def checkins(self, period: DateRange | None = None) -> DataFrame:
        return self._checkins.filter(period.holds_key()) if period else self._checkins
