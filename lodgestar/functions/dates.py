"""Date ranges, yyyymmdd date keys and calendar labels, all independent of locale and time zone."""

from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F

from lodgestar.functions.columns import ColumnOrName, as_column


@dataclass(frozen=True)
class DateRange:
    """An inclusive date range from ``first`` to ``last``."""

    first: date
    last: date

    def __post_init__(self) -> None:
        if self.first > self.last:
            raise ValueError(
                f"the date range starts on {self.first}, after its end on {self.last}"
            )

    def holds(self, date_col: ColumnOrName) -> Column:
        """Check whether a date or timestamp is in range, using comparisons that allow predicate pushdown."""
        date_col = as_column(date_col)
        return (date_col >= F.lit(self.first)) & (
            date_col < F.date_add(F.lit(self.last), 1)
        )

    def holds_key(self, key: ColumnOrName = "date_key") -> Column:
        """Check whether a yyyymmdd key is in range."""
        return as_column(key).between(
            int(f"{self.first:%Y%m%d}"), int(f"{self.last:%Y%m%d}")
        )

    def holds_month(self, month: ColumnOrName = "month_key") -> Column:
        """Check whether a yyyymm month overlaps the range."""
        return as_column(month).between(
            int(f"{self.first:%Y%m}"), int(f"{self.last:%Y%m}")
        )

    def days(self) -> Column:
        """Return an array of all dates in the range."""
        return F.sequence(F.lit(self.first), F.lit(self.last))


# The range of the calendar dimension, and the default reporting period.
CALENDAR = DateRange(date(2020, 1, 1), date(2030, 12, 31))
BUSINESS_YEARS = DateRange(date(2023, 1, 1), date(2025, 12, 31))


def date_key(date_col: ColumnOrName) -> Column:
    """Convert a date or timestamp to a yyyymmdd integer key."""
    day = as_column(date_col).cast("date")
    return F.year(day) * 10000 + F.month(day) * 100 + F.dayofmonth(day)


def month_key(key: ColumnOrName = "date_key") -> Column:
    """Convert a date key to a yyyymm integer key."""
    return F.floor(as_column(key) / 100).cast("int")


def year_from_key(key: ColumnOrName = "date_key") -> Column:
    return F.floor(as_column(key) / 10000).cast("int")


def month_from_key(key: ColumnOrName = "date_key") -> Column:
    return (F.pmod(key, 10000) / 100).cast("int")


def quarter_from_key(key: ColumnOrName = "date_key") -> Column:
    return F.ceil(month_from_key(key) / 3).cast("int")


def date_from_key(key: ColumnOrName = "date_key") -> Column:
    return F.make_date(year_from_key(key), month_from_key(key), F.pmod(key, 100))


def month_name(month: ColumnOrName) -> Column:
    """Return the full English name for a month number."""
    return F.date_format(F.make_date(F.lit(2000), month, F.lit(15)), "MMMM")


def month_label(year: ColumnOrName, month: ColumnOrName) -> Column:
    """Format a month as ``yyyy-mm``, which sorts chronologically."""
    return F.format_string("%04d-%02d", year, month)


def is_weekend(date_col: ColumnOrName) -> Column:
    """Check whether a date is a Saturday or Sunday."""
    return F.weekday(date_col) >= 5


def day_type(date_col: ColumnOrName) -> Column:
    return F.when(is_weekend(date_col), "Weekend").otherwise("Weekday")
