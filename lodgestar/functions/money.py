"""Exact monetary arithmetic and safe division.

Amounts are never summed as doubles, so totals are deterministic regardless of partitioning.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from lodgestar.functions.columns import ColumnOrName, as_column

PRICE_TYPE = "decimal(10,2)"
TOTAL_TYPE = "decimal(38,2)"


def round_to_cents(amount: ColumnOrName, money_type: str = PRICE_TYPE) -> Column:
    """Round a double to cents, half away from zero. Null, non-finite and overflowing values become 0."""
    return F.coalesce(as_column(amount).try_cast(money_type), F.lit(0).cast(money_type))


def line_total(
    unit_price: ColumnOrName = "amount_per", quantity: ColumnOrName = "quantity"
) -> Column:
    return as_column(unit_price) * as_column(quantity)


def whole_dollars(amount: ColumnOrName) -> Column:
    """Truncate an amount toward zero: 12.99 becomes 12 and -12.99 becomes -12."""
    return as_column(amount).cast("bigint")


def cents_to_dollars(cents: ColumnOrName) -> Column:
    return (as_column(cents).cast("decimal(20,0)") / 100).cast(TOTAL_TYPE)


def sum_money(amount: ColumnOrName) -> Column:
    """Return the exact sum of an amount column, or 0 for empty input."""
    return F.coalesce(F.sum(amount), F.lit(0)).cast(TOTAL_TYPE)


def sum_line_amounts(
    unit_price: str = "amount_per", quantity: str = "quantity"
) -> Column:
    """Return the exact sum of price times quantity per group, optimized for very large tables.

    Dollars and cents are summed separately as 64-bit integers, which is much faster than summing
    high-precision decimals and supports totals of up to nine quintillion dollars.
    """
    dollars = f"sum(bigint({unit_price}) * {quantity})"
    cents = f"sum(bigint({unit_price} * 100) % 100 * {quantity})"
    return F.expr(f"cast({dollars} + 0.01 * {cents} AS {TOTAL_TYPE})")


def sum_counts(count: ColumnOrName) -> Column:
    """Sum partial counts, returning 0 for empty input."""
    return F.coalesce(F.sum(count), F.lit(0))


def ratio(numerator: ColumnOrName, denominator: ColumnOrName) -> Column:
    """Return ``numerator / denominator`` as a double, or null if ``denominator`` is not positive."""
    denominator = as_column(denominator)
    return F.when(
        denominator > 0,
        as_column(numerator).cast("double") / denominator.cast("double"),
    )


def percent(
    value: ColumnOrName, total: ColumnOrName, default: float | None = None
) -> Column:
    """Return ``value`` as an unrounded percentage of ``total``, or ``default`` if ``total`` is not positive.

    Both operands are scaled to integers first, so equal ratios produce identical doubles and tie.
    """
    pct = ratio(
        as_column(value).cast(TOTAL_TYPE) * 10000,
        as_column(total).cast(TOTAL_TYPE) * 100,
    )
    return pct if default is None else F.coalesce(pct, F.lit(default))


def rounded_percent(value: ColumnOrName, total: ColumnOrName) -> Column:
    """Return a percentage rounded half away from zero to two decimals, or 0 if ``total`` is not positive.

    Decimal division already rounds its result, and double rounding can be off by 0.01.
    Subtracting the remainder first makes the division exact.
    """
    value, total = as_column(value), as_column(total)
    dividend = F.abs(value) * 20000 + total
    divisor = total * 2
    abs_pct = (dividend - dividend % divisor) / divisor / 100
    return (
        F.when(total > 0, F.when(value < 0, -abs_pct).otherwise(abs_pct))
        .otherwise(0)
        .cast(TOTAL_TYPE)
    )
