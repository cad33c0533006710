"""Chain-wide KPIs: the dashboard's single-row cards and the BI report's yearly measures."""

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lodgestar.functions.dates import CALENDAR, DateRange, year_from_key
from lodgestar.functions.money import TOTAL_TYPE, sum_counts, sum_money, percent
from lodgestar.operators.aggregates import drill_across, union_all
from lodgestar.reports.filters import (
    ALL_TIME,
    Filters,
    checkins_by,
    gift_revenue_by,
    gross_payroll_sum,
    payroll_by,
    revenue_by,
)
from lodgestar.warehouse.star import StarSchema


def executive(star: StarSchema, filters: Filters) -> DataFrame:
    """Revenue, both exact and in whole dollars, with the number of bills and check-ins."""
    revenue_totals = star.billed_revenue(filters.period).agg(
        sum_money("revenue").alias("total_revenue"),
        sum_counts("whole_dollars").alias("whole_dollar_revenue"),
        star.bill_count().alias("total_transactions"),
    )
    return drill_across(
        [], revenue_totals, checkins_by(star, filters).toDF("total_checkins")
    )


def year_over_year(star: StarSchema, filters: Filters) -> DataFrame:
    """Compare revenue in the period's final year with the prior year, using only dates within the period."""
    if filters.period is None:
        raise ValueError("a year-over-year comparison needs a date range")
    year = filters.period.last.year
    comparison_period = DateRange(
        max(filters.period.first, date(year - 1, 1, 1)), filters.period.last
    )
    amount = F.col(filters.revenue_column)
    is_current_year = year_from_key() == year
    totals = star.revenue(comparison_period).agg(
        F.lit(year).alias("current_year"),
        sum_money(F.when(is_current_year, amount)).alias("curr_year_rev"),
        sum_money(F.when(~is_current_year, amount)).alias("prev_year_rev"),
    )
    change = F.expr("curr_year_rev - prev_year_rev").cast(TOTAL_TYPE)
    return totals.withColumns(
        {"revenue_change": change, "yoy_pct": percent(change, "prev_year_rev", 0.0)}
    )


def staffing(star: StarSchema, filters: Filters) -> DataFrame:
    """Return total payroll, the number of employees paid, and labor cost as a percentage of hotel revenue."""
    payroll_totals = star.payroll(filters.period).agg(
        gross_payroll_sum().alias("total_payroll"),
        F.count_distinct("employee_key").alias("emp_count"),
    )
    totals = drill_across(
        [],
        payroll_totals,
        revenue_by(star, filters).selectExpr("revenue AS total_revenue"),
    )
    return totals.withColumn(
        "labor_pct", percent("total_payroll", "total_revenue", 0.0)
    )


def gift_share(star: StarSchema, filters: Filters) -> DataFrame:
    """Return gift shop revenue, both as a total and as a percentage of hotel revenue."""
    hotel_revenue = revenue_by(star, filters).selectExpr("revenue AS hotel_revenue")
    totals = drill_across([], gift_revenue_by(star, filters), hotel_revenue)
    return totals.withColumn("gift_pct", percent("gift_revenue", "hotel_revenue", 0.0))


def yearly_measures(star: StarSchema) -> DataFrame:
    """Return totals and ratios per calendar year, plus an ``all`` period covering rows of any date.

    Unlike the cards, ratios are also computed for negative denominators; a zero denominator yields 0.
    """
    first_year = CALENDAR.first.year
    last_year = CALENDAR.last.year
    year = year_from_key().alias("year")

    def explode_periods(yearly: DataFrame) -> DataFrame:
        year_label = (
            f"if(year BETWEEN {first_year} AND {last_year}, string(year), NULL)"
        )
        periods = f"array_compact(array({year_label}, 'all'))"
        return yearly.selectExpr(f"explode({periods}) AS period", "*").drop("year")

    # Bill counts are additive across years because each bill has one date. Employee counts are not,
    # because an employee can be paid in several years.
    revenue_totals = (
        star.billed_revenue()
        .groupBy(year)
        .agg(
            sum_money("revenue").alias("revenue"),
            star.bill_count().alias("transactions"),
        )
    )
    payroll_totals = (
        explode_periods(payroll_by(star, ALL_TIME, year, "employee_key"))
        .groupBy("period")
        .agg(
            sum_money("payroll").alias("payroll"),
            F.count_distinct("employee_key").alias("employees"),
        )
    )
    year_spine = revenue_totals.sparkSession.range(
        first_year, last_year + 1, numPartitions=1
    ).toDF("year")
    totals = drill_across(
        ["period"],
        explode_periods(
            union_all([year_spine, revenue_totals, checkins_by(star, ALL_TIME, year)])
        ),
        payroll_totals,
        explode_periods(gift_revenue_by(star, ALL_TIME, year)),
    )
    revenue = F.col("revenue")
    previous_revenue = F.lag(revenue).over(
        Window.partitionBy(F.col("period") == "all").orderBy("period")
    )
    ratios = {
        "labor_pct": (F.col("payroll"), revenue),
        "gift_pct": (F.col("gift_revenue"), revenue),
        "yoy_pct": (revenue - previous_revenue, previous_revenue),
    }
    return totals.withColumns(
        {
            name: F.zeroifnull(
                F.try_divide(
                    (numerator * 100).cast("double"), denominator.cast("double")
                )
            )
            for name, (numerator, denominator) in ratios.items()
        }
    )
