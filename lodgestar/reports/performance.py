"""Hotel performance reports: revenue, check-ins, gift sales and labour cost."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lodgestar.functions.dates import (
    CALENDAR,
    day_type,
    date_from_key,
    month_from_key,
    quarter_from_key,
    year_from_key,
    month_label,
    month_name,
)
from lodgestar.functions.money import (
    TOTAL_TYPE,
    line_total,
    sum_money,
    percent,
    ratio,
    rounded_percent,
)
from lodgestar.operators.aggregates import drill_across, top_groups, with_totals
from lodgestar.reports.filters import (
    ALL_TIME,
    Filters,
    checkins_by,
    gift_categories,
    gift_revenue_by,
    gross_payroll_sum,
    payroll_by,
    revenue_by,
)
from lodgestar.warehouse.dimensions import EMPLOYEE, GIFT_PRODUCT
from lodgestar.warehouse.star import StarSchema

CALENDAR_DAYS = Filters(period=CALENDAR)
# Typical hotel labour cost as a percentage of revenue.
TYPICAL_LABOR_PCT_RANGE = (25, 35)


def monthly_revenue(star: StarSchema) -> DataFrame:
    """Return line item count, revenue and average line total per hotel name and calendar month."""
    monthly_totals = _aggregate_monthly_revenue(star).withColumn(
        "avg_line_total", ratio("total_revenue", "line_item_count")
    )
    return monthly_totals.orderBy(
        "year", "month_num", F.desc("total_revenue"), "property_name"
    )


def top_hotels_monthly_revenue(star: StarSchema, top_n: int = 10) -> DataFrame:
    """Return monthly revenue for the top N hotel names, ranked by revenue across all months."""
    return top_groups(
        _aggregate_monthly_revenue(star), "property_name", "total_revenue", top_n
    ).select(
        "property_name",
        "year",
        "month_num",
        "month_name",
        month_label("year", "month_num").alias("period"),
        "total_revenue",
    )


def _aggregate_monthly_revenue(star: StarSchema) -> DataFrame:
    month_cols = [year_from_key().alias("year"), month_from_key().alias("month_num")]
    return (
        revenue_by(star, CALENDAR_DAYS, "property_key", *month_cols)
        .join(star.hotels(), "property_key")
        .groupBy("property_name", "year", "month_num")
        .agg(
            month_name("month_num").alias("month_name"),
            F.sum("line_count").alias("line_item_count"),
            sum_money("revenue").alias("total_revenue"),
        )
    )


def checkins_by_day_type(star: StarSchema) -> DataFrame:
    """Count weekend and weekday check-ins per hotel name and city, to compare leisure and business demand."""
    return (
        checkins_by(
            star,
            CALENDAR_DAYS,
            "property_key",
            day_type(date_from_key()).alias("day_type"),
        )
        .join(star.hotels(), "property_key")
        .groupBy("property_name", "city", "state", "day_type")
        .agg(F.sum("checkins").alias("checkin_count"))
    )


def revenue_streams(star: StarSchema, filters: Filters = ALL_TIME) -> DataFrame:
    """Return hotel, gift shop and combined revenue for selected hotels where either stream is positive."""
    revenue_totals = drill_across(
        ["property_key"],
        revenue_by(star, filters, "property_key"),
        gift_revenue_by(star, filters, "property_key"),
    )
    return (
        revenue_totals.filter("revenue > 0 OR gift_revenue > 0")
        .join(filters.hotels(star), "property_key")
        .selectExpr(
            "property_id",
            "property_name",
            "city",
            "state",
            "revenue AS hotel_revenue",
            "gift_revenue AS gift_shop_revenue",
            f"cast(revenue + gift_revenue AS {TOTAL_TYPE}) AS combined_revenue",
        )
    )


def gift_share_by_hotel(star: StarSchema) -> DataFrame:
    """Return both revenue streams per hotel, with gift revenue as a percentage of hotel revenue."""
    return (
        revenue_streams(star)
        .withColumn(
            "gift_pct_of_hotel", rounded_percent("gift_shop_revenue", "hotel_revenue")
        )
        .orderBy(F.desc("combined_revenue"), "property_id")
    )


def top_hotels_by_combined_revenue(star: StarSchema, top_n: int = 15) -> DataFrame:
    """Return the top N hotels by combined revenue, with chain-wide totals on each row."""
    hotels = (
        revenue_streams(star)
        .drop("city", "state")
        .withColumnRenamed("combined_revenue", "combined")
    )
    hotels = with_totals(
        hotels,
        total_hotel_revenue=sum_money("hotel_revenue"),
        total_gift_shop_revenue=sum_money("gift_shop_revenue"),
    )
    return (
        hotels.withColumn(
            "gift_pct", percent("total_gift_shop_revenue", "total_hotel_revenue", 0.0)
        )
        .orderBy(F.desc("combined"), F.desc("hotel_revenue"), "property_id")
        .limit(top_n)
    )


def gift_categories_by_hotel(star: StarSchema) -> DataFrame:
    """Return line items sold and revenue per hotel name and gift category, highest revenue first per name."""
    return (
        gift_categories(star, ALL_TIME)
        .join(star.hotels(), "property_key")
        .groupBy("property_name", F.col("category").alias("product_category"))
        .agg(
            F.sum("items_sold").alias("items_sold"),
            sum_money("revenue").alias("category_revenue"),
        )
        .orderBy("property_name", F.desc("category_revenue"), "product_category")
    )


def quarterly_labor_share(star: StarSchema) -> DataFrame:
    """Return each hotel's quarterly labour cost ratio, classified against the typical range."""
    group_cols = [
        "property_key",
        year_from_key().alias("year"),
        quarter_from_key().alias("quarter"),
    ]
    quarterly_totals = drill_across(
        ["property_key", "year", "quarter"],
        payroll_by(star, CALENDAR_DAYS, *group_cols),
        revenue_by(star, CALENDAR_DAYS, *group_cols),
    )
    min_pct, max_pct = TYPICAL_LABOR_PCT_RANGE
    band = F.expr(f"""CASE WHEN revenue <= 0 THEN NULL
                 WHEN 100 * payroll < {min_pct} * revenue THEN 'low'
                 WHEN 100 * payroll > {max_pct} * revenue THEN 'high'
                 ELSE 'within' END""")
    return quarterly_totals.join(star.hotels(), "property_key").select(
        "property_id",
        "property_name",
        "year",
        "quarter",
        "payroll",
        "revenue",
        percent("payroll", "revenue").alias("labor_pct"),
        band.alias("band"),
    )


def labor_cost_by_role(star: StarSchema, filters: Filters) -> DataFrame:
    """Return headcount, gross pay, hourly cost and overtime per job title and employment type."""
    employee_totals = (
        star.payroll(filters.period)
        .groupBy("employee_key")
        .agg(
            *[
                F.sum(name).alias(name)
                for name in ("gross_pay", "hours_regular", "hours_overtime")
            ]
        )
    )
    role_totals = (
        employee_totals.join(star.dimension(EMPLOYEE), "employee_key")
        .groupBy("job_title", "employment_type")
        .agg(
            F.count("*").alias("employees"),
            gross_payroll_sum().alias("payroll"),
            F.expr("sum(hours_regular + hours_overtime)")
            .cast(TOTAL_TYPE)
            .alias("hours"),
            F.sum("hours_overtime").cast(TOTAL_TYPE).alias("overtime_hours"),
        )
    )
    return role_totals.withColumns(
        {
            "cost_per_hour": ratio("payroll", "hours"),
            "overtime_pct": percent("overtime_hours", "hours"),
        }
    )


def gift_revenue_by_status(star: StarSchema, filters: Filters) -> DataFrame:
    """Return gift revenue and list-price value per category and payment status.

    Other reports count returned and declined payments as sales; this report breaks them out.
    """
    product_totals = (
        star.gift_sales(filters.period)
        .groupBy("gift_product_key", "payment_status")
        .agg(F.sum("quantity").alias("quantity"), F.sum("line_total").alias("revenue"))
    )
    return (
        product_totals.join(star.dimension(GIFT_PRODUCT), "gift_product_key")
        .groupBy("category", "payment_status")
        .agg(
            F.sum("quantity").alias("units"),
            sum_money("revenue").alias("revenue"),
            sum_money(line_total("price")).alias("list_value"),
        )
        .withColumn("pct_of_list", percent("revenue", "list_value"))
    )
