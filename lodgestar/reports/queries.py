"""Report entry points that run directly on a source directory, without a prior warehouse load.

Reports that take an ``Origin`` need only the star schema and also accept a ``StoredStarSchema`` instead
of the directory. ``lodgestar.reports.stored`` exposes those reports by name.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lodgestar.functions.dates import BUSINESS_YEARS, DateRange
from lodgestar.operators.aggregates import union_all
from lodgestar.reports import (
    baskets,
    cards,
    cross_source,
    discovery,
    estimates,
    panels,
    performance,
    rooms,
    stays,
)
from lodgestar.reports.filters import Filters
from lodgestar.session import run_concurrently
from lodgestar.sources.store import TableStore
from lodgestar.sources.systems import Sources
from lodgestar.warehouse.star import SourceStarSchema, StarSchema

Origin = str | StarSchema


def _star(spark: SparkSession, origin: Origin) -> StarSchema:
    return (
        origin
        if isinstance(origin, StarSchema)
        else SourceStarSchema(Sources(spark, origin))
    )


def monthly_card_revenue(
    spark: SparkSession,
    source_dir: str,
    payment_methods: Sequence[str] = discovery.CARD_METHODS,
) -> DataFrame:
    """Return monthly billed revenue per hotel name for the given payment methods."""
    sources = Sources(spark, source_dir)
    return discovery.monthly_billed_revenue(
        sources["transact"], sources["hotel_property"], payment_methods
    )


def revenue_by_product(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rank hotel products and services by revenue."""
    return discovery.product_revenue(Sources(spark, source_dir)["transaction_line"])


def monthly_checkins_by_property(spark: SparkSession, source_dir: str) -> DataFrame:
    """Count monthly check-ins per hotel name from the raw event log."""
    sources = Sources(spark, source_dir)
    return discovery.monthly_checkins(sources["hotel_event"], sources["hotel_property"])


def total_spent_per_customer(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return lifetime spend per hotel customer, highest first."""
    sources = Sources(spark, source_dir)
    return discovery.customer_spending(sources["transact"], sources["hotel_customer"])


def avg_room_price_by_type(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the average nightly price per room type across the chain."""
    return discovery.room_prices(Sources(spark, source_dir)["hotel_property"])


def payment_method_usage(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return transaction count and revenue per payment method."""
    return discovery.payment_methods(Sources(spark, source_dir)["transact"])


def dw_monthly_revenue(spark: SparkSession, origin: Origin) -> DataFrame:
    """Return monthly line item count, revenue and average line total per hotel name."""
    return performance.monthly_revenue(_star(spark, origin))


def dw_weekend_checkins(spark: SparkSession, origin: Origin) -> DataFrame:
    """Count weekend and weekday check-ins per hotel."""
    return performance.checkins_by_day_type(_star(spark, origin))


def hotel_vs_gift_revenue(spark: SparkSession, origin: Origin) -> DataFrame:
    """Compare hotel revenue with gift shop revenue for each hotel."""
    return performance.gift_share_by_hotel(_star(spark, origin))


def gift_category_by_property(spark: SparkSession, origin: Origin) -> DataFrame:
    """Return each hotel's gift categories, ordered by descending revenue."""
    return performance.gift_categories_by_hotel(_star(spark, origin))


def top_property_monthly_trend(
    spark: SparkSession, origin: Origin, top_n: int = 10
) -> DataFrame:
    """Return monthly revenue for the top N hotel names by total revenue."""
    return performance.top_hotels_monthly_revenue(_star(spark, origin), top_n)


def top_combined_revenue(
    spark: SparkSession, origin: Origin, top_n: int = 15
) -> DataFrame:
    """Return the top N hotels by combined hotel and gift revenue, with chain-wide totals."""
    return performance.top_hotels_by_combined_revenue(_star(spark, origin), top_n)


def labor_vs_revenue_quarterly(spark: SparkSession, origin: Origin) -> DataFrame:
    """Return each hotel's quarterly labour cost ratio, to identify over- and understaffing."""
    return performance.quarterly_labor_share(_star(spark, origin))


def payroll_by_job_title(
    spark: SparkSession, origin: Origin, period: DateRange = BUSINESS_YEARS
) -> DataFrame:
    """Return labour cost and overtime per job title and employment type."""
    return performance.labor_cost_by_role(_star(spark, origin), Filters(period))


def gift_sales_by_status(
    spark: SparkSession, origin: Origin, period: DateRange = BUSINESS_YEARS
) -> DataFrame:
    """Compare settled, returned and declined revenue with list-price value per gift category."""
    return performance.gift_revenue_by_status(_star(spark, origin), Filters(period))


def dashboard_filter_options(spark: SparkSession, origin: Origin) -> DataFrame:
    """Return the hotel names and date range available in the dashboard filters."""
    return panels.filter_options(_star(spark, origin))


def kpi_executive(
    spark: SparkSession, origin: Origin, period: DateRange = BUSINESS_YEARS
) -> DataFrame:
    """Headline revenue, bills and check-ins."""
    return cards.executive(_star(spark, origin), Filters(period))


def kpi_yoy_revenue(
    spark: SparkSession, origin: Origin, period: DateRange = BUSINESS_YEARS
) -> DataFrame:
    """Return the year-over-year change in hotel revenue for the period's final year."""
    return cards.year_over_year(_star(spark, origin), Filters(period))


def kpi_staffing(
    spark: SparkSession, origin: Origin, period: DateRange = BUSINESS_YEARS
) -> DataFrame:
    """Return payroll, paid headcount and labour cost as a share of hotel revenue."""
    return cards.staffing(_star(spark, origin), Filters(period))


def kpi_gift_share(
    spark: SparkSession, origin: Origin, period: DateRange = BUSINESS_YEARS
) -> DataFrame:
    """Return gift shop revenue relative to hotel revenue."""
    return cards.gift_share(_star(spark, origin), Filters(period))


def monthly_revenue_trend(
    spark: SparkSession, origin: Origin, period: DateRange = BUSINESS_YEARS
) -> DataFrame:
    """Return chain-wide revenue by month."""
    return panels.revenue_by_month(_star(spark, origin), Filters(period))


def payment_distribution(
    spark: SparkSession, origin: Origin, period: DateRange = BUSINESS_YEARS
) -> DataFrame:
    """Return each payment method's share of hotel revenue."""
    return panels.revenue_by_payment_method(_star(spark, origin), Filters(period))


def top_properties(
    spark: SparkSession,
    origin: Origin,
    period: DateRange = BUSINESS_YEARS,
    hotel_names: Sequence[str] = (),
    top_n: int = 10,
) -> DataFrame:
    """Return the top N hotel names by revenue."""
    return panels.top_hotels(_star(spark, origin), Filters(period, hotel_names, top_n))


def labor_pct_by_property(
    spark: SparkSession,
    origin: Origin,
    period: DateRange = BUSINESS_YEARS,
    hotel_names: Sequence[str] = (),
    top_n: int = 10,
) -> DataFrame:
    """Return the top N hotels by labour cost as a share of revenue."""
    return panels.highest_labor_shares(
        _star(spark, origin), Filters(period, hotel_names, top_n)
    )


def top_weekend_checkins(
    spark: SparkSession,
    origin: Origin,
    period: DateRange = BUSINESS_YEARS,
    hotel_names: Sequence[str] = (),
    top_n: int = 10,
) -> DataFrame:
    """Count weekend and weekday check-ins for the N busiest hotel names."""
    return panels.busiest_hotels_by_day_type(
        _star(spark, origin), Filters(period, hotel_names, top_n)
    )


def top_hotel_vs_gift(
    spark: SparkSession,
    source_dir: str,
    period: DateRange = BUSINESS_YEARS,
    hotel_names: Sequence[str] | DataFrame | None = None,
    top_n: int = 10,
) -> DataFrame:
    """Return hotel and gift revenue for the top N hotels.

    ``hotel_names`` defaults to the names of hotels that have had a gift shop.
    """
    sources = Sources(spark, source_dir)
    if hotel_names is None:
        shop_hotel_ids = sources["gift_shops"].selectExpr("located_at AS id")
        hotel_names = (
            sources["hotel_property"]
            .join(shop_hotel_ids, "id", "left_semi")
            .select("name")
        )
    return panels.top_revenue_streams(
        SourceStarSchema(sources), Filters(period, hotel_names, top_n)
    )


def gift_by_category(
    spark: SparkSession,
    origin: Origin,
    period: DateRange = BUSINESS_YEARS,
    hotel_names: Sequence[str] = (),
) -> DataFrame:
    """Return gift revenue and line items sold per product category."""
    return panels.gift_revenue_by_category(
        _star(spark, origin), Filters(period, hotel_names)
    )


def revenue_vs_amenities(
    spark: SparkSession, origin: Origin, period: DateRange = BUSINESS_YEARS
) -> DataFrame:
    """Return revenue and amenity count per hotel."""
    return panels.revenue_with_amenity_count(_star(spark, origin), Filters(period))


def checkin_heatmap(
    spark: SparkSession, origin: Origin, period: DateRange = BUSINESS_YEARS
) -> DataFrame:
    """Return check-in counts as a year-by-month matrix to show seasonality."""
    return panels.checkins_by_year_and_month(_star(spark, origin), Filters(period))


def revenue_per_room(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return revenue per room and amenity count for each hotel."""
    sources = Sources(spark, source_dir)
    return rooms.per_room_revenue(SourceStarSchema(sources), sources["hotel_property"])


def amenity_pair_revenue(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compare revenue per room at hotels with and without each amenity or amenity pair."""
    sources = Sources(spark, source_dir)
    return rooms.per_room_revenue_by_amenities(
        SourceStarSchema(sources), sources["hotel_property"]
    )


def amenity_group_revenue(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compare revenue per room at hotels with and without each amenity group."""
    sources = Sources(spark, source_dir)
    return rooms.per_room_revenue_by_group(
        SourceStarSchema(sources), sources["hotel_property"]
    )


def guest_stays(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Pair check-ins with checkouts and save the result as the ``stays`` table."""
    stay_records = stays.pair_events_into_stays(
        Sources(spark, source_dir)["hotel_event"]
    )
    return TableStore(spark, output_dir).save("stays", stay_records)


def daily_occupancy_estimate(
    spark: SparkSession, source_dir: str, period: DateRange = BUSINESS_YEARS
) -> DataFrame:
    """Estimate each hotel's nightly occupancy from stays and room inventory."""
    sources = Sources(spark, source_dir)
    stay_records = stays.pair_events_into_stays(sources["hotel_event"])
    return stays.nightly_occupancy(stay_records, sources["hotel_property"], period)


def monthly_room_performance(
    spark: SparkSession, source_dir: str, period: DateRange = BUSINESS_YEARS
) -> DataFrame:
    """Return each hotel's monthly occupancy and revenue per available and per occupied room."""
    sources = Sources(spark, source_dir)
    stay_records = stays.pair_events_into_stays(sources["hotel_event"])
    return stays.monthly_room_yield(
        SourceStarSchema(sources), stay_records, sources["hotel_property"], period
    )


def repeat_stay_rates(
    spark: SparkSession, source_dir: str, period: DateRange = BUSINESS_YEARS
) -> DataFrame:
    """Return each hotel's repeat guest rate, the best available proxy for guest satisfaction."""
    sources = Sources(spark, source_dir)
    stay_records = stays.pair_events_into_stays(sources["hotel_event"])
    return stays.returning_guests(stay_records, sources["hotel_property"], period)


def revenue_correlation(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compute the correlation between billed hotel revenue and gift shop revenue."""
    return cross_source.hotel_gift_correlation(Sources(spark, source_dir))


def category_by_traffic_tier(spark: SparkSession, origin: Origin) -> DataFrame:
    """Compare the gift category mix at high- and low-traffic hotels."""
    return cross_source.category_mix_by_traffic(_star(spark, origin))


def guest_vs_visitor_gift_spend(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compare gift shop spend between hotel customers and other shoppers."""
    return cross_source.spend_by_shopper_type(Sources(spark, source_dir))


def stay_length_vs_gift_spend(spark: SparkSession, source_dir: str) -> DataFrame:
    """Aggregate gift purchases made during a stay by length of stay in nights."""
    sources = Sources(spark, source_dir)
    return cross_source.spend_by_stay_length(
        sources, stays.pair_events_into_stays(sources["hotel_event"])
    )


def approx_guest_counts(spark: SparkSession, origin: Origin) -> DataFrame:
    """Estimate distinct bills and paying customers by hotel and year, with subtotals and a grand total."""
    return estimates.guest_counts(_star(spark, origin))


def approx_customer_spend_quantiles(spark: SparkSession, source_dir: str) -> DataFrame:
    """Estimate customer spend quantiles per hotel, as thresholds for loyalty and VIP tiers."""
    return estimates.spend_quantiles(Sources(spark, source_dir))


def products_bought_together(spark: SparkSession, source_dir: str) -> DataFrame:
    """Find product pairs that co-occur on hotel bills or gift receipts, to guide upselling and stocking."""
    sources = Sources(spark, source_dir)
    basket_items = {
        "hotel": baskets.bill_basket_items(sources["transaction_line"]),
        "gift": baskets.receipt_basket_items(sources["gift_transactions"]),
    }
    pairs = run_concurrently(spark, baskets.product_pairs, basket_items.values())
    return union_all(
        df.select(F.lit(source).alias("source"), "*")
        for source, df in zip(basket_items, pairs)
    )
