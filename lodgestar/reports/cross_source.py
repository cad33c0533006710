"""Reports that combine data from the hotel and gift shop systems."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lodgestar.customers.names import NAME_KEY, normalize_match_fields, has_full_name
from lodgestar.functions.money import sum_counts, sum_money, percent, ratio
from lodgestar.operators.aggregates import drill_across, with_totals
from lodgestar.operators.intervals import sum_over_intervals
from lodgestar.operators.joins import salted_join
from lodgestar.operators.sizes import broadcast_catalog
from lodgestar.reports.filters import ALL_TIME, checkins_by, gift_categories
from lodgestar.sources.systems import Sources
from lodgestar.warehouse.dimensions import get_latest_documents
from lodgestar.warehouse.gifts import receipt_total, extract_shop_locations
from lodgestar.warehouse.star import StarSchema


def hotel_gift_correlation(sources: Sources) -> DataFrame:
    """Compute the Pearson correlation between billed amounts and gift receipt totals across hotels with a shop."""
    # Sum as decimals so rounding error cannot make equal totals differ. Finite values that overflow or
    # underflow the decimal type are summed as doubles.
    shop_totals = (
        sources["gift_transactions"]
        .filter("abs(total) < double('infinity')")
        .withColumn("exact", F.expr("nullif(try_cast(total AS decimal(28,12)), 0)"))
        .groupBy("store_id")
        .agg(
            F.sum("exact").alias("exact"),
            F.expr("sum(total) FILTER (WHERE exact IS NULL) AS extreme"),
        )
    )
    shops = extract_shop_locations(sources["gift_shops"]).join(
        shop_totals, "store_id", "left"
    )
    bills_by_hotel = sources["transact"].groupBy(F.col("hotel_id").alias("property_id"))
    hotels = drill_across(
        ["property_id"],
        sources["hotel_property"].selectExpr("id AS property_id", "1 AS hotels"),
        shops.selectExpr("property_id", "1 AS shops", "exact", "extreme"),
        bills_by_hotel.agg(F.sum("amount").alias("billed")),
    )
    revenues = hotels.filter("hotels > 0 AND shops > 0").selectExpr(
        "billed", "exact + extreme AS gifts"
    )
    # Scaling does not affect the correlation and prevents overflow when extreme sums are squared.
    scaled = with_totals(revenues, scale=F.max(F.abs("gifts"))).selectExpr(
        "billed", "try_divide(gifts, scale) gifts"
    )
    return scaled.selectExpr(
        "count(*) AS n_properties",
        """if(min(billed) < max(billed) AND min(gifts) < max(gifts),
              try_divide(covar_pop(billed, gifts), stddev_pop(billed) * stddev_pop(gifts)),
              NULL) AS corr_hotel_gift""",
    )


def category_mix_by_traffic(star: StarSchema) -> DataFrame:
    """Compare the gift category mix of hotels above the median check-in count with that of the other hotels."""
    # Set traffic on only one row per hotel so that each hotel counts once in the median.
    is_first_row = (
        F.row_number().over(Window.partitionBy("property_key").orderBy("category")) == 1
    )
    sales = (
        gift_categories(star, ALL_TIME)
        .join(checkins_by(star, ALL_TIME, "property_key"), "property_key", "left")
        .fillna(0, "checkins")
        .withColumn("traffic", F.when(is_first_row, F.col("checkins")))
    )
    tiers = (
        with_totals(sales, median_traffic=F.median("traffic"))
        .groupBy(
            F.expr("if(checkins > median_traffic, 'high', 'low')").alias(
                "traffic_tier"
            ),
            "category",
        )
        .agg(
            F.sum("items_sold").alias("items_sold"),
            sum_money("revenue").alias("revenue"),
        )
    )
    tier_revenue = F.sum("revenue").over(Window.partitionBy("traffic_tier"))
    return tiers.withColumn("share_pct", percent("revenue", tier_revenue, 0.0))


def spend_by_shopper_type(sources: Sources) -> DataFrame:
    """Aggregate gift spend for guests (also hotel customers), visitors (other known shoppers) and anonymous ones."""
    guest_names = (
        normalize_match_fields(sources["hotel_customer"])
        .filter(has_full_name())
        .select(*NAME_KEY)
        .distinct()
    )
    shoppers = salted_join(
        _get_normalized_shoppers(sources),
        guest_names.withColumn("shopper_type", F.lit("guest")),
        NAME_KEY,
        "left",
        spread_by="customer_id",
        keys_from=normalize_match_fields(sources["gift_customers"]),
    ).fillna("visitor", "shopper_type")
    spending = (
        _deduplicate_receipts(sources)
        .groupBy("customer_id")
        .agg(F.count("*").alias("receipts"), F.sum(receipt_total()).alias("spend"))
    )
    return (
        spending.join(
            shoppers.selectExpr("customer_id", "shopper_type AS known_as"),
            "customer_id",
            "left",
        )
        .groupBy(F.expr("coalesce(known_as, 'anonymous')").alias("shopper_type"))
        .agg(
            F.sum("receipts").alias("receipts"),
            F.count("known_as").alias("shoppers"),
            sum_money("spend").alias("spend"),
        )
        .withColumn("avg_receipt", ratio("spend", "receipts"))
    )


def spend_by_stay_length(sources: Sources, stays: DataFrame) -> DataFrame:
    """Aggregate gift purchases made under a guest's name at their hotel during a stay, by length of stay.

    Guests with the same name are indistinguishable, so a receipt counts toward every matching stay.
    Stays and receipts are pre-aggregated by name, hotel and date to avoid a row-level join.
    """
    join_keys = [*NAME_KEY, "property_id"]
    guests = normalize_match_fields(
        sources["hotel_customer"].withColumnRenamed("id", "customer_id"), "customer_id"
    )
    guest_stays = (
        stays.filter("checkout_date IS NOT NULL")
        .join(guests, "customer_id")
        .groupBy(*join_keys, "checkin_date", "checkout_date")
        .agg(F.count("*").alias("stays"))
    )
    purchases = (
        _deduplicate_receipts(sources)
        .filter("sold_at IS NOT NULL")
        .join(
            broadcast_catalog(extract_shop_locations(sources["gift_shops"])), "store_id"
        )
        .groupBy("customer_id", "property_id", F.to_date("sold_at").alias("day"))
        .agg(F.count("*").alias("receipts"), F.sum(receipt_total()).alias("spend"))
        .join(_get_normalized_shoppers(sources).filter(has_full_name()), "customer_id")
        .groupBy(*join_keys, "day")
        .agg(F.sum("receipts").alias("receipts"), F.sum("spend").alias("spend"))
    )
    stay_purchases = sum_over_intervals(
        guest_stays,
        purchases,
        join_keys,
        first="checkin_date",
        last="checkout_date",
        day="day",
    )
    return (
        stay_purchases.groupBy(
            F.datediff("checkout_date", "checkin_date").alias("nights")
        )
        .agg(
            F.sum("stays").alias("stays"),
            sum_counts(F.expr("if(receipts > 0, stays, 0)")).alias("buying_stays"),
            sum_counts(F.expr("receipts * stays")).alias("receipts"),
            sum_money(F.expr("spend * stays")).alias("spend"),
        )
        .withColumn("spend_per_stay", ratio("spend", "stays"))
    )


def _deduplicate_receipts(sources: Sources) -> DataFrame:
    """Drop duplicate receipts. Redelivered documents are identical in all columns."""
    receipts = sources["gift_transactions"]
    return receipts.select(
        "doc_id", "customer_id", "store_id", "sold_at", "total"
    ).distinct()


def _get_normalized_shoppers(sources: Sources) -> DataFrame:
    documents = sources["gift_customers"].select("doc_id", "id", *NAME_KEY, "email")
    return normalize_match_fields(
        get_latest_documents(documents).withColumnRenamed("id", "customer_id"),
        "customer_id",
    )
