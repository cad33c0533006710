"""Approximate metrics computed from mergeable, bounded-size sketches."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lodgestar.functions.dates import CALENDAR, year_from_key
from lodgestar.functions.money import cents_to_dollars
from lodgestar.operators.aggregates import drill_across
from lodgestar.sources.literals import create_literal_df
from lodgestar.sources.systems import Sources
from lodgestar.warehouse.star import StarSchema

# 2^14 HyperLogLog registers give a standard error of about 0.8 percent.
HLL_BITS = 14
# The relative rank error is at most 1 / QUANTILE_ACCURACY. Sketch size grows in proportion to this value.
QUANTILE_ACCURACY = 2_000
SPEND_QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}


def guest_counts(star: StarSchema) -> DataFrame:
    """Return line counts and approximate distinct bill and customer counts per hotel and year.

    A null hotel or year marks a total over that dimension. The fact table is scanned once to build
    sketches per hotel and year. Totals merge those sketches, so a customer who appears in several
    hotels or years is counted once.
    """
    sketches = (
        star.billed_revenue(CALENDAR)
        .groupBy("property_key", year_from_key().alias("year"))
        .agg(
            F.sum("line_count").alias("line_count"),
            F.hll_sketch_agg("transaction_id", HLL_BITS).alias("bills"),
            F.hll_sketch_agg("customer_key", HLL_BITS).alias("customers"),
        )
        .join(star.hotels(), "property_key")
    )
    estimates = sketches.cube("property_id", "year").agg(
        F.sum("line_count").alias("line_count"),
        F.hll_sketch_estimate(F.hll_union_agg("bills")).alias("approx_transactions"),
        F.hll_sketch_estimate(F.hll_union_agg("customers")).alias("approx_customers"),
    )
    # cube() returns no grand total row for empty input, but the dashboard still needs one.
    grand_total = create_literal_df(
        estimates.sparkSession, [{}], "property_id bigint, year int"
    )
    return drill_across(["property_id", "year"], estimates, grand_total)


def spend_quantiles(sources: Sources) -> DataFrame:
    """Return approximate quantiles of customer spend per hotel. Values are observed totals, not interpolated."""
    spending = (
        sources["transact"]
        .groupBy(F.col("hotel_id").alias("property_id"), "customer_id")
        .agg(F.expr("bigint(100 * sum(amount)) AS cents"))
        .join(sources["hotel_customer"].selectExpr("id AS customer_id"), "customer_id")
    )
    by_hotel = spending.groupBy("property_id").agg(
        F.count("*").alias("customer_count"),
        F.percentile_approx(
            "cents", list(SPEND_QUANTILES.values()), QUANTILE_ACCURACY
        ).alias("cents"),
    )
    quantiles = [
        cents_to_dollars(F.col("cents")[i]).alias(name)
        for i, name in enumerate(SPEND_QUANTILES)
    ]
    matched = by_hotel.join(
        sources["hotel_property"].selectExpr("id AS property_id"), "property_id"
    )
    return matched.select("property_id", "customer_count", *quantiles)
