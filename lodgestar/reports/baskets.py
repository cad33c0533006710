"""Market basket analysis of services on hotel bills and items on gift shop receipts."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lodgestar.operators.joins import salted_join, long_tail_join
from lodgestar.session import spool

MIN_BASKETS = 2


def bill_basket_items(lines: DataFrame) -> DataFrame:
    """Return ``basket`` and ``product`` for each bill line with a positive or null quantity."""
    sold_lines = lines.filter("coalesce(quantity, 1) > 0")
    return sold_lines.selectExpr("transaction_id AS basket", "description AS product")


def receipt_basket_items(receipts: DataFrame) -> DataFrame:
    """Return ``basket`` and ``product`` for each receipt item with a positive or null quantity."""
    return bill_basket_items(
        receipts.selectExpr("doc_id AS transaction_id", "inline(line_items)")
    )


def product_pairs(contents: DataFrame) -> DataFrame:
    """Return product pairs that co-occur in at least two baskets, with their basket counts and lift.

    Two optimizations leave the result unchanged. Products found in only one basket are pruned, since they
    cannot form a qualifying pair. The largest basket, typically a house account with every product ever
    sold, is excluded from the self-join: every qualifying pair also occurs in another basket, so it is
    enough to add 1 to the count when the largest basket contains both products.
    """
    contents = spool(contents.filter("product IS NOT NULL").distinct())
    largest_basket = F.max_by("basket", F.struct("count", "basket"))
    basket_count, largest_basket = (
        contents.groupBy("basket").count().agg(F.count("*"), largest_basket).first()
    )
    is_largest = F.col("basket") == F.lit(largest_basket)
    products = contents.groupBy("product").agg(
        F.count("*").alias("baskets"), F.bool_or(is_largest).alias("in_largest")
    )
    products = spool(products.filter(F.col("baskets") >= MIN_BASKETS))

    frequent_items = spool(
        long_tail_join(contents.filter(~is_largest), products, "product")
    )
    left, right = (
        frequent_items.select("basket", F.struct(*products.columns).alias(side))
        for side in "ab"
    )
    pairs = salted_join(left, right, "basket", spread_by="a.product").filter(
        "a.product < b.product"
    )
    return (
        pairs.groupBy("a", "b")
        .agg(F.expr("count(*) + int(a.in_largest AND b.in_largest) AS baskets_both"))
        .filter(F.col("baskets_both") >= MIN_BASKETS)
        .selectExpr(
            "a.product AS product_a",
            "b.product AS product_b",
            "baskets_both",
            "a.baskets AS baskets_a",
            "b.baskets AS baskets_b",
            f"double(baskets_both) * {basket_count} / (double(a.baskets) * b.baskets) AS lift",
        )
    )
