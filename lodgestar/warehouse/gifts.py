"""Flatten point-of-sale (POS) receipts into gift sales and quarantine every item that cannot be loaded."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lodgestar.functions.dates import date_key
from lodgestar.functions.money import TOTAL_TYPE, line_total, round_to_cents
from lodgestar.functions.text import or_default
from lodgestar.operators.sizes import broadcast_catalog
from lodgestar.warehouse.dimensions import get_latest_documents
from lodgestar.warehouse.tables import UNRESOLVED

# Reason code for a valid receipt without items, which is neither a sale nor a reject.
NO_ITEMS = "no_items"


def extract_shop_locations(shop_documents: DataFrame) -> DataFrame:
    """Return the ``store_id`` and reported ``property_id`` from each shop's latest document."""
    return get_latest_documents(shop_documents).selectExpr(
        "id AS store_id", "located_at AS property_id"
    )


def receipt_total() -> Column:
    """Return the receipt's stated total rounded to cents, or 0 if it is null, non-finite or overflows."""
    return round_to_cents("total", TOTAL_TYPE)


def resolved_items(
    receipts: DataFrame, shops: DataFrame, hotels: DataFrame, products: DataFrame
) -> DataFrame:
    """Explode receipts into line items with dimension keys. An empty or rejected receipt yields one row.

    ``reason`` holds the reject reason and is null for a sale. The POS system identifies products by name
    rather than id; if several products share a name, the one with the highest id is used.
    Receipts retried from quarantine keep their existing ``item_no``.
    """
    product_lookup = products.groupBy("till_name").agg(
        F.max_by("gift_product_key", "product_id").alias("gift_product_key")
    )
    shop_lookup = shops.selectExpr(
        "shop_id AS store_id", "shop_key", "located_at AS property_id"
    )
    receipt_reject_reason = F.expr("""CASE WHEN sold_at IS NULL THEN 'no_timestamp'
                WHEN shop_key IS NULL THEN 'unknown_shop'
                WHEN property_key IS NULL THEN 'no_property' END""")
    keyed_receipts = (
        receipts.join(broadcast_catalog(shop_lookup), "store_id", "left")
        .join(
            broadcast_catalog(hotels.select("property_id", "property_key")),
            "property_id",
            "left",
        )
        .withColumn("reason", receipt_reject_reason)
        .withColumn("lost_items", F.expr("if(reason IS NULL, NULL, line_items)"))
    )
    item_position = F.col("pos") + 1
    item_no = (
        F.coalesce("item_no", item_position)
        if "item_no" in receipts.columns
        else item_position
    )
    items = keyed_receipts.selectExpr(
        "*", "posexplode_outer(if(reason IS NULL, line_items, NULL)) AS (pos, item)"
    )
    items = items.withColumns(
        {"item_no": item_no, "till_name": or_default("item.description")}
    )
    item_reject_reason = F.when(F.isnull("pos"), NO_ITEMS).when(
        F.isnull("gift_product_key"), "unknown_product"
    )
    keyed_items = items.join(broadcast_catalog(product_lookup), "till_name", "left")
    return keyed_items.withColumn("reason", F.coalesce("reason", item_reject_reason))


def build_gift_sale_facts(items: DataFrame) -> DataFrame:
    """Build sales from the valid ``resolved_items``, defaulting missing fields. Product returns aren't netted."""
    return build_sales_with_rejects(items.filter("reason IS NULL")).drop(UNRESOLVED)


def build_sales_with_rejects(items: DataFrame) -> DataFrame:
    """Convert ``resolved_items`` to the sales schema. Non-sales carry a quarantine record in ``UNRESOLVED``.

    The sales count plus the sum of ``items_lost`` equals the number of source items.
    """
    price = round_to_cents("item.amount_per")
    quantity = F.coalesce("item.quantity", F.lit(1))
    reject_struct_sql = f"""struct(
        doc_id, store_id, reason, item_no, item.description AS description,
        if(item_no IS NULL, coalesce(array_size(lost_items), 0), 1) AS items_lost,
        struct(id, sold_at, payment, if(item_no IS NULL, lost_items, array(item)) AS line_items) AS receipt,
        {"is_retry IS TRUE" if "is_retry" in items.columns else "false"} AS is_retry
    )"""
    return items.select(
        date_key("sold_at").alias("date_key"),
        "property_key",
        "shop_key",
        "gift_product_key",
        F.zeroifnull("id").alias("transaction_id"),
        price.alias("sale_amount"),
        quantity.alias("quantity"),
        line_total(price, quantity).alias("line_total"),
        or_default("payment.method", "Unknown").alias("payment_method"),
        or_default("payment.status", "Unknown").alias("payment_status"),
        "doc_id",
        "item_no",
        "sold_at",
        F.expr(f"if(reason IS NULL, NULL, {reject_struct_sql}) AS {UNRESOLVED}"),
    )


def rebuild_quarantined_receipts(rejects: DataFrame) -> DataFrame:
    """Convert rejects back to receipts for a retry. Item-level rejects keep their ``item_no``."""
    return rejects.selectExpr(
        "doc_id",
        "store_id",
        "item_no",
        "receipt.*",
        "true AS is_retry",
        "reason AS last_reason",
    )


def count_rejects_by_reason(rejects: DataFrame) -> dict[str, int]:
    """Return the reject count for each reason that occurs, plus the overall ``total``."""
    counts = dict(rejects.groupBy("reason").count().collect())
    return counts | {"total": sum(counts.values())}
