"""Rule-based matching of gift shop customers to hotel customers. Matching is exhaustive, with no candidate cap."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lodgestar.customers.names import normalize_match_fields, has_full_name, name_rests
from lodgestar.operators.joins import salted_join
from lodgestar.operators.sizes import never_broadcast


def match_customers(hotel_customers: DataFrame, gift_customers: DataFrame) -> DataFrame:
    """Return one row per gift customer document, with its best match among hotel customers.

    Match types, in priority order, are exact ``email``, exact full ``name`` in the same state,
    and ``near_name``, a name at Levenshtein distance 1 in the same state.
    ``candidates`` counts the customers with that match type and ``customer_id`` is their lowest id.
    Hotel customers are pre-aggregated by email or name, so common names don't cause join fan-out.
    """
    full_name = F.when(has_full_name(), F.concat_ws(" ", "first_name", "last_name"))
    hotel = normalize_match_fields(hotel_customers, "id").withColumn(
        "full_name", full_name
    )
    gift = normalize_match_fields(gift_customers, "doc_id").withColumn(
        "full_name", full_name
    )

    by_email = _count_candidates(hotel, "email").selectExpr(
        "email", "struct('email' AS match_type, customer_id, candidates) AS by_email"
    )
    gift_names = (
        gift.filter("full_name IS NOT NULL").select("full_name", "state").distinct()
    )
    by_name = _match_names(gift_names, _count_candidates(hotel, "full_name", "state"))

    matched = salted_join(gift, by_email, "email", "left", spread_by="doc_id")
    matched = salted_join(
        matched,
        by_name,
        ["full_name", "state"],
        "left",
        spread_by="doc_id",
        keys_from=gift,
    )
    no_match = (
        "struct('none' AS match_type, bigint(NULL) AS customer_id, 0L AS candidates)"
    )
    return matched.selectExpr(
        "doc_id", f"coalesce(by_email, by_name, {no_match}) AS best"
    ).select("doc_id", "best.*")


def _count_candidates(customers: DataFrame, *keys: str) -> DataFrame:
    return (
        customers.dropna(subset=keys)
        .groupBy(*keys)
        .agg(F.min("id").alias("customer_id"), F.count("*").alias("candidates"))
    )


def _match_names(gift_names: DataFrame, hotel_names: DataFrame) -> DataFrame:
    """Return a ``by_name`` struct for each gift name that has an exact or fuzzy match among hotel names.

    Uses symmetric deletion: two names differ by one substitution if deleting the same position from
    both gives the same variant, and by one insertion if the shorter is a deletion variant of the longer.
    Joining on the variants therefore finds every name within edit distance 1 exactly once.
    """
    hotel_variants = (
        name_rests(hotel_names)
        .repartition("rest", "state")
        .groupBy("rest", "state", "position", "starts_run")
        .agg(
            F.min("customer_id").alias("customer_id"),
            F.sum("candidates").alias("candidates"),
        )
        .transform(never_broadcast)
    )
    pairs = (
        name_rests(gift_names)
        .alias("gift")
        .join(hotel_variants.alias("hotel"), ["rest", "state"])
    )
    matches = pairs.filter("""gift.position = hotel.position
           OR (gift.position = 0 AND hotel.starts_run)
           OR (hotel.position = 0 AND gift.starts_run)""").withColumn(
        "is_equal", F.expr("gift.position = 0 AND hotel.position = 0")
    )
    best_match_sql = """if(
        bool_or(is_equal),
        struct('name' AS match_type,
               min(customer_id) FILTER (WHERE is_equal) AS customer_id,
               sum(candidates) FILTER (WHERE is_equal) AS candidates),
        struct('near_name' AS match_type, min(customer_id) AS customer_id, sum(candidates) AS candidates)
    )"""
    return matches.groupBy("full_name", "state").agg(
        F.expr(best_match_sql).alias("by_name")
    )
