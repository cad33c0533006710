"""Normalize customer records for matching, and measure the overlap of the two systems by name and state."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lodgestar.functions.money import percent
from lodgestar.functions.text import normalized, remove_char_at

NAME_KEY = ("first_name", "last_name", "state")
DIGEST_LENGTH = 64


def normalize_match_fields(
    customers: DataFrame, *passthrough_columns: str
) -> DataFrame:
    """Select ``passthrough_columns`` plus the lower-cased, trimmed name, state and email.

    An email without ``@`` becomes null, so blanks and placeholders don't cause false matches.
    """
    email = F.when(F.col("email").contains("@"), normalized("email"))
    names = [normalized(column).alias(column) for column in NAME_KEY]
    return customers.select(*passthrough_columns, *names, email.alias("email"))


def has_full_name() -> Column:
    """Return a predicate for normalized records with a non-empty first name, last name and state."""
    return F.expr("first_name <> '' AND last_name <> '' AND state <> ''")


def name_rests(names: DataFrame) -> DataFrame:
    """Explode each ``full_name`` into itself (position 0) and its single-character deletion variants (``rest``).

    Deleting either letter of "nn" gives the same variant; ``starts_run`` flags only the first. Long
    variants are replaced by their SHA-256 digest, which keeps the output size linear in the name length.
    """
    positions = names.selectExpr(
        "*", "explode(sequence(0, char_length(full_name))) AS position"
    )
    starts_run = "position = 1 OR substr(full_name, position, 1) <> substr(full_name, position - 1, 1)"
    variant = remove_char_at("full_name", "position")
    variant_key = F.when(F.octet_length(variant) < DIGEST_LENGTH, variant).otherwise(
        F.sha2(variant, 256)
    )
    return positions.withColumns(
        {"rest": variant_key, "starts_run": F.expr(starts_run)}
    )


def count_name_overlap(
    hotel_customers: DataFrame, gift_customers: DataFrame
) -> DataFrame:
    """Return a single row counting the (name, state) keys shared by both systems and unique to each."""
    hotel_keys = normalize_match_fields(hotel_customers).selectExpr(
        *NAME_KEY, "true AS is_hotel"
    )
    gift_keys = (
        normalize_match_fields(gift_customers)
        .filter(has_full_name())
        .selectExpr(*NAME_KEY, "false AS is_hotel")
    )
    keys = (
        hotel_keys.unionByName(gift_keys)
        .groupBy(*NAME_KEY)
        .agg(
            F.expr("bool_or(is_hotel) AS in_hotel"),
            F.expr("bool_or(NOT is_hotel) AS in_gift"),
        )
    )
    counts = keys.selectExpr(
        "count_if(in_hotel) AS hotel_keys",
        "count_if(in_gift) AS gift_keys",
        "count_if(in_hotel AND in_gift) AS shared_keys",
        "count_if(NOT in_gift) AS hotel_only",
        "count_if(NOT in_hotel) AS gift_only",
    )
    return counts.select(
        "*",
        percent("shared_keys", "hotel_keys", 0.0).alias("pct_of_hotel"),
        percent("shared_keys", "gift_keys", 0.0).alias("pct_of_gift"),
        F.expr("hotel_keys + gift_keys AS records_checked"),
        F.expr("2 * shared_keys AS records_passed"),
        F.expr("hotel_only + gift_only AS records_failed"),
    )
