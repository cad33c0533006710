"""Classification of free-text bill line descriptions into charge categories.

Descriptions vary in case and spacing, and staff append slip numbers and remarks, so there are far more
distinct descriptions than billable items. The charge name is the first clause that contains a keyword,
wherever it appears in the description, and is assigned that keyword's category. These labelled charges
provide a category distribution for each of their words. The remaining descriptions are classified by a
weighted vote over those words, with earlier words weighted more heavily.
"""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lodgestar.functions.text import normalized, strip_accents
from lodgestar.operators.joins import salted_join
from lodgestar.session import materialize
from lodgestar.warehouse.tables import Warehouse

# Hotel bill keywords by category. The first match takes precedence: "room tax" is a tax, "parking fee"
# is parking, and "meeting room" is a business service. Hyphens join the words of a phrase.
KEYWORDS = {
    "Taxes": "tax vat levy duty excise",
    "Food and drink": (
        "breakfast brunch lunch dinner supper buffet menu meal dining restaurant bar minibar cafe coffee "
        "tea wine beer cocktail drink beverage snack vending picnic room-service"
    ),
    "Parking and transport": "parking garage valet shuttle taxi transfer ride airport car bicycle bike",
    "Wellness and leisure": "spa massage sauna gym fitness pool yoga golf tennis tour excursion ticket movie",
    "Business services": "meeting conference boardroom banquet desk printing copy fax internet wifi",
    "Guest services": "laundry cleaning pressing luggage locker flower child babysitting concierge",
    "Fees": "fee surcharge late early pet lost damage cancellation deposit",
    "Rooms": "room suite apartment studio lodging accommodation night rate bed king queen twin single double",
}
DEFAULT_CATEGORY = "Other"
# Minimum weighted average vote share across a charge's words for an inferred category to be accepted.
MIN_CONFIDENCE = 0.3

CLAUSE_DELIMITER_PATTERN = r"[:;()\[\]]| - "
NON_LETTER_PATTERN = r"[^\p{L}]+"


def extract_charge_name(
    description_column: str, keywords: Mapping[str, str] = KEYWORDS
) -> Column:
    """Extract the words of the first clause containing a keyword, falling back to the whole description."""
    text = strip_accents(normalized(description_column))
    clauses = F.transform(F.split(text, CLAUSE_DELIMITER_PATTERN), _words)
    keyword_clauses = F.filter(
        clauses, lambda clause: _contains_keyword(clause, " ".join(keywords.values()))
    )
    return F.coalesce(F.get(keyword_clauses, 0), _words(text))


def _words(text: Column) -> Column:
    return F.trim(F.regexp_replace(text, NON_LETTER_PATTERN, " "))


def _contains_keyword(words: Column, keywords: str) -> Column:
    return words.rlike(
        rf"(^| )({'|'.join(keywords.split()).replace('-', ' ')})(e?s)?( |$)"
    )


def categorize(
    products: DataFrame, keywords: Mapping[str, str] = KEYWORDS
) -> DataFrame:
    """Add ``charge``, ``category``, ``method`` and ``confidence`` to rows with a ``description``."""
    products = materialize(
        products.withColumn("charge", extract_charge_name("description", keywords))
    )
    keyword_category = F.coalesce(
        *[
            F.when(_contains_keyword(F.col("charge"), words), category)
            for category, words in keywords.items()
        ]
    )
    charges_df = materialize(
        products.select("charge").distinct().withColumn("by_keyword", keyword_category)
    )
    charge_categories_df = charges_df.join(
        _infer_categories_from_words(charges_df), "charge", "left"
    ).select(
        "charge",
        F.coalesce("by_keyword", "learned.category", F.lit(DEFAULT_CATEGORY)).alias(
            "category"
        ),
        F.expr("""CASE WHEN by_keyword IS NOT NULL THEN 'keyword'
                    WHEN learned IS NOT NULL THEN 'learned'
                    ELSE 'none' END AS method"""),
        F.expr(
            "if(by_keyword IS NULL, coalesce(learned.confidence, 0), 1) AS confidence"
        ),
    )
    categorized_df = salted_join(
        products, charge_categories_df, "charge", spread_by="description"
    )
    return categorized_df.select(*products.columns, "category", "method", "confidence")


def _infer_categories_from_words(charges_df: DataFrame) -> DataFrame:
    """Infer categories for unmatched charges from the words they share with keyword-matched charges.

    The nth distinct word of a charge has weight 1 / n.
    """
    words_df = charges_df.selectExpr(
        "*",
        "array_distinct(split(charge, ' ')) AS words",
        "aggregate(sequence(1, array_size(words)), 0D, (total, n) -> total + 1 / n) AS total_say",
    ).selectExpr(
        "charge", "by_keyword", "total_say", "posexplode(words) AS (place, word)"
    )
    category_share = F.col("count") / F.sum("count").over(Window.partitionBy("word"))
    vocabulary_df = (
        words_df.filter("by_keyword IS NOT NULL")
        .groupBy("word", F.col("by_keyword").alias("category"))
        .count()
        .withColumn("share", category_share)
        .groupBy("word")
        .agg(F.collect_list(F.struct("category", "share")).alias("votes"))
    )
    votes_df = salted_join(
        words_df.filter("by_keyword IS NULL"), vocabulary_df, "word", spread_by="charge"
    )
    return (
        votes_df.select("charge", "place", "total_say", F.inline("votes"))
        .groupBy("charge", "category")
        .agg(F.expr("round(sum(share / (place + 1) / total_say), 6) AS confidence"))
        .filter(F.col("confidence") >= MIN_CONFIDENCE)
        .groupBy("charge")
        .agg(F.max(F.struct("confidence", "category")).alias("learned"))
    )


def fill_product_categories(
    warehouse: Warehouse, keywords: Mapping[str, str] = KEYWORDS
) -> DataFrame:
    """Update the category of every ``dim_product`` row and return the rows with charge, method and confidence."""
    with warehouse.transaction() as txn:
        products_df = txn.read("dim_product")
        categorized_df = txn.save(
            "product_categories", categorize(products_df.drop("category"), keywords)
        )
        txn.rewrite("dim_product", categorized_df.select(products_df.columns))
    return categorized_df.drop("load_run")
