"""Unsupervised probabilistic record linkage from gift shop customers to hotel customers.

Implements the model from Fellegi and Sunter, "A Theory for Record Linkage" (1969). Each field of a
record pair gets an agreement level, weighted by how much more likely that level is among matches
than among non-matches. The u-probabilities (``chance_rates``) are estimated from random pairs.
The m-probabilities (``match_rates``), which reflect shortened names, typos, moves and email
changes, are fitted by expectation maximisation (EM) on the counts of agreement patterns.

Blocking compares a gift customer with every hotel name that is identical, has a shortened or extended
first name, or differs by a typo. Hotel records with such a name are aggregated by state and email
agreement, so common names need neither pairwise comparison nor a cap. Records that share the gift
customer's email are likewise aggregated by name and state agreement.
"""

import math
from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lodgestar.customers.names import normalize_match_fields, name_rests
from lodgestar.functions.text import or_default, strip_accents
from lodgestar.operators.aggregates import union_all
from lodgestar.operators.joins import salted_join
from lodgestar.operators.sizes import never_broadcast
from lodgestar.session import run_concurrently, spool
from lodgestar.sources.literals import create_literal_df

FIELDS = ("first_name", "last_name", "state", "email")
NAMES = ("first_name", "last_name")
LEVELS = ("same", "shortened", "typo", "other")
# Initial m-probabilities for EM, also used as a smoothing prior when there are few pairs.
PRIOR_MATCH_RATES = {"same": 0.85, "shortened": 0.05, "typo": 0.05, "other": 0.05}
PRIOR_PAIRS = 4
EM_STEPS = 50
# Grouping sets for counting the records that share a name, from coarsest to finest.
SCOPES = ((), ("state",), ("email",), ("state", "email"))

Pattern = tuple[str | None, ...]
Rates = dict[tuple[str, str], float]


@dataclass(frozen=True)
class LinkModel:
    """Fellegi-Sunter parameters: the prior match odds, and the m- and u-probabilities per (field, level)."""

    prior_odds: float
    match_rates: Rates
    chance_rates: Rates

    def probability(self, pattern: Pattern) -> float:
        """Return the match probability for an agreement pattern. Missing fields don't affect the odds."""
        observed = [(field, level) for field, level in zip(FIELDS, pattern) if level]
        odds = self.prior_odds * math.prod(
            self.match_rates[key] / self.chance_rates[key] for key in observed
        )
        return odds / (1 + odds)

    def to_frame(self, spark: SparkSession) -> DataFrame:
        rows = [
            {
                "field": field,
                "level": level,
                "match_rate": self.match_rates[field, level],
                "chance_rate": self.chance_rates[field, level],
                "prior_odds": self.prior_odds,
            }
            for field, level in self.match_rates
        ]
        schema = "field string, level string, match_rate double, chance_rate double, prior_odds double"
        return create_literal_df(spark, rows, schema)


def link_customers(
    hotel_customers: DataFrame, gift_customers: DataFrame
) -> tuple[DataFrame, LinkModel]:
    """Fit the model and link each gift customer document to its most likely hotel customer.

    ``guest_probability`` is the probability of matching any hotel customer. ``match_probability`` is the
    probability of matching the selected one, and is split evenly among tied candidates.
    """
    gift = _normalize_customers(gift_customers, "doc_id")
    hotel = (
        _normalize_customers(hotel_customers, "id")
        .groupBy(*FIELDS)
        .agg(F.min("id").alias("customer_id"))
    )
    gift, hotel = run_concurrently(gift.sparkSession, spool, [gift, hotel])
    gift_count = gift.count()
    hotel_count = hotel.count()

    pairs = spool(_candidates(gift, hotel, hotel_count))
    candidate_counts, random_counts = (
        {
            tuple(row[:-1]): row[-1]
            for row in comparisons.groupBy(*FIELDS).count().collect()
        }
        for comparisons in (pairs, _sample_random_pairs(gift, hotel, hotel_count))
    )
    model = fit_link_model(candidate_counts, random_counts, gift_count, hotel_count)
    return _select_best_links(gift, pairs, model), model


def fit_link_model(
    candidate_counts: Mapping[Pattern, int],
    random_counts: Mapping[Pattern, int],
    gift_count: int,
    hotel_count: int,
) -> LinkModel:
    """Fit the model by EM on pattern counts. There are at most a few hundred patterns, regardless of data size."""
    total_pairs = max(gift_count * hotel_count, 1)
    chance_rates = _rates(random_counts, dict.fromkeys(LEVELS, 0.5))
    prior = {level: PRIOR_PAIRS * rate for level, rate in PRIOR_MATCH_RATES.items()}
    model = LinkModel(0.5 * gift_count / total_pairs, _rates({}, prior), chance_rates)
    for _ in range(EM_STEPS):
        match_counts = {
            pattern: count * model.probability(pattern)
            for pattern, count in candidate_counts.items()
        }
        model = LinkModel(
            math.fsum(match_counts.values()) / total_pairs,
            _rates(match_counts, prior),
            chance_rates,
        )
    return model


def _rates(
    pattern_counts: Mapping[Pattern, float], pseudo_counts: Mapping[str, float]
) -> Rates:
    rates = {}
    for index, field in enumerate(FIELDS):
        totals = {
            level: prior
            + math.fsum(
                count
                for pattern, count in pattern_counts.items()
                if pattern[index] == level
            )
            for level, prior in pseudo_counts.items()
        }
        rates |= {
            (field, level): total / sum(totals.values())
            for level, total in totals.items()
        }
    return rates


def _normalize_customers(customers: DataFrame, id_column: str) -> DataFrame:
    """Normalize the match fields, strip accents from names and convert blanks to null."""
    records = normalize_match_fields(customers, id_column).withColumns(
        {field: strip_accents(field) for field in NAMES}
    )
    return records.selectExpr(
        id_column, *[f"nullif({field}, '') AS {field}" for field in FIELDS]
    )


def _candidates(gift: DataFrame, hotel: DataFrame, hotel_count: int) -> DataFrame:
    """Return each gift document's candidate hotel records, grouped by agreement pattern.

    Each group has a record count (``lookalikes``) and its lowest ``customer_id``. Records that share the
    document's email but aren't found by name blocking form separate groups.
    """
    hotel_field_aggs = [F.min(field).alias(f"their_{field}") for field in FIELDS]
    hotel_emails = hotel.filter("email IS NOT NULL")
    email_stats = spool(
        hotel_emails.groupBy("email").agg(*_candidate_aggregates(), *hotel_field_aggs)
    )
    email_matches = spool(salted_join(gift, email_stats, "email", spread_by="doc_id"))
    duplicate_emails = salted_join(
        hotel_emails,
        email_stats.filter("records > 1").select("email"),
        "email",
        spread_by="customer_id",
    )
    by_name = spool(_group_name_candidates(gift, hotel, hotel_count))
    single_matches = email_matches.filter("records = 1").selectExpr(
        "doc_id", "customer_id", "records", *map(_agreement_level_sql, FIELDS)
    )
    multi_matches = _count_email_match_patterns(
        email_matches.filter("records > 1").select(*gift.columns),
        spool(duplicate_emails),
    )
    overlap_correction = by_name.filter("email = 'same'").selectExpr(
        "doc_id", "-lookalikes AS records", *FIELDS
    )
    by_email = (
        union_all([single_matches, multi_matches, overlap_correction])
        .groupBy("doc_id", *FIELDS)
        .agg(
            F.min("customer_id").alias("customer_id"),
            F.sum("records").alias("lookalikes"),
        )
    )
    email_shares = email_matches.select(
        "doc_id", ((F.col("records") - 1) / max(hotel_count, 1)).alias("email_share")
    )
    return (
        union_all([by_name, by_email])
        .filter("lookalikes > 0")
        .join(email_shares, "doc_id", "left")
    )


def _count_email_match_patterns(gift: DataFrame, hotel: DataFrame) -> DataFrame:
    """Return signed ``records`` counts that sum to the email matches per document and agreement pattern.

    Hotel records are counted by each field's value and by a wildcard, represented by a null ``their_`` field.
    The count that disagrees on a field is the wildcard total minus the blank, equal and similar values.
    """
    fields = (*NAMES, "state")
    wildcard = F.lit(None).cast("string")
    key = F.xxhash64(
        F.to_json(F.struct("email", *(f"their_{field}" for field in fields)))
    ).alias("key")
    expanded_hotel, lookups = hotel, gift
    for field in fields:
        expanded_hotel = expanded_hotel.withColumn(
            f"their_{field}", F.explode(F.array(wildcard, or_default(field)))
        )
    similar_parts = run_concurrently(
        gift.sparkSession,
        lambda name: spool(_find_similar_name_parts(gift, hotel, name)),
        NAMES,
    )
    for name, parts in zip(NAMES, similar_parts):
        lookups = salted_join(
            lookups.withColumn("name", _hash_key(name, "email")),
            parts,
            "name",
            "left",
            spread_by="doc_id",
        )
        values = F.concat(F.array(wildcard, F.lit("")), F.coalesce("parts", F.array()))
        lookups = lookups.withColumn(f"their_{name}", F.explode(values)).drop(
            "name", "parts"
        )
    lookups = lookups.withColumn(
        "their_state", F.explode(F.array_distinct(F.array(wildcard, "state")))
    )
    key_counts = never_broadcast(
        expanded_hotel.groupBy(key).agg(*_candidate_aggregates())
    )
    terms = salted_join(
        spool(lookups.select("*", key)), key_counts, "key", spread_by="doc_id"
    )
    for field in fields:
        default_level = F.when(F.isnotnull(field), "other")
        terms = terms.withColumns(
            {"is_total": F.isnull(f"their_{field}"), "rest": default_level}
        )
        terms = terms.replace("", None, f"their_{field}").withColumn(
            field, F.expr(_agreement_level_sql(field))
        )
        signed_levels = f"if(is_total, map(1, rest), map(1, {field}, -1, rest))"
        terms = terms.selectExpr("*", f"explode({signed_levels}) AS (sign, level)")
        terms = terms.withColumns(
            {field: F.col("level"), "records": F.expr("sign * records")}
        ).drop("sign", "level")
    return terms.selectExpr(
        "doc_id", "customer_id", "records", *fields, "'same' AS email"
    )


def _find_similar_name_parts(
    gift: DataFrame, hotel: DataFrame, field: str
) -> DataFrame:
    """For each hashed (name ``field``, email) key, collect the similar hotel name ``parts`` with that email.

    Email is aliased as the last name to reuse the blocking that finds shortened and mistyped first names.
    """
    name_dfs = (
        df.selectExpr(f"{field} AS first_name", "email AS last_name").dropna()
        for df in (gift, hotel)
    )
    return (
        _find_similar_names(*name_dfs, 1)
        .groupBy("name")
        .agg(F.collect_set("their_first_name").alias("parts"))
    )


def _group_name_candidates(
    gift: DataFrame, hotel: DataFrame, hotel_count: int
) -> DataFrame:
    """For each document and similar hotel name, count the hotel records by state and email agreement."""
    key_counts = (
        hotel.select("customer_id", _explode_scope_keys(*NAMES))
        .groupBy("key")
        .agg(*_candidate_aggregates())
    )
    similar_names = spool(_find_similar_names(gift, hotel, hotel_count))
    pairs = spool(
        salted_join(
            gift.withColumn("name", _hash_key(*NAMES)),
            similar_names,
            "name",
            spread_by="doc_id",
        )
    )
    lookups = pairs.select(
        "*", _explode_scope_keys("their_first_name", "their_last_name")
    )
    with_counts = salted_join(
        lookups, never_broadcast(key_counts), "key", spread_by="doc_id"
    )
    scope_counts = with_counts.groupBy(*pairs.columns).agg(
        F.expr(
            "map_from_entries(collect_list(struct(scope, struct(customer_id, records)))) AS within"
        )
    )

    def build_group_sql(index: int, scope: tuple[str, ...]) -> str:
        """Build the SQL struct for a scope's candidate group, sized by inclusion-exclusion over finer scopes."""
        size_sql = " + ".join(
            f"{(-1) ** (len(finer_scope) - len(scope))} * coalesce(within[{finer_index}].records, 0)"
            for finer_index, finer_scope in enumerate(SCOPES)
            if set(scope) <= set(finer_scope)
        )
        levels = (
            f"nvl2({field}, '{'same' if field in scope else 'other'}', NULL) AS {field}"
            for field in SCOPES[-1]
        )
        return f"struct(within[{index}].customer_id AS customer_id, {size_sql} AS lookalikes, {', '.join(levels)})"

    groups_sql = ", ".join(
        build_group_sql(index, scope) for index, scope in enumerate(SCOPES)
    )
    share_columns = [f"{field}_share" for field in NAMES]
    return scope_counts.selectExpr(
        "doc_id",
        *map(_agreement_level_sql, NAMES),
        *share_columns,
        f"inline(array({groups_sql}))",
    )


def _find_similar_names(
    gift: DataFrame, hotel: DataFrame, hotel_count: int
) -> DataFrame:
    """Pair each gift ``name`` hash with all similar hotel names and their first and last name frequencies."""
    hotel_names = name_counts = spool(hotel.groupBy(*NAMES).count())
    for field in NAMES:
        shares = name_counts.groupBy(field).agg(
            (F.sum("count") / max(hotel_count, 1)).alias(f"{field}_share")
        )
        hotel_names = salted_join(
            hotel_names,
            shares,
            field,
            "left",
            spread_by=_hash_key(*NAMES),
            keys_from=name_counts,
        )
    hotel_names = hotel_names.withColumn(
        "their_name", _hash_key(*NAMES)
    ).withColumnsRenamed({n: f"their_{n}" for n in NAMES})
    gift_blocks = _build_name_blocks(
        spool(gift.select(*NAMES).distinct()), "gift", "hotel"
    )
    hotel_blocks = _build_name_blocks(name_counts, "hotel", "gift").withColumnRenamed(
        "name", "their_name"
    )
    pairs = salted_join(
        gift_blocks, never_broadcast(hotel_blocks), "block", spread_by="name"
    )
    return (
        pairs.select("name", "their_name")
        .distinct()
        .join(hotel_names, "their_name")
        .drop("their_name", "count")
    )


def _build_name_blocks(names: DataFrame, side: str, other_side: str) -> DataFrame:
    """Build hashed blocking keys: first names match the other side's prefixes, and deletion variants catch typos."""
    names = names.filter("last_name IS NOT NULL").withColumn("name", _hash_key(*NAMES))
    full_name_blocks = names.selectExpr(
        "name", f"xxhash64('{side}', coalesce(first_name, ''), last_name) AS block"
    )
    prefix_lengths = "explode(nvl2(first_name, sequence(1, char_length(first_name)), array(0))) AS length"
    prefix_blocks = names.selectExpr("*", prefix_lengths).selectExpr(
        "name",
        f"xxhash64('{other_side}', left(coalesce(first_name, ''), length), last_name) AS block",
    )
    typo_blocks = (
        names.selectExpr("name", "concat(first_name, ' ', last_name) AS full_name")
        .transform(name_rests)
        .filter("position = 0 OR starts_run")
        .selectExpr("name", "xxhash64('typo', rest) AS block")
    )
    return union_all([full_name_blocks, prefix_blocks, typo_blocks])


def _sample_random_pairs(
    gift: DataFrame, hotel: DataFrame, hotel_count: int
) -> DataFrame:
    """Pair documents with pseudo-random hotel records by hash bucket, and return their agreement levels."""
    num_buckets = max(hotel_count // 4, 1)
    record = F.struct(
        "customer_id", *(F.col(field).alias(f"their_{field}") for field in FIELDS)
    )
    bucket = F.pmod(F.xxhash64(F.lit("hotel"), "customer_id"), num_buckets).alias("lot")
    hotel_sample = (
        hotel.groupBy(bucket)
        .agg(F.min(record).alias("record"))
        .select("lot", "record.*")
    )
    pairs = gift.withColumn("lot", F.pmod(F.xxhash64("doc_id"), num_buckets)).join(
        hotel_sample, "lot"
    )
    return pairs.selectExpr(*map(_agreement_level_sql, FIELDS))


def _agreement_level_sql(field: str) -> str:
    """Return SQL for the agreement level of ``field`` and its ``their_`` counterpart, aliased as ``field``."""
    left, right = field, f"their_{field}"
    if field not in NAMES:
        return f"CASE WHEN {left} = {right} THEN 'same' WHEN {left} IS NOT NULL THEN 'other' END AS {field}"
    return f"""CASE WHEN {left} = {right} THEN 'same'
                    WHEN {right} <> '' AND (startswith({left}, {right}) OR startswith({right}, {left}))
                    THEN 'shortened'
                    WHEN {right} <> '' AND levenshtein({left}, {right}, 1) = 1 THEN 'typo'
                    WHEN {left} <> {right} THEN 'other' END AS {field}"""


def _candidate_aggregates() -> list[Column]:
    return [F.min("customer_id").alias("customer_id"), F.count("*").alias("records")]


def _explode_scope_keys(*name_fields: str) -> Column:
    keys = (
        F.xxhash64(F.lit(index), _hash_key(*name_fields, *scope))
        for index, scope in enumerate(SCOPES)
    )
    return F.posexplode(F.array(*keys)).alias("scope", "key")


def _hash_key(*fields: str) -> Column:
    return F.xxhash64(*map(or_default, fields))


def _bayes_factor(model: LinkModel, field: str) -> Column:
    """Return the Bayes factor for a field's agreement level, down-weighting matches on common names and emails."""
    factor = F.when(F.isnull(field), 1.0)
    for level in LEVELS:
        chance_rate = F.lit(model.chance_rates[field, level])
        if level == "same" and field in NAMES:
            chance_rate = F.coalesce(f"{field}_share", chance_rate)
        elif level == "same" and field == "email":
            chance_rate = F.greatest("email_share", chance_rate)
        factor = factor.when(
            F.col(field) == level, model.match_rates[field, level] / chance_rate
        )
    return factor


def _select_best_links(
    gift: DataFrame, pairs: DataFrame, model: LinkModel
) -> DataFrame:
    odds = math.prod(
        (_bayes_factor(model, field) for field in FIELDS), start=F.lit(model.prior_odds)
    )
    best_links = (
        pairs.withColumn("odds", odds)
        .groupBy("doc_id")
        .agg(
            F.max(
                F.struct("odds", F.bitwise_not("customer_id"), "customer_id", *FIELDS)
            ).alias("best"),
            F.expr("sum(odds * lookalikes) AS all_odds"),
        )
    )
    return (
        gift.select("doc_id")
        .join(best_links, "doc_id", "left")
        .selectExpr(
            "doc_id",
            "best.customer_id",
            "coalesce(round(best.odds / (1 + all_odds), 6), 0) AS match_probability",
            "coalesce(round(all_odds / (1 + all_odds), 6), 0) AS guest_probability",
            "match_probability > 0.5 AS is_match",
            *[f"best.{field} AS {field}_agreement" for field in FIELDS],
        )
    )
