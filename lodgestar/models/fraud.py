"""Fraud screening based on anomalous payment behaviour.

There are no fraud labels, so the risk score is based on surprisal. Each bill is checked for a few
risk signals, and a signal found on one in 2^n bills adds n to the score. The weights therefore adapt
to the chain's own data: common signals contribute almost nothing.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lodgestar.operators.aggregates import union_all
from lodgestar.operators.joins import salted_join, prune_to_ids
from lodgestar.operators.sizes import broadcast_catalog
from lodgestar.session import run_concurrently, spool, temporary_spools
from lodgestar.warehouse.facts import aggregate_bill_totals

REVIEW_SCORE_THRESHOLD = 8.0
Z_SCORE_THRESHOLD = 3.5
# Weight of the hotel-level prior, in bills. A longer customer history outweighs it.
PRIOR_BILLS = 5
# Variance floor, so a history of identical amounts does not give small changes extreme z-scores.
MIN_LOG_VARIANCE = 0.01
# Minimum bills per customer before a card or payment method used only once is flagged.
ESTABLISHED_CUSTOMER_MIN_BILLS = 20


@dataclass(frozen=True)
class GroupSignal:
    """A group-level signal that flags bills matching ``members`` in groups matching ``suspicious``."""

    name: str
    keys: tuple[str, ...]
    suspicious: str
    members: str = "true"


REPEATED_CHARGE = GroupSignal(
    "repeated_charge",
    ("customer_id", "hotel_id", "day", "amount"),
    suspicious="count(*) > 1",
    members="transaction_id > first_bill",
)
MULTIPLE_HOTELS = GroupSignal(
    "several_hotels_in_a_day",
    ("customer_id", "day"),
    suspicious="min(hotel_id) < max(hotel_id)",
)
UNMATCHED_REFUND = GroupSignal(
    "refund_without_charge",
    ("customer_id", "hotel_id", "size"),
    suspicious="sum(sign(amount)) < 0",
    members="amount < 0",
)
# Card stubs have few digits, so a match only suggests the same card at the same hotel on the same day.
SHARED_CARD = GroupSignal(
    "card_shared_at_desk",
    ("payment_method", "payment_card_stub", "hotel_id", "day"),
    suspicious="min(customer_id) < max(customer_id)",
)


def screen_bills(bills: DataFrame, line_items: DataFrame) -> DataFrame:
    """Return every bill with its ``signals``, ``risk_score`` and ``needs_review`` flag."""
    bills = bills.selectExpr(
        "id AS transaction_id",
        "* EXCEPT (id)",
        "date(transaction_date) AS day",
        "abs(amount) AS size",
        "log1p(abs(amount)) AS log_size",
    )
    with temporary_spools(bills.sparkSession) as persist_result:
        screened = persist_result(_with_signals(bills, line_items))
    return screened.withColumns(
        {
            "risk_score": _surprisal_score(screened),
            "signals": F.array_join("signals", ","),
        }
    ).withColumn("needs_review", F.col("risk_score") >= REVIEW_SCORE_THRESHOLD)


def _with_signals(bills: DataFrame, line_items: DataFrame) -> DataFrame:
    """Add each bill's risk signals. Customer statistics come from one aggregate, joined back once."""
    enriched = _with_chain_features(bills)
    payment_usage = spool(_aggregate_payment_usage(enriched))
    customer_stats = payment_usage.groupBy("customer_id").agg(
        F.expr("sum(uses) - 1 AS others"),
        F.sum("total").alias("total"),
        F.sum("squares").alias("squares"),
    )
    customer_stats = spool(customer_stats)
    group_signals = union_all(
        [
            _detect_unusual_payments(payment_usage, customer_stats),
            _detect_group_signals(bills),
        ]
    )
    group_signals = group_signals.groupBy("transaction_id").agg(
        F.collect_list("signal").alias("shared_signals")
    )
    features = (
        salted_join(
            enriched,
            customer_stats,
            "customer_id",
            spread_by="transaction_id",
            keys_from=bills,
        )
        .transform(_with_amount_deviation)
        .join(aggregate_bill_totals(line_items), "transaction_id", "left")
        .join(group_signals, "transaction_id", "left")
    )
    row_conditions = {
        "unusual_amount": f"amount_deviation > {Z_SCORE_THRESHOLD}",
        "no_lines": "line_count IS NULL",
        "differs_from_lines": "amount <> revenue",
        "card_without_stub": "is_card AND payment_card_stub IS NULL",
    }
    row_signals = F.array(
        *[F.when(F.expr(condition), name) for name, condition in row_conditions.items()]
    )
    signals = F.concat(
        F.array_compact(row_signals), F.coalesce("shared_signals", F.array())
    )
    return features.select(
        "transaction_id",
        "transaction_date",
        "customer_id",
        "hotel_id",
        "payment_method",
        "amount",
        "amount_deviation",
        F.sort_array(signals).alias("signals"),
    )


def _surprisal_score(screened: DataFrame) -> Column:
    """Sum the surprisal of a bill's signals in bits, based on their frequency across all bills."""
    exploded = screened.selectExpr(
        "explode(array_append(signals, 'any bill')) AS signal"
    )
    signal_counts = dict(exploded.groupBy("signal").count().collect())
    bill_count = signal_counts.pop("any bill", 0)
    surprisals = [
        F.when(
            F.array_contains("signals", signal), math.log2(bill_count / count)
        ).otherwise(0.0)
        for signal, count in sorted(signal_counts.items())
    ]
    return sum(surprisals, F.lit(0.0))


def _with_chain_features(bills: DataFrame) -> DataFrame:
    """Add ``excess``, the log amount minus the hotel's mean log amount, and an ``is_card`` flag.

    A payment method is treated as a card if most of its bills have a card stub.
    """
    hotels = bills.groupBy("hotel_id").agg(
        F.avg("log_size").alias("hotel_mean"),
        F.var_pop("log_size").alias("hotel_variance"),
    )
    methods = bills.groupBy("payment_method").agg(
        F.expr("count(payment_card_stub) > count(*) / 2 AS is_card")
    )
    hotels, methods = map(
        broadcast_catalog,
        run_concurrently(bills.sparkSession, spool, [hotels, methods]),
    )
    enriched = bills.join(hotels, "hotel_id").join(methods, "payment_method")
    return enriched.selectExpr("*", "log_size - hotel_mean AS excess")


def _aggregate_payment_usage(bills: DataFrame) -> DataFrame:
    return bills.groupBy(
        "customer_id", "payment_method", "payment_card_stub", "is_card"
    ).agg(
        F.count("*").alias("uses"),
        F.min("transaction_id").alias("transaction_id"),
        F.expr("sum(excess) AS total"),
        F.expr("sum(excess * excess) AS squares"),
    )


def _with_amount_deviation(bills: DataFrame) -> DataFrame:
    """Add ``amount_deviation``, the z-score of a bill's log amount against the customer's baseline.

    Amounts are centred on the hotel's mean. The baseline is leave-one-out, so an outlier cannot mask
    itself, and shrinks towards the hotel's mean and variance when the customer has few other bills.
    """
    return bills.selectExpr(
        "*",
        f"(total - excess) / (others + {PRIOR_BILLS}) AS usual",
        f"""(squares - excess * excess + {PRIOR_BILLS} * hotel_variance) / (others + {PRIOR_BILLS})
            - usual * usual AS variance""",
        f"round((excess - usual) / sqrt(greatest(variance, {MIN_LOG_VARIANCE})), 4) AS amount_deviation",
    )


def _detect_group_signals(bills: DataFrame) -> DataFrame:
    """Detect signals that span multiple bills, evaluating each on its candidate bills only."""
    multi_bill_days = bills.groupBy(*MULTIPLE_HOTELS.keys).count().filter("count > 1")
    same_day_bills = spool(
        _prune_bills_to_groups(bills, spool(multi_bill_days), MULTIPLE_HOTELS.keys)
    )
    candidates = {
        REPEATED_CHARGE: same_day_bills,
        MULTIPLE_HOTELS: same_day_bills,
        UNMATCHED_REFUND: spool(
            _prune_bills_to_groups(
                bills, bills.filter("amount < 0"), UNMATCHED_REFUND.keys
            )
        ),
        SHARED_CARD: bills.filter("payment_card_stub IS NOT NULL"),
    }

    def flag_bills(signal: GroupSignal) -> DataFrame:
        groups = (
            candidates[signal]
            .groupBy(*signal.keys)
            .agg(
                F.min("transaction_id").alias("first_bill"),
                F.expr(signal.suspicious).alias("suspicious"),
            )
        )
        groups = spool(groups.filter("suspicious"))
        pruned_bills = spool(
            _prune_bills_to_groups(candidates[signal], groups, signal.keys)
        )
        members = salted_join(
            pruned_bills, groups, signal.keys, spread_by="transaction_id"
        )
        return members.filter(signal.members).selectExpr(
            "transaction_id", f"'{signal.name}' AS signal"
        )

    return union_all(run_concurrently(bills.sparkSession, flag_bills, candidates))


def _prune_bills_to_groups(
    bills: DataFrame, groups: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Filter bills to the given groups without a shuffle. Other groups may remain, but only in full."""
    group_hash = f"xxhash64({', '.join(keys)})"
    return prune_to_ids(bills, group_hash, groups.selectExpr(group_hash))


def _detect_unusual_payments(
    payment_usage: DataFrame, customer_stats: DataFrame
) -> DataFrame:
    """Flag bills that an established customer paid with a card or method they used only once.

    A card payment with a missing stub has its own signal and is not treated as a new card.
    """
    single_use = payment_usage.filter(
        "uses = 1 AND (payment_card_stub IS NOT NULL OR NOT is_card)"
    )
    established = customer_stats.filter(
        F.col("others") + 1 >= ESTABLISHED_CUSTOMER_MIN_BILLS
    ).select("customer_id")
    flagged = salted_join(
        single_use, established, "customer_id", spread_by="transaction_id"
    )
    return flagged.selectExpr("transaction_id", "'unfamiliar_payment' AS signal")
