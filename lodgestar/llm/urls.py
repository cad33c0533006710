"""URL filtering with explicit rules, falling back to a character-level likelihood-ratio classifier.

One Markov model is trained on accepted URLs and another on rejected URLs. A URL's ratio is the difference
between its log-likelihoods under the two models, divided by its length. Platt scaling on held-out URLs
converts the ratio into a rejection probability.
"""

import string
from collections.abc import Sequence
from dataclasses import dataclass, replace
from typing import Literal, NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lodgestar.llm import markov
from lodgestar.llm.jobs import arrow_column, scratch_space
from lodgestar.session import spool

ALLOW, BLOCK = "allow", "block"
# About 1 / CALIBRATION_FOLDS of the distinct URLs are held out to calibrate the ratio.
CALIBRATION_FOLDS = 5
# Ratios are rounded to 1 / RATIO_LEVELS for calibration. They are bounded, so the histogram size is too.
RATIO_LEVELS = 100
CALIBRATION_STEPS = 2000


class Rule(NamedTuple):
    """A rule matching ``host`` and all its subdomains, for paths that start with ``path``."""

    verdict: Literal["allow", "block"]
    host: str
    path: str

    @property
    def name(self) -> str:
        return self.host + self.path


@dataclass(frozen=True)
class UrlClassifier:
    """A classifier that models the log-odds of rejection as ``slope * ratio + intercept``."""

    accepted: markov.MarkovModel
    rejected: markov.MarkovModel
    slope: float = 1.0
    intercept: float = 0.0

    def ratio(self, url: Column) -> Column:
        """Return the full URL's rejected-to-accepted log-likelihood ratio in nats per byte; treat null as empty."""
        broadcast_models = SparkSession.active().sparkContext.broadcast(
            (self.accepted, self.rejected)
        )

        def compute_ratios(urls: pa.Array) -> pa.Array:
            accepted_scores, rejected_scores = (
                model.mean_log_likelihoods(urls) for model in broadcast_models.value
            )
            return pa.array(rejected_scores - accepted_scores)

        return arrow_column(compute_ratios, "double", _lower_ascii(url))

    def probability(self, ratio: Column) -> Column:
        return 1 / (1 + F.exp(-self.slope * ratio - self.intercept))


def extract_host(url: Column) -> Column:
    """Extract the ASCII-lowercased host after the first ``://``, up to ``/``, ``?`` or ``#``; empty if absent."""
    return _lower_ascii(F.regexp_extract(F.coalesce(url, F.lit("")), "://([^/?#]*)", 1))


def extract_url_path(url: Column) -> Column:
    """Extract the path after the host, up to ``?`` or ``#``; empty if the URL has no ``://``."""
    return F.regexp_extract(F.coalesce(url, F.lit("")), "://[^/?#]*([^?#]*)", 1)


def apply_rules(pages: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Return ``page_id``, ``url``, ``host``, ``path``, and the matching ``rule`` and ``verdict`` (null if none).

    The longest matching rule takes precedence, with ties broken by list order.
    """
    url = F.col("url").cast("string")
    host = F.col("host")
    path = F.col("path")
    parsed_df = pages.select(
        "page_id",
        url.alias("url"),
        extract_host(url).alias("host"),
        extract_url_path(url).alias("path"),
    )
    rule_matches = [
        F.when(
            ((host == rule.host) | host.endswith(f".{rule.host}"))
            & path.startswith(rule.path),
            F.struct(
                F.lit(rule.name).alias("rule"), F.lit(rule.verdict).alias("verdict")
            ),
        )
        for rule in sorted(rules, key=lambda rule: -len(rule.name))
    ]
    best_match = F.coalesce(
        *rule_matches, F.lit(None).cast("struct<rule: string, verdict: string>")
    )
    return parsed_df.withColumns(
        {"rule": best_match["rule"], "verdict": best_match["verdict"]}
    )


def train_classifier(
    examples: DataFrame,
    order: int = markov.MAX_ORDER,
    max_contexts: int = markov.MAX_CONTEXTS,
) -> UrlClassifier:
    """Train a classifier on distinct ``url`` and ``verdict`` pairs, ignoring rows where either is null.

    If the training split is missing either class, every URL gets probability 0.5. If the holdout split
    is missing either class, the uncalibrated ratio is used as the log-odds.
    """
    url, is_blocked = F.col("url"), F.col("blocked")
    labelled_df = examples.select(
        _lower_ascii(url).alias("url"), (F.col("verdict") == BLOCK).alias("blocked")
    )
    is_holdout = F.pmod(F.xxhash64(url), CALIBRATION_FOLDS) == 0
    with scratch_space(examples.sparkSession):
        labelled_df = spool(labelled_df.dropna().distinct())
        training_dfs = (
            labelled_df.filter(~is_holdout & class_filter).select("url")
            for class_filter in (~is_blocked, is_blocked)
        )
        classifier = UrlClassifier(
            *(markov.train(df, order, max_contexts) for df in training_dfs)
        )
        if not (len(classifier.accepted.counts) and len(classifier.rejected.counts)):
            return replace(classifier, slope=0.0)
        rounded_ratio = F.rint(classifier.ratio(url) * RATIO_LEVELS) / RATIO_LEVELS
        calibration_df = labelled_df.filter(is_holdout).select(
            rounded_ratio.alias("ratio"), "blocked"
        )
        histogram = sorted(calibration_df.groupBy("ratio", "blocked").count().collect())
    if len({row["blocked"] for row in histogram}) < 2:
        return classifier
    slope, intercept = fit_platt_scaling(*np.array(histogram, float).T)
    return replace(classifier, slope=slope, intercept=intercept)


def filter_urls(
    pages: DataFrame,
    rules: Sequence[Rule],
    classifier: UrlClassifier | None = None,
    threshold: float = 0.5,
) -> DataFrame:
    """Return ``page_id``, ``host``, ``path``, ``rule``, ``verdict``, ``ratio`` and ``block_probability`` per row.

    If no rule matches, a URL is blocked only when its probability is strictly greater than ``threshold``.
    If ``classifier`` is omitted, one is trained on the URLs labelled by the rules. Null and malformed URLs
    have an empty host and path and are scored as usual. Null and duplicate ids are preserved.
    """
    rule_results_df = apply_rules(pages, rules)
    classifier = classifier or train_classifier(rule_results_df)
    probability = classifier.probability(F.col("ratio"))
    verdict = F.coalesce(
        "verdict", F.when(probability > threshold, BLOCK).otherwise(ALLOW)
    )
    scored_df = rule_results_df.withColumn(
        "ratio", classifier.ratio(F.col("url"))
    ).drop("url")
    return scored_df.withColumns({"verdict": verdict, "block_probability": probability})


def fit_platt_scaling(
    ratios: np.ndarray, labels: np.ndarray, counts: np.ndarray
) -> tuple[float, float]:
    """Return the slope and intercept of a logistic fit. Label smoothing keeps them finite on separable data.

    Each step minimises the Jaakkola-Jordan quadratic bound, so unlike a Newton step it cannot overshoot.
    """
    num_positives = counts @ labels
    num_negatives = counts @ (1 - labels)
    targets = np.where(
        labels, (num_positives + 1) / (num_positives + 2), 1 / (num_negatives + 2)
    )
    features = np.stack([ratios, np.ones(len(ratios))])
    coefficients = np.zeros(2)
    for _ in range(CALIBRATION_STEPS):
        abs_logits = np.maximum(np.abs(coefficients @ features), 1e-6)
        curvature = (
            features * counts * np.tanh(abs_logits / 2) / (2 * abs_logits)
        ) @ features.T
        coefficients = np.linalg.lstsq(
            curvature, features @ (counts * (targets - 0.5))
        )[0]
    return float(coefficients[0]), float(coefficients[1])


def _lower_ascii(text: Column) -> Column:
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)
