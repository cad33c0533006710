"""Tests for URL rule matching, Markov model likelihoods and held-out classifier accuracy. All URLs are synthetic."""

import math
import random
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest

from lodgestar.llm import markov
from lodgestar.llm.queries import URL_RULES
from lodgestar.llm.urls import (
    ALLOW,
    BLOCK,
    Rule,
    filter_urls,
    fit_platt_scaling,
    train_classifier,
)
from tests.llm.support import create_corpus_df, in_order
from tests.support import create_df, collect_sorted_rows

PAGE_SCHEMA = "page_id long, url string"


def generate_labelled_urls(count, seed):
    rng = random.Random(seed)
    words = {
        ALLOW: "library garden recipe history school".split(),
        BLOCK: "casino pills bonus xxx win".split(),
    }
    for verdict in rng.choices([ALLOW, BLOCK], k=count):
        host, page = ("-".join(rng.sample(words[verdict], 2)) for _ in range(2))
        yield f"https://{host}.test/{page}/{rng.randrange(10**5)}", verdict


def test_longest_matching_rule_takes_precedence(spark):
    cases = {
        "http://a.net/x?y": ("a.net", "/x", "net/", BLOCK),
        "https://WWW.Example.NET/en/Page#top": (
            "www.example.net",
            "/en/Page",
            "example.net/en/",
            ALLOW,
        ),
        "https://badexample.net/en/": ("badexample.net", "/en/", "net/", BLOCK),
        "x://example.com/de/a://b\n/c": (
            "example.com",
            "/de/a://b\n/c",
            "example.com/de/",
            BLOCK,
        ),
        "://org/fr/": ("org", "/fr/", "org/fr/", ALLOW),
        "http://É.org/FR/": ("É.org", "/FR/", None, None),
        "http://a.net?q=/": ("a.net", "", None, None),
        "http://a.net:80/": ("a.net:80", "/", None, None),
        "http://planet/" + "x" * 100_000: ("planet", "/" + "x" * 100_000, None, None),
        "a.net/": ("", "", None, None),
        "": ("", "", None, None),
        None: ("", "", None, None),
    }
    classified_rows = filter_urls(
        create_corpus_df(spark, 2 * [(None, url) for url in cases], PAGE_SCHEMA),
        URL_RULES,
    ).collect()
    actual = [
        (row.host, row.path, row.rule, row.rule and row.verdict)
        for row in classified_rows
    ]
    assert in_order(actual) == in_order(2 * list(cases.values()))
    assert all(
        row.rule or row.verdict == (BLOCK if row.block_probability > 0.5 else ALLOW)
        for row in classified_rows
    )


def test_likelihoods_match_witten_bell_recursion(spark):
    training_urls = [url for url, _ in generate_labelled_urls(40, 1)]
    model = markov.train(
        create_df(spark, "url string", [(url,) for url in training_urls]).repartition(
            3
        ),
        order=3,
    )

    def get_transitions(url):
        symbols = [None] * 3 + list((url or "").encode()) + [None]
        return [(tuple(symbols[i - 3 : i]), symbols[i]) for i in range(3, len(symbols))]

    transition_counts = defaultdict(Counter)
    for context, symbol in (
        transition for url in training_urls for transition in get_transitions(url)
    ):
        for start in range(4):
            transition_counts[context[start:]][symbol] += 1

    def compute_probability(context, symbol):
        lower_order_prob = (
            compute_probability(context[1:], symbol) if context else 1 / 257
        )
        counts = transition_counts[context]
        if counts.total() < markov.MIN_CONTEXT_COUNT:
            return lower_order_prob
        return (counts[symbol] + len(counts) * lower_order_prob) / (
            counts.total() + len(counts)
        )

    test_urls = [training_urls[0], "https://casino.test/é", "", None]
    expected = [
        np.mean(
            [
                math.log(compute_probability(*transition))
                for transition in get_transitions(url)
            ]
        )
        for url in test_urls
    ]
    assert model.mean_log_likelihoods(pa.array(test_urls)).tolist() == pytest.approx(
        expected
    )


def test_context_tree_is_pruned_to_max_contexts(spark):
    model = markov.train(
        create_df(
            spark, "url string", [(url,) for url, _ in generate_labelled_urls(200, 1)]
        ),
        max_contexts=99,
    )
    contexts = set((model.transitions // markov.BASE).tolist())
    assert len(contexts) == 99
    assert all(
        context % markov.BASE**length in contexts
        for context in contexts
        for length in range(6)
    )


def test_classifier_labels_held_out_urls_correctly(spark):
    examples = [
        *generate_labelled_urls(600, 2),
        (None, BLOCK),
        ("https://unlabelled.test/", None),
    ]
    classifier = train_classifier(
        create_df(spark, "url string, verdict string", examples)
    )
    held_out = list(generate_labelled_urls(200, 3))
    classified_rows = filter_urls(
        create_corpus_df(spark, enumerate(url for url, _ in held_out), PAGE_SCHEMA),
        [],
        classifier,
    ).collect()
    assert all(row.verdict == held_out[row.page_id][1] for row in classified_rows)
    assert (
        np.mean(
            [
                abs(row.block_probability - (row.verdict == BLOCK))
                for row in classified_rows
            ]
        )
        < 0.05
    )


def test_platt_scaling_recovers_known_coefficients():
    ratios = np.linspace(-3, 3, 61)
    block_probs = 1 / (1 + np.exp(-(2 * ratios - 1)))
    coefficients = fit_platt_scaling(
        np.tile(ratios, 2),
        np.repeat([1.0, 0.0], 61),
        10**5 * np.append(block_probs, 1 - block_probs),
    )
    assert coefficients == pytest.approx((2, -1), abs=0.01)


def test_only_rules_block_when_training_data_lacks_a_class(spark):
    rules = [Rule(BLOCK, "test", "/"), Rule(ALLOW, "test", "/")]
    pages_df = create_corpus_df(
        spark,
        [
            (0, "https://casino.example/"),
            *((1, url) for url, _ in generate_labelled_urls(30, 4)),
        ],
        PAGE_SCHEMA,
    )
    assert collect_sorted_rows(
        filter_urls(pages_df, rules).select("page_id", "verdict").distinct()
    ) == [(0, ALLOW), (1, BLOCK)]
    assert filter_urls(create_corpus_df(spark, [], PAGE_SCHEMA), rules).isEmpty()
