"""Test bottom-k sketch estimates against exact shingle sets."""

from itertools import product

import pytest
from pyspark.sql import functions as F

from lodgestar.llm import fingerprints
from tests.llm.support import (
    create_corpus_df,
    in_order,
    jaccard,
    make_edge_case_rows,
    generate_text,
    shingles,
)
from tests.support import create_df, collect_sorted_rows

WORDS = generate_text("north", 6000, 1).split()


def span(start, end):
    return " ".join(WORDS[start:end])


def compute_similarity_estimates(spark, pairs, k):
    left_sketch, right_sketch = (
        fingerprints.sketch(F.col(name), k) for name in ("one", "other")
    )
    sketches = create_df(spark, "one string, other string", pairs).select(
        "*", left_sketch.alias("a"), right_sketch.alias("b")
    )
    a, b = F.col("a"), F.col("b")
    similarities = fingerprints.estimate_jaccard(
        a, b, k
    ), fingerprints.estimate_containment(a, b, k)
    estimates = sketches.select(
        "one", "other", *similarities, fingerprints.estimate_distinct_shingles(a, k)
    )
    return {row[:2]: row[2:] for row in estimates.collect()}


def test_estimates_are_exact_for_short_texts(spark):
    texts = [span(0, 60), span(20, 90), span(0, 60).upper(), span(0, 3), span(0, 2)]
    for (left, right), estimates in compute_similarity_estimates(
        spark, product(texts, texts), 128
    ).items():
        a, b = shingles(left, 5), shingles(right, 5)
        assert estimates == pytest.approx((jaccard(a, b), len(a & b) / len(a), len(a)))


def test_estimates_are_close_for_long_texts(spark):
    texts = [span(0, 6000), span(0, 3000), span(2000, 5000), span(4000, 6000)]
    for (left, right), (*similarities, shingle_count) in compute_similarity_estimates(
        spark, product(texts, texts), 512
    ).items():
        a, b = shingles(left, 5), shingles(right, 5)
        assert similarities == pytest.approx(
            [jaccard(a, b), len(a & b) / len(a)], abs=0.08
        )
        assert shingle_count == pytest.approx(len(a), rel=0.15)


def test_estimates_handle_empty_texts_and_insufficient_samples(spark):
    assert compute_similarity_estimates(
        spark, [(None, " "), ("", "word"), ("word", None), ("word", span(0, 6000))], 4
    ) == {
        (None, " "): (1.0, 1.0, 0.0),
        ("", "word"): (0.0, 1.0, 0.0),
        ("word", None): (0.0, 0.0, 1.0),
        ("word", span(0, 6000)): (0.0, None, 1.0),
    }


def test_merged_sketches_of_overlapping_chunks_match_full_text_sketch(spark):
    chunks = [(1, span(start, start + 104)) for start in range(0, 5900, 100)] + [
        (1, span(5900, 6000))
    ]
    edge_case_rows = [(None, "few words"), (3, None)]
    sketches = fingerprints.fingerprint_documents(
        create_corpus_df(spark, chunks + 2 * edge_case_rows)
    )
    merged = fingerprints.merge_sketches_by_key(sketches, ["doc_id"])
    expected = fingerprints.fingerprint_documents(
        create_corpus_df(spark, [(1, span(0, 6000)), *edge_case_rows])
    )
    assert collect_sorted_rows(merged) == collect_sorted_rows(
        expected.drop("n_shingles")
    )


def test_every_row_gets_a_sketch_that_round_trips_through_hex(spark):
    sketches = fingerprints.fingerprint_documents(
        create_corpus_df(spark, make_edge_case_rows())
    )
    rows = sketches.withColumn(
        "back",
        fingerprints.sketch_from_hex(fingerprints.sketch_to_hex(F.col("sketch"))),
    ).collect()
    expected = [
        (doc_id, min(len(shingles(text, 5)), fingerprints.SKETCH_SIZE))
        for doc_id, text in make_edge_case_rows()
    ]
    assert in_order((row.doc_id, len(row.sketch)) for row in rows) == in_order(expected)
    assert all(row.back == row.sketch == sorted(row.sketch) for row in rows)
    assert fingerprints.fingerprint_documents(create_corpus_df(spark, [])).isEmpty()
