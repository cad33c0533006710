"""Tests for histogram-based top-k selection against a brute-force sort of all scores."""

import math
import random

import pytest

from lodgestar.llm.top_k import quantize, top_k
from tests.llm.support import create_corpus_df, in_order
from tests.support import collect_sorted_rows

VECTOR_SCHEMA = "vec_id long, vector array<long>"


def brute_force_top_k(queries, candidates, k):
    for query_id, query in queries:
        scores = [
            (-sum(a * b for a, b in zip(query, vector)), vec_id)
            for vec_id, vector in candidates
            if vec_id != query_id
        ]
        yield from (
            (query_id, rank, vec_id, -score)
            for rank, (score, vec_id) in enumerate(sorted(scores)[:k], 1)
        )


@pytest.mark.parametrize(
    "magnitude", [1, 1000, 2**29], ids=["mostly ties", "ordinary", "beyond doubles"]
)
def test_top_k_matches_brute_force_across_tiles(spark, at_scale, magnitude):
    rng = random.Random(magnitude)
    rows = [
        (vec_id, [rng.randint(-magnitude, magnitude) for _ in range(4)])
        for vec_id in range(-20, 180)
    ]
    rows += [(vec_id, [magnitude] * 4) for vec_id in range(300, 200, -1)]
    rows += [
        (400, []),
        (410, [1, 2]),
        (420, [0, 0, 0, 0, 5]),
        rows[30],
        (rows[31][0], [magnitude] * 4),
    ]
    queries = [row for row in rows if row[0] % 10 == 0]
    result_df = top_k(
        create_corpus_df(spark, queries, VECTOR_SCHEMA),
        create_corpus_df(spark, rows, VECTOR_SCHEMA),
        7,
        tile_components=150,
    )
    assert in_order(result_df.collect()) == in_order(
        brute_force_top_k(queries, rows, 7)
    )


@pytest.mark.parametrize(
    "rows",
    [[], [(1, [3])], [(1, [0]), (2, [0])], [(1, [3]), (2, [-2]), (3, [-5])]],
    ids=len,
)
def test_top_k_returns_all_candidates_when_fewer_than_k(spark, rows):
    vectors_df = create_corpus_df(spark, rows, VECTOR_SCHEMA)
    assert in_order(top_k(vectors_df, vectors_df, 10).collect()) == in_order(
        brute_force_top_k(rows, rows, 10)
    )


def test_quantize_floors_values_and_drops_invalid_vectors(spark):
    invalid_vectors = [None, [1.0, None], [math.nan], [math.inf], [-math.inf]]
    rows = [
        (1, [0.5, -0.0001, 0.0009]),
        (2, []),
        (None, [1.0]),
        *enumerate(invalid_vectors, 3),
    ]
    vectors_df = quantize(
        create_corpus_df(spark, rows, "id int, values array<float>"),
        "id",
        "values",
        1024,
    )
    assert collect_sorted_rows(vectors_df) == [(1, [512, -1, 0]), (2, [])]


def test_top_k_raises_when_scores_could_overflow(spark):
    vectors_df = create_corpus_df(spark, [(1, [2**40]), (2, [2**40])], VECTOR_SCHEMA)
    with pytest.raises(OverflowError):
        top_k(vectors_df, vectors_df, 1)
