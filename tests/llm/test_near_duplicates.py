"""Test near-duplicate grouping against a brute-force pairwise comparison."""

import random
from itertools import combinations

import pytest

from lodgestar.llm import near_duplicates
from lodgestar.llm.minhash import MinHashSimilarity
from lodgestar.llm.near_duplicates import (
    drop_near_duplicates,
    find_near_duplicate_groups,
)
from tests.llm.support import (
    create_corpus_df,
    in_order,
    make_edge_case_rows,
    generate_text,
    shingles,
)
from tests.support import collect_sorted_rows


def brute_force_groups(rows, width):
    shingle_sets = [shingles(text, width) for _, text in rows]
    groups = [{index} for index in range(len(rows))]
    for i, j in combinations(range(len(rows)), 2):
        if shingle_sets[i] and 5 * len(shingle_sets[i] & shingle_sets[j]) >= 4 * len(
            shingle_sets[i] | shingle_sets[j]
        ):
            merged = groups[i] | groups[j]
            for index in merged:
                groups[index] = merged
    for (doc_id, _), doc_shingles, group in zip(rows, shingle_sets, groups):
        component_id = min({rows[index][0] for index in group} - {None}, default=None)
        yield doc_id, len(doc_shingles), component_id, component_id == doc_id


def apply_random_edits(text, num_edits, seed):
    rng, words = random.Random(seed), text.split()
    for index in rng.sample(range(len(words)), num_edits):
        words[index] = f"edit{rng.randrange(3)}"
    return " ".join(words)


def make_numbered_words(start, end):
    return " ".join(f"w{number}" for number in range(start, end))


def collect_duplicate_groups(spark, rows, width):
    return in_order(
        find_near_duplicate_groups(
            create_corpus_df(spark, rows), MinHashSimilarity(width)
        )
        .drop("digest")
        .collect()
    )


@pytest.mark.parametrize(
    ("width", "comparisons"),
    [(2, 1000), (5, 0)],
    ids=["word pairs", "repeated centres"],
)
def test_groups_match_brute_force_near_threshold(
    spark, at_scale, monkeypatch, width, comparisons
):
    monkeypatch.setattr(near_duplicates, "TILE_MEMBERS", 16)
    monkeypatch.setattr(near_duplicates, "LINKS_PER_TASK", 50)
    monkeypatch.setattr(near_duplicates, "COMPARISONS_PER_POSTING", comparisons)
    base = generate_text("south", 120, 1)
    boilerplate = generate_text("east", 60, 2)
    variants = [
        apply_random_edits(base, 1 + seed % (24 // width), seed) for seed in range(120)
    ]
    chain = [make_numbered_words(start, start + 100) for start in range(0, 400, 8)]
    with_boilerplate = [
        f"{boilerplate} {generate_text('north', 1 + seed % 14, seed)}"
        for seed in range(60)
    ]
    long_pair = [
        apply_random_edits(generate_text("north", 5000, 3), 60, seed) for seed in (1, 2)
    ]
    texts = [*variants, *chain, *with_boilerplate, *long_pair, *[base.upper()] * 100]
    random.Random(0).shuffle(texts)
    rows = [
        *enumerate(texts, 1000),
        *(row for row in make_edge_case_rows() if len(row[1] or "") < 50_000),
    ]
    assert collect_duplicate_groups(spark, rows, width) == in_order(
        brute_force_groups(rows, width)
    )


def test_similarity_threshold_is_inclusive(spark):
    spans = [(0, 101), (0, 81), (200, 301), (200, 280)]
    rows = list(enumerate(make_numbered_words(*span) for span in spans))
    assert collect_duplicate_groups(spark, rows, 2) == [
        (0, 100, 0, True),
        (1, 80, 0, False),
        (2, 100, 2, True),
        (3, 79, 3, True),
    ]


def test_large_group_needs_few_comparisons_per_member(spark, monkeypatch):
    pair_counts = []
    original_confirm = MinHashSimilarity.confirm

    def confirm_spy(similarity, pairs_df):
        pair_counts.append(pairs_df.count())
        return original_confirm(similarity, pairs_df)

    monkeypatch.setattr(MinHashSimilarity, "confirm", confirm_spy)
    base = generate_text("north", 200, 1)
    actual = collect_duplicate_groups(
        spark, [(doc_id, f"{base} copy{doc_id}") for doc_id in range(3000)], 5
    )
    assert {component for _, _, component, _ in actual} == {0}
    assert sum(pair_counts) < 3 * 3000


def test_keeps_one_complete_row_per_group(spark):
    text = generate_text("north", 60_000, 1)
    expected = [(1, text), (4, None), (5, None), (6, " "), (None, "no id")]
    docs_df = create_corpus_df(
        spark,
        [
            *expected,
            (1, text),
            (2, text),
            (3, apply_random_edits(text, 9, 1)),
            (None, text),
        ],
    )
    assert collect_sorted_rows(drop_near_duplicates(docs_df)) == collect_sorted_rows(
        create_corpus_df(spark, expected)
    )


def test_empty_input_returns_no_rows(spark):
    assert drop_near_duplicates(create_corpus_df(spark, [])).isEmpty()


def test_min_collisions_respects_miss_rate():
    assert MinHashSimilarity().min_collisions == 79
    assert MinHashSimilarity(threshold=1.0).min_collisions == 128
    with pytest.raises(ValueError, match="miss rate"):
        MinHashSimilarity(threshold=0.05)
