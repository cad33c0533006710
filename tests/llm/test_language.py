"""Test language identification against a reference implementation and on held-out documents."""

import unicodedata
import zlib
from collections import Counter

import pytest

from lodgestar.llm import language, queries
from lodgestar.llm.language import (
    identify_languages,
    filter_by_language,
    learn_profiles,
)
from tests.llm.support import (
    SYLLABLES,
    create_corpus_df,
    make_edge_case_rows,
    generate_text,
)
from tests.support import assert_same_rows, read_rows, collect_sorted_rows

LABELLED_SCHEMA = "doc_id long, text string, lang string"
EXAMPLES = [
    (seed, generate_text(lang, 300, seed), lang)
    for lang in SYLLABLES
    for seed in range(100, 104)
]


def get_top_ngrams(texts, limit):
    counts = Counter()
    for text in texts:
        normalized = unicodedata.normalize("NFC", text.lower())
        for word in "".join(
            c if unicodedata.category(c)[0] in "LM" else " " for c in normalized
        ).split():
            counts.update(
                f" {word} "[start : start + n]
                for n in (1, 2, 3, 4)
                for start in range(len(word) + 3 - n)
            )
    del counts[" "]
    return sorted(counts, key=lambda ngram: (-counts[ngram], len(ngram), ngram))[:limit]


def nearest(text, profiles, profile_size):
    if not any(map(str.isalpha, text or "")):
        return "und", 0.0, 0.0
    doc_ngrams = get_top_ngrams([text], min(profile_size, language.DOCUMENT_NGRAMS))
    scores = {}
    for lang, ngrams in sorted(profiles.items()):
        distances = (
            abs(ngrams.index(ngram) - rank) if ngram in ngrams else profile_size
            for rank, ngram in enumerate(doc_ngrams)
        )
        scores[lang] = 1 - sum(distances) / (len(doc_ngrams) * profile_size)
    second_best, best = sorted(scores.values())[-2:]
    return max(scores, key=scores.get), best, best - second_best


@pytest.fixture(scope="module")
def profiles(spark):
    invalid_examples = [(1, "zzz zzz", None), (2, None, "north"), (3, "123", "digits")]
    return learn_profiles(
        create_corpus_df(spark, EXAMPLES + invalid_examples, LABELLED_SCHEMA), size=450
    )


def test_scores_match_reference_out_of_place_measure(spark, profiles):
    reference_profiles = {
        lang: get_top_ngrams([row[1] for row in EXAMPLES if row[2] == lang], 450)
        for lang in SYLLABLES
    }
    expected = [
        (doc_id, *nearest(text, reference_profiles, 450))
        for doc_id, text in make_edge_case_rows()
    ]
    assert profiles.languages == sorted(SYLLABLES)
    assert_same_rows(
        collect_sorted_rows(
            identify_languages(create_corpus_df(spark, make_edge_case_rows()), profiles)
        ),
        expected,
    )


def test_long_text_is_scored_in_full_regardless_of_chunk_size(profiles, monkeypatch):
    text = f"{generate_text('south', 500, 1)} {generate_text('east', 5000, 2)}"
    expected = profiles.nearest(text)
    monkeypatch.setattr(language, "PART_SYMBOLS", 97)
    assert profiles.nearest(text) == expected and expected[0] == "east"


def test_filter_selects_requested_languages_and_preserves_columns(spark, profiles):
    texts = [
        generate_text("north", 60, 1),
        generate_text("south", 60, 2),
        "ελληνικά γράμματα",
        "12 34",
        None,
    ]
    docs = create_corpus_df(spark, enumerate(texts))
    assert collect_sorted_rows(
        filter_by_language(docs, profiles)
    ) == collect_sorted_rows(docs.filter("doc_id < 2"))
    assert collect_sorted_rows(
        filter_by_language(docs, profiles, ["south"])
    ) == collect_sorted_rows(docs.filter("doc_id = 1"))


def test_ties_break_alphabetically_and_are_filtered_out(spark):
    identical_profiles = learn_profiles(
        create_corpus_df(
            spark, [(1, "same words", "b"), (2, "same words", "a")], LABELLED_SCHEMA
        )
    )
    assert identical_profiles.nearest("same words") == ("a", 1.0, 0.0)
    assert filter_by_language(
        create_corpus_df(spark, [(1, "same words")]), identical_profiles
    ).isEmpty()


def test_handles_empty_tables(spark, profiles):
    empty_profiles = learn_profiles(create_corpus_df(spark, [], LABELLED_SCHEMA))
    assert collect_sorted_rows(
        identify_languages(create_corpus_df(spark, [(1, "text")]), empty_profiles)
    ) == [(1, "und", 0.0, 0.0)]
    assert identify_languages(create_corpus_df(spark, []), profiles).isEmpty()


def test_held_out_accuracy(spark, sample_dir):
    labels = {row["doc_id"]: row["lang"] for row in read_rows(sample_dir, "documents")}
    predictions = queries.language_id(spark, sample_dir).collect()
    held_out = [row for row in predictions if row.held_out]
    assert {row.doc_id for row in held_out} == {
        doc_id for doc_id in labels if zlib.crc32(b"%d" % doc_id) % 4 == 2
    }
    assert sum(row.lang_pred == labels[row.doc_id] for row in held_out) >= 0.97 * len(
        held_out
    )
    assert len(predictions) == len(labels) and all(
        0 <= row.score <= 1 for row in predictions
    )
