"""Test the language model against a reference implementation and the quality filter against held-out labels."""

import math
from collections import Counter, defaultdict
from itertools import product
from pathlib import Path
from urllib.parse import urlparse

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from lodgestar import session
from lodgestar.llm import kneser_ney, quality, token_blocks, vocabulary
from lodgestar.llm.quality import (
    assess_quality,
    filter_by_perplexity,
    select_trusted_documents,
)
from lodgestar.llm.vocabulary import BEGIN, CLASS_MASK, END, RESERVED_IDS, STUTTER
from tests.llm.support import create_corpus_df, make_edge_case_rows, generate_text
from tests.support import get_data_dir, create_df, read_rows, collect_sorted_rows

LABELLED_SCHEMA = "doc_id long, text string, lang string"
TRUSTED_DOCUMENTS = [
    (seed, generate_text(name, 200, seed))
    for name in ("north", "south")
    for seed in range(200, 230)
]


class ReferenceKneserNeyModel:
    """Recursive, dictionary-based implementation of interpolated modified Kneser-Ney smoothing."""

    def __init__(self, documents, order):
        self.order = order
        self.words = {token for ids in documents for token in ids} - {STUTTER}
        self.id_count = RESERVED_IDS + len(self.words)
        counts = defaultdict(Counter)
        for ids in documents:
            for gram in self.grams([token for token in ids if token != STUTTER]):
                counts[len(gram)][gram] += 1
        for length in range(order, 1, -1):
            counts[length - 1].update(gram[1:] for gram in counts[length])
        counts[1].update(
            [(token & CLASS_MASK,) for token in self.words if counts[1][token,] == 1]
        )
        self.followers = defaultdict(dict)
        self.discounts = {}
        self.totals, self.spared = Counter(), Counter()
        for length, ngram_counts in counts.items():
            counts_of_counts = Counter(ngram_counts.values())
            self.discounts[length] = (
                0,
                *kneser_ney.discounts(
                    *(counts_of_counts[freq] for freq in (1, 2, 3, 4))
                ),
            )
            for gram, count in ngram_counts.items():
                self.followers[gram[:-1]][gram[-1]] = count
                self.totals[gram[:-1]] += count
                self.spared[gram[:-1]] += self.discounts[length][min(count, 3)]

    def grams(self, ids):
        padded = (BEGIN, *ids, END)
        return [
            padded[max(end - self.order, 0) : end] for end in range(2, len(padded) + 1)
        ]

    def probability(self, gram):
        if not gram:
            return 1 / (self.id_count - 2)
        next_token_counts = self.followers[gram[:-1]]
        backoff_prob = self.probability(gram[1:])
        if not next_token_counts:
            return backoff_prob
        discounts = self.discounts[len(gram)]
        count = next_token_counts.get(gram[-1], 0)
        return (
            count - discounts[min(count, 3)] + self.spared[gram[:-1]] * backoff_prob
        ) / self.totals[gram[:-1]]


def encode_texts(texts, known_ids=None):
    """Encode texts as token IDs. If ``known_ids`` is given, map any other ID to its token class."""
    documents = [
        ids.tolist()
        for batch in vocabulary.encode(pa.array(texts, pa.string()))
        for ids in batch
    ]
    return [
        [
            token if known_ids is None or token in known_ids else token & CLASS_MASK
            for token in ids
        ]
        for ids in documents
    ]


@pytest.fixture(scope="module")
def model(spark):
    return kneser_ney.train(create_corpus_df(spark, TRUSTED_DOCUMENTS))


def test_discounts_are_computed_from_counts_of_counts():
    assert kneser_ney.discounts(100, 50, 30, 20) == pytest.approx((0.5, 1.1, 5 / 3))
    assert (
        kneser_ney.discounts(9, 0, 1, 1)
        == kneser_ney.discounts(9, 1, 9, 1)
        == kneser_ney.FALLBACK_DISCOUNTS
    )


def test_out_of_vocabulary_tokens_map_to_shape_classes():
    [[the, comma]] = encode_texts(["the ,"])
    word = vocabulary.OTHER_WORD
    symbols = vocabulary.OTHER_SYMBOLS
    assert encode_texts(
        ["The café,THE 42 b2b ###", "the the the the", "the", "“漢字”", None],
        {the, comma},
    ) == [
        [
            the,
            word,
            comma,
            vocabulary.OTHER_CAPITALS,
            vocabulary.OTHER_NUMBER,
            vocabulary.OTHER_MIXED,
            symbols,
        ],
        [the, the, STUTTER, STUTTER],
        [the],
        [symbols, word, word, symbols],
        [],
    ]


def test_multi_pass_scoring_splits_input_without_changing_scores(
    spark, model, monkeypatch
):
    docs_df = create_corpus_df(spark, make_edge_case_rows() + TRUSTED_DOCUMENTS[:20])
    batch_sizes = []
    original_scored = kneser_ney._scored
    expected = collect_sorted_rows(kneser_ney.compute_perplexities(docs_df, model))
    monkeypatch.setattr(kneser_ney, "SHARD_NGRAMS", 1000)
    monkeypatch.setattr(
        kneser_ney,
        "_scored",
        lambda df, *args: batch_sizes.append(df.count()) or original_scored(df, *args),
    )
    assert (
        collect_sorted_rows(
            kneser_ney.compute_perplexities(
                docs_df, kneser_ney.train(create_corpus_df(spark, TRUSTED_DOCUMENTS))
            )
        )
        == expected
    )
    assert len(batch_sizes) == kneser_ney.PASSES and max(batch_sizes) < sum(
        batch_sizes
    ) == len(expected)


def test_training_disk_usage_per_ngram_is_bounded(spark, monkeypatch):
    texts = [
        generate_text(lang, 2000, seed)
        for lang in ("north", "south")
        for seed in range(40)
    ]
    ngrams = {
        tuple(ids[start : start + size])
        for ids in encode_texts(texts)
        for size in (2, 3)
        for start in range(len(ids))
    }
    files = []
    disk_usage = []
    original_spool = session._spool

    def spool_spy(created, df):
        spooled_df = original_spool(created, df)
        files.extend(Path(urlparse(uri).path) for uri in spooled_df.inputFiles())
        disk_usage.append(sum(file.stat().st_size for file in files if file.exists()))
        return spooled_df

    monkeypatch.setattr(session, "_spool", spool_spy)
    kneser_ney.train(create_corpus_df(spark, enumerate(texts)))
    assert max(disk_usage) / len(ngrams) < 10
    assert sum(file.stat().st_size for file in files if file.exists()) / len(ngrams) < 5


def test_vocabulary_sharding_does_not_change_scores(
    spark, model, at_scale, monkeypatch
):
    docs_df = create_corpus_df(spark, make_edge_case_rows())
    expected = collect_sorted_rows(kneser_ney.compute_perplexities(docs_df, model))
    monkeypatch.setattr(token_blocks, "WORDS_PER_TASK", 200)
    sharded_model = kneser_ney.train(create_corpus_df(spark, TRUSTED_DOCUMENTS))
    assert (
        collect_sorted_rows(
            kneser_ney.compute_perplexities(docs_df, sharded_model, block_bytes=2000)
        )
        == expected
    )


def test_multi_pass_sketching_finds_same_near_duplicates(spark, at_scale, monkeypatch):
    # Each synthetic text has an exact duplicate and a near-duplicate with one extra word.
    texts = [
        generate_text("north", 300, seed) + suffix
        for seed in range(20)
        for suffix in ("", "", " more")
    ]
    docs_df = create_corpus_df(
        spark,
        [
            (0, text, "north")
            for text in [*texts, generate_text("north", 300, 99), None]
        ],
        LABELLED_SCHEMA,
    )
    expected = set(quality._find_near_duplicates(docs_df, F.col("lang")).collect())
    monkeypatch.setattr(quality, "is_catalog_sized", lambda df: False)
    assert (
        set(quality._find_near_duplicates(docs_df, F.col("lang")).collect()) == expected
    )
    assert len(expected) == 20


@pytest.mark.parametrize("order", [1, 3, 5])
def test_sharded_perplexities_match_reference_model(
    spark, at_scale, monkeypatch, order
):
    monkeypatch.setattr(kneser_ney, "BLOCKS_PER_TASK", 1)
    monkeypatch.setattr(kneser_ney, "SHARD_NGRAMS", 1000 * order)
    training_rows = [*TRUSTED_DOCUMENTS, (0, None), (1, "ma ma ma ma ri")]
    trained_model = kneser_ney.train(create_corpus_df(spark, training_rows), order)
    reference_model = ReferenceKneserNeyModel(
        encode_texts([text for _, text in training_rows]), order
    )
    words = reference_model.words
    assert trained_model.words == len(words) and trained_model.shards > 1
    context = reference_model.grams(encode_texts([TRUSTED_DOCUMENTS[0][1]])[0])[9][:-1]
    candidate_tokens = [*range(END, RESERVED_IDS), *words]
    assert sum(
        reference_model.probability((*context, token)) for token in candidate_tokens
    ) == pytest.approx(1)

    rows = make_edge_case_rows() + TRUSTED_DOCUMENTS[:2]
    expected = []
    for (doc_id, _), ids in zip(rows, encode_texts([text for _, text in rows], words)):
        ngram_counts = Counter(reference_model.grams(ids))
        neg_log_likelihood = -sum(
            count * math.log(reference_model.probability(gram))
            for gram, count in ngram_counts.items()
        )
        neg_log_likelihood += math.log1p(len(words)) * sum(
            token not in words for token in ids
        )
        expected.append(
            (str(doc_id), len(ids), math.exp(neg_log_likelihood / (len(ids) + 1)))
        )
    scored = kneser_ney.compute_perplexities(
        create_corpus_df(spark, rows), trained_model, block_bytes=50_000
    ).collect()
    actual = sorted((str(row.doc_id), row.n_tokens, row.perplexity) for row in scored)
    assert actual == [
        (*row[:2], pytest.approx(row[2], rel=3e-3)) for row in sorted(expected)
    ]


def test_distinguishes_rare_words_from_gibberish_in_large_vocabulary(spark, at_scale):
    # Build a synthetic vocabulary.
    words = ["".join(letters) for letters in product("abcdefghijk", repeat=4)]
    common = words[:10_000]
    rare = words[10_000:10_100]
    unseen = words[10_100:10_200]
    trained_model = kneser_ney.train(
        create_corpus_df(
            spark, enumerate(map(" ".join, [common, common, common, rare]))
        )
    )
    docs_df = create_corpus_df(
        spark, enumerate(map(" ".join, [rare, rare[::-1], unseen]))
    )
    rare_ppl, reversed_ppl, unseen_ppl = (
        row.perplexity
        for row in sorted(
            kneser_ney.compute_perplexities(docs_df, trained_model).collect()
        )
    )
    assert 100 * rare_ppl < min(reversed_ppl, unseen_ppl)


def test_filter_drops_junk_and_keeps_clean_text_despite_many_duplicates(spark, model):
    clean = [
        (seed, generate_text(lang, 4 + 3 * seed, seed), lang)
        for seed in range(30)
        for lang in ("north", "south")
    ]
    # These texts are deliberately corrupted for the test.
    words = generate_text("north", 150, 99).split()
    junk = [" | ".join(words), "!! ".join(words).upper(), "sk " * 150, None, ""]
    duplicates = [(500, TRUSTED_DOCUMENTS[0][1], "north")] * 200
    rows = [
        *clean,
        *duplicates,
        (None, clean[9][1], None),
        *((-1, text, "north") for text in junk),
        (-1, "", "void"),
    ]
    docs_df = create_corpus_df(
        spark,
        [*rows, (-1, junk[0] + " |", None), (-1, junk[1] + "!!", "rare")],
        LABELLED_SCHEMA,
    )
    assert collect_sorted_rows(
        filter_by_perplexity(docs_df, model)
    ) == collect_sorted_rows(docs_df.filter("doc_id IS DISTINCT FROM -1"))


def test_many_near_duplicates_do_not_skew_perplexity_cutoffs(spark, model):
    clean = [
        (seed, generate_text(lang, 120, seed), lang)
        for seed in range(20)
        for lang in ("north", "south")
    ]
    # Synthetic texts: a low-perplexity repeated phrase and corrupted prose.
    repetitive = "sk ald sk sk ul " * 40
    junk = " | ".join(generate_text("south", 150, 99).split())
    repetitive_rows = [(100 + i, f"{repetitive} {i}", "north") for i in range(300)]
    junk_rows = [(-1, f"{junk} {i}", "south") for i in range(300)]
    scored = assess_quality(
        create_corpus_df(spark, clean + repetitive_rows + junk_rows, LABELLED_SCHEMA),
        model,
        tolerance=2,
    ).collect()
    assert len(scored) == 640
    assert [row.kept for row in scored] == [row.doc_id != -1 for row in scored]
    for lang in ("north", "south"):
        buckets = Counter(
            row.bucket for row in scored if row.lang == lang and 0 <= row.doc_id < 100
        )
        assert min(buckets[bucket] for bucket in ("head", "middle", "tail")) >= 5


def test_quantiles_include_overlapping_texts_but_exclude_near_duplicates(
    spark, model, at_scale
):
    passage = generate_text("north", 150, 77)
    # Synthetic texts: a shared passage followed by an increasing number of foreign words.
    rows = [
        (seed, f"{passage} {generate_text('east', 40 + 3 * seed, seed)}", "north")
        for seed in range(41)
    ]
    near_duplicates = [
        (-1, rows[0][1] + " " * spaces, "north") for spaces in range(1, 100)
    ]
    scored = assess_quality(
        create_corpus_df(spark, rows + near_duplicates, LABELLED_SCHEMA),
        model,
        tolerance=1,
        token_noise=0,
    ).collect()
    distinct_rows = [row for row in scored if row.doc_id >= 0]
    assert scored[0].cutoff == pytest.approx(
        np.median([row.perplexity for row in distinct_rows]), rel=0.005
    )
    assert sorted(Counter(row.bucket for row in distinct_rows).values()) == [13, 14, 14]


def test_quantile_cutoffs_are_computed_per_language(spark, model):
    rows = [
        (seed, generate_text(lang, 80, seed), lang)
        for seed in range(30)
        for lang in ("north", "east")
    ]
    scored = assess_quality(
        create_corpus_df(spark, rows, LABELLED_SCHEMA),
        model,
        0.8,
        tolerance=1,
        token_noise=0,
    ).collect()
    for lang in ("north", "east"):
        lang_rows = sorted(
            (row for row in scored if row.lang == lang), key=lambda row: row.perplexity
        )
        assert lang_rows[0].cutoff == pytest.approx(
            np.quantile([row.perplexity for row in lang_rows], 0.8), rel=0.01
        )
        assert [row.kept for row in lang_rows] == [
            row.perplexity <= row.cutoff for row in lang_rows
        ]
        assert [lang_rows[index].bucket for index in (0, 9, 12, 19, 22, 29)] == 2 * [
            "head"
        ] + 2 * ["middle"] + 2 * ["tail"]


def test_untrained_model_keeps_all_documents_with_tokens(spark):
    untrained_model = kneser_ney.train(create_corpus_df(spark, []))
    docs_df = create_corpus_df(
        spark,
        [(1, "some text", "x"), (2, "### ###", "x"), (3, None, "x")],
        LABELLED_SCHEMA,
    )
    assert collect_sorted_rows(
        assess_quality(docs_df, untrained_model).select("doc_id", "kept")
    ) == [(1, True), (2, True), (3, False)]
    assert filter_by_perplexity(
        create_corpus_df(spark, [], LABELLED_SCHEMA), untrained_model
    ).isEmpty()


def test_only_documents_without_a_bad_label_are_trusted(spark):
    labels = [
        (1, 1, 0),
        (1, 1, 0),
        (2, 1, None),
        (3, 1, 1),
        (4, None, 0),
        (5, 1, 0),
        (5, 0, 0),
        (None, 1, 0),
    ]
    docs_df = create_corpus_df(
        spark, [(doc_id, "text") for doc_id in (None, 1, 2, 3, 4, 5, 6)]
    )
    trusted_df = select_trusted_documents(
        docs_df, create_df(spark, "doc_id long, quality int, toxic int", labels)
    )
    assert collect_sorted_rows(trusted_df.select("doc_id")) == [(1,), (2,)]


def test_predicts_held_out_quality_labels(spark, at_scale):
    data_dir = get_data_dir("sf0.01")
    docs_df, labels_df = (
        spark.read.parquet(f"{data_dir}/{name}.parquet")
        for name in ("documents", "labels")
    )
    trained_model = kneser_ney.train(
        select_trusted_documents(docs_df, labels_df.filter(F.col("doc_id") % 2 == 0))
    )
    predictions = dict(
        assess_quality(docs_df, trained_model).select("doc_id", "kept").collect()
    )
    held_out = [row for row in read_rows(data_dir, "labels") if row["doc_id"] % 2]
    assert (
        np.mean([predictions[row["doc_id"]] for row in held_out if row["quality"]])
        >= 0.99
    )
    assert (
        np.mean([predictions[row["doc_id"]] for row in held_out if not row["quality"]])
        <= 0.15
    )
