"""Language identification using rank-order profiles (Cavnar and Trenkle, 1994).

A profile lists the most frequent character n-grams of a language or document. The out-of-place distance sums
the difference between each n-gram's rank in the document and its rank in the language. An n-gram missing from
the language is penalized by the maximum profile size. N-grams have one to four characters and come from a single
lowercased, space-padded word. Frequency ties are broken by length (shortest first), then by code point.
"""

import sys
import unicodedata
from collections.abc import Collection, Iterable, Iterator, Mapping, Sequence
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lodgestar.llm.arrays import (
    lengths_to_offsets,
    find_run_starts,
    iter_text_slices,
    sum_by_key,
)
from lodgestar.llm.corpus import doc_id, repartition_if_small, text_or_empty
from lodgestar.llm.jobs import Batches, arrow_column, map_batches

UNDETERMINED = "und"
LANGUAGE_NGRAMS = 1000
DOCUMENT_NGRAMS = 400
MIN_SCORE = 0.45
MIN_MARGIN = 0.02

ORDER = 4
SYMBOL_BITS = 16
BLANK = ord(" ")
PART_SYMBOLS = 2**20
# Each language's n-grams are ranked across this many tasks before the top candidates are merged in one.
RANKING_TASKS = 32

NgramCounts = tuple[np.ndarray, np.ndarray]


class LanguageProfiles:
    """Up to ``size`` ranked n-grams per language, indexed by n-gram."""

    def __init__(self, ranked_ngrams: Mapping[str, Sequence[int]], size: int) -> None:
        self.languages = sorted(ranked_ngrams)
        self.size = size
        entries = [
            (ngram % 2**64, language_index, rank)
            for language_index, language in enumerate(self.languages)
            for rank, ngram in enumerate(ranked_ngrams[language])
        ]
        self._grams, *value_columns = (
            np.array(sorted(entries), np.uint64).reshape(-1, 3).T.copy()
        )
        self._numbers, self._ranks = (
            column.astype(np.int64) for column in value_columns
        )

    def nearest(
        self, text: str | None, document_ngrams: int = DOCUMENT_NGRAMS
    ) -> tuple[str, float, float]:
        """Return the best-matching language, its score and its margin over the runner-up."""
        if not self.languages or not any(map(str.isalpha, text or "")):
            return UNDETERMINED, 0.0, 0.0
        ngrams, counts = _merge_counts(_iter_ngram_counts(text))
        by_frequency = np.sort(-counts << 32 | np.arange(len(counts)))[
            : min(document_ngrams, self.size)
        ]
        profile = ngrams[by_frequency & 0xFFFFFFFF]

        starts, ends = (
            np.searchsorted(self._grams, profile, side) for side in ("left", "right")
        )
        doc_ranks = np.repeat(np.arange(len(profile)), ends - starts)
        match_indices = (
            np.arange(len(doc_ranks))
            + (starts - lengths_to_offsets(ends - starts)[:-1])[doc_ranks]
        )
        rank_similarity = self.size - np.abs(self._ranks[match_indices] - doc_ranks)
        totals = np.bincount(
            self._numbers[match_indices], rank_similarity, len(self.languages) + 1
        )
        second_score, best_score = np.sort(totals)[-2:] / (len(profile) * self.size)
        return self.languages[totals.argmax()], best_score, best_score - second_score


def learn_profiles(
    examples: DataFrame, size: int = LANGUAGE_NGRAMS
) -> LanguageProfiles:
    """Build profiles of each language's top ``size`` n-grams from the full ``text`` of rows with a ``lang``.

    Only the top n-grams are collected to the driver. Languages whose texts contain no letters are omitted.
    """
    labelled_df = examples.select(F.col("lang").cast("string"), text_or_empty()).filter(
        "lang IS NOT NULL"
    )
    partial_counts = map_batches(
        repartition_if_small(labelled_df),
        _count_by_language,
        "lang string, gram long, count long",
    )
    totals = partial_counts.groupBy("lang", "gram").agg(F.sum("count").alias("count"))
    entries = totals.selectExpr(
        "lang", "struct(-count AS rarity, gram < 0 AS top_bit, gram) AS entry"
    )
    salted_window = Window.partitionBy(
        "lang", F.pmod(F.hash("entry.gram"), RANKING_TASKS)
    ).orderBy("entry")
    candidates = entries.withColumn("place", F.row_number().over(salted_window)).filter(
        F.col("place") <= size
    )
    top_ngrams = F.slice(F.sort_array(F.collect_list("entry")), 1, size)["gram"]
    return LanguageProfiles(
        dict(candidates.groupBy("lang").agg(top_ngrams).collect()), size
    )


def predict_language(
    text: Column, profiles: LanguageProfiles, document_ngrams: int = DOCUMENT_NGRAMS
) -> Column:
    """Return a struct column of ``lang_pred``, ``score`` and ``margin``. See ``identify_languages``."""
    broadcast_profiles = SparkSession.active().sparkContext.broadcast(profiles)
    result_type = pa.struct(
        {"lang_pred": pa.string(), "score": pa.float64(), "margin": pa.float64()}
    )

    def predict(texts: pa.Array) -> pa.Array:
        return pa.array(
            [
                broadcast_profiles.value.nearest(doc_text.as_py(), document_ngrams)
                for doc_text in texts
            ],
            result_type,
        )

    return arrow_column(predict, "lang_pred string, score double, margin double", text)


def identify_languages(docs: DataFrame, profiles: LanguageProfiles) -> DataFrame:
    """Return ``doc_id``, ``lang_pred``, ``score`` and ``margin`` for each row, based only on its full text.

    The score is 1 - distance / maximum distance, and the margin is the difference from the runner-up's
    score. Ties go to the language that sorts first. The result is ``und`` with zero score and margin if the
    text is null or has no letters, or if no languages were learned. Null and duplicate ids are preserved.
    """
    texts = repartition_if_small(docs.select(doc_id(), text_or_empty()))
    return texts.select(
        "doc_id", predict_language(F.col("text"), profiles).alias("it")
    ).select("doc_id", "it.*")


def filter_by_language(
    docs: DataFrame,
    profiles: LanguageProfiles,
    languages: Collection[str] | None = None,
    min_score: float = MIN_SCORE,
    min_margin: float = MIN_MARGIN,
) -> DataFrame:
    """Return rows confidently classified as one of ``languages`` (default: any learned language), unchanged.

    Drops texts that have no letters, match no language or are an equal mix of two languages.
    """
    prediction = predict_language(text_or_empty(), profiles)
    allowed_languages = set(profiles.languages if languages is None else languages) - {
        UNDETERMINED
    }
    is_confident = (prediction["score"] >= min_score) & (
        prediction["margin"] >= min_margin
    )
    return docs.filter(
        prediction["lang_pred"].isin(sorted(allowed_languages)) & is_confident
    )


def _count_by_language(batches: Batches) -> Batches:
    for batch in batches:
        for language in batch["lang"].unique():
            texts = batch["text"].filter(pc.equal(batch["lang"], language))
            joined_texts = (
                " ".join(chunk.to_pylist())
                for chunk in iter_text_slices(texts, PART_SYMBOLS // 2)
            )
            ngrams, counts = _merge_counts(
                partial_counts
                for text in joined_texts
                for partial_counts in _iter_ngram_counts(text)
            )
            languages = pa.repeat(language, len(ngrams))
            yield pa.record_batch(
                {"lang": languages, "gram": ngrams.view(np.int64), "count": counts}
            )


def _merge_counts(parts: Iterable[NgramCounts]) -> NgramCounts:
    ngrams, counts = zip(*parts)
    return (
        (ngrams[0], counts[0])
        if len(ngrams) == 1
        else sum_by_key(np.hstack(ngrams), np.hstack(counts))
    )


def _iter_ngram_counts(text: str) -> Iterator[NgramCounts]:
    """Yield the n-grams starting in each chunk of ``text`` as sorted packed integers, with their counts."""
    normalized = unicodedata.normalize("NFC", f" {text.lower()} ")
    symbols = _symbol_table()[np.frombuffer(normalized.encode("utf-32-le"), np.uint32)]
    in_word = symbols != BLANK
    symbols = np.append(
        symbols[np.append(True, in_word[1:] | in_word[:-1])], np.zeros(ORDER, np.uint16)
    )
    for start in range(0, len(symbols) - ORDER, PART_SYMBOLS):
        yield _count_windows(
            symbols[start : start + PART_SYMBOLS + ORDER].astype(np.uint64)
        )


def _count_windows(symbols: np.ndarray) -> NgramCounts:
    """Count n-grams of all lengths with one sort, since sorting the longest n-grams also sorts their prefixes."""
    length = len(symbols) - ORDER
    windows, in_word = symbols[:length].copy(), True
    for offset in range(1, ORDER):
        next_symbols = symbols[offset : offset + length] * in_word
        windows <<= SYMBOL_BITS
        windows |= next_symbols
        in_word = next_symbols > BLANK
    windows.sort()

    counts_by_length = []
    positions = np.arange(length)
    for _ in range(ORDER):
        starts = find_run_starts(windows)
        windows = windows[starts]
        positions = positions[starts]
        is_valid = (windows.astype(np.uint16) != 0) & (windows != BLANK)
        counts_by_length.insert(
            0,
            (
                windows[is_valid],
                (np.append(positions[1:], length) - positions)[is_valid],
            ),
        )
        windows = windows >> SYMBOL_BITS
    ngrams, counts = zip(*counts_by_length)
    return np.concatenate(ngrams), np.concatenate(counts)


@cache
def _symbol_table() -> np.ndarray:
    """Build a lookup table from code points to 16-bit symbols.

    Letters and marks keep their code point, except those outside the Basic Multilingual Plane, which map
    into the surrogate range and may collide. All other characters map to a space.
    """
    code_points = np.arange(sys.maxunicode + 1)
    in_word = np.fromiter(
        (
            unicodedata.category(chr(code_point))[0] in "LM"
            for code_point in range(len(code_points))
        ),
        bool,
    )
    return np.where(
        in_word,
        np.where(code_points < 2**16, code_points, 0xD800 + code_points % 0x800),
        BLANK,
    ).astype(np.uint16)
