"""Helpers for building small corpora that cover edge cases. All texts are synthetic."""

import random
import re
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tests.support import create_df

SYLLABLES = {
    "north": "sk ald ul fjo rn ik str om vik thor".split(),
    "south": "ma ri lo pe na cia que ño be lla".split(),
    "east": "да ни ко ве ли жу шка про ст ов".split(),
}
# Column names that the operators use internally, for testing name collisions.
CONFLICTING_COLUMN_NAMES = (
    "block content digest key node component_id kept n_tokens n_shingles ids score lang_pred sketch "
    "perplexity bucket start length offset host rule verdict license folder row rank count _salt"
).split()
EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    "\n\t \r\n",
    "x",
    "12 345 ?!",
    "  leading,   inner\u00a0 \u2003 and trailing   ",
    " " * 40 + "indented\r\n\r\nlines;\r\n",
    "It's THEIR İstanbul ΟΔΟΣ e\u0301 \u0301a ﬁ Ａ don 't",
    "漢字とかな 😀👩‍👩‍👧 𝔘𝔫𝔦 \x00\x1c\x85 \ufffd",
    "a▁b ▁▁ <s>x</s> <unk> <0x41>",
    "before<|endoftext|> after <|startoftext|><|ENDOFTEXT|> <|endoftext",
    "w" * 30_000,
]


def generate_text(language: str, word_count: int, seed: int) -> str:
    """Generate text in a synthetic language with a few common words and many rare ones."""
    rng = random.Random(seed)
    syllables = SYLLABLES[language]
    weights = [1 / rank for rank in range(1, len(syllables) + 1)]
    words = (
        "".join(rng.choices(syllables, weights, k=rng.randint(1, 4)))
        for _ in range(word_count)
    )
    return " ".join(
        word + rng.choice(["", "", "", "", "", "", ",", "."]) for word in words
    )


def make_edge_case_rows() -> list[tuple[int | None, str | None]]:
    """Build rows with typical, edge-case, very long and duplicate texts, plus null and duplicate ids."""
    typical_texts = [
        generate_text(language, 10 * seed, seed)
        for seed in range(1, 9)
        for language in SYLLABLES
    ]
    rows = list(
        enumerate(
            [
                *EDGE_CASE_TEXTS,
                *typical_texts,
                generate_text("north", 60_000, 0),
                typical_texts[5],
            ],
            start=-3,
        )
    )
    return [
        *rows,
        rows[20],
        rows[20],
        (rows[21][0], "another text"),
        (None, "no id"),
        (None, None),
        (2**62, "far"),
    ]


def create_corpus_df(
    spark: SparkSession,
    rows: Iterable[Sequence],
    schema: str = "doc_id long, text string",
) -> DataFrame:
    """Create a multi-partition DataFrame of ``rows``, adding any missing ``CONFLICTING_COLUMN_NAMES``."""
    docs = create_df(spark, schema, rows).repartition(3)
    return docs.withColumns(
        {
            name: F.lit("extra")
            for name in CONFLICTING_COLUMN_NAMES
            if name not in docs.columns
        }
    )


def shingles(text: str | None, shingle_size: int) -> set[tuple[str, ...]]:
    words = re.findall(r"[^\x20\x09-\x0D]+", (text or "").encode().lower().decode())
    return {
        tuple(words[start : start + shingle_size])
        for start in range(max(len(words) - shingle_size + 1, bool(words)))
    }


def jaccard(left: set, right: set) -> float:
    return len(left & right) / len(left | right)


def in_order(rows: Iterable[Sequence]) -> list[tuple]:
    return sorted(map(tuple, rows), key=repr)
