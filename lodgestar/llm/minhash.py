"""MinHash signatures of word shingles, with candidate filtering and exact verification of near duplicates."""

import math
from dataclasses import dataclass
from fractions import Fraction
from functools import cache
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from lodgestar.llm.jobs import Batches, map_batches
from lodgestar.llm.words import iter_shingle_sets

WORD_BITS = 64
# Number of bits per coordinate stored in a text's sketch for counting collisions.
CODE_BITS = 4
PARITY_BITS = 1024
SKETCH_COLUMNS = ("n_shingles", "codes", "parity")
SHINGLE_BATCH_SIZE = 2048


@dataclass(frozen=True)
class MinHashSimilarity:
    """Matches texts whose sets of ``width``-word shingles have a Jaccard similarity of at least ``threshold``.

    The signature length is ``coordinates``, a multiple of 64. The false negative rate is at most
    ``miss_rate`` for pairs exactly at the threshold, and much lower for more similar pairs.
    """

    width: int = 5
    threshold: float = 0.8
    coordinates: int = 128
    miss_rate: float = 1e-6

    def __post_init__(self) -> None:
        if self.width < 1 or not 0 < self.threshold <= 1:
            raise ValueError(
                "shingles need at least one word, and the threshold must lie in (0, 1]"
            )
        if self.coordinates % WORD_BITS or not self.min_collisions:
            raise ValueError(
                "coordinates must be a multiple of 64, and enough to keep to the miss rate"
            )

    @property
    def min_collisions(self) -> int:
        """The collision threshold: the most equal coordinates that can be required within ``miss_rate``."""
        n, p = self.coordinates, self.threshold
        binomial_pmf = (math.comb(n, k) * p**k * (1 - p) ** (n - k) for k in range(n))
        return sum(cdf <= self.miss_rate for cdf in accumulate(binomial_pmf))

    def sign(self, texts: DataFrame) -> DataFrame:
        """Replace ``text`` with its ``signature`` and the ``SKETCH_COLUMNS``, dropping texts without words.

        Each signature element is a 64-bit key for a (coordinate, value) pair.
        """

        def compute_signatures(batches: Batches) -> Batches:
            for batch in batches:
                sketches = [
                    self._describe(shingles)
                    for shingles in iter_shingle_sets(batch["text"], self.width)
                ]
                sizes, *arrays = zip(*sketches)
                result = batch.drop_columns("text").append_column(
                    "n_shingles", pa.array(sizes, pa.int64())
                )
                for name, values in zip(("codes", "parity", "signature"), arrays):
                    result = result.append_column(
                        name, pa.array(values, pa.list_(pa.int64()))
                    )
                yield result.filter(np.array(sizes) > 0)

        passthrough_schema = ", ".join(
            f"{name} {dtype}" for name, dtype in texts.drop("text").dtypes
        )
        sketch_schema = "n_shingles long, codes array<long>, parity array<long>, signature array<long>"
        return map_batches(
            texts, compute_signatures, f"{passthrough_schema}, {sketch_schema}"
        )

    def is_candidate(self) -> Column:
        """Build a candidate pair predicate over the ``SKETCH_COLUMNS`` and their ``other_`` counterparts.

        Codes never undercount the collisions between two signatures. Each differing parity bit implies a
        shingle unique to one text (Sandes et al., 2020), which safely prunes most near misses.
        """
        n_words = self.coordinates // WORD_BITS
        mismatch_exprs = [
            _hamming_distance_sql("codes", range(word, CODE_BITS * n_words, n_words))
            for word in range(n_words)
        ]
        collisions = F.expr(f"{self.coordinates} - {' - '.join(mismatch_exprs)}")
        parity_distance = " + ".join(
            _hamming_distance_sql("parity", [word])
            for word in range(PARITY_BITS // WORD_BITS)
        )
        min_difference = F.expr(
            f"greatest({parity_distance}, abs(n_shingles - other_n_shingles))"
        )
        total_size = F.expr("n_shingles + other_n_shingles")
        return (collisions >= self.min_collisions) & self._reaches(
            total_size - min_difference, total_size + min_difference
        )

    def confirm(self, pairs: DataFrame) -> DataFrame:
        """Return ``node`` and ``other_node`` where ``text`` and ``other_text`` match by exact Jaccard similarity."""

        def verify_pairs(batches: Batches) -> Batches:
            for batch in batches:
                match_mask = []
                for left, right in zip(
                    *(
                        iter_shingle_sets(batch[side], self.width)
                        for side in ("text", "other_text")
                    )
                ):
                    overlap = len(np.intersect1d(left, right, assume_unique=True))
                    match_mask.append(
                        self._reaches(overlap, len(left) + len(right) - overlap)
                    )
                yield batch.select(["node", "other_node"]).filter(match_mask)

        return map_batches(pairs, verify_pairs, "node long, other_node long")

    def _reaches(
        self, numerator: Column | int, denominator: Column | int
    ) -> Column | bool:
        """Check a ratio against the threshold using integer arithmetic, so a pair exactly at it matches."""
        threshold = Fraction(self.threshold).limit_denominator(10**6)
        return numerator * threshold.denominator >= denominator * threshold.numerator

    def _describe(self, shingles: np.ndarray) -> tuple:
        if not len(shingles):
            return 0, None, None, None
        seeds = _generate_seeds(self.coordinates)
        multipliers = seeds.astype(np.uint32)[:, None] | 1
        min_shingles = shingles[:0]
        for start in range(0, len(shingles), SHINGLE_BATCH_SIZE):
            candidates = np.concatenate(
                [np.sort(min_shingles), shingles[start : start + SHINGLE_BATCH_SIZE]]
            )
            min_shingles = candidates[
                (multipliers * candidates.astype(np.uint32)).argmin(axis=1)
            ]
        bit_planes = (
            min_shingles >> np.arange(32, 32 + CODE_BITS, dtype=np.uint64)[:, None] & 1
        )
        parity = (
            np.bincount(
                (shingles >> 40).view(np.int64) % PARITY_BITS, minlength=PARITY_BITS
            )
            & 1
        )
        codes, parity = (
            np.packbits(bits.astype(bool)).view(np.int64)
            for bits in (bit_planes, parity)
        )
        return len(shingles), codes, parity, (min_shingles ^ seeds).view(np.int64)


@cache
def _generate_seeds(count: int) -> np.ndarray:
    return np.array(
        [xxh3_64_intdigest(f"coordinate {index}") for index in range(count)], np.uint64
    )


def _hamming_distance_sql(column: str, word_indices: range | list[int]) -> str:
    """Build SQL that counts the bit positions at which any of the given words differ between the two sides."""
    return f"bit_count({' | '.join(f'({column}[{word}] ^ other_{column}[{word}])' for word in word_indices)})"
