"""Variable-order Markov models over the bytes of short strings, with Witten-Bell smoothing.

A context is encoded as an integer whose digits are the preceding symbols, with the most recent as the least
significant digit; the empty context is 0. A transition is a context with the next symbol appended as one
more digit.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lodgestar.llm.arrays import to_byte_buffer, find_run_starts, iter_text_slices
from lodgestar.llm.jobs import Batches, map_batches
from lodgestar.session import spool

MAX_ORDER = 5
MAX_CONTEXTS = 50_000
MIN_CONTEXT_COUNT = 3
SLICE_BYTES = 2**19
# Symbols 1 to 256 encode bytes. The boundary symbol pads the start of a string and is predicted at its end.
BOUNDARY_SYMBOL = 257
BASE = 258
MAX_SUPPORTED_ORDER = 6
SENTINEL_KEY = np.iinfo(np.int64).max


@dataclass(frozen=True)
class MarkovModel:
    """A model stored as sorted ``transitions`` and their ``counts``, for contexts of up to ``order`` symbols."""

    order: int
    transitions: np.ndarray
    counts: np.ndarray

    def mean_log_likelihoods(self, strings: pa.Array) -> np.ndarray:
        """Return the mean log-probability of each string's bytes and end symbol, treating null as empty."""
        transitions = np.append(self.transitions, SENTINEL_KEY)
        counts = np.append(self.counts, 0)
        starts = find_run_starts(transitions // BASE)
        contexts = transitions[starts] // BASE
        totals = np.add.reduceat(counts, starts)
        n_successors = np.diff(starts, append=len(counts))
        means = [np.empty(0)]
        for chunk in iter_text_slices(strings, SLICE_BYTES):
            symbols, offsets = _encode_symbols(chunk)
            probs = np.full(len(symbols), 1 / BOUNDARY_SYMBOL)
            for keys in _iter_transitions(symbols, offsets, self.order):
                context_idx = np.searchsorted(contexts, keys // BASE)
                transition_idx = np.searchsorted(transitions, keys)
                observed_counts = counts[transition_idx] * (
                    transitions[transition_idx] == keys
                )
                smoothed = (observed_counts + n_successors[context_idx] * probs) / (
                    totals[context_idx] + n_successors[context_idx]
                )
                probs = np.where(contexts[context_idx] == keys // BASE, smoothed, probs)
            means.append(
                np.add.reduceat(np.log(probs), offsets[:-1]) / np.diff(offsets)
            )
        return np.concatenate(means)


def train(
    strings: DataFrame, order: int = MAX_ORDER, max_contexts: int = MAX_CONTEXTS
) -> MarkovModel:
    """Count the transitions in a single-column DataFrame and keep those of the most frequent contexts.

    Pruning makes the order variable: longer contexts are used only where the data supports them. A context
    is at least as frequent as any longer context ending with it, so the retained contexts form a tree. At
    most ``BOUNDARY_SYMBOL`` transitions for each of ``max_contexts`` contexts are collected to the driver.
    Empty input produces a uniform model.
    """
    if not 0 <= order <= MAX_SUPPORTED_ORDER:
        raise ValueError(f"the order must lie between 0 and {MAX_SUPPORTED_ORDER}")

    def count_transitions(batches: Batches) -> Batches:
        for chunk in (
            chunk
            for batch in batches
            for chunk in iter_text_slices(batch.column(0), SLICE_BYTES)
        ):
            for keys in _iter_transitions(*_encode_symbols(chunk), order):
                yield pa.record_batch(
                    list(np.unique(keys, return_counts=True)), ["transition", "count"]
                )

    total = F.sum("count").alias("count")
    transition_counts = (
        map_batches(strings, count_transitions, "transition long, count long")
        .groupBy("transition")
        .agg(total)
    )
    transition_counts = spool(transition_counts).withColumn(
        "context", F.expr(f"transition DIV {BASE}")
    )
    contexts = (
        transition_counts.groupBy("context")
        .agg(total)
        .filter(F.col("count") >= MIN_CONTEXT_COUNT)
    )
    top_contexts = (
        contexts.orderBy(F.desc("count"), "context")
        .limit(max_contexts)
        .select("context")
    )
    retained = (
        transition_counts.join(F.broadcast(top_contexts), "context", "left_semi")
        .drop("context")
        .toArrow()
        .sort_by("transition")
    )
    return MarkovModel(
        order, retained["transition"].to_numpy(), retained["count"].to_numpy()
    )


def _encode_symbols(strings: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    data, offsets = to_byte_buffer(strings)
    return np.insert(
        data.astype(np.int64) + 1, offsets[1:], BOUNDARY_SYMBOL
    ), offsets + np.arange(len(offsets))


def _iter_transitions(
    symbols: np.ndarray, offsets: np.ndarray, order: int
) -> Iterator[np.ndarray]:
    """Yield the encoded transitions at all positions, for each context length from 0 to ``order``."""
    keys = lagged_symbols = symbols
    yield keys
    for lag in range(1, order + 1):
        lagged_symbols = np.roll(lagged_symbols, 1)
        lagged_symbols[offsets[:-1]] = BOUNDARY_SYMBOL
        keys = keys + lagged_symbols * BASE**lag
        yield keys
