"""Exact top-k inner-product search by histogram selection.

Every query is scored against every candidate, tile by tile, without persisting the scores. Each tile emits
only histograms, which Spark aggregates per query. The bin containing a query's kth score becomes the range
of the next histogram, until it narrows to a single value. A final pass emits the rows at or above that value.
Neither side is broadcast or collected, and tile size is bounded regardless of input size.
"""

import math
from collections.abc import Callable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lodgestar.llm.jobs import configure_worker_path, scratch_space
from lodgestar.session import spool

BIN_BITS = 8
TILE_COMPONENTS = 2**20
MAX_TILE_ROWS = 2**13
SCORE_BATCH_SIZE = 2**21
# Doubles represent integers of up to 53 bits exactly, and multiply much faster than longs.
DOUBLE_BITS = 53
LONG_BITS = 63
NO_SCORE = np.iinfo(np.int64).min


def quantize(
    vectors: DataFrame, id_column: str, vector_column: str, scale: int
) -> DataFrame:
    """Return ``vec_id`` and an integer ``vector`` quantized as floor(scale * component).

    Rows with a null id, a null vector, or a null or non-finite component are dropped.
    """
    components = F.col(vector_column).cast("array<double>")
    typed_df = vectors.select(
        F.col(id_column).cast("long").alias("vec_id"), components.alias("vector")
    )
    all_finite = F.forall(
        "vector", lambda value: F.coalesce(F.abs(value) < math.inf, F.lit(False))
    )
    quantized = F.transform("vector", lambda value: F.floor(value * scale))
    return typed_df.filter(F.col("vec_id").isNotNull() & all_finite).withColumn(
        "vector", quantized
    )


def top_k(
    queries: DataFrame,
    candidates: DataFrame,
    k: int,
    tile_components: int = TILE_COMPONENTS,
) -> DataFrame:
    """Return ``query_id``, ``rank``, ``vec_id`` and ``score`` for up to ``k`` top candidates per query.

    Both inputs must have the schema returned by ``quantize``. Candidates with the query's own id are excluded,
    and ties are broken by ascending id. Shorter vectors are zero-padded. Duplicate rows are scored
    independently. Raises ``OverflowError`` if the vector norms allow a score to exceed 62 bits.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    configure_worker_path(queries.sparkSession)
    with scratch_space(queries.sparkSession) as persist_result:
        indexed_dfs = (
            df.select("vec_id", "vector", _row_id()) for df in (queries, candidates)
        )
        tiles = _Tiles(*map(spool, indexed_dfs), tile_components)
        min_score = F.lit(-(1 << tiles.bits - 1)).cast("long")
        ranges_df = tiles.queries.select(
            "row", min_score.alias("low"), F.lit(k).cast("long").alias("wanted")
        )
        for bits in range(tiles.bits, 0, -BIN_BITS):
            histograms_df = tiles.scan(
                ranges_df, partial(_histogram, bits), ("low", "count")
            )
            ranges_df = spool(_narrow_score_ranges(histograms_df, ranges_df))

        rank_window = Window.partitionBy("row").orderBy(F.desc("score"), "vec_id")
        ranked_df = tiles.scan(
            ranges_df, _select_top_candidates, ("vec_id", "score")
        ).withColumn("rank", F.row_number().over(rank_window))
        top_k_df = ranked_df.filter(F.col("rank") <= k).join(
            tiles.queries.selectExpr("row", "vec_id AS query_id"), "row"
        )
        return persist_result(top_k_df.select("query_id", "rank", "vec_id", "score"))


ScoreReducer = Callable[
    [np.ndarray, np.ndarray, int, int], tuple[np.ndarray, np.ndarray]
]


class _Tiles:
    """Block-partitioned cross product of queries and candidates. Scores fit a signed integer of ``bits`` bits."""

    def __init__(
        self, queries: DataFrame, candidates: DataFrame, tile_components: int
    ) -> None:
        self.queries = queries
        self._candidates = candidates
        norm = F.sqrt(
            F.aggregate("vector", F.lit(0.0), lambda acc, value: acc + F.pow(value, 2))
        )
        agg_exprs = (F.count("*"), F.max(F.array_size("vector")), F.max(norm))
        counts, widths, norms = zip(
            *(df.agg(*agg_exprs).fillna(0).first() for df in (queries, candidates))
        )
        self._width = max(1, min(widths))
        rows_per_block = max(1, min(tile_components // max(1, *widths), MAX_TILE_ROWS))
        self._blocks = [max(1, math.ceil(count / rows_per_block)) for count in counts]
        self.bits = math.ceil(math.prod(norms) * (1 + 1e-9)).bit_length() + 1
        if self.bits > LONG_BITS:
            raise OverflowError(
                "the inner products of these vectors may not fit into a long"
            )

    def scan(
        self,
        ranges_df: DataFrame,
        reducer: ScoreReducer,
        output_columns: tuple[str, str],
    ) -> DataFrame:
        """Score all query-candidate pairs. ``reducer`` reduces each query's scores in a tile to two columns."""
        width = self._width
        dtype = np.float64 if self.bits <= DOUBLE_BITS else np.int64

        def score_tile(queries: pa.Table, candidates: pa.Table) -> pa.Table:
            ids = candidates["vec_id"].to_numpy()
            results = [np.empty((3, 0), np.int64)]
            query_states = zip(
                *(
                    queries[name].to_pylist()
                    for name in ("row", "vec_id", "low", "wanted")
                )
            )
            for (row_id, query_id, low, wanted), scores in zip(
                query_states, _iter_scores(queries, candidates, width, dtype)
            ):
                scores[ids == query_id] = NO_SCORE
                first_column, second_column = reducer(scores, ids, low, wanted)
                results.append(
                    np.stack(
                        [
                            np.full(len(first_column), row_id),
                            first_column,
                            second_column,
                        ]
                    )
                )
            return pa.table(list(np.hstack(results)), ["row", *output_columns])

        num_query_blocks, num_candidate_blocks = self._blocks
        queries_df = self.queries.join(ranges_df, "row").select(
            "*",
            _assign_block(num_query_blocks, "down"),
            _explode_block_ids(num_candidate_blocks, "across"),
        )
        candidates_df = self._candidates.select(
            "vec_id",
            "vector",
            _explode_block_ids(num_query_blocks, "down"),
            _assign_block(num_candidate_blocks, "across"),
        )
        tiles = queries_df.groupBy("down", "across").cogroup(
            candidates_df.groupBy("down", "across")
        )
        return tiles.applyInArrow(
            score_tile, ", ".join(f"{name} long" for name in ("row", *output_columns))
        )


def _narrow_score_ranges(histograms_df: DataFrame, ranges_df: DataFrame) -> DataFrame:
    """Return the lower bound of the bin holding each query's kth score and the number of scores needed from it."""
    bin_counts_df = histograms_df.groupBy("row", "low").agg(
        F.sum("count").alias("count")
    )
    count_above = F.sum("count").over(
        Window.partitionBy("row").orderBy(F.desc("low"))
    ) - F.col("count")
    bins_df = bin_counts_df.join(ranges_df.drop("low"), "row").withColumn(
        "wanted", F.col("wanted") - count_above
    )
    cutoff_bin = F.min(F.struct("low", "wanted")).alias("bin")
    return (
        bins_df.filter("wanted > 0")
        .groupBy("row")
        .agg(cutoff_bin)
        .select("row", "bin.*")
    )


def _histogram(
    bits: int, scores: np.ndarray, _ids: np.ndarray, low: int, _wanted: int
) -> tuple:
    shift = max(bits - BIN_BITS, 0)
    scores_in_range = scores[(scores >= low) & (scores < low + (1 << bits))]
    counts = np.bincount((scores_in_range - low) >> shift)
    bins = counts.nonzero()[0]
    return low + (bins << shift), counts[bins]


def _select_top_candidates(
    scores: np.ndarray, ids: np.ndarray, kth: int, wanted: int
) -> tuple:
    """Select candidates scoring at least ``kth``. Among ties at ``kth``, only the ``wanted`` smallest ids qualify."""
    tied_indices = np.flatnonzero(scores == kth)
    selected_indices = np.append(
        np.flatnonzero(scores > kth),
        tied_indices[np.argsort(ids[tied_indices])[:wanted]],
    )
    return ids[selected_indices], scores[selected_indices]


def _iter_scores(
    queries: pa.Table, candidates: pa.Table, width: int, dtype: type
) -> Iterator[np.ndarray]:
    query_matrix, candidate_matrix = (
        _to_matrix(table["vector"].combine_chunks(), width, dtype)
        for table in (queries, candidates)
    )
    batch_size = max(1, SCORE_BATCH_SIZE // max(1, len(candidate_matrix)))
    for start in range(0, len(query_matrix), batch_size):
        yield from (
            query_matrix[start : start + batch_size] @ candidate_matrix.T
        ).astype(np.int64)


def _to_matrix(vectors: pa.ListArray, width: int, dtype: type) -> np.ndarray:
    lengths = vectors.value_lengths().to_numpy()
    value_mask = np.arange(lengths.max(initial=width)) < lengths[:, None]
    matrix = np.zeros(value_mask.shape, dtype)
    matrix[value_mask] = vectors.flatten().to_numpy()
    return matrix[:, :width]


def _row_id() -> Column:
    """Return a unique row id column. The ids are stable only after materialization."""
    return F.monotonically_increasing_id().alias("row")


def _assign_block(num_blocks: int, column_name: str) -> Column:
    return F.pmod(F.hash("row"), num_blocks).alias(column_name)


def _explode_block_ids(num_blocks: int, column_name: str) -> Column:
    return F.explode(F.sequence(F.lit(0), F.lit(num_blocks - 1))).alias(column_name)
