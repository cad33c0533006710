"""Many-to-one joins on skewed keys.

A house account holds a large share of all bill lines, an airline crew account of all check-ins, and
about sixty descriptions cover nearly every line. Spark broadcasts a small lookup table, so skew is
harmless. For larger tables, a one-pass sketch finds the frequent keys, which are handled separately.
The sketch only affects the plan: the result is always the same as a regular join.
"""

import math
from collections import Counter
from collections.abc import Iterable, Iterator, Sequence
from itertools import pairwise
from typing import Literal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lodgestar.functions.columns import ColumnOrName
from lodgestar.operators.sizes import (
    is_catalog_sized,
    is_broadcastable,
    get_shuffle_partitions,
)

MAX_FREQUENT_KEYS = 250
SKETCH_SIZE = 750
# Each input split builds a sketch. They are merged in this many groups rather than all in one task.
SKETCH_MERGE_TASKS = 64
# A key is hot once it would fill more than this share of an average shuffle partition.
HOT_PARTITION_SHARE = 0.25
# A hot key gets this many salt values per partition it would fill, to balance the load.
SALTS_PER_PARTITION = 32
# Pruning groups the target ids into up to about this many buckets of adjacent ids, then into a few ranges.
PRUNING_CELLS = 10_000
PRUNING_RANGES = 16


def find_frequent_keys(df: DataFrame, keys: Sequence[str]) -> dict[int, float]:
    """Return the hashes of the most frequent keys, mapped to their estimated share of rows."""
    merge_group = F.pmod(F.spark_partition_id(), SKETCH_MERGE_TASKS).alias("merger")
    sketches = (
        df.select(merge_group, F.xxhash64(*keys).alias("key_hash"))
        .groupBy("merger")
        .agg(
            F.count("*"),
            F.expr(f"approx_top_k(key_hash, {MAX_FREQUENT_KEYS}, {SKETCH_SIZE})"),
        )
        .collect()
    )
    row_count = sum(count for _, count, _ in sketches)
    counts = sum((Counter(dict(top_keys)) for _, _, top_keys in sketches), Counter())
    return {
        key_hash: count / row_count
        for key_hash, count in counts.most_common(MAX_FREQUENT_KEYS)
    }


def salted_join(
    df: DataFrame,
    lookup: DataFrame,
    on: str | Sequence[str],
    how: Literal["inner", "left", "left_semi", "left_anti"] = "inner",
    *,
    spread_by: ColumnOrName,
    keys_from: DataFrame | None = None,
) -> DataFrame:
    """Join ``df`` to ``lookup``, salting hot keys to spread their rows across tasks.

    The salt is a hash of ``spread_by``, typically the row id, so it is deterministic across task
    retries. Only the hot rows of ``lookup`` are replicated, once per salt. ``keys_from`` is a cheaper
    DataFrame with the same keys as ``df``, for when ``df`` is expensive to compute twice.
    """
    keys = _resolve_join_keys(df, lookup, on)
    key_source = df if keys_from is None else keys_from
    if is_broadcastable(lookup) or is_broadcastable(key_source):
        return df.join(lookup, keys, how)

    num_partitions = get_shuffle_partitions(df.sparkSession)
    key_shares = find_frequent_keys(key_source, keys)
    salt_counts = {
        key_hash: math.ceil(share * num_partitions * SALTS_PER_PARTITION)
        for key_hash, share in key_shares.items()
        if share * num_partitions > HOT_PARTITION_SHARE
    }
    if not salt_counts:
        return df.join(lookup, keys, how)

    salts_by_hash = F.expr(
        f"map({', '.join(f'{key_hash}L, {count}' for key_hash, count in salt_counts.items())})"
    )
    num_salts = F.when(
        _key_hash_in(keys, salt_counts), salts_by_hash[F.xxhash64(*keys)]
    ).otherwise(1)
    salted = df.withColumn("_salt", F.pmod(F.hash(spread_by), num_salts))
    replicated = lookup.withColumn(
        "_salt", F.explode(F.sequence(F.lit(0), num_salts - 1))
    )
    return salted.join(replicated, [*keys, "_salt"], how).drop("_salt")


def long_tail_join(
    df: DataFrame,
    lookup: DataFrame,
    on: str | Sequence[str],
    how: Literal["inner", "left"] = "inner",
) -> DataFrame:
    """Join where a few keys cover nearly all rows and the rest form a growing long tail.

    A catalog-sized ``lookup`` is broadcast in full. Otherwise at most ``MAX_FREQUENT_KEYS`` rows are
    broadcast and only the tail is shuffled, at the cost of scanning ``df`` once for each part.
    """
    keys = _resolve_join_keys(df, lookup, on)
    if is_catalog_sized(lookup):
        return df.join(F.broadcast(lookup), keys, how)
    frequent_keys = find_frequent_keys(df, keys)
    if not frequent_keys:
        return df.join(lookup, keys, how)
    is_frequent = _key_hash_in(keys, frequent_keys)
    head = df.filter(is_frequent).join(
        F.broadcast(lookup.filter(is_frequent)), keys, how
    )
    tail = df.filter(~is_frequent).join(lookup, keys, how)
    return head.unionByName(tail)


def prune_to_ids(df: DataFrame, id_sql: str, ids: DataFrame) -> DataFrame:
    """Prune rows of ``df`` whose ``id_sql`` is not in the single-column ``ids``, using a scan filter.

    Up to a few thousand ids are matched exactly. Larger sets are grouped into that many buckets of
    adjacent ids, which still prunes well when ids cluster, as they do within a delivery. Range
    predicates around the buckets let Parquet skip row groups. Nothing is broadcast, and false
    positives may remain.
    """
    if is_broadcastable(df):
        return df
    ids = ids.toDF("id").filter("id IS NOT NULL")
    shift = next(
        shift for shift, count in _estimate_bucket_counts(ids) if count <= PRUNING_CELLS
    )
    buckets = sorted(ids.agg(F.collect_set(F.shiftright("id", shift))).first()[0])
    if not buckets:
        return df.filter(F.lit(False))
    widest_gaps = sorted(pairwise(buckets), key=lambda gap: gap[0] - gap[1])[
        : PRUNING_RANGES - 1
    ]
    bounds = [
        buckets[0],
        *(bucket for gap in sorted(widest_gaps) for bucket in gap),
        buckets[-1],
    ]
    range_predicates = [
        f"({id_sql} >= {first << shift}L AND {id_sql} <= {(last + 1 << shift) - 1}L)"
        for first, last in zip(bounds[::2], bounds[1::2])
    ]
    buckets_sql = ", ".join(f"{bucket}L" for bucket in buckets)
    return df.filter(" OR ".join(range_predicates)).filter(
        f"shiftright({id_sql}, {shift}) IN ({buckets_sql})"
    )


def _estimate_bucket_counts(ids: DataFrame) -> Iterator[tuple[int, int]]:
    """Yield (bit shift, approximate bucket count) pairs. Only widely scattered ids need the second scan."""
    for shifts in (range(0, 24, 4), range(24, 64, 4)):
        counts = ids.selectExpr(
            *(f"approx_count_distinct(id >> {shift}, 0.2)" for shift in shifts)
        ).first()
        yield from zip(shifts, counts)


def _resolve_join_keys(
    df: DataFrame, lookup: DataFrame, on: str | Sequence[str]
) -> list[str]:
    """Return the join key names. Types must match on both sides, or equal keys would hash differently."""
    keys = [on] if isinstance(on, str) else list(on)
    for key in keys:
        left_type, right_type = (
            side.schema[key].dataType.simpleString() for side in (df, lookup)
        )
        if left_type != right_type:
            raise TypeError(
                f"join key {key} is {left_type} on one side and {right_type} on the other"
            )
    return keys


def _key_hash_in(keys: Sequence[str], key_hashes: Iterable[int]) -> Column:
    columns = ", ".join(f"`{key}`" for key in keys)
    return F.expr(
        f"xxhash64({columns}) IN ({', '.join(f'{key_hash}L' for key_hash in key_hashes)})"
    )
