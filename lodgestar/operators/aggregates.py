"""Aggregation helpers. All use map-side partial aggregation to avoid sending a hot key's rows to one task."""

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lodgestar.functions.columns import ColumnOrName
from lodgestar.session import materialize


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def first_per_key(df: DataFrame, key: str, order_by: ColumnOrName) -> DataFrame:
    """Return the row with the smallest ``order_by`` for each non-null key."""
    return _deduplicate_by_key(df, key, F.min_by(F.struct(*df.columns), order_by))


def last_per_key(df: DataFrame, key: str, order_by: ColumnOrName) -> DataFrame:
    """Return the row with the largest ``order_by`` for each non-null key."""
    return _deduplicate_by_key(df, key, F.max_by(F.struct(*df.columns), order_by))


def _deduplicate_by_key(df: DataFrame, key: str, row_selector: Column) -> DataFrame:
    return (
        df.filter(F.isnotnull(key))
        .groupBy(key)
        .agg(row_selector.alias("chosen"))
        .select("chosen.*")
    )


def drill_across(keys: Sequence[str], *summaries: DataFrame) -> DataFrame:
    """Combine the additive measures of several summaries by key, using 0 where a summary has no row.

    Facts of different grain must never be joined row by row. Their summaries are unioned and summed
    instead, which also preserves keys found in only one of them. Without keys the result is one row.
    """
    unioned = union_all(summaries)
    measures = [field for field in unioned.schema if field.name not in keys]
    return unioned.groupBy(*keys).agg(
        *[
            F.zeroifnull(F.sum(field.name)).cast(field.dataType).alias(field.name)
            for field in measures
        ]
    )


def with_totals(summary: DataFrame, **totals: Column) -> DataFrame:
    """Add grand totals as columns on every row, computing the summary only once."""
    summary = materialize(summary)
    return summary.withColumns(
        {name: summary.agg(total).scalar() for name, total in totals.items()}
    )


def top_groups(summary: DataFrame, group_key: str, measure: str, n: int) -> DataFrame:
    """Return all rows of the top ``n`` groups by total ``measure``, breaking ties by ascending key.

    Intended for summaries with a bounded number of rows per group, such as one per calendar month.
    Rows are collected into an array per group before ranking, so the summary is computed only once.
    """
    groups = summary.groupBy(group_key).agg(
        F.sum(measure).alias("total"),
        F.collect_list(F.struct(*summary.columns)).alias("members"),
    )
    return (
        groups.orderBy(F.desc("total"), group_key).limit(n).select(F.inline("members"))
    )


def rank_top_n(summary: DataFrame, measure: str, tiebreaker: str, n: int) -> DataFrame:
    """Return the top ``n`` rows by ``measure``, with a 1-based rank in ``place``."""
    top_rows = summary.orderBy(F.desc(measure), tiebreaker).limit(n)
    entry = F.struct(
        -F.col(measure), tiebreaker, F.struct(*summary.columns).alias("row")
    )
    ranked = top_rows.agg(F.sort_array(F.collect_list(entry)).alias("entries")).select(
        F.posexplode("entries")
    )
    return ranked.selectExpr("pos + 1 AS place", "col.row.*")
