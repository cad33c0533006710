import random
import re
from collections import Counter
from datetime import date, timedelta

import pytest
from pyspark.sql import functions as F

from lodgestar.operators import joins, missing, parcels, sizes
from lodgestar.operators.aggregates import (
    drill_across,
    last_per_key,
    rank_top_n,
    top_groups,
)
from lodgestar.operators.components import connected_components
from lodgestar.operators.intervals import sum_over_intervals
from lodgestar.operators.joins import salted_join, long_tail_join, prune_to_ids
from lodgestar.operators.missing import find_missing_ids, without_stored
from lodgestar.operators.numbering import add_row_numbers
from lodgestar.operators.parcels import sum_by_bucket
from lodgestar.session import settings
from tests.support import create_df, get_query_plan, collect_sorted_rows

AQE_DISABLED_SETTINGS = {"spark.sql.adaptive.enabled": "false"}


@pytest.fixture
def skewed(spark):
    """Return a skewed DataFrame: 50% of rows have key 7, 10% a null key, and the rest low-frequency keys."""
    return spark.range(20_000).selectExpr(
        "id",
        "CASE WHEN id % 2 = 0 THEN 7 WHEN id % 10 = 1 THEN NULL ELSE id % 3001 END AS key",
    )


@pytest.fixture
def table(spark):
    return spark.range(2000).selectExpr("id AS key", "-id AS value")


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_plain_join(at_scale, skewed, table, how):
    joined_df = salted_join(skewed, table, "key", how, spread_by="id")
    assert Counter(joined_df.collect()) == Counter(
        skewed.join(table, "key", how).collect()
    )


def test_salted_join_reduces_skew_from_hot_and_null_keys(
    spark, at_scale, skewed, table
):
    def get_max_partition_rows(df):
        return df.groupBy(F.spark_partition_id()).count().agg(F.max("count")).first()[0]

    with settings(spark, AQE_DISABLED_SETTINGS):
        assert get_max_partition_rows(skewed.join(table, "key", "left")) > 10_000
        assert (
            get_max_partition_rows(
                salted_join(skewed, table, "key", "left", spread_by="id")
            )
            < 4_000
        )


def test_salted_join_skips_salting_for_small_lookup_table(skewed, table):
    assert salted_join(skewed, table, "key", spread_by="id").sameSemantics(
        skewed.join(table, "key")
    )


def test_salted_join_rejects_mismatched_key_types(skewed, table):
    with pytest.raises(TypeError, match="bigint on one side and int"):
        salted_join(skewed, table.selectExpr("int(key) AS key"), "key", spread_by="id")


@pytest.mark.parametrize("how", ["inner", "left"])
def test_long_tail_join_matches_plain_join(at_scale, skewed, table, monkeypatch, how):
    monkeypatch.setattr(sizes, "CATALOG_BYTES", -1)
    joined_df = long_tail_join(skewed, table, "key", how)
    assert Counter(joined_df.collect()) == Counter(
        skewed.join(table, "key", how).collect()
    )


def test_pruning_is_exact_for_few_ids_and_returns_superset_for_many(
    spark, at_scale, monkeypatch
):
    df = spark.range(-50_000, 50_000)
    few_ids = [-(2**63), -7, 0, 41, None, 2**63 - 1]
    assert collect_sorted_rows(
        prune_to_ids(df, "id", create_df(spark, "id long", zip(few_ids)))
    ) == [(-7,), (0,), (41,)]
    assert prune_to_ids(df, "id", spark.range(0)).isEmpty()

    monkeypatch.setattr(joins, "PRUNING_CELLS", 100)
    many_ids = {-49_999, 3, *range(20_000, 30_000)}
    retained_ids = {
        row.id
        for row in prune_to_ids(
            df, "id", create_df(spark, "id long", zip(many_ids))
        ).collect()
    }
    assert many_ids <= retained_ids and len(retained_ids) < 1.1 * len(many_ids)


def test_surplus_copies_returns_multiset_difference(spark, at_scale, monkeypatch):
    monkeypatch.setattr(missing, "COPIES_PER_LOT", 7)
    source_ids = [*range(-5000, 5000), 3, 3, *[4000] * 30]
    stored_ids = [*range(-5000, 4999), 3, 8, 9000]
    df = create_df(
        spark, "id long, twice long", [(row_id, 2 * row_id) for row_id in source_ids]
    )
    surplus_df = missing.surplus_copies(
        df, "id", create_df(spark, "seen long", zip(stored_ids))
    )
    assert Counter(map(tuple, surplus_df.collect())) == {
        (3, 6): 1,
        (4000, 8000): 30,
        (4999, 9998): 1,
    }


@pytest.mark.parametrize("broadcast_limit", ["10m", "-1"], ids=["small", "distributed"])
def test_row_numbers_are_dense_and_in_code_point_order(spark, broadcast_limit):
    words = [f"{letter}{number}" for letter in "aZé😀Ａ" for number in range(200)]
    df = create_df(spark, "word string", [(word,) for word in words]).repartition(5)
    with settings(
        spark,
        AQE_DISABLED_SETTINGS
        | {"spark.sql.autoBroadcastJoinThreshold": broadcast_limit},
    ):
        row_numbers = dict(add_row_numbers(df, ["word"], "key", first=41).collect())
    assert row_numbers == {word: key for key, word in enumerate(sorted(words), 41)}


def test_without_stored_avoids_shuffle_when_all_rows_are_new(spark, at_scale):
    odd_df = spark.range(1, 200, 2)
    even_df = spark.range(0, 200, 2)
    new_df = without_stored(odd_df, "id", even_df)
    assert "Exchange" not in get_query_plan(new_df) and collect_sorted_rows(
        new_df
    ) == collect_sorted_rows(odd_df)
    mixed_df = create_df(spark, "id long", zip([1, 1, 2, 3, None]))
    assert collect_sorted_rows(without_stored(mixed_df, "id", even_df)) == [
        (1,),
        (1,),
        (3,),
    ]


def test_sum_by_bucket_matches_plain_sum_and_shuffles_only_packed_batches(
    skewed, monkeypatch
):
    monkeypatch.setattr(parcels, "BUFFER_BYTES", 1)
    df = skewed.coalesce(1).selectExpr(
        "int(zeroifnull(key) % 3) lot", "key", "string(id % 4) tag", "id amount"
    )
    keys = ["lot", "key", "tag"]
    totals_df = sum_by_bucket(df, ["key", "tag"], 4, ["key"])
    assert collect_sorted_rows(
        totals_df.drop("amount_subtotal")
    ) == collect_sorted_rows(drill_across(keys, df))
    subtotals_df = totals_df.filter("amount_subtotal <> 0").drop("tag", "amount")
    assert collect_sorted_rows(subtotals_df) == collect_sorted_rows(
        drill_across(keys[:2], df.drop("tag"))
    )
    assert set(
        re.findall(
            r"\) Exchange\nInput \[\d+\]: \[lot#\d+, (\w+)", get_query_plan(totals_df)
        )
    ) == {"parcel"}


def test_find_missing_ids_matches_set_difference(spark):
    rng = random.Random(3)
    ids = {
        *range(-130, 400),
        -(2**63),
        2**63 - 1,
        *(rng.getrandbits(62) for _ in range(50)),
    }
    stored_ids = [*rng.sample(sorted(ids), 400), 64, 64, 10**9]
    missing_df = find_missing_ids(
        create_df(spark, "a bigint", zip(ids)),
        create_df(spark, "b bigint", zip(stored_ids)),
    )
    assert sorted(row.id for row in missing_df.collect()) == sorted(
        ids - set(stored_ids)
    )


@pytest.mark.parametrize(
    "broadcast_limit", ["10m", "-1"], ids=["few missing", "many missing"]
)
def test_without_stored_preserves_duplicates_of_new_rows(
    spark, skewed, table, broadcast_limit
):
    df = skewed.select("key").dropna()
    stored_df = table.filter("key <> 7").select("key")
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": broadcast_limit}):
        assert collect_sorted_rows(
            without_stored(df, "key", stored_df)
        ) == collect_sorted_rows(df.join(stored_df, "key", "left_anti"))


def test_connected_components_handles_long_chains_stars_and_cycles(spark):
    rng = random.Random(5)
    nodes = rng.sample(range(10_000), 700)
    chain_nodes = nodes[:300]
    star_nodes = nodes[300:500]
    random_nodes = nodes[500:]
    edges = [
        *zip(chain_nodes, chain_nodes[1:]),
        *((max(star_nodes), node) for node in star_nodes),
    ]
    edges += [(rng.choice(random_nodes), rng.choice(random_nodes)) for _ in range(120)]

    components = {node: {node} for node in nodes}
    for src, dst in edges:
        merged = components[src] | components[dst]
        components.update(dict.fromkeys(merged, merged))
    expected = sorted(
        (node, min(component))
        for node, component in components.items()
        if node != min(component)
    )
    assert (
        sorted(
            connected_components(
                create_df(spark, "a bigint, b bigint", edges)
            ).collect()
        )
        == expected
    )


def test_sum_over_intervals_matches_range_join(spark):
    rng = random.Random(7)
    days = [date(2024, 1, 1) + timedelta(days=offset) for offset in range(12)]
    intervals = {
        (rng.choice("abc"), *sorted(rng.choices(days, k=2))) for _ in range(60)
    }
    amounts = [
        (key, day, rng.randint(-5, 9)) for key in "abz" for day in rng.sample(days, 6)
    ]
    totals_df = sum_over_intervals(
        create_df(spark, "key string, opens date, closes date", intervals),
        create_df(spark, "key string, day date, amount bigint", amounts),
        ["key"],
        first="opens",
        last="closes",
        day="day",
    )
    assert sorted(totals_df.collect()) == sorted(
        (
            key,
            start,
            end,
            sum(
                amount
                for row_key, day, amount in amounts
                if row_key == key and start <= day <= end
            ),
        )
        for key, start, end in intervals
    )


def test_drill_across_keeps_unmatched_keys_without_fan_out(spark):
    sales = create_df(spark, "key int, sales bigint", [(1, 10), (1, 5), (2, 7)])
    costs = create_df(spark, "key int, costs bigint", [(1, 3), (1, 1), (3, 9)])
    assert collect_sorted_rows(drill_across(["key"], sales, costs)) == [
        (1, 15, 4),
        (2, 7, 0),
        (3, 0, 9),
    ]


def test_last_per_key_returns_latest_row_including_null_values(spark):
    df = create_df(
        spark,
        "id int, version int, name string",
        [(0, 1, "old"), (0, 2, None), (None, 3, "lost")],
    )
    assert collect_sorted_rows(last_per_key(df, "id", "version")) == [(0, 2, None)]


def test_rankings_break_ties_by_name(spark):
    df = create_df(
        spark,
        "name string, amount int",
        [("c", 4), ("b", 4), ("d", 9), ("a", 1), ("a", 3)],
    )
    assert collect_sorted_rows(top_groups(df, "name", "amount", 2)) == [
        ("a", 1),
        ("a", 3),
        ("d", 9),
    ]
    assert collect_sorted_rows(rank_top_n(df, "amount", "name", 2)) == [
        (1, "d", 9),
        (2, "b", 4),
    ]
