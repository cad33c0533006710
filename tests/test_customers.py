"""Tests for customer record linkage across the hotel and gift systems. All names and addresses are synthetic."""

import random
import string
from os.path import commonprefix

import pytest
from pyspark.sql import functions as F

from lodgestar.customers import link_model, queries
from lodgestar.customers.identity import build_identity_groups
from lodgestar.customers.link_model import link_customers
from lodgestar.customers.matching import match_customers
from lodgestar.sources.systems import Sources
from tests.support import (
    get_data_dir,
    create_df,
    read_rows,
    collect_sorted_rows,
    run_sql_spec,
)

PERSON_SCHEMA = "first_name string, last_name string, state string, email string"


def create_customer_dfs(spark, hotel_rows, gift_rows):
    """Create the hotel and gift customer DataFrames, each with sequential IDs starting at 0."""
    return [
        create_df(
            spark,
            f"{id_column} bigint, {PERSON_SCHEMA}",
            [(record_id, *row) for record_id, row in enumerate(rows)],
        )
        for id_column, rows in (("id", hotel_rows), ("doc_id", gift_rows))
    ]


def generate_random_names(rng, count):
    """Generate random first names, last names and states. Duplicate records are unlikely."""
    return [
        ["".join(rng.choices(string.ascii_lowercase, k=length)) for length in (6, 8, 2)]
        for _ in range(count)
    ]


def test_fuzzy_name_matching_counts_every_match_once(spark):
    def is_within_one_edit(*names):
        left, right = (" ".join(name) for name in names)
        prefix_len = len(commonprefix([left, right]))
        return any(
            left[prefix_len + left_skip :] == right[prefix_len + right_skip :]
            for left_skip, right_skip in ((1, 1), (0, 1), (1, 0))
        )

    rng = random.Random(2)
    names = [
        ["".join(rng.choices("aab😀", k=rng.randint(1, 4))) for _ in range(2)]
        for _ in range(500)
    ]
    hotel_names, gift_names = names[:300], names[300:]
    expected = []
    for doc_id, name in enumerate(gift_names):
        exact_ids = [
            customer_id
            for customer_id, hotel_name in enumerate(hotel_names)
            if hotel_name == name
        ]
        fuzzy_ids = [
            customer_id
            for customer_id, hotel_name in enumerate(hotel_names)
            if is_within_one_edit(name, hotel_name)
        ]
        match_type, matches = (
            ("name", exact_ids)
            if exact_ids
            else ("near_name", fuzzy_ids) if fuzzy_ids else ("none", [])
        )
        expected.append((doc_id, match_type, min(matches, default=None), len(matches)))

    source_rows = (
        [(*name, "QA", "") for name in source_names]
        for source_names in (hotel_names, gift_names)
    )
    assert (
        sorted(match_customers(*create_customer_dfs(spark, *source_rows)).collect())
        == expected
    )


def test_identity_groups_are_transitive_across_email_and_name_matches(spark):
    hotel_rows = [(f"name{i}", "Moss", "QA", f"{i}@example.test") for i in range(20)]
    gift_rows = [
        (f"NAME{i + 1} ", "moss", "qa", f"{i}@example.test") for i in range(19)
    ]
    unmatched_rows = [("", "Moss", "QA", "none"), ("", "Moss", "QA", "none")]
    groups_df = build_identity_groups(
        *create_customer_dfs(spark, hotel_rows, gift_rows + unmatched_rows)
    )
    group_counts_df = groups_df.groupBy(
        "group_source", "group_record_id", "group_size"
    ).count()
    assert collect_sorted_rows(group_counts_df) == [
        ("gift", 19, 1, 1),
        ("gift", 20, 1, 1),
        ("hotel", 0, 39, 39),
    ]


def test_link_model_tolerates_nicknames_typos_and_address_changes(spark):
    rng = random.Random(4)
    first_names, last_names, states = (
        ["".join(rng.choices(string.ascii_lowercase, k=length)) for _ in range(count)]
        for length, count in ((6, 150), (8, 900), (2, 30))
    )
    people = [
        (
            rng.choice(first_names),
            rng.choice(last_names),
            rng.choice(states),
            f"{rng.getrandbits(40)}@example.test",
        )
        for _ in range(1900)
    ]

    def add_noise(first, last, state, email):
        variants = [
            (first[:3], last, state),
            (first, last[:3] + last[4:], state),
            (first, last, "moved"),
        ]
        return (
            *rng.choices([(first, last, state), *variants], [7, 1, 1, 1])[0],
            rng.choice([email, None]),
        )

    same_name_rows = [
        ("jo", "twin", "zz", f"{word}@example.test")
        for word in ("one", "two", "three", "four")
    ]
    hotel_rows = people[:1500] + same_name_rows
    gift_rows = [add_noise(*person) for person in people[:400] + people[1500:]] + [
        ("jo", "twin", "zz", None)
    ]
    links_df, model = link_customers(*create_customer_dfs(spark, hotel_rows, gift_rows))
    *links, ambiguous_link = links_df.orderBy("doc_id").collect()

    predicted_matches = [link for link in links if link.is_match]
    true_positives = [
        link for link in predicted_matches if link.customer_id == link.doc_id < 400
    ]
    assert len(true_positives) >= 0.97 * 400 and len(true_positives) >= 0.97 * len(
        predicted_matches
    )
    assert 0.05 < model.match_rates["first_name", "shortened"] < 0.15
    assert (
        ambiguous_link.guest_probability > 0.9
        and 0.2 < ambiguous_link.match_probability <= 0.25
    )


@pytest.mark.parametrize("order", [1, -1], ids=["ascending ids", "descending ids"])
def test_shortened_names_match_correct_customer_despite_shared_prefix(
    spark, at_scale, order
):
    rng = random.Random(5)
    background_rows = [(*name, None) for name in generate_random_names(rng, 3000)]
    same_prefix_rows = [
        (f"mar{letter}{first}", "quill", "qa", None)
        for letter, (first, *_) in zip("bcdfhjklmnpr", background_rows)
    ]
    full_name_rows = [
        ("Marvin", "Quill", "qa", None),
        ("Margaret", "Quill", "qa", None),
        ("Edward", "Tarn", "qa", None),
    ]
    hotel_rows = (full_name_rows + same_prefix_rows + background_rows)[::order]
    expected = {
        ("Marg", "Quill"): full_name_rows[1],
        ("Ed", "Tarn"): full_name_rows[2],
    } | {(row[0][:6], "quill"): row for row in same_prefix_rows}
    background_gift_rows = [
        (first[: rng.choice([3, 6, 6, 6])], *rest)
        for first, *rest in background_rows[:500]
    ]
    links_df = link_customers(
        *create_customer_dfs(
            spark,
            hotel_rows,
            [(*name, "qa", None) for name in expected] + background_gift_rows,
        )
    )[0]
    actual = links_df.orderBy("doc_id").head(len(expected))
    assert [(hotel_rows[link.customer_id], link.is_match) for link in actual] == [
        (row, True) for row in expected.values()
    ]


def test_placeholder_email_alone_does_not_produce_a_match(spark, at_scale):
    names = generate_random_names(random.Random(6), 1500)
    people = [
        (*name, f"{i if i % 3 else 'none'}@example.test")
        for i, name in enumerate(names)
    ]
    links = link_customers(*create_customer_dfs(spark, people[:1000], people))[
        0
    ].collect()
    assert {link.doc_id: link.customer_id for link in links if link.is_match} == {
        n: n for n in range(1000)
    }


def test_shared_email_links_to_best_matching_customer(spark):
    background_rows = [
        (*name, f"{i}@example.test")
        for i, name in enumerate(generate_random_names(random.Random(7), 600))
    ]
    family = [
        ("Bob", "Quill", "qa"),
        ("Anna", "Quill", "qa"),
        ("Anna", "Quill", "qb"),
        ("Cy", "Tarn", "qa"),
    ]
    expected = {
        ("Anna", None, "qa"): 1,
        ("Anna", "Moss", "qb"): 2,
        ("An", "Moss", "qa"): 1,
        ("Anka", None, "qb"): 2,
        ("Zed", "Tarn", "qa"): 3,
    }
    hotel_rows, gift_rows = (
        [(*person, "home@example.test") for person in people]
        for people in (family, expected)
    )
    links_df = link_customers(
        *create_customer_dfs(
            spark, hotel_rows + background_rows, gift_rows + background_rows[:300]
        )
    )[0]
    assert [
        link.customer_id for link in links_df.orderBy("doc_id").head(len(expected))
    ] == list(expected.values())


def test_shared_email_candidate_counts_match_pairwise_join(spark):
    rng = random.Random(8)
    names = ["ann", "anna", "anne", "an", "nan", "bob", "rob", "quill", None]
    emails = [f"{int(rng.expovariate(0.3))}@example.test" for _ in range(300)]
    rows = [
        (*rng.choices(names, k=2), rng.choice(["qa", "qb", None]), email)
        for email in emails
    ]
    hotel_df, gift_df = create_customer_dfs(spark, rows[:200], rows[200:])
    fields = link_model.FIELDS
    pairs_df = gift_df.join(
        hotel_df.toDF("id", *(f"their_{field}" for field in fields)),
        F.expr("email = their_email"),
    )
    expected_df = (
        pairs_df.selectExpr("doc_id", *map(link_model._agreement_level_sql, fields))
        .groupBy("doc_id", *fields)
        .count()
    )
    candidates_df = link_model._candidates(
        gift_df, hotel_df.withColumnRenamed("id", "customer_id"), 200
    ).filter("email = 'same'")
    assert collect_sorted_rows(
        candidates_df.groupBy("doc_id", *fields).sum("lookalikes")
    ) == collect_sorted_rows(expected_df)


def test_link_model_recovers_links_with_emails_held_out(spark):
    sources = Sources(spark, get_data_dir("sf0.01"))
    known_links = run_sql_spec(sources.folder, "customers", "email_links")
    masked_df = sources["gift_customers"].withColumn("email", F.lit(""))
    links = {
        link.doc_id: link
        for link in link_customers(sources["hotel_customer"], masked_df)[0].collect()
    }
    assert sum(
        links[doc_id].customer_id in ids for doc_id, ids in known_links
    ) >= 0.9 * len(known_links)
    assert sum(
        links[doc_id].guest_probability > 0.5 for doc_id, _ in known_links
    ) >= 0.9 * len(known_links)


def test_each_document_has_one_link_with_valid_probabilities(spark, source_dir):
    links = queries.customer_link_model(spark, source_dir).collect()
    documents = read_rows(source_dir, "gift_customers")
    assert sorted(link.doc_id for link in links) == sorted(
        document["doc_id"] for document in documents
    )
    assert all(
        0 <= link.match_probability <= link.guest_probability <= 1 for link in links
    )
