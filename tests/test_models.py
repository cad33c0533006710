"""Tests for the ML models against brute-force results, synthetic ground truth and holdout data."""

import math
import random
from datetime import datetime, timedelta
from decimal import Decimal

import numpy as np
import pytest
from pyspark.sql import functions as F

from lodgestar.models import forecast, queries
from lodgestar.models.amenities import fit_amenity_effects
from lodgestar.models.categories import categorize
from lodgestar.session import settings
from lodgestar.sources.store import TableStore
from lodgestar.warehouse.tables import Warehouse
from tests.support import (
    assert_same_rows,
    get_data_dir,
    create_df,
    read_rows,
    collect_sorted_rows,
    run_sql_spec,
    write_sources,
)


def test_every_billed_customer_gets_a_segment(spark, source_dir):
    segments_df = queries.customer_value_segments(spark, source_dir)
    assert_same_rows(
        collect_sorted_rows(segments_df.drop("segment")),
        run_sql_spec(source_dir, "models", "customer_activity"),
    )
    segment_means = (
        segments_df.groupBy("segment")
        .avg("total_spent")
        .orderBy("avg(total_spent)")
        .collect()
    )
    assert [row.segment for row in segment_means] == list(
        range(1, len(segment_means) + 1)
    )


def test_segments_are_compact_persisted_and_deterministic(spark, tmp_path):
    rows = collect_sorted_rows(
        queries.customer_value_segments(spark, get_data_dir("sf0.01"), str(tmp_path))
    )
    features = np.array([row[1:4] for row in rows], float)
    segments = np.array([row[4] for row in rows]) - 1
    log_features = np.log1p(features.clip(0))
    scaled_features = (log_features - log_features.mean(0)) / log_features.std(0)
    centroids = np.array(
        [scaled_features[segments == segment].mean(0) for segment in range(5)]
    )
    squared_distances = ((scaled_features[:, None] - centroids) ** 2).sum(2)
    quintiles = np.array_split(scaled_features[features[:, 1].argsort()], 5)
    assert (squared_distances.argmin(1) == segments).mean() >= 0.99
    baseline_inertia = sum(
        ((quintile - quintile.mean(0)) ** 2).sum() for quintile in quintiles
    )
    assert ((scaled_features - centroids[segments]) ** 2).sum() < baseline_inertia

    store = TableStore(spark, str(tmp_path))
    assert np.allclose(
        [row[-1] for row in collect_sorted_rows(store.read("segment_centres"))],
        centroids,
        atol=0.02,
    )
    assert np.allclose(
        [row.mean for row in store.read("segment_scaling").collect()],
        log_features.mean(0),
    )
    with settings(
        spark,
        {"spark.sql.shuffle.partitions": "3", "spark.sql.adaptive.enabled": "false"},
    ):
        assert (
            collect_sorted_rows(
                queries.customer_value_segments(spark, get_data_dir("sf0.01"))
            )
            == rows
        )


@pytest.mark.parametrize(
    ("amounts", "expected"),
    [([5], [1]), ([-1, -1, -1], [1, 1, 1]), ([900, 5, 5, 70], [3, 1, 1, 2])],
)
def test_segment_count_is_capped_by_distinct_feature_vectors(
    spark, tmp_path, amounts, expected
):
    day = datetime(2024, 1, 1)
    tables = {
        "hotel_customer": [{"id": i} for i in range(len(amounts))],
        "transact": [
            {
                "id": i,
                "customer_id": i,
                "transaction_date": day,
                "amount": Decimal(amount),
            }
            for i, amount in enumerate(amounts)
        ],
    }
    segments_df = queries.customer_value_segments(
        spark, write_sources(tmp_path, tables)
    )
    assert [
        row.segment for row in segments_df.orderBy("customer_id").collect()
    ] == expected


def test_every_hotel_gets_a_finite_non_negative_forecast(spark, source_dir):
    forecast_df = queries.checkin_demand_forecast(spark, source_dir)
    assert_same_rows(
        collect_sorted_rows(forecast_df.drop("predicted")),
        run_sql_spec(source_dir, "models", "held_out_checkins"),
    )
    assert all(0 <= row.predicted < math.inf for row in forecast_df.collect())


def test_forecast_beats_mean_baseline_on_holdout_quarter(spark, tmp_path):
    queries.checkin_demand_forecast(spark, get_data_dir("sf0.1"), str(tmp_path))
    errors = TableStore(spark, str(tmp_path)).read("demand_errors").first()
    assert errors.model_error <= 0.9 * errors.baseline_error


def test_forecast_learns_trend_and_hotel_seasonality_without_leakage(spark):
    def simulate_demand(hotel_id, month):
        is_high_season = (month % 12 in (0, 1, 11)) == (hotel_id == 0)
        return (3000 if is_high_season else 1000) * 1.1 ** (month / 12 - 2023)

    months = [
        *forecast.month_numbers(forecast.TRAINING_PERIOD),
        *forecast.month_numbers(forecast.HOLDOUT_PERIOD),
    ]
    history_df = create_df(
        spark,
        "property_id bigint, month int, month_num int, checkins bigint",
        [
            (hotel_id, month, month % 12 + 1, round(simulate_demand(hotel_id, month)))
            for hotel_id in range(4)
            for month in months
        ],
    )
    model = forecast.fit_demand(history_df)
    for hotel_id, month, predicted in forecast.forecast(
        model, forecast.HOLDOUT_PERIOD
    ).collect():
        assert predicted == pytest.approx(simulate_demand(hotel_id, month), rel=0.02)
    holdout_spike_df = history_df.withColumn(
        "checkins", F.expr(f"if(month >= {months[-3]}, 99999, checkins)")
    )
    assert collect_sorted_rows(
        forecast.fit_demand(holdout_spike_df)
    ) == collect_sorted_rows(model)


def test_amenity_effects_match_numpy_ridge_regression(spark, source_dir):
    hotels = run_sql_spec(source_dir, "models", "amenity_observations")
    effects = {
        row.term: row
        for row in queries.amenity_revenue_model(spark, source_dir).collect()
    }
    terms_per_hotel = [{"intercept", *amenities} - {None} for _, amenities in hotels]
    terms = sorted(set().union(*terms_per_hotel))
    assert sorted(effects) == terms
    if terms:
        features = np.array(
            [
                [term in hotel_terms for term in terms]
                for hotel_terms in terms_per_hotel
            ],
            float,
        )
        penalties = np.diag([float(term != "intercept") for term in terms])
        targets = [target for target, _ in hotels] + [0] * len(terms)
        solution = np.linalg.lstsq(
            np.vstack([features, penalties]), targets, rcond=None
        )[0]
        assert [effects[term].coefficient for term in terms] == pytest.approx(
            solution, rel=1e-8
        )
        assert [effects[term].hotel_count for term in terms] == features.sum(0).tolist()


def test_amenity_model_fits_thousands_of_features(spark):
    hotels = [(0, 900.0, 1, list(range(2000))), (1, 100.0, 1, list(range(2000, 2500)))]
    schema = (
        "property_id long, revenue double, room_total long, amenity_ids array<long>"
    )
    coefficients = dict(
        fit_amenity_effects(create_df(spark, schema, hotels))
        .drop("hotel_count")
        .collect()
    )
    # The two residuals sum to zero, and each amenity's coefficient equals its hotel's residual.
    residual = (900 - 100) / (2000 + 500 + 2)
    expected = {
        str(amenity_id): residual if amenity_id < 2000 else -residual
        for amenity_id in range(2500)
    }
    assert coefficients == pytest.approx(
        expected | {"intercept": 900 - 2001 * residual}
    )


def test_categorize_uses_charge_text_and_ignores_remarks(spark):
    expected = {
        "Harbour suite, saver tariff": ("Rooms", "keyword"),
        "HARBOUR SUITE, SAVER TARIFF ": ("Rooms", "keyword"),
        "Yurt, saver tariff": ("Rooms", "learned"),
        "Room taxes": ("Taxes", "keyword"),
        "Taxi (slip 7): charged to the wrong room; no tax": (
            "Parking and transport",
            "keyword",
        ),
        "Meeting room": ("Business services", "keyword"),
        "Cafe\N{COMBINING ACUTE ACCENT} au lait": ("Food and drink", "keyword"),
        "(minibar)": ("Food and drink", "keyword"),
        "Extra: breakfast": ("Food and drink", "keyword"),
        "Slip 12: parking": ("Parking and transport", "keyword"),
        "Per guest; see note - sauna (not the room)": (
            "Wellness and leisure",
            "keyword",
        ),
        "Room service": ("Food and drink", "keyword"),
        "Zorbing": ("Other", "none"),
        "1234": ("Other", "none"),
        "": ("Other", "none"),
    }
    categorized_rows = categorize(
        create_df(spark, "description string", zip(expected))
    ).collect()
    assert {
        row.description: (row.category, row.method) for row in categorized_rows
    } == expected
    assert len(categorized_rows) == len(expected)


def test_category_assignment_updates_only_category_column(spark, source_dir, tmp_path):
    categorized_df = queries.assign_product_categories(spark, source_dir, str(tmp_path))
    stored_df = Warehouse(spark, str(tmp_path)).read("dim_product").drop("load_run")
    assert_same_rows(
        collect_sorted_rows(stored_df.drop("category")),
        run_sql_spec(source_dir, "warehouse", "product_keys"),
    )
    assert collect_sorted_rows(stored_df) == collect_sorted_rows(
        categorized_df.select(stored_df.columns).dropna()
    )


def test_screening_flags_only_injected_fraud_and_related_bills(spark, tmp_path):
    # All bills and card stubs are synthetic test data.
    rng = random.Random(11)
    start = datetime(2024, 1, 1)
    bills = [
        {
            "id": i,
            "transaction_date": start + timedelta(days=i // 40),
            "customer_id": i % 40,
            "hotel_id": i % 2,
            "amount": Decimal(rng.randint(8000, 16000)) / 100,
            "payment_method": "Card" if i % 40 else "Cash",
            "payment_card_stub": f"xxxx-{i % 40:04d}" if i % 40 else None,
        }
        for i in range(1200)
    ]
    date_override = {"transaction_date": datetime(2024, 6, 1)}
    fraud_cases = {
        "repeated_charge": bills[1],
        "refund_without_charge": bills[2]
        | date_override
        | {"amount": Decimal("-79.99")},
        "unusual_amount": bills[3] | date_override | {"amount": Decimal(9000)},
        "unfamiliar_payment": bills[4]
        | date_override
        | {"payment_card_stub": "xxxx-9999"},
        "card_without_stub": bills[5] | date_override | {"payment_card_stub": None},
        "card_shared_at_desk": bills[6] | {"customer_id": 77},
        "several_hotels_in_a_day": bills[7] | {"hotel_id": 0},
        "differs_from_lines": bills[8] | date_override,
        "no_lines": bills[9] | date_override,
    }
    fraud_ids = {signal: 5000 + offset for offset, signal in enumerate(fraud_cases)}
    bills += [bill | {"id": fraud_ids[signal]} for signal, bill in fraud_cases.items()]
    lines = [
        {
            "id": bill["id"],
            "transaction_id": bill["id"],
            "amount_per": bill["amount"],
            "quantity": 1,
        }
        for bill in bills[:-1]
    ]
    lines[-1]["quantity"] = 2

    source_dir = write_sources(tmp_path, {"transact": bills, "transaction_line": lines})
    results = {
        row.transaction_id: row
        for row in queries.payment_fraud_screening(spark, source_dir).collect()
    }
    assert all(
        signal in results[bill_id].signals.split(",")
        for signal, bill_id in fraud_ids.items()
    )
    assert {bill_id for bill_id, row in results.items() if row.needs_review} == {
        6,
        7,
        *fraud_ids.values(),
    }


def test_every_bill_gets_one_finite_score(spark, source_dir):
    results = queries.payment_fraud_screening(spark, source_dir).collect()
    bills = read_rows(source_dir, "transact")
    assert sorted(row.transaction_id for row in results) == sorted(
        bill["id"] for bill in bills
    )
    assert all(
        0 <= row.risk_score < math.inf and math.isfinite(row.amount_deviation)
        for row in results
    )
