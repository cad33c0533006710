from collections import defaultdict

from lodgestar.reports import queries
from tests.support import get_data_dir, run_sql_spec


def check_guest_counts(spark, source_dir):
    exact = run_sql_spec(source_dir, "reports", "exact_guest_counts")
    estimated = {
        row[:2]: row[2:]
        for row in queries.approx_guest_counts(spark, source_dir).collect()
    }
    assert estimated.keys() == {row[:2] for row in exact} >= {(None, None)}
    for property_id, year, expected_line_count, *distinct_counts in exact:
        line_count, *estimates = estimated[property_id, year]
        assert line_count == expected_line_count
        assert all(
            abs(estimate - expected) <= max(0.05 * expected, 3)
            for estimate, expected in zip(estimates, distinct_counts)
        )


def check_spend_quantiles(spark, source_dir):
    spends_by_property = defaultdict(list)
    for property_id, spend in run_sql_spec(
        source_dir, "reports", "customer_spend_by_hotel"
    ):
        spends_by_property[property_id].append(spend)
    rows = queries.approx_customer_spend_quantiles(spark, source_dir).collect()
    assert sorted(row.property_id for row in rows) == sorted(spends_by_property)
    for property_id, count, *estimates in rows:
        assert count == len(spends_by_property[property_id]) and estimates == sorted(
            estimates
        )
        for quantile, estimate in zip((0.5, 0.9, 0.99), estimates):
            ranks = [
                rank
                for rank, spend in enumerate(sorted(spends_by_property[property_id]), 1)
                if spend == estimate
            ]
            assert any(
                abs(rank - quantile * count) <= 0.001 * count + 1 for rank in ranks
            )


def test_estimates_are_within_error_bounds_on_small_and_edge_case_tables(
    spark, source_dir
):
    check_guest_counts(spark, source_dir)
    check_spend_quantiles(spark, source_dir)


def test_estimates_are_within_error_bounds_when_sketches_reach_capacity(spark):
    check_guest_counts(spark, get_data_dir("sf0.1"))
    check_spend_quantiles(spark, get_data_dir("sf0.1"))
