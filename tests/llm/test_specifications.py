"""Test queries that can be expressed in SQL against their SQL specifications in DuckDB."""

import duckdb
import pytest

from lodgestar.llm import queries
from lodgestar.specifications import read_sql_text
from tests.support import assert_same_rows, get_data_dir, collect_sorted_rows


def run_sql_spec(data_dir, name):
    connection = duckdb.connect()
    for table in ("documents", "embeddings", "pages"):
        connection.execute(
            f"CREATE VIEW {table} AS SELECT * FROM '{data_dir}/{table}.parquet'"
        )
    return connection.sql(read_sql_text("lodgestar.llm", name)).fetchall()


@pytest.mark.parametrize(
    "query",
    [queries.exact_top_k, queries.near_duplicates],
    ids=lambda query: query.__name__,
)
def test_query_matches_sql_spec(spark, query):
    data_dir = get_data_dir("sf0.01")
    assert_same_rows(
        collect_sorted_rows(query(spark, data_dir)),
        run_sql_spec(data_dir, query.__name__),
    )


def test_url_rules_match_sql_spec(spark):
    data_dir = get_data_dir("sf0.01")
    verdicts_df = queries.url_filter(spark, data_dir).selectExpr(
        "page_id", "host", "path", "rule", "nvl2(rule, verdict, NULL)"
    )
    assert_same_rows(
        collect_sorted_rows(verdicts_df), run_sql_spec(data_dir, "url_rules")
    )
