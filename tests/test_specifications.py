"""Verify that every query with a SQL specification returns the same results as that SQL."""

from concurrent.futures import ThreadPoolExecutor
from importlib import import_module

import pytest

from lodgestar.plans.refresh import LoadRefusedError
from lodgestar.session import settings
from lodgestar.specifications import load_specification, list_specified_queries
from tests.support import AT_SCALE_SETTINGS, assert_matches_sql

PACKAGE_BY_QUERY = {
    name: f"lodgestar.{package}"
    for package in (
        "customers",
        "documents",
        "governance",
        "plans",
        "quality",
        "reports",
        "warehouse",
    )
    for name in list_specified_queries(f"lodgestar.{package}")
}


@pytest.fixture(scope="module", params=["sample", "awkward", "empty"])
def dataset(request):
    return request.param


@pytest.fixture(scope="module")
def comparisons(request, spark, dataset):
    """Return a completed comparison future per selected query. The queries are small, so they run concurrently."""
    source_dir = request.getfixturevalue(f"{dataset}_dir")
    tests = [test for test in request.session.items if test.module is request.module]
    query_names = {test.callspec.params["name"] for test in tests}

    def assert_query_matches(name):
        query = getattr(import_module(f"{PACKAGE_BY_QUERY[name]}.queries"), name)
        assert_matches_sql(
            query(spark, source_dir),
            load_specification(PACKAGE_BY_QUERY[name], name),
            source_dir,
        )

    with settings(
        spark, AT_SCALE_SETTINGS if dataset == "awkward" else {}
    ), ThreadPoolExecutor(4) as pool:
        return {
            name: pool.submit(assert_query_matches, name)
            for name in sorted(query_names)
        }


@pytest.mark.parametrize("name", PACKAGE_BY_QUERY)
def test_query_matches_sql_specification(comparisons, dataset, name):
    if (name, dataset) == ("cross_source_gift_load", "empty"):
        assert isinstance(comparisons[name].exception(), LoadRefusedError)
    else:
        comparisons[name].result()
