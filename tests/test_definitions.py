"""Verify that every query with a SQL definition returns the same rows as that SQL."""

import importlib
import inspect
import pkgutil
from concurrent.futures import ThreadPoolExecutor

import pytest
from pyspark import inheritable_thread_target

import chartmill.queries
from chartmill.operators.skew import HOT_KEY_SETTING
from chartmill.queries.definitions import build_sql_definition, has_definition
from tests.odd_snapshot import write_edge_case_snapshot
from tests.support import assert_same_rows, data_dir, connect_duckdb, settings

QUERIES = {
    name: function
    for module_info in pkgutil.iter_modules(
        chartmill.queries.__path__, "chartmill.queries."
    )
    for name, function in inspect.getmembers(
        importlib.import_module(module_info.name), inspect.isfunction
    )
    if function.__module__ == module_info.name and has_definition(name)
}
# Exercise the large-data code paths on small tables: split hot keys and disable partition coalescing.
LARGE_DATA_CONF = {
    HOT_KEY_SETTING: "1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}


def run_selected_queries(request, spark, folder):
    """Run the queries for the selected tests concurrently, since query planning dominates their runtime."""
    names = [
        item.callspec.params["name"]
        for item in request.session.items
        if request.fixturename in item.fixturenames
    ]

    def compute_actual_and_expected(name):
        return (
            QUERIES[name](spark, folder).toArrow(),
            connect_duckdb(folder).sql(build_sql_definition(name)).to_arrow_table(),
        )

    with ThreadPoolExecutor(6) as pool:
        return {
            name: pool.submit(
                inheritable_thread_target(spark)(compute_actual_and_expected), name
            )
            for name in names
        }


@pytest.fixture(scope="module")
def sample_results(request, spark):
    return run_selected_queries(request, spark, data_dir("sf0.01"))


@pytest.fixture(scope="module")
def odd_results(request, spark, tmp_path_factory):
    folder = tmp_path_factory.mktemp("odd")
    write_edge_case_snapshot(folder)
    with settings(spark, LARGE_DATA_CONF):
        return run_selected_queries(request, spark, str(folder))


def assert_results_match(actual, expected):
    assert expected.num_rows > 0
    assert_same_rows(actual, expected)


@pytest.mark.parametrize("name", QUERIES)
def test_query_matches_sql_on_sample_data(sample_results, name):
    assert_results_match(*sample_results[name].result())


@pytest.mark.parametrize("name", QUERIES)
def test_query_matches_sql_on_edge_cases_and_skewed_data(odd_results, name):
    assert_results_match(*odd_results[name].result())
