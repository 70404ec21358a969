"""Run every named query on sample, edge-case and empty tables and compare it with its reference SQL, if any."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from tests.helpers import (
    LARGE_DATA_CONF,
    assert_matches_sql,
    get_physical_plan,
    settings,
)
from tillbook.plans.catalog import QUERIES, get_sql_statement

UNWANTED_OPERATORS = (
    "CartesianProduct",
    "BroadcastNestedLoopJoin",
    "EvalPython",
    "InPandas",
    "RoundRobin",
)


def check(spark, name, data_dir):
    result = QUERIES[name](spark, data_dir)
    plan = get_physical_plan(result)
    assert not [operator for operator in UNWANTED_OPERATORS if operator in plan]
    if get_sql_statement(name):
        assert_matches_sql(result, get_sql_statement(name), data_dir)
    else:
        result.collect()


def run_selected_checks(request, spark, data_dir):
    """Run the checks for the selected tests concurrently, since a small query uses only one core."""
    query_names = [
        test.callspec.params["name"]
        for test in request.session.items
        if request.fixturename in test.fixturenames
    ]
    with ThreadPoolExecutor(6) as pool:
        return {name: pool.submit(check, spark, name, data_dir) for name in query_names}


@pytest.fixture(scope="module")
def sample_checks(request, spark, data_root):
    return run_selected_checks(request, spark, f"{data_root}/sf0.001")


@pytest.fixture(scope="module")
def odd_checks(request, spark, odd_dir):
    with settings(spark, LARGE_DATA_CONF):
        return run_selected_checks(request, spark, odd_dir)


@pytest.fixture(scope="module")
def empty_checks(request, spark, empty_dir):
    return run_selected_checks(request, spark, empty_dir)


@pytest.mark.parametrize("name", [name for name in QUERIES if get_sql_statement(name)])
def test_query_on_sample_tables(sample_checks, name):
    sample_checks[name].result()


@pytest.mark.parametrize("name", QUERIES)
def test_query_on_edge_case_tables_with_large_data_config(odd_checks, name):
    odd_checks[name].result()


@pytest.mark.parametrize("name", QUERIES)
def test_query_on_empty_tables(empty_checks, name):
    empty_checks[name].result()
