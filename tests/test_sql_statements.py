"""Verify that each query with a reference SQL statement returns exactly the same result."""

import re
from concurrent.futures import ThreadPoolExecutor
from importlib import import_module

import pytest

from lapwise.queries import discover_queries
from tests.support import CLUSTER_LIKE_CONF, assert_same_table, explain_plan, run_sql

QUERIES = discover_queries()
STATEMENTS = {
    name: statement
    for name, query in QUERIES.items()
    if (
        statement := getattr(
            import_module(query.__module__), f"{name.upper()}_SQL", None
        )
    )
}


@pytest.fixture(scope="module")
def results(request, spark):
    """Run the selected cases concurrently, since a single case leaves most cores idle.

    The edge-case dataset runs with many partitions and broadcast joins disabled.
    """

    def run_query(name, dataset, dataset_dir):
        session = spark.newSession()
        for key, value in CLUSTER_LIKE_CONF.items() if dataset == "odd_dir" else ():
            session.conf.set(key, value)
        result_df = QUERIES[name](session, dataset_dir)
        return explain_plan(result_df), result_df.toArrow()

    selected = [item for item in request.session.items if item.module is request.module]
    cases = [
        (item.callspec.params["name"], item.callspec.params["dataset"])
        for item in selected
    ]
    pool = ThreadPoolExecutor(6)
    yield {
        case: pool.submit(run_query, *case, request.getfixturevalue(case[1]))
        for case in cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", STATEMENTS)
@pytest.mark.parametrize("dataset", ["data_dir", "odd_dir", "empty_dir"])
def test_query_matches_reference_sql(request, results, name, dataset):
    plan, actual = results[name, dataset].result()
    assert_same_table(
        actual, run_sql(STATEMENTS[name], request.getfixturevalue(dataset))
    )
    assert not re.search("CartesianProduct|NestedLoopJoin|BatchEvalPython", plan)
