"""Check every built-in query against an independent reference on standard, edge-case and empty datasets."""

import importlib
import importlib.util
from concurrent.futures import ThreadPoolExecutor

import pytest

from saldo.queries.index import get_all_queries
from tests import brute_force, quality
from tests.awkward import generate_edge_case_tables
from tests.builders import write_tables
from tests.compare import (
    assert_same_rows,
    assert_same_table,
    in_order,
    to_sorted_rows,
    run_sql,
)

QUERIES = get_all_queries()


def get_reference_sql(query_name):
    module_name = f"{QUERIES[query_name].__module__}_sql"
    return (
        getattr(importlib.import_module(module_name), query_name.upper(), None)
        if importlib.util.find_spec(module_name)
        else None
    )


def verify_query_result(query_name, result, data_dir):
    if sql := get_reference_sql(query_name):
        assert_same_table(result, run_sql(data_dir, sql))
    elif hasattr(brute_force, query_name):
        assert_same_rows(
            to_sorted_rows(result), in_order(getattr(brute_force, query_name)(data_dir))
        )
    else:
        getattr(quality, query_name)(result, data_dir)


@pytest.fixture(scope="module")
def folders(data_dir, tmp_path_factory):
    return {
        "ordinary": data_dir,
        "awkward": write_tables(
            tmp_path_factory.mktemp("awkward"), generate_edge_case_tables()
        ),
        "empty": write_tables(tmp_path_factory.mktemp("empty"), {}),
    }


@pytest.fixture(scope="module")
def results(request, spark, folders):
    """Yield a future per selected test case. Queries run concurrently because one small query leaves most cores idle."""

    def run_query(name, tables):
        return QUERIES[name](spark, folders[tables]).toArrow()

    cases = [
        item.callspec.params
        for item in request.session.items
        if "results" in item.fixturenames
    ]
    pool = ThreadPoolExecutor(max_workers=6)
    yield {
        (case["name"], case["tables"]): pool.submit(run_query, **case) for case in cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("tables", ["ordinary", "awkward", "empty"])
@pytest.mark.parametrize("name", QUERIES)
def test_query_matches_reference(name, tables, results, folders):
    result = results.pop((name, tables)).result()
    assert result.num_rows or tables == "empty"
    verify_query_result(name, result, folders[tables])
