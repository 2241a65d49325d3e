"""Test each built-in query that has reference SQL against the result of that SQL in DuckDB."""

import importlib
import pkgutil
from concurrent.futures import ThreadPoolExecutor

import pytest

import docklake.queries
from tests.support import assert_same_rows, query_duckdb


def _discover_queries_with_sql():
    for module_info in pkgutil.iter_modules(
        docklake.queries.__path__, "docklake.queries."
    ):
        module = importlib.import_module(module_info.name)
        for name, sql in vars(module).items():
            if name.endswith("_SQL"):
                query = getattr(module, name.removesuffix("_SQL").lower())
                yield pytest.param(query, sql, id=query.__name__)


@pytest.fixture(scope="module")
def folders(awkward_dir, sample_dir):
    return {"awkward": awkward_dir, "sample": sample_dir}


@pytest.fixture(scope="module")
def results(spark, request, folders):
    """Run the selected queries concurrently, since a single query on small tables leaves most cores idle."""
    cases = [
        item.callspec.params
        for item in request.session.items
        if item.module is request.module
    ]

    def run_query(query, dataset_name):
        return query(spark, folders[dataset_name]).toArrow()

    pool = ThreadPoolExecutor(4)
    yield {
        (case["query"], case["tables"]): pool.submit(
            run_query, case["query"], case["tables"]
        )
        for case in cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("tables", ["awkward", "sample"])
@pytest.mark.parametrize(("query", "sql"), list(_discover_queries_with_sql()))
def test_query_matches_reference_sql(results, folders, tables, query, sql):
    actual = results[query, tables].result()
    expected = query_duckdb(folders[tables], sql)
    assert actual.column_names == expected.column_names
    assert_same_rows(actual, expected)
    if tables == "awkward":
        assert (
            expected.num_rows
        ), "the awkward tables should give every query something to find"
