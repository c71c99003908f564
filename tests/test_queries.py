"""Test every named query against its reference SQL."""

import re
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import pytest

from schoolrun.catalog import get_queries, load_sql_statements
from tests.compare import assert_matches_sql

QUERIES = get_queries()
STATEMENTS = load_sql_statements()
CASES = [
    *((name, dataset) for dataset in ("awkward", "small") for name in STATEMENTS),
    *((name, "empty") for name in QUERIES),
]


def check(spark, name, data_dir):
    result_df = QUERIES[name](spark.newSession(), data_dir)
    if name in STATEMENTS:
        assert_matches_sql(result_df, STATEMENTS[name], data_dir)
    else:
        assert result_df.isEmpty()


@pytest.fixture(scope="module")
def checks(request, spark, awkward_data_dir, small_data_dir, empty_data_dir):
    """Run the selected cases concurrently, as one query on small tables leaves most cores idle."""
    data_dirs = {
        "awkward": awkward_data_dir,
        "small": small_data_dir,
        "empty": empty_data_dir,
    }
    selected_cases = [
        (item.callspec.params["name"], item.callspec.params["tables"])
        for item in request.session.items
        if item.function is test_query
    ]
    pool = ThreadPoolExecutor(6)
    yield {
        (name, dataset): pool.submit(check, spark, name, data_dirs[dataset])
        for name, dataset in selected_cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize(("name", "tables"), CASES)
def test_query(checks, name, tables):
    checks[name, tables].result()


def test_every_sql_statement_has_a_registered_query():
    assert set(STATEMENTS) <= set(QUERIES)


def test_every_query_is_documented():
    query_docs = (Path(__file__).parents[1] / "docs" / "queries.md").read_text("utf-8")
    assert set(re.findall(r"^\| `(\w+)`", query_docs, re.MULTILINE)) == set(QUERIES)
