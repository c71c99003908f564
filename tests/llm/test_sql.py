"""Test the corpus queries that have a SQL equivalent against that SQL in DuckDB."""

import duckdb
import pytest

from schoolrun.catalog import load_sql_statements
from schoolrun.llm import queries
from tests.compare import to_sorted_rows


@pytest.mark.parametrize("name", load_sql_statements("schoolrun.llm"))
def test_query_matches_sql(spark, data_dir, name):
    with duckdb.connect() as connection:
        for table in ("documents", "pages"):
            connection.read_parquet(f"{data_dir}/{table}.parquet").create_view(table)
        expected = connection.sql(
            load_sql_statements("schoolrun.llm")[name]
        ).to_arrow_table()
    result = getattr(queries, name)(spark, data_dir)
    assert result.columns == expected.column_names
    assert to_sorted_rows(result) == to_sorted_rows(expected)
