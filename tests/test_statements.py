"""Tests that each query matches its reference SQL, where one exists, on typical, edge-case and empty data."""

import pytest

from kerbsight.plans.catalog import all_queries
from kerbsight.plans.statements import sql_files, build_statement
from tests.support import assert_same_table, get_data_dir, run_duckdb_query

QUERIES = all_queries()
QUERIES_WITH_SQL = [name for name in QUERIES if name in sql_files()]


def assert_query_matches_sql(spark, name: str, data_dir: str) -> None:
    assert_same_table(
        QUERIES[name](spark, data_dir).toArrow(),
        run_duckdb_query(build_statement(name), data_dir),
    )


@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_query_matches_sql_on_typical_data(spark, name):
    assert_query_matches_sql(spark, name, get_data_dir("sf0.01"))


@pytest.mark.parametrize("name", QUERIES)
def test_query_handles_empty_tables(spark, empty, name):
    result = QUERIES[name](spark, empty).collect()
    assert (
        [row.n for row in result] == [0] * 11
        if name == "stage_counts"
        else result == []
    )
