"""Tests that every query with a SQL definition returns the same result as that SQL."""

from functools import partial

import pytest

from dealhouse.definitions import all_queries, sql_definition
from dealhouse.session import run_concurrently
from tests.support.compare import assert_same_result, run_sql

QUERIES_WITH_SQL = {
    name: query for name, query in all_queries().items() if sql_definition(query)
}
QUERIES_WITHOUT_SQL = {
    name: query for name, query in all_queries().items() if name not in QUERIES_WITH_SQL
}
# The published output includes the reserved fact row even when the warehouse does not.
EXPECTED_ROWS_FOR_EMPTY_INPUT = {
    "publish_warehouse": [(-2, None, None, None, 0, 0, None, None, False)]
}


def compare_with_sql(spark, query, data_dir):
    assert_same_result(query(spark, data_dir), run_sql(data_dir, sql_definition(query)))


@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_query_matches_sql_definition(spark, name, sample_dir, awkward_dir, empty_dir):
    data_dirs = (sample_dir, awkward_dir, empty_dir)
    run_concurrently(
        spark,
        {
            path: partial(compare_with_sql, spark, QUERIES_WITH_SQL[name], path)
            for path in data_dirs
        },
    )


@pytest.mark.parametrize("name", QUERIES_WITHOUT_SQL)
def test_query_without_sql_handles_empty_tables(spark, empty_dir, name):
    assert QUERIES_WITHOUT_SQL[name](
        spark, empty_dir
    ).collect() == EXPECTED_ROWS_FOR_EMPTY_INPUT.get(name, [])
