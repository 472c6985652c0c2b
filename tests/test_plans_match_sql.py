"""Test that each query with a reference SQL statement returns exactly the same rows as that statement."""

import inspect

import pytest

from stormkin.plans.__main__ import QUERIES
from tests.support import assert_matches_sql

QUERIES_WITH_SQL = [
    pytest.param(query, statement, id=name)
    for name, query in QUERIES.items()
    if (statement := getattr(inspect.getmodule(query), f"{name.upper()}_SQL", None))
]


@pytest.mark.parametrize(("query", "statement"), QUERIES_WITH_SQL)
def test_query_matches_sql(spark, tables, query, statement):
    assert_matches_sql(query(spark, tables), tables, statement)


@pytest.mark.parametrize(("query", "statement"), QUERIES_WITH_SQL)
def test_query_matches_sql_on_empty_input(spark, empty_tables, query, statement):
    assert_matches_sql(query(spark, empty_tables), empty_tables, statement)
