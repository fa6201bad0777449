"""Tests that every query with a SQL definition matches the result of running that SQL in DuckDB."""

import pytest

from fleetroll.registry import sql_definitions
from tests.support.compare import assert_same_table

SQL_DEFINITIONS = sql_definitions()


@pytest.mark.parametrize("name", SQL_DEFINITIONS)
def test_query_matches_sql_definition(dataset, name):
    expected = dataset.sql(SQL_DEFINITIONS[name])
    assert_same_table(dataset.query(name), expected)
