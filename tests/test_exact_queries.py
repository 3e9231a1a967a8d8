"""Tests that every query with a reference SQL statement returns exactly the reference result."""

import pytest

from inkweave.cli import QUERIES
from inkweave.queries import (
    books_sql,
    feeds_sql,
    friends_sql,
    messages_sql,
    search_sql,
    streams_sql,
)
from tests.comparison import assert_matches_sql

SQL_BY_QUERY = {
    name: getattr(module, name.upper())
    for name in QUERIES
    for module in (
        books_sql,
        search_sql,
        friends_sql,
        messages_sql,
        streams_sql,
        feeds_sql,
    )
    if hasattr(module, name.upper())
}


@pytest.mark.parametrize("data", ["sf0.01", "awkward", "empty"])
@pytest.mark.parametrize("query", SQL_BY_QUERY)
def test_query_matches_reference_sql(query, result, data_dir):
    assert_matches_sql(result, SQL_BY_QUERY[query], data_dir)
