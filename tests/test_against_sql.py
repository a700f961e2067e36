"""Check that each query with reference SQL returns the same rows as that SQL run in DuckDB."""

from importlib import import_module

import pytest

from curbline.cli import named_queries
from tests.comparing import assert_matches_sql


def get_reference_sql(query):
    module = import_module(query.__module__.replace(".queries", ".sql"))
    return getattr(module, query.__name__.upper(), None)


QUERIES_WITH_SQL = {
    name: query for name, query in named_queries().items() if get_reference_sql(query)
}


@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_query_matches_reference_sql(spark, odd_dir, medium_dir, empty_dir, name):
    query = QUERIES_WITH_SQL[name]
    assert_matches_sql(
        spark, query, get_reference_sql(query), [odd_dir, medium_dir, empty_dir]
    )
