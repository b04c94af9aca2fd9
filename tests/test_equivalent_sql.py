"""Check that every query with a SQL equivalent returns exactly the same results as that SQL."""

import pytest

from laborlake.cli import find_queries
from laborlake.equivalent_sql import has_statement, load_statement
from tests.comparing import assert_matches_sql

QUERIES = {name: query for name, query in find_queries().items() if has_statement(name)}


@pytest.mark.parametrize("name", QUERIES)
def test_query_matches_equivalent_sql(spark, awkward_snapshot, awkward_db, name):
    assert_matches_sql(
        QUERIES[name](spark, awkward_snapshot), awkward_db, load_statement(name)
    )
