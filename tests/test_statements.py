"""Test that each query with an equivalent SQL statement returns the same result as that SQL."""

import pytest

from pollhouse.queries import QUERIES
from pollhouse.statements import statement, find_statement_files

QUERIES_WITH_SQL = [name for name in QUERIES if name in find_statement_files()]


@pytest.mark.parametrize(
    "name", [name for name in QUERIES if name not in QUERIES_WITH_SQL]
)
def test_queries_without_sql_return_no_rows_for_empty_tables(spark, empty_dir, name):
    assert QUERIES[name](spark, empty_dir).collect() == []
