"""Test every named query against its reference SQL on the shared, edge-case and empty datasets."""

import pytest

from tests.compare import assert_matches_sql, assert_same_rows
from tillroll import plain_sql
from tillroll.catalog import get_named_queries

QUERIES = get_named_queries()
QUERIES_WITH_SQL = [name for name in QUERIES if plain_sql.has_sql_statement(name)]


@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
@pytest.mark.parametrize("tables", ["small_dir", "awkward_dir", "empty_dir"])
def test_query_matches_reference_sql(spark, request, tables, name):
    data_dir = request.getfixturevalue(tables)
    assert_matches_sql(QUERIES[name](spark, data_dir), data_dir, name)


@pytest.mark.parametrize(
    "name", [name for name in QUERIES if name not in QUERIES_WITH_SQL]
)
def test_query_without_sql_preserves_schema_on_empty_tables(
    spark, awkward_dir, empty_dir, name
):
    populated_df = QUERIES[name](spark, awkward_dir)
    empty_df = QUERIES[name](spark, empty_dir)
    assert populated_df.collect() and not empty_df.collect()
    assert empty_df.dtypes == populated_df.dtypes


@pytest.mark.parametrize("other", [[(1, 2.01)], [(1, None)], [(1, 2.0), (1, 2.0)], []])
def test_assert_same_rows_detects_differences(other):
    with pytest.raises(AssertionError):
        assert_same_rows([(1, 2.0)], other)
