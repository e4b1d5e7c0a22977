"""Tests that every query with a SQL spec returns the same rows as that spec."""

import pytest

from orderloom.catalog import get_queries_by_name
from orderloom.mining.baskets import anchor_item_rank
from orderloom.sqlspec import read_sql, sql_files
from tests.support import assert_matches_sql

QUERIES_WITH_SQL_SPECS = {
    name: (query, read_sql(name))
    for name, query in get_queries_by_name().items()
    if name in sql_files()
}


@pytest.fixture(scope="module")
def specified_queries():
    return QUERIES_WITH_SQL_SPECS


def test_item_ranks_are_unchanged_when_large_baskets_are_split(spark, awkward_dir):
    ranks_df = anchor_item_rank(spark, awkward_dir, max_whole_basket=3)
    assert_matches_sql(ranks_df, awkward_dir, read_sql("anchor_item_rank"))


@pytest.mark.parametrize("name", QUERIES_WITH_SQL_SPECS)
def test_query_matches_sql_spec(comparisons, name):
    comparisons[name].result()
