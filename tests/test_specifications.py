"""Test that every query with an SQL specification returns exactly the same rows as its specification."""

import pytest

from quotelake.queries import all_queries
from quotelake.specs import load_sql_spec
from tests.support import NO_BROADCASTS, assert_same_rows, settings, run_sql_spec

QUERIES_WITH_SPECS = [
    pytest.param(query, id=name)
    for name, query in all_queries().items()
    if load_sql_spec(query)
]


@pytest.mark.parametrize("query", QUERIES_WITH_SPECS)
def test_matches_spec_on_sample_tables(side_by_side, sample_dir, query):
    @side_by_side
    def check(spark, query):
        assert_same_rows(query(spark, sample_dir), run_sql_spec(query, sample_dir))


@pytest.mark.parametrize("query", QUERIES_WITH_SPECS)
def test_matches_spec_on_edge_case_tables(side_by_side, awkward_dir, query):
    @side_by_side
    def check(spark, query):
        expected = run_sql_spec(query, awkward_dir)
        assert expected
        with settings(spark, NO_BROADCASTS):
            assert_same_rows(query(spark, awkward_dir), expected)
