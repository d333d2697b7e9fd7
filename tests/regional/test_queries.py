"""Compare every regional query and step with its reference SQL."""

import pytest

from tallyfold.plans.regional import queries, queries_sql, steps, steps_sql
from tests.support import assert_matches_sql, get_query_sql_params

QUERIES = get_query_sql_params(queries, queries_sql)


@pytest.mark.parametrize("query, sql", QUERIES)
def test_matches_sql_on_sample_data(spark, sample_dir, query, sql):
    assert_matches_sql(query(spark, sample_dir), sql, sample_dir)


@pytest.mark.parametrize("query, sql", QUERIES + get_query_sql_params(steps, steps_sql))
def test_matches_sql_on_edge_cases(spark, odd_dir, query, sql):
    assert_matches_sql(query(spark, odd_dir), sql, odd_dir)
