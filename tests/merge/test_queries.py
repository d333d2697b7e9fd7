"""Compare every merge query and step with its SQL equivalent or the sequential reference implementation."""

import pytest

from tallyfold.plans.merge import queries, queries_sql, steps, steps_sql
from tests.one_by_one import SequentialMergeReference
from tests.support import assert_matches_sql, assert_same_rows, get_query_sql_params

QUERIES = get_query_sql_params(queries, queries_sql)


@pytest.mark.parametrize("query, sql", QUERIES)
def test_matches_sql_on_sample_data(spark, sample_dir, query, sql):
    assert_matches_sql(query(spark, sample_dir), sql, sample_dir)


@pytest.mark.parametrize("query, sql", QUERIES + get_query_sql_params(steps, steps_sql))
def test_matches_sql_on_edge_case_data(spark, odd_dir, query, sql):
    assert_matches_sql(query(spark, odd_dir), sql, odd_dir)


def test_edge_case_data_covers_every_status(spark, odd_dir):
    assert (
        queries.merge_request_validation(spark, odd_dir)
        .select("status")
        .distinct()
        .count()
        == 7
    )


@pytest.mark.parametrize("tables", ["sample_dir", "odd_dir"])
def test_replay_outcomes_match_sequential_reference(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    assert_same_rows(
        queries.merge_replay_in_order(spark, data_dir),
        SequentialMergeReference(data_dir).replay(),
    )
