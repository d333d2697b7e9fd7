import random

import pytest
from pyspark.sql import functions as F

from tallyfold.operators.ranking import add_row_numbers, filter_top_ranks, add_rank
from tests.support import LARGE_TABLE_CONF, assert_same_rows, create_df, settings


@pytest.fixture(autouse=True)
def many_slices(spark):
    with settings(spark, LARGE_TABLE_CONF | {"spark.sql.shuffle.partitions": "12"}):
        yield


@pytest.fixture
def scores():
    rng = random.Random(5)
    return [
        (rng.choice(("a", "a", "b", None)), rng.choice((20, rng.randrange(40))))
        for _ in range(300)
    ]


def reference_ranks(scores):
    return [
        (group, n, 1 + sum(g == group and m > n for g, m in scores))
        for group, n in scores
    ]


def test_row_numbers_are_ordered_and_consecutive(spark):
    numbered_df = add_row_numbers(spark.range(500), [F.desc("id")], "number")
    assert_same_rows(numbered_df, [(499 - number, number) for number in range(500)])


def test_add_row_numbers_handles_empty_input(spark):
    assert add_row_numbers(spark.range(0), ["id"], "number").collect() == []


def test_skewed_sort_key_is_spread_across_partitions(spark):
    skewed_df = spark.range(0, 4000, numPartitions=8).selectExpr("id DIV 4000 AS value")
    partition_sizes = (
        add_row_numbers(skewed_df, ["value"], "number")
        .groupBy(F.spark_partition_id())
        .count()
    )
    assert max(size for _, size in partition_sizes.collect()) <= 1000


def test_ties_share_rank_across_partitions(spark, scores):
    df = create_df(spark, "list string, n int", scores)
    assert_same_rows(
        add_rank(df, ["list"], [-F.col("n")], "position"), reference_ranks(scores)
    )


@pytest.mark.parametrize("last_rank", [1, 3, 40])
def test_filter_top_ranks_keeps_ties(spark, scores, last_rank):
    top_df = filter_top_ranks(
        create_df(spark, "list string, n int", scores), ["list"], "n", last_rank, "rank"
    )
    assert_same_rows(
        top_df, [row for row in reference_ranks(scores) if row[2] <= last_rank]
    )
