import pytest

from tallyfold.operators import joins
from tests.support import (
    SKEW_JOIN_CONF,
    assert_same_rows,
    get_executed_plan,
    create_df,
    settings,
)


def test_joins_are_null_safe_and_do_not_duplicate_rows(spark):
    df = create_df(spark, "key int", [(1,), (1,), (2,), (None,)])
    keys_df = create_df(spark, "key int", [(1,), (1,), (None,)])
    assert_same_rows(joins.semi_join(df, keys_df), [(1,), (1,), (None,)])
    assert_same_rows(joins.anti_join(df, keys_df), [(2,)])
    assert_same_rows(
        joins.flag_matches(df, keys_df, "found"),
        [(1, True), (1, True), (2, False), (None, True)],
    )


@pytest.mark.parametrize("hot_key", ["7", "NULL"])
def test_skew_join_splits_hot_key_when_other_side_is_aggregated(spark, capsys, hot_key):
    df = spark.range(0, 90_000, numPartitions=8).selectExpr(
        "id", f"if(id % 3 = 0, {hot_key}, id) AS key"
    )
    keys_df = spark.range(5_000).selectExpr("id DIV 2 AS key")
    with settings(spark, SKEW_JOIN_CONF):
        result_df = joins.flag_matches(df, keys_df, "found").selectExpr(
            "count_if(found)", "max(id)"
        )
        assert "skew=true" in get_executed_plan(result_df, capsys)


def test_broadcasts_only_when_measured_size_is_within_limit(spark, monkeypatch):
    df = create_df(spark, "key string", [("a",), ("b",)])
    small_df = create_df(spark, "key string", [("a",)])
    large_df = create_df(spark, "key string", [("a" * 200,)])
    monkeypatch.setattr(joins, "MAX_BROADCAST_BYTES", 100)
    assert (
        joins.broadcast_if_small(large_df) is large_df
        and joins.prefilter(df, large_df) is df
    )
    assert_same_rows(joins.prefilter(df, small_df), [("a",)])


def test_does_not_broadcast_when_disabled_in_session(spark):
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        assert not joins.fits_broadcast(spark.range(1))
