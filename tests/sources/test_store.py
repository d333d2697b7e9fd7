import pytest
from pyspark.sql import functions as F

from tallyfold.sources.store import StaleDraftError
from tallyfold.sources.tables import MissingColumnsError, read_table
from tallyfold.sources.upserts import add_to_totals, merge_revisions
from tests.support import assert_same_rows, get_executed_plan, create_df


def publish(store, **tables):
    draft = store.draft()
    draft.write_all(tables)
    return draft.publish()


def get_row_counts(snapshot):
    return {name: snapshot.table(name).count() for name in snapshot.names}


def test_publish_is_atomic_and_old_snapshots_stay_readable(spark, store):
    first_snapshot = publish(
        store, a=spark.range(1), b=spark.range(2), kept=spark.range(3)
    )
    draft = store.draft()
    draft.write_all({"a": spark.range(10), "b": spark.range(20)})
    assert get_row_counts(store.current()) == {"a": 1, "b": 2, "kept": 3}
    draft.publish()
    assert get_row_counts(store.current()) == {"a": 10, "b": 20, "kept": 3}
    assert get_row_counts(first_snapshot) == {"a": 1, "b": 2, "kept": 3}
    assert store.superseded_folders() == first_snapshot.paths(
        "a"
    ) + first_snapshot.paths("b")


def test_failed_write_leaves_current_snapshot_unchanged(spark, store):
    publish(store, a=spark.range(1), b=spark.range(2))
    failing_df = spark.range(5).selectExpr(
        "if(id < 4, id, raise_error('disk on fire')) AS id"
    )
    with pytest.raises(Exception, match="disk on fire"):
        publish(store, a=spark.range(10), b=failing_df)
    assert get_row_counts(store.current()) == {"a": 1, "b": 2}


def test_stale_draft_cannot_overwrite_concurrent_publish(spark, store):
    stale_draft = store.draft()
    publish(store, a=spark.range(1))
    with pytest.raises(StaleDraftError):
        stale_draft.publish()
    assert get_row_counts(store.current()) == {"a": 1}


def test_multi_digit_versions_are_ordered_numerically(store):
    for _ in range(11):
        store.draft().publish()
    assert store.current().version == 11


def test_only_partitions_in_batch_are_rewritten(spark, store):
    def add_batch(*rows):
        draft = store.draft()
        add_to_totals(
            draft,
            "totals",
            create_df(spark, "year int, n bigint", rows),
            ["year"],
            F.col("year"),
        )
        return draft.publish()

    assert add_batch().table("totals").collect() == []
    before = add_batch((2020, 1), (2021, 2), (None, 3))
    after = add_batch((2021, 10), (2022, 20), (None, 30))
    assert_same_rows(
        after.table("totals"), [(2020, 1), (2021, 12), (2022, 20), (None, 33)]
    )
    assert after.paths("totals", ["2020"]) == before.paths("totals", ["2020"])
    assert_same_rows(add_batch().table("totals"), after.table("totals"))


def test_upsert_shuffles_only_stored_rows_matching_batch_keys(spark, store, capsys):
    stored_df = publish(
        store,
        rows=create_df(spark, "key int, at int", [(1, 5), (2, 5), (3, 5), (None, 5)]),
    ).table("rows")
    batch_df = create_df(spark, "key int, at int", [(2, 4), (3, 6), (None, 7), (4, 1)])
    merged_df = merge_revisions(stored_df, batch_df, ["key"], ["at"])
    assert_same_rows(merged_df, [(1, 5), (2, 5), (3, 6), (None, 7), (4, 1)])
    plan_lines = [
        line
        for line in get_executed_plan(merged_df, capsys).splitlines()
        if "ColumnarToRow" not in line
    ]
    assert [
        "BroadcastHashJoin" in parent
        for parent, line in zip(plan_lines, plan_lines[1:])
        if "FileScan" in line
    ] == [True] * 2


def test_input_table_missing_required_columns_is_rejected(spark, tmp_path):
    create_df(spark, "location_key string", [("A",)]).write.parquet(
        str(tmp_path / "location_geography.parquet")
    )
    with pytest.raises(MissingColumnsError, match="latitude, longitude"):
        read_table(spark, str(tmp_path), "location_geography")
