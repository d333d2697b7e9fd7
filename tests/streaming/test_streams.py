"""Each stream is fed several batches, restarted to replay its last batch, and compared with the batch result."""

import os
from datetime import datetime
from itertools import pairwise

import pytest

from tallyfold.plans.merge.effects import SALES_TABLES
from tallyfold.plans.merge.inputs import MERGE_TIMESTAMP, build_merge_plan
from tallyfold.plans.merge.run import REJECTED_REQUESTS_TABLE
from tallyfold.plans.regional.queries_sql import ALL_REPORTS, DAILY_FACTS
from tallyfold.plans.regional.reports import read_published_reports
from tallyfold.sources.schemas import LOCATION_TABLES
from tallyfold.sources.tables import read_table, read_tables
from tallyfold.streaming import merge, regional, tables_sql
from tallyfold.streaming.batches import read_file_stream, publish_each_batch
from tests.made_up import make_edge_case_regional_tables, make_edge_case_sales_tables
from tests.one_by_one import SequentialMergeReference
from tests.support import assert_matches_sql, assert_same_rows, write_rows

EPIDEMIOLOGY_ROWS = sorted(
    make_edge_case_regional_tables()["epidemiology"], key=lambda fact: fact[-1]
)


@pytest.fixture
def feed(spark, tmp_path):
    """Stream rows as three files, deleting the second batch's checkpoint commit so that Spark replays it on restart."""

    def feed_batches(table, rows, start_query):
        input_dir = tmp_path / "inbox"
        for batch_id, (start, end) in enumerate(
            pairwise(len(rows) * i // 3 for i in range(4))
        ):
            write_rows(input_dir / f"{batch_id}.parquet", table, rows[start:end])
            os.utime(input_dir / f"{batch_id}.parquet", (batch_id + 1, batch_id + 1))
            if batch_id > 0:
                start_query(
                    read_file_stream(spark, str(input_dir), table, files_per_batch=1)
                ).awaitTermination()
            if batch_id == 1:
                for commit_file in ("1", ".1.crc"):
                    (tmp_path / "store" / "_stream" / "commits" / commit_file).unlink()

    return feed_batches


def test_daily_facts_are_appended_exactly_once(spark, feed, odd_dir, store):
    index_df = read_table(spark, odd_dir, "location_index")
    feed(
        "epidemiology",
        EPIDEMIOLOGY_ROWS,
        lambda facts: regional.append_daily_facts(facts, index_df, store.root),
    )
    assert_matches_sql(spark.read.parquet(store.root), DAILY_FACTS, odd_dir)


def test_reports_handle_out_of_order_facts(spark, feed, odd_dir, store):
    locations = read_tables(spark, odd_dir, LOCATION_TABLES)
    feed(
        "epidemiology",
        EPIDEMIOLOGY_ROWS[::-1],
        lambda facts: regional.maintain_reports(facts, locations, store),
    )
    assert store.current().version == 3
    assert_matches_sql(read_published_reports(store.current()), ALL_REPORTS, odd_dir)


def test_weekly_windows_close_and_late_rows_are_counted(feed, odd_dir, store):
    feed(
        "epidemiology",
        EPIDEMIOLOGY_ROWS,
        lambda facts: regional.maintain_weekly_totals(facts, store),
    )
    assert_matches_sql(
        store.current().table("weekly_totals"), tables_sql.WEEKLY_TOTALS, odd_dir
    )


def test_duplicate_facts_are_dropped_regardless_of_lateness(feed, odd_dir, store):
    feed(
        "epidemiology",
        EPIDEMIOLOGY_ROWS,
        lambda facts: regional.append_first_arrivals(facts, store),
    )
    assert_matches_sql(
        store.current().table("submissions"), tables_sql.FIRST_ARRIVALS, odd_dir
    )


@pytest.mark.parametrize("small_batch_rows", [0, 1000])
def test_only_duplicate_facts_are_grouped_by_text_columns(
    spark, feed, store, monkeypatch, small_batch_rows
):
    dataframe_cls = type(spark.range(0))
    grouped_row_counts = []
    original_group_by = dataframe_cls.groupBy

    def group_by_spy(df, *columns):
        if list(map(str, columns)) == list(regional.SUBMISSION_TEXT):
            grouped_row_counts.append(df.count())
        return original_group_by(df, *columns)

    monkeypatch.setattr(dataframe_cls, "groupBy", group_by_spy)
    monkeypatch.setattr(regional, "SMALL_BATCH_ROWS", small_batch_rows)
    facts = [
        (
            f"K{n % 298}",
            "2021-03-04",
            "1",
            "",
            None,
            "",
            "",
            datetime(2021, 3, 5, n // 100),
        )
        for n in range(300)
    ]
    feed(
        "epidemiology",
        facts,
        lambda stream: regional.append_first_arrivals(stream, store),
    )
    assert_same_rows(store.current().table("submissions"), facts[:298])
    assert grouped_row_counts == [0, 0, 4]


def test_orders_are_counted_once_under_the_merge_target(spark, feed, odd_dir, store):
    pairs = build_merge_plan(spark, odd_dir).pairs
    orders = make_edge_case_sales_tables()["order_headers"]
    feed(
        "order_headers",
        orders,
        lambda stream: merge.maintain_order_totals(stream, pairs, store),
    )
    assert_matches_sql(
        store.current().table("order_totals"), tables_sql.ORDER_TOTALS, odd_dir
    )


def test_streamed_requests_match_sequential_merges(feed, odd_dir, store):
    store.start_from(odd_dir, SALES_TABLES)
    requests = make_edge_case_sales_tables()["merge_requests"]
    feed(
        "merge_requests",
        requests,
        lambda stream: merge.apply_requests(stream, store, lambda: MERGE_TIMESTAMP),
    )
    reference = SequentialMergeReference(odd_dir)
    rejected = [
        (request_id, status)
        for request_id, _, _, status, _ in reference.replay()
        if status != "applied"
    ]
    reference.assert_published_as(store.current())
    assert_same_rows(
        store.current().table(REJECTED_REQUESTS_TABLE).select("request_id", "status"),
        rejected,
    )


def test_failed_batch_is_applied_exactly_once_after_restart(spark, store, tmp_path):
    write_rows(tmp_path / "inbox" / "facts.parquet", "epidemiology", EPIDEMIOLOGY_ROWS)
    facts = read_file_stream(spark, str(tmp_path / "inbox"), "epidemiology")

    def append(draft, batch_df):
        draft.append("facts", batch_df)

    def append_and_fail(draft, batch_df):
        append(draft, batch_df)
        raise RuntimeError("power cut")

    with pytest.raises(Exception, match="power cut"):
        publish_each_batch(facts, store, append_and_fail).awaitTermination()
    assert store.current().names == []
    publish_each_batch(facts, store, append).awaitTermination()
    assert store.current().table("facts").count() == len(EPIDEMIOLOGY_ROWS)


def test_lost_checkpoint_fails_the_stream_instead_of_skipping_batches(
    spark, store, tmp_path
):
    draft = store.draft()
    draft.notes["stream_batch"] = 5
    draft.publish()
    write_rows(tmp_path / "inbox" / "facts.parquet", "epidemiology", EPIDEMIOLOGY_ROWS)
    facts = read_file_stream(spark, str(tmp_path / "inbox"), "epidemiology")
    with pytest.raises(Exception, match="is at batch 5, but its checkpoint is at 0"):
        regional.append_first_arrivals(facts, store).awaitTermination()
