"""Test that publishing merges is atomic, idempotent and equivalent to applying requests sequentially."""

from datetime import date
from decimal import Decimal
from itertools import islice

import pytest

from tallyfold.operators.integrity import IntegrityError, check_integrity
from tallyfold.plans.merge import run
from tallyfold.plans.merge.effects import SALES_CONSTRAINTS, SALES_TABLES, Merge
from tallyfold.plans.merge.inputs import MERGE_TIMESTAMP
from tallyfold.sources.store import TableStore
from tallyfold.sources.tables import read_table
from tests.made_up import DEFAULT_TIMESTAMP, make_small_sales_tables
from tests.one_by_one import SequentialMergeReference
from tests.support import assert_same_rows, get_executed_plan, settings, write_tables

ADDRESS = ("9 Made-up Road", None, "Town", 20, "01411", None)


class InterruptedStore(TableStore):
    """Simulates a partial write by raising on any table other than the first three sales tables."""

    def write_folder(self, name, df, period):
        if name not in SALES_TABLES[:3]:
            raise InterruptedError(f"Stopped before writing {name}.")
        return super().write_folder(name, df, period)


@pytest.fixture
def start(spark, store, tmp_path):
    """Return a function that seeds the store with the small sales tables plus any extra rows.

    The function returns the merge requests, which by default merge salesperson 1 into 2.
    """

    def seed_store(**extra_rows):
        tables = {
            name: rows + extra_rows.get(name, [])
            for name, rows in make_small_sales_tables().items()
        }
        input_dir = write_tables(tmp_path / "input", tables)
        store.start_from(input_dir, SALES_TABLES)
        return read_table(spark, input_dir, "merge_requests")

    return seed_store


def test_single_merge_updates_all_seven_tables(store, start):
    start()
    merged = run.merge_salesperson(store, 1, 2, *ADDRESS, 2, MERGE_TIMESTAMP)

    def assert_table(name, columns, expected_rows):
        assert_same_rows(
            merged.table(name).selectExpr(*columns.split(", ")), expected_rows
        )

    audit_updated = f"rowguid <> 'old' AND modified_date = '{MERGE_TIMESTAMP}'"
    assert_same_rows(
        merged.table("salespeople"),
        [
            (2, 300, 25, Decimal("1200.75"), 70, DEFAULT_TIMESTAMP),
            (3, *[None] * 4, DEFAULT_TIMESTAMP),
        ],
    )
    assert_table(
        "order_headers",
        "sales_order_id, sales_person_id",
        [(0, 2), (1, 2), (2, 3), (3, None)],
    )
    assert_table(
        "quota_history",
        f"business_entity_id, sales_quota, {audit_updated}",
        [(2, 10, True), (2, 99, False)],
    )
    assert_table(
        "territory_history",
        f"business_entity_id, territory_id, {audit_updated}",
        [(2, 4, True), (2, 8, False)],
    )
    assert_table(
        "addresses",
        f"address_id, {audit_updated}",
        [(10, False), (11, False), (13, True)],
    )
    assert_table(
        "entity_addresses",
        "business_entity_id, address_id",
        [(2, 11), (2, 13), (3, 10)],
    )
    assert_table(
        "business_entities",
        f"business_entity_id, current_flag, array_size(email_addresses), sales_person_id, {audit_updated}",
        [
            (1, 0, 0, None, False),
            (2, 1, 1, None, False),
            (3, 1, 1, None, False),
            (51, None, None, 2, True),
            (52, None, None, 3, False),
        ],
    )


def test_legacy_mode_drops_source_quota_and_quota_history(store, start):
    merged = run.merge_batch(store, start(), MERGE_TIMESTAMP, legacy=True)
    assert merged.table("salespeople").filter("business_entity_id = 2").first()[
        1:3
    ] == (0, 25)
    assert merged.table("quota_history").select(
        "business_entity_id", "sales_quota"
    ).collect() == [(2, 99)]


@pytest.mark.parametrize(
    "source, target, reason",
    [(1, 1, "self_merge"), (1, 77, "invalid"), (None, 2, "invalid")],
)
def test_invalid_request_is_rejected(store, start, source, target, reason):
    start()
    with pytest.raises(run.MergeError, match=f"refused: {reason}"):
        run.merge_salesperson(store, source, target, *ADDRESS, 2)
    assert store.current().version == 1


def test_failed_merge_chains_exception_and_publishes_nothing(spark, store, start):
    start()
    with pytest.raises(
        run.MergeError, match="Merging 1 into 2 failed: Stopped before writing"
    ) as exc_info:
        run.merge_salesperson(InterruptedStore(spark, store.root), 1, 2, *ADDRESS, 2)
    assert (
        isinstance(exc_info.value.__cause__, InterruptedError)
        and store.current().version == 1
    )


@pytest.mark.parametrize(
    "conditions", [{}, {"spark.sql.autoBroadcastJoinThreshold": "-1"}]
)
def test_constraint_violations_are_reported_and_block_publish(
    spark, store, start, conditions
):
    requests = start(
        territory_history=[(2, 4, date(2019, 1, 1), None, "old", DEFAULT_TIMESTAMP)],
        entity_addresses=[(3, 12, 1, "old", DEFAULT_TIMESTAMP)],
    )
    error_pattern = "orphan in entity_addresses.*duplicate_key in territory_history"
    with settings(spark, conditions), pytest.raises(
        IntegrityError, match=error_pattern
    ):
        run.merge_batch(store, requests, MERGE_TIMESTAMP, forced=["shared_address"])
    assert store.current().version == 1


def test_batch_matches_sequential_merge_of_accepted_requests_and_is_idempotent(
    spark, odd_dir, tmp_path
):
    requests = read_table(spark, odd_dir, "merge_requests")
    output_dir = str(tmp_path / "output")
    merged = run.run_merge(odd_dir, requests, MERGE_TIMESTAMP, output_dir)
    rejected_ids = {
        row.request_id for row in merged.table(run.REJECTED_REQUESTS_TABLE).collect()
    }
    reference = SequentialMergeReference(odd_dir)
    assert {
        reference.call(request)
        for request in reference.requests
        if request["request_id"] not in rejected_ids
    } == {"applied"}
    reference.assert_published_as(merged)
    assert (
        run.run_merge(
            odd_dir, requests.repartition(3), MERGE_TIMESTAMP, output_dir
        ).version
        == merged.version
    )


def test_backlog_matches_sequential_merge_of_all_requests(spark, store, odd_dir):
    store.start_from(odd_dir, SALES_TABLES)
    draft = store.draft()
    run.merge_backlog(
        draft, read_table(spark, odd_dir, "merge_requests"), MERGE_TIMESTAMP
    )
    reference = SequentialMergeReference(odd_dir)
    reference.replay()
    reference.assert_published_as(draft.publish())


def test_single_merges_on_multi_file_tables_publish_under_store_root(
    spark, odd_dir, tmp_path
):
    for name in SALES_TABLES:
        read_table(spark, odd_dir, name).repartition(8).write.parquet(
            str(tmp_path / "input" / f"{name}.parquet")
        )
    store = TableStore(spark, str(tmp_path / "a store, 100%"))
    store.start_from(str(tmp_path / "input"), SALES_TABLES)
    reference = SequentialMergeReference(odd_dir)
    applied_requests = (
        request
        for request in reference.requests
        if reference.call(request) == "applied"
    )
    for request in islice(applied_requests, 2):
        merged = run.merge_salesperson(
            store, *list(request.values())[1:], MERGE_TIMESTAMP
        )
        assert all(
            path.startswith(f"{store.root}/")
            for name in SALES_TABLES
            for path in merged.paths(name)
        )
    reference.assert_published_as(merged)
    for _, before, deleted, inserted, _, after in run.summarize_row_counts(
        merged
    ).collect():
        assert before - deleted + inserted == after


def test_interrupted_batch_publishes_nothing_and_completes_on_restart(
    spark, store, start
):
    requests = start()
    with pytest.raises(InterruptedError):
        run.merge_batch(InterruptedStore(spark, store.root), requests, MERGE_TIMESTAMP)
    assert store.current().version == 1
    assert_same_rows(
        run.merge_batch(store, requests, MERGE_TIMESTAMP).table(
            run.APPLIED_REQUESTS_TABLE
        ),
        [(1, 1, 2, 2)],
    )


def test_rejected_request_is_applied_after_conflict_is_resolved(store, start):
    requests = start(
        territory_history=[(2, 4, date(2019, 1, 1), None, "clash", DEFAULT_TIMESTAMP)]
    )
    first_snapshot = run.merge_batch(store, requests, MERGE_TIMESTAMP)
    assert (
        run.merge_batch(store, requests, MERGE_TIMESTAMP).version
        == first_snapshot.version
    )
    draft = store.draft()
    draft.write(
        "territory_history",
        draft.table("territory_history").filter("rowguid <> 'clash'"),
    )
    draft.publish()
    merged = run.merge_batch(store, requests, MERGE_TIMESTAMP)
    assert_same_rows(
        merged.table(run.REJECTED_REQUESTS_TABLE).select(
            "request_id", "status", "version"
        ),
        [(1, "territory_clash", 2)],
    )
    assert_same_rows(merged.table(run.APPLIED_REQUESTS_TABLE), [(1, 1, 2, 4)])
    assert_same_rows(
        merged.table("salespeople").select("business_entity_id"), [(2,), (3,)]
    )


def test_retry_reprocesses_rejected_requests_and_skips_applied_ones(store, start):
    requests = start(merge_requests=[(2, 2, 3, *ADDRESS, 2)])
    run.merge_batch(store, requests, MERGE_TIMESTAMP)
    merged = run.merge_batch(store, requests, MERGE_TIMESTAMP, retry=True)
    assert_same_rows(
        merged.table(run.REJECTED_REQUESTS_TABLE).select("request_id", "status"),
        [(2, "chained")],
    )
    assert_same_rows(
        merged.table(run.APPLIED_REQUESTS_TABLE), [(1, 1, 2, 2), (2, 2, 3, 3)]
    )
    assert_same_rows(
        merged.table("salespeople").select("business_entity_id", "sales_ytd"),
        [(3, Decimal("1200.75"))],
    )


def test_single_merge_does_not_shuffle_orders_or_check_order_ids(store, start, capsys):
    requests = start()
    merge = Merge.of_batch(
        store.current().tables(SALES_TABLES), requests, MERGE_TIMESTAMP
    )
    assert "Shuffle" not in get_executed_plan(merge.order_headers(), capsys)
    plan_lines = get_executed_plan(
        check_integrity(merge.tables, SALES_CONSTRAINTS, merge.touched_keys()), capsys
    ).splitlines()
    assert not any("sales_order_id" in line for line in plan_lines)
    orders_scan_index = next(
        i
        for i, line in enumerate(plan_lines)
        if "FileScan parquet [sales_person_id#" in line
    )
    assert "BroadcastHashJoin" in next(
        line
        for line in reversed(plan_lines[:orders_scan_index])
        if "Join" in line or "Shuffle" in line
    )


def test_partition_column_is_preserved(store, start, tmp_path):
    requests, draft = start(), store.draft()
    draft.table("order_headers").write.partitionBy("sales_order_id").parquet(
        str(tmp_path / "orders")
    )
    draft.adopt("order_headers", str(tmp_path / "orders"))
    draft.publish()
    orders = run.merge_batch(store, requests, MERGE_TIMESTAMP).table("order_headers")
    assert_same_rows(
        orders.select("sales_order_id", "sales_person_id"),
        [(0, 2), (1, 2), (2, 3), (3, None)],
    )


def test_extra_columns_are_preserved(store, start):
    requests, draft = start(), store.draft()
    draft.write_all(
        {
            name: draft.table(name).selectExpr("'kept' AS `my note`", "*")
            for name in SALES_TABLES
        }
    )
    before_merge = draft.publish()
    merged = run.merge_batch(store, requests, MERGE_TIMESTAMP)
    for name in SALES_TABLES:
        assert merged.table(name).dtypes == before_merge.table(name).dtypes
        inserted_count = merged.notes["last_merge"]["changes"][name]["rows_inserted"]
        assert merged.table(name).filter("`my note` IS NULL").count() == inserted_count


def test_deleted_address_id_is_not_reused(store, start):
    start()
    run.merge_salesperson(store, 1, 2, *ADDRESS, 3)
    merged = run.merge_salesperson(store, 3, 2, *ADDRESS, 5)
    assert_same_rows(merged.table("addresses").select("address_id"), [(11,), (13,)])


def test_empty_input_produces_empty_tables(spark, empty_dir, tmp_path):
    merged = run.run_merge(
        empty_dir,
        read_table(spark, empty_dir, "merge_requests"),
        MERGE_TIMESTAMP,
        str(tmp_path),
    )
    assert_same_rows(
        run.summarize_row_counts(merged),
        [(name, 0, 0, 0, 0, 0) for name in SALES_TABLES],
    )
