"""Run merges against a table store, publishing all seven changed tables atomically."""

import logging
from collections.abc import Collection
from dataclasses import replace
from datetime import datetime
from functools import partial

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from tallyfold.operators.integrity import assert_no_new_violations
from tallyfold.operators.joins import anti_join
from tallyfold.operators.mutations import CHANGE, apply_changes
from tallyfold.operators.relational import fingerprint, union_with_label
from tallyfold.plans.merge.effects import SALES_CONSTRAINTS, SALES_TABLES, Merge
from tallyfold.plans.merge.replay import replay_requests
from tallyfold.plans.merge.validation import filter_validation_tables, validate_requests
from tallyfold.session import run_concurrently, materialize
from tallyfold.sources.schemas import COLUMN_TYPES
from tallyfold.sources.store import Draft, Snapshot, TableStore
from tallyfold.sources.tables import Tables

APPLIED_REQUESTS_TABLE = "applied_requests"
REJECTED_REQUESTS_TABLE = "refused_requests"
CHANGE_COUNTS = {
    "rows_deleted": "delete",
    "rows_inserted": "insert",
    "rows_updated": "update",
}

_REQUEST_COLUMNS = COLUMN_TYPES["merge_requests"]
# Request ids can repeat across batches, so the id alone is not a unique key.
_REQUEST_KEY = ("request_id", "from_id", "to_id")

log = logging.getLogger(__name__)


class MergeError(RuntimeError):
    """Raised when a single merge is rejected or fails. No changes are published."""


def run_merge(
    tables_dir: str,
    requests: DataFrame,
    merged_at: datetime,
    output_dir: str,
    legacy: bool = False,
    retry: bool = False,
) -> Snapshot:
    """Apply a batch of requests and publish the result in `output_dir`.

    The first batch starts from the tables in `tables_dir`, which are never modified. Each later batch
    starts from the previously published snapshot.
    """
    return merge_batch(
        _open_store(requests.sparkSession, tables_dir, output_dir),
        requests,
        merged_at,
        legacy,
        retry=retry,
    )


def run_backlog(
    tables_dir: str, requests: DataFrame, merged_at: datetime, output_dir: str
) -> Snapshot:
    """Like `run_merge`, but process the requests sequentially, including chained requests."""
    draft = _open_store(requests.sparkSession, tables_dir, output_dir).draft()
    merge_backlog(draft, requests, merged_at)
    return draft.publish()


def merge_batch(
    store: TableStore,
    requests: DataFrame,
    merged_at: datetime,
    legacy: bool = False,
    forced: Collection[str] = (),
    retry: bool = False,
) -> Snapshot:
    """Apply the requests that can run together, and append the rest to `refused_requests` with their reasons.

    Requests already in `applied_requests` are skipped. Completed batches are identified by a content
    fingerprint, so resubmitting one is a no-op and a scheduler can safely rerun the job. Its rejected requests
    are retried only with `retry`, or if the tables have since been repaired (published by anything but a merge).
    Requests with a `forced` status, 'shared_address' or 'territory_clash', are left to the final integrity check.
    """
    if not set(forced) <= {"shared_address", "territory_clash"}:
        raise ValueError("Only shared_address and territory_clash can be forced.")
    draft = store.draft()
    batch_fingerprint = fingerprint(requests.select(*_REQUEST_COLUMNS))
    if batch_fingerprint in _get_batches_since_repair(draft) and not retry:
        log.warning(
            "Batch %s is finished. To attempt its refusals again, repair the tables or ask for a retry.",
            batch_fingerprint,
        )
        return draft.base
    tables = draft.tables(SALES_TABLES)
    validated = validate_requests(_filter_unapplied_requests(draft, requests), tables)
    is_applied = F.col("status").isin("accepted", *forced)
    merge = Merge.of_batch(tables, validated.filter(is_applied), merged_at, legacy)
    _write_and_validate(
        draft,
        merge,
        _build_request_records(draft, validated, is_applied),
        batch_fingerprint,
    )
    return draft.publish()


def merge_backlog(draft: Draft, requests: DataFrame, merged_at: datetime) -> None:
    """Apply requests to a draft as if run sequentially, including chains. Skip those already applied."""
    replay = replay_requests(
        _filter_unapplied_requests(draft, requests), draft.tables(SALES_TABLES)
    )
    request_records = _build_request_records(
        draft, replay.outcomes, F.col("status") == "applied"
    )
    _write_and_validate(draft, replay.as_merge(merged_at), request_records)


def merge_salesperson(
    store: TableStore,
    from_id: int,
    to_id: int,
    address_line1: str | None,
    address_line2: str | None,
    city: str | None,
    state_province_id: int | None,
    postal_code: str | None,
    spatial_location: str | None,
    address_type_id: int,
    merged_at: datetime | None = None,
) -> Snapshot:
    """Merge one salesperson into another, adding the address if the target has none of that type.

    Only the rows for these two salespeople are validated and checked, but every call rewrites all seven tables.
    """
    address = (
        address_line1,
        address_line2,
        city,
        state_province_id,
        postal_code,
        spatial_location,
    )
    field_values = zip(
        _REQUEST_COLUMNS.items(),
        (0, from_id, to_id, *address, address_type_id),
        strict=True,
    )
    columns = [
        F.lit(value).cast(data_type).alias(name)
        for (name, data_type), value in field_values
    ]
    try:
        request = materialize(store.spark.range(0, 1, numPartitions=1).select(*columns))
        draft = store.draft()
        tables = draft.tables(SALES_TABLES)
        status = (
            validate_requests(request, filter_validation_tables(tables, from_id, to_id))
            .first()
            .status
        )
        if status == "accepted":
            _write_and_validate(
                draft, Merge.of_batch(tables, request, merged_at or datetime.now()), {}
            )
            return draft.publish()
    except Exception as exc:
        raise MergeError(f"Merging {from_id} into {to_id} failed: {exc}") from exc
    raise MergeError(f"Merging {from_id} into {to_id} was refused: {status}")


def summarize_row_counts(snapshot: Snapshot) -> DataFrame:
    """Return per-table row counts before and after the last merge, with its delete, insert and update counts."""
    last_merge = snapshot.notes["last_merge"]
    before, after = (
        snapshot.store.as_of(last_merge["version"] - offset).tables(SALES_TABLES)
        for offset in (1, 0)
    )
    counts_by_table = {
        name: union_with_label(
            {"before": before[name], "after": after[name]}, "_state"
        ).selectExpr(
            "count_if(_state = 'before') AS rows_before",
            *[
                f"{last_merge['changes'][name][metric]}L AS {metric}"
                for metric in CHANGE_COUNTS
            ],
            "count_if(_state = 'after') AS rows_after",
        )
        for name in SALES_TABLES
    }
    return union_with_label(counts_by_table, "table_name")


def _open_store(spark: SparkSession, tables_dir: str, output_dir: str) -> TableStore:
    store = TableStore(spark, output_dir)
    store.start_from(tables_dir, SALES_TABLES)
    return store


def _get_batches_since_repair(draft: Draft) -> list[str]:
    """Return the fingerprints of completed batches, or an empty list if the latest version is not from a merge."""
    last_merge = draft.base.notes.get("last_merge", {})
    return (
        last_merge.get("finished_batches", [])
        if last_merge.get("version") == draft.base.version
        else []
    )


def _filter_unapplied_requests(draft: Draft, requests: DataFrame) -> DataFrame:
    requests = requests.select(*_REQUEST_COLUMNS)
    return (
        anti_join(requests, draft.table(APPLIED_REQUESTS_TABLE).select(*_REQUEST_KEY))
        if APPLIED_REQUESTS_TABLE in draft.names
        else requests
    )


def _build_request_records(
    draft: Draft, validated: DataFrame, is_applied: Column
) -> Tables:
    """Build the rows to append to the applied and rejected request tables, tagged with the draft's `version`."""
    version = F.lit(draft.version).alias("version")
    return {
        APPLIED_REQUESTS_TABLE: validated.filter(is_applied).select(
            *_REQUEST_KEY, version
        ),
        REJECTED_REQUESTS_TABLE: validated.filter(~is_applied).select(
            *_REQUEST_COLUMNS, "status", version
        ),
    }


def _write_and_validate(
    draft: Draft, merge: Merge, request_records: Tables, *finished_batches: str
) -> None:
    """Concurrently rewrite the seven tables and append `request_records`, then validate the changed keys."""
    merge = replace(merge, retired_address_id=draft.notes.get("retired_address_id", 0))
    tasks = {
        name: partial(_write_new_state, draft, merge, name) for name in SALES_TABLES
    }
    tasks["touched_keys"] = merge.touched_keys
    tasks |= {
        name: partial(draft.append, name, df) for name, df in request_records.items()
    }
    results = run_concurrently(
        draft.store.spark, lambda task_name: tasks[task_name](), tasks
    )
    draft.notes["last_merge"] = {
        "version": draft.version,
        "changes": {name: results[name] for name in SALES_TABLES},
        "finished_batches": sorted(
            {*_get_batches_since_repair(draft), *finished_batches}
        ),
    }
    draft.notes["retired_address_id"] = merge.last_address_id
    assert_no_new_violations(
        merge.tables,
        draft.tables(SALES_TABLES),
        SALES_CONSTRAINTS,
        results["touched_keys"],
    )


def _write_new_state(draft: Draft, merge: Merge, name: str) -> dict[str, int]:
    observation = Observation()
    count_exprs = [
        F.expr(f"count_if({CHANGE} = '{change_type}') AS {metric}")
        for metric, change_type in CHANGE_COUNTS.items()
    ]
    draft.write(
        name, apply_changes(merge.marked(name).observe(observation, *count_exprs))
    )
    return observation.get
