"""Merge jobs exposed as queries over a directory of Parquet tables.

Each function takes a SparkSession and the data directory, and returns one DataFrame. Input files are never
modified: jobs that publish write to a new directory under `spark.checkpoint.dir`.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyfold.operators.mutations import CAUSE, filter_changed_rows, apply_changes
from tallyfold.operators.relational import union_with_label
from tallyfold.plans.merge import audits, drills, duplicates, replay, run
from tallyfold.plans.merge.effects import IS_EMPLOYEE, IS_STORE, PERSON, SALES_TABLES
from tallyfold.plans.merge.inputs import (
    MERGE_TIMESTAMP,
    build_merge_plan,
    load_request_tables,
    create_sales_store,
)
from tallyfold.plans.merge.validation import get_accepted_requests, validate_requests
from tallyfold.session import new_scratch_path
from tallyfold.sources.schemas import ADDRESS_FIELDS
from tallyfold.sources.store import TableStore
from tallyfold.sources.tables import read_table, read_tables

_STAMPS = ("rowguid", "modified_date")


# Requests


def merge_request_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate the requests as one batch, write the rejected ones, and return each status or rejection reason."""
    tables = load_request_tables(spark, data_dir)
    validated = validate_requests(tables["merge_requests"], tables)
    draft = TableStore(spark, new_scratch_path(spark, "validation")).draft()
    draft.write(run.REJECTED_REQUESTS_TABLE, validated.filter("status <> 'accepted'"))
    draft.publish()
    return validated.select("request_id", "from_id", "to_id", "status")


def merge_chain_resolution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve request chains to each source's final survivor, and flag cycles."""
    return replay.resolve_chains(
        *read_tables(spark, data_dir, ("merge_requests", "salespeople")).values()
    )


def merge_replay_in_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the outcome and surviving salesperson of each request when the requests are applied sequentially."""
    tables = load_request_tables(spark, data_dir)
    outcomes = replay.replay_requests(tables["merge_requests"], tables).outcomes
    return outcomes.selectExpr(
        "request_id", "from_id", "to_id", "status AS outcome", "survivor_id"
    )


def duplicate_salesperson_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return groups of salespeople connected by shared email addresses."""
    return duplicates.find_duplicate_groups(
        *read_tables(spark, data_dir, ("salespeople", "business_entities")).values()
    )


# Publishing


def salesperson_merge_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge all accepted requests, publish the result, and return row change counts per table."""
    requests = read_table(spark, data_dir, "merge_requests")
    return run.summarize_row_counts(
        run.run_merge(
            data_dir, requests, MERGE_TIMESTAMP, new_scratch_path(spark, "sales")
        )
    )


def salesperson_merge_single(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge only the first accepted request, publish the result, and return row change counts per table."""
    request_columns = ("from_id", "to_id", *ADDRESS_FIELDS, "address_type_id")
    tables = load_request_tables(spark, data_dir)
    request = (
        get_accepted_requests(tables["merge_requests"], tables)
        .orderBy("request_id")
        .select(*request_columns)
        .first()
    )
    if request is None:
        bigint_columns = (
            "from_id",
            "to_id",
            "rows_before",
            "rows_deleted",
            "rows_inserted",
            "rows_updated",
            "rows_after",
        )
        return spark.createDataFrame(
            [],
            "table_name string, "
            + ", ".join(f"{name} bigint" for name in bigint_columns),
        )
    row_counts = run.summarize_row_counts(
        run.merge_salesperson(
            create_sales_store(spark, data_dir), *request, merged_at=MERGE_TIMESTAMP
        )
    )
    id_columns = [
        F.lit(request[name]).cast("bigint").alias(name) for name in ("from_id", "to_id")
    ]
    return row_counts.select("table_name", *id_columns, *row_counts.columns[1:])


def merge_integrity_rollback(spark: SparkSession, data_dir: str) -> DataFrame:
    """Force unsafe requests and report the violations before and after, plus the row counts visible to readers."""
    requests = read_table(spark, data_dir, "merge_requests")
    return drills.simulate_rollback(
        create_sales_store(spark, data_dir), requests, MERGE_TIMESTAMP
    )


def merge_backlog_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the result of applying all requests sequentially, and return the union of the seven sales tables."""
    requests = read_table(spark, data_dir, "merge_requests")
    snapshot = run.run_backlog(
        data_dir, requests, MERGE_TIMESTAMP, new_scratch_path(spark, "sales")
    )
    return audits.union_keyed_rows(
        snapshot.tables(SALES_TABLES), snapshot.notes["retired_address_id"]
    )


# Post-merge tables


def merge_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all orders, with each source's orders reassigned to its target."""
    return apply_changes(
        build_merge_plan(spark, data_dir, "order_headers").order_headers()
    )


def merge_address_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the addresses and links that remain after deleting those of the sources."""
    merge = build_merge_plan(spark, data_dir, "addresses")
    remaining = {
        "addresses": apply_changes(merge.address_removal()),
        "entity_addresses": apply_changes(merge.link_removal()),
    }
    return union_with_label(remaining, "table_name").select(
        "table_name", "address_id", PERSON, "address_type_id", *_STAMPS
    )


def merge_address_insert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each address that the merge inserts, joined with its link to the target."""
    merge = build_merge_plan(spark, data_dir, "addresses")
    addresses = filter_changed_rows(merge.addresses(), "insert").selectExpr(
        "address_id", *ADDRESS_FIELDS, "rowguid AS address_rowguid"
    )
    links = filter_changed_rows(merge.entity_addresses(), "insert").selectExpr(
        PERSON,
        "address_type_id",
        f"{CAUSE} AS request_id",
        "address_id",
        "rowguid AS link_rowguid",
        "modified_date",
    )
    return links.join(addresses, "address_id").select(
        PERSON,
        "address_type_id",
        "request_id",
        *addresses.columns,
        "link_rowguid",
        "modified_date",
    )


def merge_territory_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all territory assignments, with source rows moved to their targets and their audit columns updated."""
    return apply_changes(build_merge_plan(spark, data_dir).territory_history())


def merge_quota_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the quota history, with each target's missing dates filled from its sources."""
    return apply_changes(
        build_merge_plan(spark, data_dir, "quota_history").quota_history()
    )


def merge_stores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all stores, with each source's stores reassigned to its target and their audit columns updated."""
    entities = apply_changes(
        build_merge_plan(spark, data_dir, "business_entities").store_handover()
    )
    return entities.filter(IS_STORE).select(
        PERSON, "entity_name", "sales_person_id", *_STAMPS
    )


def merge_balances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the remaining salespeople, with each source's amounts added to its target."""
    return apply_changes(build_merge_plan(spark, data_dir).salespeople())


def merge_retire_employees(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all employees, with the sources marked inactive and their email addresses cleared."""
    merge = build_merge_plan(spark, data_dir, "business_entities")
    entities = apply_changes(merge.retirement(merge.tables["business_entities"]))
    return entities.filter(IS_EMPLOYEE).select(
        PERSON, "current_flag", "email_addresses", *_STAMPS
    )


# Audits


def merge_dry_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize what each accepted request would reassign, delete and insert."""
    return audits.dry_run(build_merge_plan(spark, data_dir, *SALES_TABLES))


def merge_change_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """List every existing row that the merge updates or deletes, with the request that causes the change."""
    return audits.build_change_log(build_merge_plan(spark, data_dir, *SALES_TABLES))


def merge_legacy_losses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the quota data each target would lose if the merge ran in legacy mode."""
    return audits.compare_legacy_quotas(
        build_merge_plan(spark, data_dir, "quota_history")
    )


def quota_collisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the quota rows that the merge drops, each joined to the retained row."""
    return audits.find_quota_collisions(
        build_merge_plan(spark, data_dir, "quota_history")
    )


def quota_attainment_after_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute quota attainment from the merged orders and quota history."""
    merge = build_merge_plan(spark, data_dir, "quota_history", "order_headers")
    return audits.quota_attainment(
        apply_changes(merge.quota_history()), apply_changes(merge.order_headers())
    )


def territory_overlaps_after_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the territory assignments that overlap in time for the same salesperson after the merge."""
    return audits.find_territory_overlaps(build_merge_plan(spark, data_dir))
