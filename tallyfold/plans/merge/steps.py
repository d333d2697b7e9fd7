"""Intermediate results of each batch merge step, for tracing why a row changed."""

from pyspark.sql import DataFrame, SparkSession

from tallyfold.functions.identifiers import format_key
from tallyfold.operators.integrity import check_integrity
from tallyfold.operators.mutations import (
    CAUSE,
    CHANGE,
    TARGET,
    filter_changed_rows,
    apply_changes,
    select_source_rows,
)
from tallyfold.operators.relational import union_with_label
from tallyfold.plans.merge.effects import (
    PERSON,
    SALES_CONSTRAINTS,
    SALES_TABLES,
    TABLE_KEYS,
)
from tallyfold.plans.merge.inputs import build_merge_plan
from tallyfold.sources.schemas import AMOUNT_COLUMNS
from tallyfold.sources.tables import read_tables


def _get_changes_with_request_id(marked_df: DataFrame, change_type: str) -> DataFrame:
    return (
        filter_changed_rows(marked_df, change_type)
        .drop(CHANGE)
        .withColumnRenamed(CAUSE, "request_id")
    )


def existing_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the duplicate keys and orphaned rows in the sales tables before any merge."""
    return check_integrity(
        read_tables(spark, data_dir, SALES_TABLES), SALES_CONSTRAINTS
    )


def source_address_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the address id of every link that belongs to a source."""
    return _get_changes_with_request_id(
        build_merge_plan(spark, data_dir).link_removal(), "delete"
    ).select("request_id", "address_id")


def deleted_addresses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the addresses that are deleted because a source links to them."""
    return _get_changes_with_request_id(
        build_merge_plan(spark, data_dir, "addresses").address_removal(), "delete"
    )


def remaining_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the address links that remain after deleting the sources' links."""
    return apply_changes(build_merge_plan(spark, data_dir).link_removal())


def missing_address_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the requested address types that targets lack, each with the request that supplies the address."""
    return (
        build_merge_plan(spark, data_dir)
        .address_grants()
        .select("request_id", PERSON, "address_type_id")
    )


def new_address_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the id of each new address with the request that supplies it."""
    return build_merge_plan(spark, data_dir, "addresses").new_addresses.select(
        "request_id", "address_id"
    )


def merged_addresses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the remaining addresses with the new ones appended."""
    return apply_changes(build_merge_plan(spark, data_dir, "addresses").addresses())


def stamped_assignments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the reassigned territory history rows with their updated audit columns."""
    return _get_changes_with_request_id(
        build_merge_plan(spark, data_dir).territory_history(), "update"
    )


def moved_quotas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the quota rows that are reassigned because the target has no quota for that date."""
    return _get_changes_with_request_id(
        build_merge_plan(spark, data_dir, "quota_history").quota_history(), "update"
    )


def source_amounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the amounts that each source contributes to its target."""
    merge = build_merge_plan(spark, data_dir)
    source_rows = select_source_rows(merge.tables["salespeople"], merge.pairs, PERSON)
    return source_rows.selectExpr(
        f"{PERSON} AS from_id", f"{TARGET} AS to_id", *AMOUNT_COLUMNS
    )


def target_amounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each target's amounts after adding those of its sources."""
    return filter_changed_rows(
        build_merge_plan(spark, data_dir).salespeople(), "update"
    ).select(PERSON, *AMOUNT_COLUMNS)


def merged_row_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the key and modification time of every row in the seven tables after the merge."""
    merge = build_merge_plan(spark, data_dir, *SALES_TABLES)
    row_keys_by_table = {
        name: apply_changes(merge.marked(name)).select(
            format_key(key).alias("row_key"), "modified_date"
        )
        for name, key in TABLE_KEYS.items()
    }
    return union_with_label(row_keys_by_table, "table_name")
