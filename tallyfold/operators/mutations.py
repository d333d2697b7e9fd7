"""UPDATE, DELETE and INSERT operators for merging entities, implemented as DataFrame transformations.

`pairs` maps source entities to their merge targets. It has one row per source, with the columns

    request_id   the request that triggered the merge
    from_id      the source entity, which is merged away
    to_id        the target entity, which survives and is never a source itself
    precedence   orders the sources of one target; the lowest value wins a conflict

Every operator returns a *marked* table: all rows with their new values, plus two marker columns that hold
the change type and the request that caused it. The new state, the change log, the dry run and the row
counts are all derived from these markers, so they are always consistent. Columns that an operator does
not reference are passed through unchanged.
"""

from collections.abc import Collection, Mapping, Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyfold.functions.dates import to_timestamp_ntz
from tallyfold.functions.identifiers import name_based_uuid
from tallyfold.functions.numbers import add_null_safe
from tallyfold.operators.joins import anti_join, broadcast_if_small, lookup, semi_join
from tallyfold.operators.ranking import add_row_numbers
from tallyfold.operators.relational import first_per_key, union_by_name

# Change type: 'update', 'delete', 'insert', or null for an unchanged row.
CHANGE = "_change"
CAUSE = "_cause"

# Temporary columns: the target id and request id of the pair that a row matched.
TARGET = "_target"
_REQUEST = "_request"


def apply_changes(marked_df: DataFrame) -> DataFrame:
    """Return the table's new state by dropping the deleted rows and the marker columns."""
    return marked_df.filter(f"{CHANGE} IS DISTINCT FROM 'delete'").drop(CHANGE, CAUSE)


def filter_changed_rows(marked_df: DataFrame, *change_types: str) -> DataFrame:
    """Return the rows that are marked with one of `change_types`."""
    return marked_df.filter(F.col(CHANGE).isin(*change_types))


def remap_key(
    df: DataFrame, pairs: DataFrame, key: str, only: Column | None = None
) -> DataFrame:
    """Replace source ids in `key` with their target ids. `only` restricts which rows may change."""
    return _mark_changes(
        _match_sources(df, pairs, key), "update", {key: F.col(TARGET)}, only
    )


def delete_by_key(df: DataFrame, pairs: DataFrame, key: str) -> DataFrame:
    """Delete the rows whose `key` is a source id."""
    return _mark_changes(_match_sources(df, pairs, key), "delete")


def soft_delete(
    df: DataFrame,
    pairs: DataFrame,
    key: str,
    values: Mapping[str, Column],
    only: Column | None = None,
) -> DataFrame:
    """Soft-delete the rows whose `key` is a source id by updating them with `values`."""
    return _mark_changes(_match_sources(df, pairs, key), "update", values, only)


def delete_cascade(df: DataFrame, marked_links: DataFrame, key: str) -> DataFrame:
    """Delete the rows referenced by a deleted link, even if other links still reference them."""
    deleted_keys = (
        filter_changed_rows(marked_links, "delete")
        .groupBy(key)
        .agg(F.min(CAUSE).alias(_REQUEST))
    )
    return _mark_changes(lookup(df, broadcast_if_small(deleted_keys), [key]), "delete")


def select_source_rows(df: DataFrame, pairs: DataFrame, key: str) -> DataFrame:
    """Return the rows whose `key` is a source id, with their pair's `TARGET`, request id and `_precedence`."""
    columns = (
        f"from_id AS {key}",
        f"to_id AS {TARGET}",
        f"request_id AS {_REQUEST}",
        "precedence AS _precedence",
    )
    return lookup(df, pairs.selectExpr(*columns), [key], "inner")


def deduplicate_history(
    df: DataFrame, pairs: DataFrame, key: str, unique_cols: Sequence[str]
) -> DataFrame:
    """Keep one row per `TARGET` and `unique_cols`, with its original `key` value.

    The target's own row wins if it has one; otherwise the row of the source that takes precedence does.
    """
    target_rows = semi_join(df, pairs.selectExpr(f"to_id AS {key}")).withColumn(
        TARGET, F.col(key)
    )
    # The target's own rows have a null precedence, which sorts first.
    candidates = union_by_name(
        [select_source_rows(df, pairs, key).drop(_REQUEST), target_rows]
    )
    return first_per_key(candidates, [TARGET, *unique_cols], ["_precedence"]).drop(
        "_precedence"
    )


def merge_history(
    df: DataFrame, pairs: DataFrame, key: str, unique_cols: Sequence[str]
) -> DataFrame:
    """Reassign the source rows kept by `deduplicate_history` to their targets, and delete the other source rows."""
    row_key = [key, *unique_cols]
    survivors = deduplicate_history(df.select(*row_key), pairs, key, unique_cols)
    source_rows = lookup(
        select_source_rows(df, pairs, key).drop(TARGET, "_precedence"),
        survivors,
        row_key,
    )
    change_type = F.expr(f"if({TARGET} IS NULL, 'delete', 'update')")
    unchanged_rows = lookup(
        df, pairs.selectExpr(f"from_id AS {key}"), [key], "left_anti"
    )
    return union_by_name(
        [
            unchanged_rows,
            _mark_changes(source_rows, change_type, {key: F.coalesce(TARGET, key)}),
        ]
    )


def accumulate_balances(
    df: DataFrame,
    pairs: DataFrame,
    key: str,
    amount_cols: Sequence[str],
    excluded_cols: Collection[str] = (),
) -> DataFrame:
    """Add the sources' amounts to their targets, treating null as 0, and delete the sources.

    Source amounts in `excluded_cols` are discarded instead of transferred.
    """
    source_totals = (
        select_source_rows(df, pairs, key)
        .groupBy(F.col(TARGET).alias(key))
        .agg(
            F.min(_REQUEST).alias(_REQUEST),
            *[
                (F.lit(0) if name in excluded_cols else F.sum(name)).alias(
                    f"_gain_{name}"
                )
                for name in amount_cols
            ],
        )
    )
    new_balances = {
        name: add_null_safe(name, f"_gain_{name}", df.schema[name].dataType)
        for name in amount_cols
    }
    marked_df = _mark_changes(
        lookup(delete_by_key(df, pairs, key), source_totals, [key]),
        "update",
        new_balances,
    )
    return marked_df.drop(*[f"_gain_{name}" for name in amount_cols])


def first_request_per_missing_key(
    requests: DataFrame, existing_keys: DataFrame
) -> DataFrame:
    """Return the first request for each key missing from `existing_keys`, whose columns define the key."""
    return anti_join(
        first_per_key(requests, existing_keys.columns, ["request_id"]), existing_keys
    )


def assign_ids(
    df: DataFrame, id_col: str, order_by: Sequence[str], last_used_id: int
) -> DataFrame:
    """Assign sequential ids starting after `last_used_id`, in the given order."""
    return add_row_numbers(df, order_by, id_col).withColumn(
        id_col, F.col(id_col) + last_used_id + 1
    )


def append_rows(marked_df: DataFrame, new_rows: DataFrame) -> DataFrame:
    """Append `new_rows` as inserts, each attributed to its `request_id`. Missing columns are filled with null."""
    common_cols = [name for name in new_rows.columns if name in marked_df.columns]
    return union_by_name(
        [
            marked_df,
            new_rows.selectExpr(
                *common_cols, f"'insert' AS {CHANGE}", f"request_id AS {CAUSE}"
            ),
        ]
    )


def update_audit_columns(
    marked_df: DataFrame, table: str, key: Sequence[str], modified_at: datetime
) -> DataFrame:
    """Generate a new `rowguid` and set `modified_date` to `modified_at` on updated and inserted rows."""
    now = to_timestamp_ntz(modified_at)
    audit_values = {
        "rowguid": name_based_uuid(F.lit(table), *key, CAUSE, "rowguid", now),
        "modified_date": now,
    }
    return marked_df.withColumns(
        _conditional_updates(F.col(CHANGE).isin("update", "insert"), audit_values)
    )


def _match_sources(df: DataFrame, pairs: DataFrame, key: str) -> DataFrame:
    return lookup(
        df,
        pairs.selectExpr(
            f"from_id AS {key}", f"to_id AS {TARGET}", f"request_id AS {_REQUEST}"
        ),
        [key],
    )


def _mark_changes(
    df: DataFrame,
    change_type: Column | str,
    values: Mapping[str, Column] | None = None,
    only: Column | None = None,
) -> DataFrame:
    """Set `values` and the marker columns on rows that matched a request. Other rows keep their existing markers."""
    if CHANGE not in df.columns:
        df = df.selectExpr("*", f"string(NULL) AS {CHANGE}", f"bigint(NULL) AS {CAUSE}")
    is_match = F.isnotnull(_REQUEST) if only is None else F.isnotnull(_REQUEST) & only
    updates = {**(values or {}), CHANGE: F.lit(change_type), CAUSE: F.col(_REQUEST)}
    return df.withColumns(_conditional_updates(is_match, updates)).drop(
        TARGET, _REQUEST
    )


def _conditional_updates(
    condition: Column, values: Mapping[str, Column]
) -> dict[str, Column]:
    return {
        name: F.when(condition, value).otherwise(F.col(name))
        for name, value in values.items()
    }
