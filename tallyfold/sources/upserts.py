"""Upserts and incremental aggregation for stored tables, rewriting only the partitions that a batch affects."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyfold.operators.joins import fits_broadcast, lookup
from tallyfold.operators.relational import group_sum, last_per_key
from tallyfold.operators.repeated_keys import split_by_key_uniqueness
from tallyfold.session import materialize_as_table
from tallyfold.sources.store import Draft, get_period_labels


def upsert_latest(
    draft: Draft,
    name: str,
    rows: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    period: Column,
) -> None:
    """Upsert `rows`, keeping the last stored or new row per key by `order_by`. The keys must determine `period`."""
    latest_df = _deduplicate_latest(rows, keys, order_by)
    if name in draft.names:
        latest_df = materialize_as_table(latest_df)
        latest_df = merge_revisions(
            draft.table(name, get_period_labels(latest_df, period)),
            latest_df,
            keys,
            order_by,
        )
    draft.write_periods(name, latest_df, period)


def merge_revisions(
    stored_df: DataFrame,
    batch_df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
) -> DataFrame:
    """Merge two DataFrames that are each unique on `keys`, keeping the latest row per key.

    If the batch keys are small enough to broadcast, unmatched stored rows are not shuffled.
    """
    if not fits_broadcast(batch_df.select(*keys)):
        return _deduplicate_latest(stored_df.unionByName(batch_df), keys, order_by)
    batch_keys = F.broadcast(batch_df.select(*keys))
    candidates_df = lookup(stored_df, batch_keys, keys, "left_semi").unionByName(
        batch_df
    )
    return lookup(stored_df, batch_keys, keys, "left_anti").unionByName(
        last_per_key(candidates_df, keys, order_by)
    )


def _deduplicate_latest(
    rows: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Deduplicate like `last_per_key`, but sort and shuffle only the rows that may have a duplicate key."""
    unique_df, candidates_df = split_by_key_uniqueness(rows, keys)
    return unique_df.unionByName(last_per_key(candidates_df, keys, order_by))


def add_to_totals(
    draft: Draft,
    name: str,
    increments: DataFrame,
    keys: Sequence[str],
    period: Column | None = None,
) -> None:
    """Add the non-key columns of `increments` to the stored totals. The keys must determine `period`."""
    rows = increments
    if name in draft.names:
        rows = draft.table(
            name, None if period is None else get_period_labels(increments, period)
        ).unionByName(increments)
    totals_df = group_sum(
        rows, keys, [column for column in increments.columns if column not in keys]
    )
    # Summing widens decimal precision, so cast back to keep the stored schema stable across batches.
    totals_df = totals_df.selectExpr(
        *[
            f"CAST({column} AS {dtype}) AS {column}"
            for column, dtype in increments.dtypes
        ]
    )
    if period is None:
        draft.write(name, totals_df)
    else:
        draft.write_periods(name, totals_df, period)
