"""Projections, filters, aggregations and sorts shared by several jobs."""

from collections.abc import Callable, Iterable, Mapping, Sequence
from functools import reduce
from operator import and_, or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyfold.functions.numbers import clean_count
from tallyfold.functions.text import name_key, name_matches, quoted


def all_of(conditions: Iterable[Column]) -> Column:
    """Combine the conditions with AND."""
    return reduce(and_, conditions)


def any_of(conditions: Iterable[Column]) -> Column:
    """Combine the conditions with OR."""
    return reduce(or_, conditions)


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union the DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def union_with_label(dfs: Mapping[str | int, DataFrame], label_col: str) -> DataFrame:
    """Apply `union_by_name`, adding a leading `label_col` that identifies each row's source DataFrame."""
    return union_by_name(
        df.select(F.lit(name).alias(label_col), "*") for name, df in dfs.items()
    )


def clean_counts(df: DataFrame, columns: Iterable[str]) -> DataFrame:
    """Convert the given string columns to counts with `clean_count`."""
    return df.withColumns({name: clean_count(name) for name in columns})


def filter_equals(df: DataFrame, **filters: str) -> DataFrame:
    """Return the rows that match every `column=value` filter, ignoring case and trailing spaces."""
    return (
        df.filter(all_of(name_matches(*pair) for pair in filters.items()))
        if filters
        else df
    )


def filter_optional(df: DataFrame, **filters: str | None) -> DataFrame:
    """Apply `filter_equals`, skipping filters whose value is None or blank."""
    return filter_equals(
        df,
        **{
            column: value
            for column, value in filters.items()
            if value and value.strip(" ")
        },
    )


def filter_all_positive(df: DataFrame, columns: Iterable[str]) -> DataFrame:
    """Return the rows in which all of `columns` are greater than 0."""
    return df.filter(" AND ".join(f"{quoted(name)} > 0" for name in columns))


def delete_where(df: DataFrame, condition: Column) -> DataFrame:
    """Drop the rows where `condition` is true. As in SQL DELETE, rows where it is null are kept."""
    return df.filter(~F.coalesce(condition, F.lit(False)))


def group_sum(
    df: DataFrame, keys: Sequence[Column | str], measures: Iterable[str]
) -> DataFrame:
    """Group by `keys` and sum each measure, keeping its column name."""
    return df.groupBy(*keys).agg(*[F.sum(name).alias(name) for name in measures])


def first_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the first row per key, ordered by `order_by`. Each task shuffles at most one row per key."""
    return _pick_row_per_key(df, keys, order_by, F.min)


def last_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the last row per key, ordered by `order_by`. Each task shuffles at most one row per key."""
    return _pick_row_per_key(df, keys, order_by, F.max)


def _pick_row_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], agg_func: Callable
) -> DataFrame:
    other_cols = [name for name in df.columns if name not in (*keys, *order_by)]
    aggregated = df.groupBy(*keys).agg(
        agg_func(F.struct(*order_by, *other_cols)).alias("_row")
    )
    return aggregated.select(
        *[name if name in keys else f"_row.{name}" for name in df.columns]
    )


def sort_within_parents(
    df: DataFrame, parent_cols: Sequence[str], measure: str, tiebreaker: str
) -> DataFrame:
    """Sort by the names in `parent_cols`, then by `measure` descending, then by `tiebreaker`."""
    return df.orderBy(*map(name_key, parent_cols), F.desc(measure), tiebreaker)


def preview(df: DataFrame, limit: int = 1000) -> DataFrame:
    """Return up to `limit` arbitrary rows, each with the table's full row count as `total_rows`."""
    return df.limit(limit).withColumn("total_rows", df.select(F.count("*")).scalar())


def fingerprint(df: DataFrame) -> str:
    """Return a short checksum of the rows of `df` that is independent of row order and partitioning."""
    row_hash = F.xxhash64(F.to_json(F.struct(*map(quoted, sorted(df.columns)))))
    row_count, hash_sum = df.select(
        F.count("*"), F.sum(row_hash.cast("decimal(28,0)"))
    ).first()
    return f"{row_count}-{int(hash_sum or 0) % 2**64:016x}"
