"""Row numbering and ranking that avoid sorting a whole group in one task, as a plain window function would."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyfold.operators.joins import lookup
from tallyfold.session import materialize


def add_row_numbers(
    df: DataFrame, order_by: Sequence[Column | str], out_col: str
) -> DataFrame:
    """Add consecutive zero-based row numbers in the given order. Ties are broken arbitrarily.

    The rows are range-partitioned, sorted and materialized, so all downstream reads see the same numbers.
    Only each partition's first id and row count are collected to the driver.
    """
    # Breaking ties by input partition spreads a skewed sort key over several partitions.
    sorted_df = df.withColumn("_slice", F.spark_partition_id()).orderBy(
        *order_by, "_slice"
    )
    indexed_df = materialize(
        sorted_df.withColumns(
            {"_slice": F.spark_partition_id(), out_col: F.monotonically_increasing_id()}
        )
    )
    offsets, rows_before = {}, 0
    for index, first_id, count in sorted(
        indexed_df.groupBy("_slice").agg(F.min(out_col), F.count("*")).collect()
    ):
        offsets[index] = rows_before - first_id
        rows_before += count
    offsets_sql = ", ".join(
        f"{offsets.get(index, 0)}L" for index in range(max(offsets, default=0) + 1)
    )
    return indexed_df.withColumn(
        out_col, F.col(out_col) + F.expr(f"array({offsets_sql})[_slice]")
    ).drop("_slice")


def add_rank(
    df: DataFrame, group_cols: Sequence[str], order_by: Sequence[Column], out_col: str
) -> DataFrame:
    """Add each row's rank within its group: 1 plus the number of rows that sort strictly earlier.

    The `order_by` expressions sort ascending with nulls first; negate a number to rank it descending.
    """
    sort_keys = {f"_sort_{i}": value for i, value in enumerate(order_by)}
    tie_cols = [*group_cols, *sort_keys]
    numbered = add_row_numbers(df.withColumns(sort_keys), tie_cols, "_number")
    tie_starts = numbered.groupBy(*tie_cols).agg(F.min("_number").alias("_tie_start"))
    group_starts = numbered.groupBy(*group_cols).agg(
        F.min("_number").alias("_list_start")
    )
    joined = lookup(lookup(numbered, tie_starts, tie_cols), group_starts, group_cols)
    return joined.select(
        *df.columns, F.expr("_tie_start - _list_start + 1").alias(out_col)
    )


def filter_top_ranks(
    df: DataFrame, group_cols: Sequence[str], measure: str, max_rank: int, out_col: str
) -> DataFrame:
    """Return the rows ranked at most `max_rank` in their group by descending `measure`, including ties.

    Only distinct values are ranked, and each task shuffles at most its top `max_rank` values per group.
    """
    window = Window.partitionBy(*group_cols).orderBy(F.desc(measure))
    ranks = (
        df.groupBy(*group_cols, measure)
        .agg(F.count("*").alias("_ties"))
        .withColumn("_place", F.row_number().over(window))
        .filter(F.col("_place") <= max_rank)
        .withColumn(out_col, F.sum("_ties").over(window) - F.col("_ties") + 1)
        .filter(F.col(out_col) <= max_rank)
        .select(*group_cols, measure, F.col(out_col).cast("int"))
    )
    return lookup(df, ranks, [*group_cols, measure], "inner")
