"""Date range operators that use running totals over days instead of range joins."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyfold.operators.joins import lookup
from tallyfold.operators.relational import group_sum, union_by_name


def count_overlaps(
    periods: DataFrame, start: str, end: str, key_by_output: dict[str, str]
) -> DataFrame:
    """For each `{output_col: key}`, add a column counting the other overlapping periods with the same key.

    Both bounds are inclusive, a null end is open-ended, and no period may end before it starts. The count
    is derived from the periods started by this period's end, minus those that ended before its start.
    """
    intervals = periods.withColumns(
        {
            "_first": F.unix_date(start),
            "_last": F.coalesce(F.unix_date(end), F.lit(2**31 - 1)),
        }
    )
    result = intervals
    for output_col, key in key_by_output.items():
        events = intervals.selectExpr(
            key, "stack(2, _first, 1, 0, _last, 0, 1) AS (_day, _starts, _ends)"
        )
        window = Window.partitionBy(key).orderBy("_day")
        running_totals = group_sum(
            events, [key, "_day"], ["_starts", "_ends"]
        ).withColumns(
            {
                "_begun": F.sum("_starts").over(window),
                "_over": F.sum("_ends").over(window) - F.col("_ends"),
            }
        )
        result = lookup(
            result,
            running_totals.selectExpr(key, "_day AS _last", "_begun"),
            [key, "_last"],
        )
        result = lookup(
            result,
            running_totals.selectExpr(key, "_day AS _first", "_over"),
            [key, "_first"],
        )
        result = result.withColumn(output_col, F.expr("_begun - _over - 1")).drop(
            "_begun", "_over"
        )
    return result.drop("_first", "_last")


def sum_into_periods(
    periods: DataFrame,
    events: DataFrame,
    key: str,
    start: str,
    day: str,
    measures: Sequence[str],
    max_days: int,
) -> DataFrame:
    """Add to each period the sums of `measures` over its events with the same `key`, or 0 if there are none.

    A period lasts `max_days` from its `start`, or until the key's next period starts. Events are
    pre-aggregated by day, so window partitions grow with the number of days rather than of events.
    """
    daily_totals = group_sum(events.filter(F.isnotnull(key)), [key, day], measures)
    window = Window.partitionBy(key).orderBy(day, F.asc_nulls_last(start))
    passthrough_cols = [name for name in periods.columns if name not in (key, start)]
    return (
        union_by_name([periods.withColumn(day, F.col(start)), daily_totals])
        .withColumn(start, F.last(start, ignorenulls=True).over(window))
        .filter(F.datediff(day, start) < max_days)
        .groupBy(key, start)
        .agg(
            *[F.any_value(name, True).alias(name) for name in passthrough_cols],
            *[F.zeroifnull(F.sum(name)).alias(name) for name in measures],
        )
    )
