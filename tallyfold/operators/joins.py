"""Join helpers that tolerate skewed join keys."""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyfold.functions.text import quoted

MAX_BROADCAST_BYTES = 64 * 2**20
_BYTES_PER_CELL = 16

KeyJoin = Callable[[DataFrame, DataFrame, Sequence[str], str], DataFrame]


def lookup(
    rows: DataFrame, table: DataFrame, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join `rows`, whose keys may be skewed, to a `table` with few rows per key, using null-safe equality.

    Adaptive query execution (AQE) splits a skewed partition only when both sides come directly from a
    shuffle. A table that was just grouped by the key would keep its partitioning and prevent the split.
    Null-safe equality hashes differently from grouping, which forces the required shuffles.
    """
    aliases = {key: f"_lookup_{key}" for key in keys}
    condition = " AND ".join(
        f"{quoted(key)} <=> {quoted(alias)}" for key, alias in aliases.items()
    )
    return rows.join(table.withColumnsRenamed(aliases), F.expr(condition), how).drop(
        *aliases.values()
    )


def bucket_join(
    rows: DataFrame, table: DataFrame, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Equi-join tables bucketed by `keys` without a shuffle. Unlike in `lookup`, null keys never match."""
    return rows.join(table, list(keys), how)


def semi_join(rows: DataFrame, keys: DataFrame) -> DataFrame:
    """Return the rows that have a null-safe match in `keys`, joining on all columns of `keys`."""
    return lookup(rows, keys.distinct(), keys.columns, "left_semi")


def anti_join(rows: DataFrame, keys: DataFrame) -> DataFrame:
    """Return the rows that have no null-safe match in `keys`, joining on all columns of `keys`."""
    return lookup(rows, keys.distinct(), keys.columns, "left_anti")


def flag_matches(rows: DataFrame, keys: DataFrame, flag_col: str) -> DataFrame:
    """Add a boolean `flag_col` that is true for the rows that `semi_join` would keep."""
    joined = lookup(
        rows, keys.distinct().withColumn(flag_col, F.lit(True)), keys.columns
    )
    return joined.withColumn(flag_col, F.isnotnull(flag_col))


def is_broadcast_enabled(spark: SparkSession) -> bool:
    """Return whether broadcast joins are enabled in the session."""
    return not spark.conf.get("spark.sql.autoBroadcastJoinThreshold").startswith("-")


def fits_broadcast(df: DataFrame) -> bool:
    """Measure whether `df` is small enough to broadcast.

    Spark's own estimate ignores filters and multiplies the sizes of joined tables. By the time AQE
    has runtime statistics, the large side of the join has already been shuffled.
    """
    if not is_broadcast_enabled(df.sparkSession):
        return False
    size_exprs = [
        f"{_BYTES_PER_CELL}L + coalesce(octet_length(string({quoted(name)})), 0)"
        for name in df.columns
    ]
    (size_bytes,) = df.selectExpr(f"coalesce(sum({' + '.join(size_exprs)}), 0)").first()
    return size_bytes <= MAX_BROADCAST_BYTES


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Add a broadcast hint to `df` if its measured size allows; otherwise leave it to a shuffle join."""
    return F.broadcast(df) if fits_broadcast(df) else df


def prefilter(rows: DataFrame, keys: DataFrame) -> DataFrame:
    """Drop the rows with no match in `keys`, using a broadcast semi join to avoid a shuffle.

    This is only an optimization ahead of an aggregation and a join: if `keys` cannot be broadcast, all rows are kept.
    """
    return (
        rows.join(F.broadcast(keys), keys.columns, "left_semi")
        if fits_broadcast(keys)
        else rows
    )
