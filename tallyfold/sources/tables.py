"""Readers for input tables, each stored as `<table>.parquet` in a data directory."""

from collections.abc import Collection, Iterable, Mapping

from pyspark.sql import DataFrame, SparkSession

from tallyfold.session import run_concurrently
from tallyfold.sources.schemas import COLUMN_TYPES

Tables = Mapping[str, DataFrame]


class MissingColumnsError(ValueError):
    """Raised when an input is missing required columns."""


def require_columns(
    source: str, columns: Collection[str], required: Iterable[str]
) -> None:
    """Raise `MissingColumnsError` if `source` is missing any required column."""
    missing = [name for name in required if name not in columns]
    if missing:
        raise MissingColumnsError(
            f"{source} lacks the required columns {', '.join(missing)}"
        )


def get_table_path(data_dir: str, name: str) -> str:
    """Return the path of an input table."""
    return f"{data_dir}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table and validate that it has the required columns.

    The schema is inferred from the files. Applying the declared schema would read missing columns as nulls
    and drop extra columns when the table is rewritten.
    """
    path = get_table_path(data_dir, name)
    df = spark.read.parquet(path)
    require_columns(path, df.columns, COLUMN_TYPES[name])
    return df


def read_tables(
    spark: SparkSession, data_dir: str, names: Iterable[str]
) -> dict[str, DataFrame]:
    """Read multiple input tables and return them keyed by name, in the requested order."""
    return run_concurrently(
        spark, lambda name: read_table(spark, data_dir, name), dict.fromkeys(names)
    )
