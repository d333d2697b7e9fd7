"""Test helpers for building small tables and comparing results."""

import inspect
import os
from collections import Counter
from contextlib import contextmanager
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tallyfold.sources.schemas import COLUMN_TYPES
from tallyfold.sources.tables import get_table_path

_ARROW_TYPES = {
    "string": pa.string(),
    "bigint": pa.int64(),
    "int": pa.int32(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
    "decimal(19,4)": pa.decimal128(19, 4),
    "array<string>": pa.list_(pa.string()),
}

# Force small test tables through the execution paths used for large tables.
LARGE_TABLE_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.execution.arrow.maxRecordsPerBatch": "16",
    "spark.sql.shuffle.partitions": "3",
}
# Lower the AQE thresholds so that a few thousand rows on one join key count as skew.
SKEW_JOIN_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
    "spark.sql.shuffle.partitions": "40",
}


def create_df(spark, schema, rows):
    """Create a DataFrame from a DDL schema string and row tuples."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    records = [dict(zip(arrow_schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(pa.Table.from_pylist(records, arrow_schema))


def write_rows(path, table, rows):
    """Write rows of an input table to a Parquet file. Each row is a dict or a tuple; omitted columns are null."""
    schema = pa.schema(
        (name, _ARROW_TYPES[dtype]) for name, dtype in COLUMN_TYPES[table].items()
    )
    records = [
        row if isinstance(row, dict) else dict(zip(schema.names, row)) for row in rows
    ]
    os.makedirs(os.path.dirname(path), exist_ok=True)
    pq.write_table(pa.Table.from_pylist(records, schema), path)


def write_tables(data_dir, tables):
    """Write all input tables to `data_dir` and return its path. Tables missing from `tables` are written empty."""
    for name in COLUMN_TYPES:
        write_rows(get_table_path(data_dir, name), name, tables.get(name, []))
    return str(data_dir)


def get_query_sql_params(query_module, sql_module):
    """Return pytest parameters pairing each query function with the SQL constant of the same name, if there is one."""
    return [
        pytest.param(query, getattr(sql_module, name.upper()), id=name)
        for name, query in inspect.getmembers(query_module, inspect.isfunction)
        if query.__module__ == query_module.__name__
        and hasattr(sql_module, name.upper())
    ]


def get_executed_plan(df, capsys):
    """Execute `df` and return its final physical plan."""
    df.collect()
    df.explain()
    return capsys.readouterr().out.split("== Initial Plan ==")[0]


def connect_duckdb(data_dir):
    """Return a DuckDB connection with a view for each input table in `data_dir`."""
    connection = duckdb.connect()
    for path in Path(data_dir).glob("*.parquet"):
        path_pattern = f"{path}/*.parquet" if path.is_dir() else path
        connection.execute(
            f"CREATE VIEW {path.stem} AS SELECT * FROM read_parquet('{path_pattern}')"
        )
    return connection


def _comparable(value):
    if isinstance(value, list):
        return tuple(value)
    return float(f"{value:.9g}") if isinstance(value, float) else value


def to_multiset(rows):
    """Convert a DataFrame or an iterable of rows to a multiset, rounding floats to nine significant digits."""
    rows = rows.collect() if hasattr(rows, "collect") else rows
    return Counter(tuple(map(_comparable, row)) for row in rows)


def assert_same_rows(actual, expected):
    actual_counts = to_multiset(actual)
    expected_counts = to_multiset(expected)
    extra = list(actual_counts - expected_counts)
    missing = list(expected_counts - actual_counts)
    assert (
        not extra and not missing
    ), f"{len(extra)} surplus {extra[:3]}, {len(missing)} missing {missing[:3]}"


_SPARK_TYPES = {
    "VARCHAR": "string",
    "INTEGER": "int",
    "TIMESTAMP": "timestamp_ntz",
    "VARCHAR[]": "array<string>",
}


def assert_matches_sql(df, sql, data_dir):
    """Assert that `df` has the same schema and rows as `sql` run in DuckDB on the tables in `data_dir`."""
    result = connect_duckdb(data_dir).execute(sql)
    columns = [
        (name, _SPARK_TYPES.get(str(dtype), str(dtype).lower()))
        for name, dtype, *_ in result.description
    ]
    assert df.dtypes == columns
    assert_same_rows(df, result.fetchall())


@contextmanager
def settings(spark, overrides):
    """Temporarily override Spark session config, restoring the previous values on exit."""
    previous_conf = {key: spark.conf.get(key, None) for key in overrides}
    for key, value in overrides.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in previous_conf.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)
