"""Column profiling for tables whose columns are all strings."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyfold.functions.numbers import CELL_CLASSES, cell_class
from tallyfold.functions.text import quoted


def text_column_counts(df: DataFrame) -> DataFrame:
    """Count the rows, empty strings, distinct values and total characters of each column."""
    return (
        _value_counts(df)
        .groupBy("column_name")
        .agg(
            F.sum("cells").alias("row_count"),
            F.expr("sum(if(value = '', cells, 0))").alias("empty_cells"),
            F.count("value").alias("distinct_values"),
            F.expr("sum(cells * coalesce(length(value), 0))").alias("total_characters"),
        )
    )


def cell_class_counts(df: DataFrame) -> DataFrame:
    """Count the cells in each of `CELL_CLASSES` for every column of numeric strings."""
    class_counts = [
        F.expr(f"sum(if(class = '{name}', cells, 0)) AS {name}_cells")
        for name in CELL_CLASSES
    ]
    return (
        _value_counts(df)
        .withColumn("class", cell_class("value"))
        .groupBy("column_name")
        .agg(*class_counts)
    )


def _value_counts(df: DataFrame) -> DataFrame:
    """Count the occurrences (`cells`) of each `value` per `column_name`, in a single table scan."""
    unpivoted = df.select(
        F.posexplode(F.array(*map(quoted, df.columns))).alias("position", "value")
    )
    counts = unpivoted.groupBy("position", "value").agg(F.count("*").alias("cells"))
    # Add a zero-count row per column so that every column is listed even when the table is empty.
    positions = df.sparkSession.range(0, len(df.columns), numPartitions=1)
    zero_counts = positions.selectExpr(
        "int(id) AS position", "string(NULL) AS value", "0L AS cells"
    )
    return counts.unionByName(zero_counts).withColumn(
        "column_name", F.lit(df.columns)[F.col("position")]
    )
