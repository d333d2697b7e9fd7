"""Lossless reading and writing of CSV files with a header.

Spark's built-in reader processes each multiline CSV file in a single task. This module instead reads files of
any size as line-based splits. The first pass records each split's ending quote state for both possible starting
states, inside or outside a quoted cell. That small table determines each split's actual starting state, and the
second pass parses the records in place with Spark's parser. Only records that span a split boundary are shuffled.
"""

from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyfold.operators.joins import fits_broadcast
from tallyfold.session import materialize_as_table
from tallyfold.sources.csv_splits import (
    PLAN_SCHEMA,
    PROBE_SCHEMA,
    RECORD_SCHEMA,
    MalformedCsvError,
    SplitReader,
    parse_header,
    to_record_batches,
)
from tallyfold.sources.files import HadoopFileSystem, plain_path
from tallyfold.sources.tables import require_columns

# RFC 4180 quoting. Spark's defaults would escape with backslashes, drop NUL characters and trim cells.
CSV_OPTIONS = {
    "header": "true",
    "encoding": "UTF-8",
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "multiLine": "true",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "quoteAll": "true",
    "mode": "FAILFAST",
}
FORMAT_OPTIONS = {"parquet": {}, "csv": CSV_OPTIONS}

# Longer records are rejected, so that an unclosed quote cannot make a task buffer the rest of a file.
MAX_RECORD_BYTES = 2**20

_SAMPLE_BYTES = 2**16
_PARALLELISM_SETTING = "spark.sql.leafNodeDefaultParallelism"
# The parser only flags records with the wrong number of cells, so that the load can fail with a clear error message.
_CORRUPT_RECORD_OPTIONS = {"mode": "PERMISSIVE", "columnNameOfCorruptRecord": "misfit"}


def csv_ingest(
    spark: SparkSession,
    path: str,
    required: Sequence[str],
    max_record_bytes: int = MAX_RECORD_BYTES,
) -> DataFrame:
    """Load a UTF-8 CSV file, or a directory of them, with every column as a string and empty cells as ''.

    Records end with LF, CRLF or CR, and empty lines are skipped. A file's first line is its header, and columns
    are matched by name, so files may order them differently or have extra columns. A quote within an unquoted
    cell is a literal. A file with a missing `required` column or an unclosed quoted cell is rejected before any
    row is loaded. A record with the wrong number of cells, or larger than `max_record_bytes`, fails the load.
    """
    reader = SplitReader(_detect_line_separator(spark, path), max_record_bytes)
    text_df = _with_fixed_splits(spark).read.text(
        path, lineSep=reader.separator.decode()
    )
    lines = text_df.select(
        _file_id(),
        F.expr("_metadata.file_block_start AS split"),
        F.expr("binary(value) AS line"),
    )
    # Rebind to the caller's session: a union uses its first DataFrame's session, while the scan keeps its own settings.
    lines = spark.createDataFrame([], lines.schema).limit(0).union(lines)
    probes = lines.mapInArrow(lambda batches: reader.probe(batches), PROBE_SCHEMA)
    plan = materialize_as_table(
        probes.groupBy("file").applyInArrow(
            lambda rows: reader.plan_file(rows), PLAN_SCHEMA
        )
    )

    headers = _validate_headers(plan, text_df, path, required)
    layouts = [parse_header(header) for header in headers]
    columns = list(dict.fromkeys(name for layout in layouts for name in layout))
    plan = plan.withColumn(
        "layout", F.array_position(F.array(*map(F.lit, headers)), F.col("header")) - 1
    )
    inner_records = _with_split_plan(lines, plan).mapInArrow(
        lambda batches: to_record_batches(reader.inner_records(batches)), RECORD_SCHEMA
    )
    crossing_records = plan.filter("length(crossing) > 0").mapInArrow(
        lambda batches: to_record_batches(reader.crossing_records(batches)),
        RECORD_SCHEMA,
    )
    return parse_records(inner_records.union(crossing_records), layouts, columns)


def parse_records(
    records: DataFrame, layouts: Sequence[Sequence[str]], columns: Sequence[str]
) -> DataFrame:
    """Parse each `record` into the string `columns`. Columns missing from its `layout` are filled with ''."""
    cases = [
        (F.col("layout") == layout_id, names) for layout_id, names in enumerate(layouts)
    ]
    parse_exprs = [
        F.when(matches & (F.col("bare_cells") != len(names)), _parse_record(len(names)))
        for matches, names in cases
    ]
    # Fast path: if no cell contains a comma or a quote, splitting gives the same result as the parser at far lower cost.
    cells = F.coalesce("cells", F.split(F.replace("record", F.lit('"')), ","))
    parsed = records.withColumn(
        "cells", F.explode_outer(F.coalesce(*parse_exprs))
    ).withColumn("cells", cells)

    def extract_column(name: str) -> Column:
        candidates = [
            F.when(matches, F.get("cells", names.index(name)))
            for matches, names in cases
            if name in names
        ]
        return F.coalesce(*candidates, F.lit(""))

    return parsed.select(*map(extract_column, columns)).toDF(*columns)


def _parse_record(num_columns: int) -> Column:
    """Parse `record` into a one-row array of cells, so it is parsed and validated once, whichever columns are used."""
    fields = [f"cell{i}" for i in range(num_columns)]
    schema = ", ".join(f"{field} string" for field in [*fields, "misfit"])
    error = F.raise_error(
        F.format_string(
            "A file has a record that does not fit its header: %.100s", "record"
        )
    )

    def validate(parsed: Column) -> Column:
        return F.when(
            parsed["misfit"].isNull(), F.array(*[parsed[field] for field in fields])
        ).otherwise(error)

    return F.transform(
        F.array(F.from_csv("record", schema, CSV_OPTIONS | _CORRUPT_RECORD_OPTIONS)),
        validate,
    )


def _file_id() -> Column:
    return F.xxhash64("_metadata.file_path").alias("file")


def _detect_line_separator(spark: SparkSession, path: str) -> bytes:
    """Detect the line separator for the text scan. It does not affect results, but keeps CR-only files splittable."""
    for file in map(plain_path, spark.read.text(path).inputFiles()[:1]):
        sample = HadoopFileSystem(spark, file).read_head(file, _SAMPLE_BYTES)
        if len(sample) == _SAMPLE_BYTES and b"\r" in sample and b"\n" not in sample:
            return b"\r"
    return b"\n"


def _with_fixed_splits(spark: SparkSession) -> SparkSession:
    """Clone the session so that both passes use the same splits, even if settings or executors change."""
    cloned_session = spark.newSession()
    settings = {
        _PARALLELISM_SETTING: str(spark.sparkContext.defaultParallelism)
    } | spark.conf.getAll
    for name, value in settings.items() - cloned_session.conf.getAll.items():
        try:
            cloned_session.conf.set(name, value)
        except AnalysisException as error:
            # A later `getOrCreate` can leave application-level settings in a session; these cannot be set on another.
            if not error.getCondition().startswith("CANNOT_MODIFY"):
                raise
    return cloned_session


def _with_split_plan(lines: DataFrame, plan: DataFrame) -> DataFrame:
    """Join each line to the plan for its split, preserving line order."""
    join_keys = ["file", "split"]
    plan = plan.select(*join_keys, "layout", "has_header", "starts_inside")
    if fits_broadcast(plan):
        return lines.join(F.broadcast(plan), join_keys)
    numbered = lines.withColumn("place", F.monotonically_increasing_id())
    return (
        numbered.join(plan, join_keys)
        .repartition(*join_keys)
        .sortWithinPartitions(*join_keys, "place")
    )


def _validate_headers(
    plan: DataFrame, text_df: DataFrame, path: str, required: Sequence[str]
) -> list[bytes]:
    """Validate and return the distinct header lines. File IDs are resolved to paths only when a file is rejected."""
    header_groups = (
        plan.groupBy("header", "fault")
        .agg(F.min("file"), F.count_distinct("file"))
        .orderBy("header")
        .collect()
    )
    paths_df = text_df.select(_file_id(), "_metadata.file_path")
    for header, error, file_id, _ in header_groups:
        columns = parse_header(header)
        error = error or (
            "names a column twice" if len(set(columns)) < len(columns) else None
        )
        if error or not columns or not set(required) <= set(columns):
            file_path = plain_path(
                paths_df.filter(F.col("file") == file_id).first().file_path
            )
            require_columns(file_path, columns, required)
            raise MalformedCsvError(f"{file_path} {error or 'has no header'}")
    input_files = set(map(plain_path, text_df.inputFiles())) or {path}
    if sum(count for *_, count in header_groups) < len(input_files):
        empty_files = input_files - {
            plain_path(row.file_path) for row in paths_df.distinct().toLocalIterator()
        }
        require_columns(min(empty_files), (), required)
    return [bytes(header) for header, *_ in header_groups]
