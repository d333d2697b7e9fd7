import csv
import gzip
import io
import itertools
import random
from functools import partial

import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import settings as hypothesis_settings
from hypothesis import strategies as st

from tallyfold.sources.csv_files import CSV_OPTIONS, csv_ingest, parse_records
from tallyfold.sources.csv_splits import (
    MalformedCsvError,
    SplitReader,
    to_record_batches,
)
from tallyfold.sources.tables import MissingColumnsError
from tests.support import (
    LARGE_TABLE_CONF,
    assert_same_rows,
    get_executed_plan,
    create_df,
    settings,
)

SPLIT_BYTES_SETTING = "spark.sql.files.maxPartitionBytes"

# Synthetic raw CSV fields: unquoted fields may contain bare quotes, and quoted fields may contain anything.
PLAIN_CELLS = st.text('a" é', max_size=4).filter(
    lambda field: not field.startswith('"')
)
QUOTED_CELLS = st.text('a",\r\n', max_size=6).map(
    lambda field: '"' + field.replace('"', '""') + '"'
)
LINE_ENDS = st.sampled_from(["\n", "\r\n", "\r", "\n\n"])
RECORDS = st.tuples(
    PLAIN_CELLS | QUOTED_CELLS, st.just(","), PLAIN_CELLS | QUOTED_CELLS, LINE_ENDS
).map("".join)


@pytest.fixture(params=["whole", "in splits"])
def ingest(spark, request):
    """Run csv_ingest with one split per file, and with splits so small that most lines get their own."""
    with settings(
        spark,
        (
            {}
            if request.param == "whole"
            else LARGE_TABLE_CONF | {SPLIT_BYTES_SETTING: "12"}
        ),
    ):
        yield partial(csv_ingest, spark)


@hypothesis_settings(max_examples=300, deadline=None)
@given(
    st.sampled_from(["", "\n", "\r\n\n"]),
    LINE_ENDS,
    st.lists(RECORDS, max_size=8),
    st.randoms(),
)
def test_split_reader_matches_sequential_reader_for_any_splits(
    spark, leading_blank_lines, header_end, records, rng
):
    content = f"{leading_blank_lines}a,b{header_end}{''.join(records)}"
    separator = rng.choice([b"\n", b"\r"])
    reader = SplitReader(separator, 1000)
    lines = content.encode().split(separator)
    split_ids = list(itertools.accumulate(rng.randrange(2) for _ in lines))
    table = pa.table({"file": [0] * len(lines), "split": split_ids, "line": lines})
    plan = reader.plan_file(pa.Table.from_batches(reader.probe(table.to_batches(3))))
    plan = plan.append_column("layout", plan["file"])
    planned_lines = plan.take(
        [split_id - split_ids[0] for split_id in split_ids]
    ).append_column("line", table["line"])
    raw_records = itertools.chain(
        reader.inner_records(planned_lines.to_batches(2)),
        reader.crossing_records(plan.filter(plan["crossing"].is_valid()).to_batches()),
    )
    records_df = spark.createDataFrame(
        pa.Table.from_batches(to_record_batches(raw_records)).combine_chunks()
    )
    parsed_df = parse_records(records_df, [["a", "b"]], ["a", "b"])
    assert_same_rows(
        parsed_df, list(filter(None, csv.reader(io.StringIO(content, newline=""))))[1:]
    )


@pytest.mark.parametrize(
    "conditions",
    [
        {},
        {SPLIT_BYTES_SETTING: "3000"},
        LARGE_TABLE_CONF | {SPLIT_BYTES_SETTING: "3000"},
    ],
)
def test_csv_round_trip_preserves_field_values(spark, conditions, tmp_path):
    # Synthetic values: every short combination of CSV special characters.
    values = [
        "".join(chars)
        for size in range(4)
        for chars in itertools.product('",\\ \n\r\t#é\0', repeat=size)
    ]
    values += [
        None,
        "NA",
        "NULL",
        "null",
        "007",
        "\ufeffmark",
        "😀",
        "long " * 5000,
        "looks,like a row\n" * 500,
    ]
    rows = [(value, value) for value in values]
    create_df(spark, "first string, last string", rows).write.options(
        **CSV_OPTIONS
    ).csv(str(tmp_path / "cells"))
    with settings(spark, conditions):
        assert_same_rows(
            csv_ingest(spark, str(tmp_path / "cells"), ["first"]),
            [(value or "",) * 2 for value in values],
        )


def test_columns_are_matched_by_header_and_extra_columns_are_kept(ingest, tmp_path):
    (tmp_path / "a [1].csv").write_text("key,count\nA,1\n\nB,")
    (tmp_path / "b 100%.csv").write_bytes(
        '\ufeff"count",note.text,key\r\n2,"x, y",C\r\n'.encode()
    )
    (tmp_path / "c.csv.gz").write_bytes(gzip.compress(b"key,count\nD,4\n"))
    loaded_df = ingest(str(tmp_path), ["key", "count"]).select(
        "key", "count", "`note.text`"
    )
    assert_same_rows(
        loaded_df, [("A", "1", ""), ("B", "", ""), ("C", "2", "x, y"), ("D", "4", "")]
    )


def test_handles_cr_line_endings_leading_blank_lines_and_bare_quotes(ingest, tmp_path):
    (tmp_path / "cr.csv").write_bytes(b"key,note\rA,1\rB,2\r")
    (tmp_path / "blank.csv").write_bytes(b"\nkey,note\nC,1\nD,2\n")
    (tmp_path / "inches.csv").write_bytes(b'key,note\nE,5" pipe\nF,x\nG,6" pipe\n')
    expected = [
        ("A", "1"),
        ("B", "2"),
        ("C", "1"),
        ("D", "2"),
        ("E", '5" pipe'),
        ("F", "x"),
        ("G", '6" pipe'),
    ]
    assert_same_rows(ingest(str(tmp_path), ["key"]), expected)


def test_records_are_parsed_once_directly_from_file_scan(spark, tmp_path, capsys):
    (tmp_path / "plain.csv").write_text("key,count\nA,1\nB,2\n")
    loaded_df = csv_ingest(spark, str(tmp_path), ["key"])
    plan = get_executed_plan(loaded_df.filter("key = 'A'"), capsys)
    assert plan.count("from_csv(") == 1
    assert "FileScan text" in plan and "ExistingRDD" not in plan
    assert loaded_df.sparkSession is spark


def test_only_records_with_embedded_commas_or_quotes_need_full_parser(spark):
    # Synthetic records: the first four have no comma or quote inside a field.
    records = ["a,b", '"a",""', '"x\ny", b', ",", '",",b', '"a""",b', 'a",b', '"a"x,b']
    records_table = pa.Table.from_batches(to_record_batches([(0, pa.array(records))]))
    assert records_table["bare_cells"].to_pylist() == [2] * 4 + [0] * 4
    assert_same_rows(
        parse_records(spark.createDataFrame(records_table), [["a", "b"]], ["a", "b"]),
        csv.reader(records),
    )


def test_ingest_succeeds_when_session_overrides_spark_core_config(spark, tmp_path):
    (tmp_path / "plain.csv").write_text("key,count\nA,1\n")
    reject_core_confs_key = "spark.sql.legacy.setCommandRejectsSparkCoreConfs"
    with settings(spark, {reject_core_confs_key: "false"}), settings(
        spark, {"spark.task.maxFailures": "7"}
    ):
        with settings(spark, {reject_core_confs_key: "true"}):
            assert_same_rows(csv_ingest(spark, str(tmp_path), ["key"]), [("A", "1")])


def test_preserves_text_after_closing_quote_and_unicode_noncharacters(spark, tmp_path):
    # Synthetic fields, quoted and unquoted, each followed by every short combination of characters a parser might drop.
    suffixes = [
        first + second for first in "a \0\uffff" for second in ["", *'a" \uffff']
    ]
    fields = [
        prefix + suffix
        for prefix in ["", '""', '"a"', '"a"",\r\n\uffff"']
        for suffix in ["", *suffixes]
    ]
    content = "a,b,c\n" + "".join(f"{field},,{field}\n,{field},\n" for field in fields)
    (tmp_path / "odd.csv").write_bytes(content.encode())
    assert_same_rows(
        csv_ingest(spark, str(tmp_path), ["a"]),
        list(csv.reader(io.StringIO(content, newline="")))[1:],
    )


# Synthetic records: one is missing a field, and the other contains an invalid UTF-8 byte.
@pytest.mark.parametrize(
    ("record", "reason"),
    [(b"A", "does not fit its header"), (b"A,\xff", "is not UTF-8")],
)
def test_malformed_record_raises_even_when_all_columns_are_pruned(
    spark, tmp_path, record, reason
):
    (tmp_path / "faulty.csv").write_bytes(b"key,count\n" + record)
    with pytest.raises(Exception, match=reason):
        csv_ingest(spark, str(tmp_path), ["key"]).count()


def test_row_with_extra_fields_raises_instead_of_truncating(ingest, tmp_path):
    (tmp_path / "ragged.csv").write_text("key,count\nA,1,000\n")
    with pytest.raises(Exception, match="does not fit its header"):
        ingest(str(tmp_path), ["key"]).collect()


def test_unclosed_quote_aborts_load(ingest, tmp_path):
    (tmp_path / "open.csv").write_text('key,note\nA,"stray\nB,2\nC,3\n')
    with pytest.raises(
        MalformedCsvError, match="open.csv has a quoted cell that is never closed"
    ):
        ingest(str(tmp_path), ["key"])


def test_record_size_limit_rejects_lines_merged_by_stray_quotes(ingest, tmp_path):
    (tmp_path / "stray.csv").write_text(
        'key,note\nA,"stray\n' + "B,2\n" * 20 + 'C,3"\n'
    )
    with pytest.raises(Exception, match="a record of more than 40 bytes"):
        ingest(str(tmp_path), ["key"], max_record_bytes=40).collect()


def test_any_file_missing_required_column_aborts_load(spark, tmp_path):
    (tmp_path / "good.csv").write_text("key,count\nA,1\n")
    (tmp_path / "short.csv").write_text("key\nB\n")
    with pytest.raises(
        MissingColumnsError, match="short.csv lacks the required columns count"
    ):
        csv_ingest(spark, str(tmp_path), ["key", "count"])


@pytest.mark.parametrize("content", ["", "\n", "A,1\n"])
def test_file_without_header_is_rejected(spark, tmp_path, content):
    (tmp_path / "bare.csv").write_text(content)
    with pytest.raises(
        MissingColumnsError, match="bare.csv lacks the required columns key, count"
    ):
        csv_ingest(spark, str(tmp_path), ["key", "count"])


@pytest.mark.parametrize("line_end", ["\n", "\r"])
def test_large_file_is_read_in_parallel_without_shuffle(
    spark, tmp_path, capsys, line_end
):
    notes = random.Random(0).choices(["plain", f"two{line_end}lines"], k=6000)
    (tmp_path / "large.csv").write_text(
        line_end.join(["key,note", *(f'A,"{note}"' for note in notes)]), newline=""
    )
    with settings(spark, {SPLIT_BYTES_SETTING: "12000"}):
        loaded_df = csv_ingest(spark, str(tmp_path), ["key"])
    # maxPartitionBytes has been restored by now; that must not change the split boundaries between the two passes.
    assert_same_rows(loaded_df, [("A", note) for note in notes])
    assert max(loaded_df.rdd.glom().map(len).collect()) < 2000
    assert "Shuffle" not in get_executed_plan(loaded_df, capsys)
