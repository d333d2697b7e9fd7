"""Test word- and byte-level substring deduplication against brute-force references that enumerate every window."""

import random
import re

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tallyfold.llm import repeats
from tallyfold.llm.seed_extend import remove_repeated_words
from tallyfold.llm.suffix_dedup import remove_earlier_bytes, trim_documents
from tallyfold.llm.winnowing import Winnower
from tests import support
from tests.llm.brute_force import earlier_bytes, repeated_words
from tests.llm.made_up import (
    make_documents_df,
    replace_words,
    make_edge_case_documents,
    generate_text,
)


def make_corpus_with_repeats():
    """Return edge cases, near-duplicates, passages at and just below both thresholds, a frequent passage and a long text."""
    base_text = generate_text("base", 200)
    passage = generate_text("passage", 40)
    long_text = generate_text("long", 40_000)
    rows = [
        *make_edge_case_documents(),
        (20, long_text),
        (19, long_text[150_000:170_000]),
    ]
    rows += [(30 + n, replace_words(base_text, 7 * n, 199 - 3 * n)) for n in range(12)]
    rows += [
        (100 + n, f"{generate_text(n, 30)} {passage} {generate_text(-n - 1, 30)}")
        for n in range(150)
    ]
    for n, shared_text in enumerate(
        [
            generate_text("34", 34),
            generate_text("35", 35),
            "x" * 10 + "0123456789" * 3 + "é" * 4,
            "y" * 48,
        ]
    ):
        rows += [(300 + n, f"A {shared_text} B"), (310 + n, f"C {shared_text} D")]
    return rows


def make_overlapping_corpus():
    """Return random texts over a three-letter alphabet, so that windows frequently overlap, tie and repeat."""
    rng = random.Random(5)
    return [
        (rng.randrange(90), "".join(rng.choices("aab  c", k=rng.randrange(60))))
        for _ in range(120)
    ]


CASES = [
    pytest.param(remove_repeated_words, repeated_words, 35, 5, id="words"),
    pytest.param(remove_earlier_bytes, earlier_bytes, 50, 8, id="bytes"),
]


@pytest.mark.parametrize("operator, brute_force, window, _", CASES)
def test_removes_injected_repeats(spark, operator, brute_force, window, _):
    rows = make_corpus_with_repeats()
    support.assert_same_rows(
        operator(make_documents_df(spark, rows), block_bytes=20_000),
        brute_force(rows, window),
    )


@pytest.mark.parametrize("operator, brute_force, _, window", CASES)
def test_matches_brute_force_with_skewed_anchors_and_small_chunks(
    spark, monkeypatch, operator, brute_force, _, window
):
    monkeypatch.setattr(repeats, "CROWDED_VARIETY", 12)
    monkeypatch.setattr(repeats, "COMPARED_BYTES", 100)
    monkeypatch.setattr("tallyfold.llm.census.TEXT_BYTES_PER_BUCKET", 2000)
    rows = make_overlapping_corpus()
    with support.settings(spark, support.LARGE_TABLE_CONF):
        support.assert_same_rows(
            operator(make_documents_df(spark, rows), window, window // 2, 500),
            brute_force(rows, window),
        )


@pytest.mark.parametrize("operator", [remove_repeated_words, remove_earlier_bytes])
def test_empty_input_returns_no_rows(spark, operator):
    assert operator(make_documents_df(spark, [])).collect() == []


def test_trim_documents_preserves_schema_and_utf8_boundaries(spark):
    shared_text = "z" * 60
    rows = [
        (1, f"é{shared_text}é"),
        (2, f"x ĩ{shared_text}è y"),
        (3, shared_text),
        (4, None),
        (5, ""),
    ]
    docs_df = (
        make_documents_df(spark, rows)
        .drop("row")
        .selectExpr("*", "array(doc_id) AS row", "1 AS `a.b`")
    )
    trimmed_df = trim_documents(docs_df)
    assert trimmed_df.dtypes == docs_df.dtypes
    expected = [(1, rows[0][1], [1]), (2, "x  y", [2]), (4, None, [4]), (5, "", [5])]
    support.assert_same_rows(trimmed_df.select("doc_id", "text", "row"), expected)


def test_text_column_is_scanned_once(spark, sample_dir, capsys):
    plan = support.get_executed_plan(
        remove_earlier_bytes(spark.read.parquet(f"{sample_dir}/documents.parquet")),
        capsys,
    )
    assert len(re.findall(r"FileScan parquet \[[^]]*text#", plan)) == 1


@settings(deadline=None)
@given(
    st.lists(st.sampled_from(b"ab"), max_size=80), st.integers(1, 9), st.integers(0, 8)
)
def test_segments_cover_each_window_once_and_equal_windows_share_anchor(
    text, gram_size, extra_length
):
    window = gram_size + extra_length
    units = np.array(text, np.uint8)
    segments = Winnower(window, gram_size).segments(
        units, np.array([0, len(text)]), np.array([True])
    )
    starts, anchors_by_window = [], {}
    for segment_start, length, offset, anchor in zip(*segments):
        for start in range(segment_start, segment_start + length - window + 1):
            starts.append(start)
            anchor_and_offset = anchor, segment_start + offset - start
            assert (
                anchors_by_window.setdefault(
                    tuple(text[start : start + window]), anchor_and_offset
                )
                == anchor_and_offset
            )
    assert starts == list(range(len(text) - window + 1))
