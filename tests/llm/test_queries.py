"""Test the CLI, and check queries on the sample corpus against SQL or brute-force references."""

import zlib
from fractions import Fraction
from hashlib import sha256
from itertools import accumulate

import numpy as np
import pytest

from tallyfold.llm import queries, queries_sql
from tallyfold.llm.__main__ import main
from tests.llm import brute_force
from tests.llm.made_up import reference_token_ids
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    connect_duckdb,
    get_query_sql_params,
)


@pytest.fixture(scope="module")
def texts(sample_dir):
    return (
        connect_duckdb(sample_dir)
        .execute("SELECT doc_id, text FROM documents ORDER BY doc_id")
        .fetchall()
    )


@pytest.mark.parametrize("query, sql", get_query_sql_params(queries, queries_sql))
def test_query_matches_reference_sql(spark, sample_dir, query, sql):
    assert_matches_sql(query(spark, sample_dir), sql, sample_dir)


def test_repeated_byte_strings(spark, sample_dir, texts):
    expected = [
        (*counts, len(spans), sha256(retained_bytes).hexdigest())
        for *counts, spans, retained_bytes in brute_force.earlier_bytes(texts, 50)
    ]
    assert_same_rows(queries.repeated_byte_strings(spark, sample_dir), expected)


def test_near_duplicate_components(spark, sample_dir, texts):
    expected = brute_force.find_components(texts, 4, Fraction(85, 100))
    assert_same_rows(queries.near_duplicate_components(spark, sample_dir), expected)


def test_stored_token_ids(spark, sample_dir, texts):
    token_ids = {
        doc_id: np.array(reference_token_ids(text), "<u4") for doc_id, text in texts
    }
    starts = accumulate(map(len, token_ids.values()), initial=0)
    expected = [
        (doc_id, start, len(token_ids[doc_id]), zlib.crc32(token_ids[doc_id]))
        for doc_id, start in zip(token_ids, starts)
    ]
    assert_same_rows(queries.stored_token_ids(spark, sample_dir), expected)


def test_cli_pack_writes_fixed_length_sequences(spark, sample_dir, tmp_path):
    main(["pack", "--tables", sample_dir, "--output", str(tmp_path / "packed")])
    assert spark.read.parquet(str(tmp_path / "packed")).selectExpr(
        "length(ids)"
    ).distinct().collect() == [(4096,)]
