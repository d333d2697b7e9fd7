"""Tests for the queries and pipeline stages on non-empty tables that contain no usable data."""

import zlib
from hashlib import sha256

import pytest

import corpus_pipeline
from tallyfold.llm import queries
from tallyfold.llm.corpus import read_corpus_table
from tests.llm.made_up import write_corpus_table
from tests.support import assert_same_rows

IDS = (1, 2, 2)
EMPTY_DIGEST = sha256(b"").hexdigest()
END_ID_CRC = zlib.crc32(bytes(4))

EXPECTED = {
    queries.quality_scores: [(n, zlib.crc32(b"%d" % n) % 5 == 0, 0.5, 1) for n in IDS],
    queries.packed_pieces: [
        (n, 0, 1, END_ID_CRC, 1, 0, offset) for offset, n in enumerate(IDS)
    ],
    queries.nearest_vectors: [(0, 1, 50, 0), (50, 1, 0, 0)],
    queries.repeated_word_runs: [(n, 0, 0, EMPTY_DIGEST) for n in IDS],
    queries.pseudo_likelihoods: [(n, 0, 0.0, None) for n in IDS],
    queries.contaminated_documents: [(n, False, 0, 0.0) for n in IDS],
    queries.repeated_byte_strings: [(n, 0, 0, 0, EMPTY_DIGEST) for n in IDS],
    queries.near_duplicate_components: [(n, 0, n) for n in IDS],
    queries.stored_token_ids: [
        (n, start, 1, END_ID_CRC) for start, n in enumerate(IDS)
    ],
}


@pytest.fixture(scope="module")
def wordless_dir(tmp_path_factory):
    """Write a corpus with empty texts, unusable labels and embeddings, and a null in every corpus column."""
    data_dir = tmp_path_factory.mktemp("wordless")
    empty_doc = (2, "", "en", "web", 0)
    write_corpus_table(
        data_dir,
        "documents",
        [
            (1, None, None, None, None),
            empty_doc,
            empty_doc,
            (None, None, None, None, None),
        ],
    )
    write_corpus_table(data_dir, "labels", [(1, None), (None, 1)])
    write_corpus_table(data_dir, "benchmark", [(1, None), (None, "")])
    write_corpus_table(
        data_dir,
        "embeddings",
        [(0, [0.0, 0.0]), (50, []), (1, None), (2, [None]), (None, [1.0])],
    )
    return str(data_dir)


@pytest.mark.parametrize("query", EXPECTED)
def test_query_returns_expected_rows(spark, wordless_dir, query):
    assert_same_rows(query(spark, wordless_dir), EXPECTED[query])


@pytest.mark.parametrize(
    "stage, kept_ids",
    [
        (corpus_pipeline.keep_good_quality, IDS),
        (corpus_pipeline.keep_one_of_each_group, (1, 2)),
        (corpus_pipeline.cut_repeated_passages, IDS),
        (corpus_pipeline.drop_benchmark_leaks, IDS),
    ],
)
def test_filter_stage_preserves_schema_and_retained_rows(
    spark, wordless_dir, stage, kept_ids
):
    docs_df = read_corpus_table(spark, wordless_dir, "documents")
    rows_by_id = {row.doc_id: row for row in docs_df.collect()}
    result_df = stage(spark, docs_df, wordless_dir)
    assert result_df.dtypes == docs_df.dtypes
    assert_same_rows(result_df, [rows_by_id[doc_id] for doc_id in kept_ids])
