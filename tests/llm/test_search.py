import math
from operator import mul

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from hypothesis.extra.numpy import array_shapes, arrays

from tallyfold.llm.impact_index import ShardSearcher, build_index
from tallyfold.llm.search import quantize_embeddings, top_k_search
from tests.llm.made_up import with_conflicting_columns
from tests.support import assert_same_rows, create_df

EMBEDDINGS_SCHEMA = "vec_id bigint, embedding array<double>"
COMPONENTS = (
    st.integers(-3, 3) | st.integers(-300, 300) | st.integers(-(2**63), 2**63 - 1)
)


def clamp_to_int64(value):
    return min(max(value, -(2**63)), 2**63 - 1)


def brute_force_top_k(vectors, query_id, query, k):
    scores = [
        (clamp_to_int64(sum(map(mul, query, vector))), vec_id)
        for vec_id, vector in vectors
        if vec_id != query_id
    ]
    return [
        (vec_id, score)
        for score, vec_id in sorted(scores, key=lambda hit: (-hit[0], hit[1]))[:k]
    ]


@settings(deadline=None)
@given(
    arrays(
        np.int64, array_shapes(min_dims=2, max_dims=2, max_side=8), elements=COMPONENTS
    ),
    st.integers(1, 4),
)
def test_shard_search_matches_brute_force(matrix, k):
    ids = np.arange(len(matrix))[::-1]
    searcher = ShardSearcher(build_index(ids, matrix))
    vectors = list(zip(ids, matrix.tolist()))
    for query_id, query in zip(ids, matrix):
        hits = searcher.top_k(query, k, query_id)
        assert list(zip(hits.ids, hits.scores)) == brute_force_top_k(
            vectors, query_id, query.tolist(), k
        )


def test_early_termination_skips_postings_without_changing_results():
    matrix = np.random.default_rng(0).normal(0, 32, (3000, 64)).astype(np.int64)
    index = build_index(np.arange(3000), matrix)
    searcher = ShardSearcher(index)
    for query in matrix[:40]:
        hits = searcher.top_k(query, 5)
        assert (
            hits.ids.tolist()
            == np.argsort(-(matrix @ query), kind="stable")[:5].tolist()
        )
        assert hits.postings_read < 0.85 * len(index.postings)


def test_handles_edge_case_vectors_across_shards_and_query_blocks(spark):
    rng = np.random.default_rng(3)
    valid_rows = [(vec_id, rng.normal(0, 0.2, 4).tolist()) for vec_id in range(-5, 40)]
    valid_rows += [(50 + n, [0.5, 0.5, 0.5, 0.5]) for n in range(8)] + [
        (58, [1e30]),
        (59, [0.0, -1e9]),
    ]
    valid_rows += [
        (60, [0.0] * 4),
        (61, []),
        (62, [0.9]),
        (63, [0.1] * 6),
        (64, [-0.001] * 4),
        *[(65, [0.7] * 4)] * 5,
    ]
    invalid_rows = [
        (70, None),
        (71, [1.0, None]),
        (72, [math.nan]),
        (73, [-math.inf]),
        (None, [1.0]),
    ]
    vectors_df = quantize_embeddings(
        with_conflicting_columns(
            create_df(spark, EMBEDDINGS_SCHEMA, valid_rows + invalid_rows)
        )
    )
    quantized_rows = [
        (vec_id, tuple(clamp_to_int64(math.floor(256 * x)) for x in vector))
        for vec_id, vector in valid_rows
    ]
    expected = [
        (query_id, rank, *hit)
        for query_id, query in set(quantized_rows)
        for rank, hit in enumerate(
            brute_force_top_k(quantized_rows, query_id, query, 3), 1
        )
    ]
    assert_same_rows(
        top_k_search(vectors_df, vectors_df, 3, shard_vectors=16, block_queries=25),
        expected,
    )


def test_handles_few_or_no_candidates_and_rejects_zero_k(spark):
    vectors_df = quantize_embeddings(
        create_df(spark, EMBEDDINGS_SCHEMA, [(1, [1.0]), (2, [-0.5])])
    )
    assert_same_rows(
        top_k_search(vectors_df, vectors_df, 5), [(1, 1, 2, -32768), (2, 1, 1, -32768)]
    )
    empty_df = vectors_df.filter("vec_id > 2")
    assert (
        top_k_search(empty_df, vectors_df, 5).collect()
        == top_k_search(vectors_df, empty_df, 5).collect()
        == []
    )
    with pytest.raises(ValueError, match="at least 1"):
        top_k_search(vectors_df, vectors_df, 0)
