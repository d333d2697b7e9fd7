"""Exact top-k inner product search over a sharded, impact-ordered index."""

from collections.abc import Iterator
from math import ceil, inf

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyfold.llm.impact_index import ImpactIndex, ShardSearcher, build_index

VECTORS_PER_SHARD = 4096
QUERIES_PER_BLOCK = 65_536

_INDEX_SCHEMA = (
    "shard bigint, ids binary, vectors binary, segments binary, postings binary"
)
_HIT_COLUMNS = ("query_id", "variant", "vec_id", "score")


def quantize_embeddings(embeddings: DataFrame, scale: int = 256) -> DataFrame:
    """Return `vec_id` and `vector`, where each component x of `embedding` is quantized to floor(scale * x).

    Rows with a null id, a null vector, or a null or non-finite component are dropped. Components that
    overflow are clamped to the int64 range. Other columns are ignored.
    """
    typed_df = embeddings.select(
        F.col("vec_id").cast("bigint"), F.col("embedding").cast("array<double>")
    )
    # This also drops null and NaN components: a null makes the predicate null, and Spark orders NaN above infinity.
    valid_df = typed_df.filter(
        F.isnotnull("vec_id") & F.forall("embedding", lambda x: F.abs(x) < inf)
    )
    return valid_df.select(
        "vec_id", F.transform("embedding", lambda x: F.floor(x * scale)).alias("vector")
    )


def top_k_search(
    vectors: DataFrame,
    queries: DataFrame,
    k: int,
    exclude_own_id: bool = True,
    shard_vectors: int = VECTORS_PER_SHARD,
    block_queries: int = QUERIES_PER_BLOCK,
) -> DataFrame:
    """Return each query's top `k` vectors by inner product as `query_id`, 1-based `rank`, `vec_id` and `score`.

    Both inputs come from `quantize_embeddings`. Every vector is indexed, and each (shard, query block) pair is
    searched in a task of bounded size, so the result is exact and nothing is broadcast.

    Ties are broken by ascending `vec_id`. Shorter vectors are zero-padded. Duplicate vector rows are separate
    candidates; duplicate queries are deduplicated, and different queries with the same id are ranked
    separately. Scores that overflow are clamped to the int64 range. If there are fewer than `k` candidates, all are
    returned, and an empty input yields no rows.
    """
    if k < 1:
        raise ValueError("k must be at least 1.")
    n_shards = max(1, ceil(vectors.count() / shard_vectors))
    n_blocks = max(1, ceil(queries.count() / block_queries))
    # Cap duplicate rows at k: extra copies can never be returned, and would let one shard grow without bound.
    vector_counts = vectors.groupBy("vec_id", "vector").agg(
        F.least(F.count("*"), F.lit(k)).alias("copies")
    )
    index = (
        vector_counts.withColumn("shard", _hash_bucket(n_shards))
        .groupBy("shard")
        .applyInArrow(_index_shard, _INDEX_SCHEMA)
    )
    distinct_queries = (
        queries.select("vec_id", "vector")
        .distinct()
        .withColumn("variant", F.xxhash64("vector"))
    )

    def search(shard: pa.Table, query_block: pa.Table) -> pa.Table:
        hits = [
            np.empty((len(_HIT_COLUMNS), 0), np.int64),
            *_search_shard(shard, query_block, k, exclude_own_id),
        ]
        return pa.table(dict(zip(_HIT_COLUMNS, np.hstack(hits))))

    shard_groups = index.withColumn("block", _explode_range(n_blocks)).groupBy(
        "shard", "block"
    )
    replicated_queries = distinct_queries.withColumn(
        "block", _hash_bucket(n_blocks)
    ).withColumn("shard", _explode_range(n_shards))
    hits = shard_groups.cogroup(
        replicated_queries.groupBy("shard", "block")
    ).applyInArrow(search, ", ".join(f"{name} bigint" for name in _HIT_COLUMNS))
    rank = F.row_number().over(
        Window.partitionBy("query_id", "variant").orderBy(F.desc("score"), "vec_id")
    )
    return hits.select("query_id", rank.alias("rank"), "vec_id", "score").filter(
        F.col("rank") <= k
    )


def _hash_bucket(n_buckets: int) -> Column:
    return F.pmod(F.xxhash64("vec_id", "vector"), F.lit(n_buckets))


def _explode_range(count: int) -> Column:
    return F.expr(f"explode(sequence(0L, {count - 1}L))")


def _to_matrix(vectors: pa.ChunkedArray, min_width: int = 0) -> np.ndarray:
    lengths = pc.list_value_length(vectors).to_numpy()
    matrix = np.zeros((len(lengths), lengths.max(initial=min_width)), np.int64)
    matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = pc.list_flatten(
        vectors
    ).to_numpy()
    return matrix


def _index_shard(rows: pa.Table) -> pa.Table:
    copies = rows["copies"].to_numpy()
    index = build_index(
        rows["vec_id"].to_numpy().repeat(copies),
        _to_matrix(rows["vector"]).repeat(copies, axis=0),
    )
    return pa.table(
        {"shard": rows["shard"][:1]}
        | {name: [array.tobytes()] for name, array in index._asdict().items()}
    )


def _search_shard(
    shard: pa.Table, query_block: pa.Table, k: int, exclude_own_id: bool
) -> Iterator[np.ndarray]:
    if not shard.num_rows or not query_block.num_rows:
        return
    (index_row,) = shard.to_pylist()
    ids, vectors, segments = (
        np.frombuffer(index_row[name], np.int64)
        for name in ("ids", "vectors", "segments")
    )
    width = len(vectors) // len(ids)
    postings = np.frombuffer(index_row["postings"], np.int32)
    searcher = ShardSearcher(
        ImpactIndex(
            ids, vectors.reshape(len(ids), width), segments.reshape(-1, 4), postings
        )
    )
    queries = _to_matrix(query_block["vector"], width)[:, :width]
    for query_id, variant, query in zip(
        query_block["vec_id"].to_numpy(), query_block["variant"].to_numpy(), queries
    ):
        hits = searcher.top_k(query, k, query_id if exclude_own_id else None)
        yield np.stack(np.broadcast_arrays(query_id, variant, hits.ids, hits.scores))
