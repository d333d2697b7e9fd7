"""Cluster near-duplicate documents with an exact Jaccard similarity join of word shingle sets using prefix trees.

1. A global count orders all shingles by frequency. Two sets can only be similar if they share one of their rarest
   shingles (prefix filtering), so a document with many unique shingles is pruned immediately.
2. All sets with the same rare shingle go to one candidate bucket (the `meeting` column), keyed by the smallest id
   among them. A set is therefore shuffled once per bucket rather than once per shingle.
3. Each bucket is self-joined with a prefix tree (`set_trie`). Large buckets are split into tiles. Neighbouring
   tiles are joined first, which connects a cluster of duplicates at linear cost. Only the members still outside the
   bucket's largest component are then compared with all other tiles, so no link between components is missed.
"""

from fractions import Fraction
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F

from tallyfold.functions.text import quoted
from tallyfold.llm.arrays import (
    MAX_BATCH_BYTES,
    to_binary_column,
    lengths_to_offsets,
    flatten_binary_column,
    concat_ranges,
    offsets_to_row_indices,
    find_run_offsets,
)
from tallyfold.llm.blocks import Block, Blocks
from tallyfold.llm.census import DistributedHashCounter
from tallyfold.llm.corpus import validate_shingle_params
from tallyfold.llm.set_trie import find_similar_pairs
from tallyfold.llm.words import shingle_hashes, split_words
from tallyfold.operators.graphs import connected_components
from tallyfold.operators.joins import broadcast_if_small, lookup
from tallyfold.operators.task_code import label_by_lowest
from tallyfold.session import materialize_as_table

TILE_SETS = 256

# When sizing tiles, a set counts as one unit per this many shingles, capped at a quarter of the tile.
_SHINGLES_PER_SET = 1024
_SET_KEY = ["doc_id", "row_hash"]
_SET_SCHEMA = "doc_id bigint, row_hash bigint, first_id bigint, n_shingles bigint, shared binary, rarest array<bigint>"


def jaccard_components(
    docs: DataFrame,
    shingle_words: int = 5,
    threshold: float = 0.8,
    tile_sets: int = TILE_SETS,
    block_bytes: int = MAX_BATCH_BYTES,
) -> DataFrame:
    """Return each document's `doc_id`, `n_shingles` and `component_id`, the smallest id in its connected component.

    Two documents are linked if their shingle sets, after ASCII lowercasing, have a Jaccard similarity of at least
    `threshold` (inclusive). Shingles are compared by their 58-bit hashes.
    `tile_sets` and `block_bytes` affect performance but not the result.

    Long texts are not truncated, and a text with fewer than `shingle_words` words forms a single shingle. Null,
    empty or blank texts have no shingles and no links. Rows with the same id each get a result row and share one
    component; rows with a null id are dropped. Empty input returns no rows, and other columns are ignored.
    """
    similarity = validate_shingle_params(shingle_words, threshold)
    sets = materialize_as_table(
        _build_ordered_sets(
            Blocks.deal(docs, block_bytes=block_bytes), shingle_words, similarity
        )
    )
    members = materialize_as_table(
        _add_tile_counts(_assign_candidate_buckets(sets, similarity), tile_sets)
    )
    components = connected_components(
        _join_cells(_assign_neighbour_cells(members), sets, similarity).union(
            _exact_duplicate_edges(sets)
        )
    )
    large_bucket_members = members.filter("tiles > 2")
    if not large_bucket_members.isEmpty():
        cells = materialize_as_table(
            _assign_cross_component_cells(large_bucket_members, components, tile_sets)
        )
        if not cells.isEmpty():
            components = connected_components(
                _join_cells(cells, sets, similarity).union(components)
            )
    labelled = lookup(
        sets.select("doc_id", "n_shingles"),
        components.toDF("doc_id", "component"),
        ["doc_id"],
    )
    return labelled.selectExpr(
        "doc_id", "n_shingles", "coalesce(component, doc_id) AS component_id"
    )


def jaccard_links(
    docs: DataFrame,
    shingle_words: int = 5,
    threshold: float = 0.8,
    tile_sets: int = TILE_SETS,
) -> DataFrame:
    """Return the links underlying `jaccard_components`: `doc_id`, a larger `other_id`, and their `similarity`.

    Exact duplicates are represented by their smallest id and link only to it. Every link between distinct texts
    is returned, so unlike the components, the output grows quadratically with the size of a near-duplicate cluster.
    """
    similarity = validate_shingle_params(shingle_words, threshold)
    sets = materialize_as_table(
        _build_ordered_sets(Blocks.deal(docs), shingle_words, similarity)
    )

    def join_cell(rows: pa.Table) -> pa.Table:
        return pa.table(_find_links_in_cell(rows, similarity))

    tiled = _add_tile_counts(_assign_candidate_buckets(sets, similarity), tile_sets)
    cells = _group_sets_by_cell(
        _assign_tile_pair_cells(
            tiled.selectExpr("*", "true AS outside", "tiles AS outer", "0L AS inner")
        ),
        sets,
    )
    links = cells.applyInArrow(
        join_cell, "doc_id bigint, other_id bigint, similarity double"
    )
    return (
        links.filter("doc_id <> other_id")
        .union(_exact_duplicate_edges(sets).withColumn("similarity", F.lit(1.0)))
        .distinct()
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 5, threshold: float = 0.8
) -> DataFrame:
    """Deduplicate `docs`, keeping the smallest id in each component of `jaccard_components` and all columns.

    If several rows have that id, the one whose JSON representation sorts first is kept.
    """
    row_counts = (
        jaccard_components(docs, shingle_words, threshold)
        .groupBy("doc_id", "component_id")
        .count()
    )
    duplicates = materialize_as_table(
        row_counts.filter("doc_id <> component_id OR count > 1")
    )
    unique_docs = docs.filter(F.isnotnull("doc_id")).join(
        broadcast_if_small(duplicates.select("doc_id")), "doc_id", "anti"
    )
    columns = [F.col(quoted(name)) for name in docs.columns]
    repeated_ids = duplicates.filter("doc_id = component_id").select("doc_id")
    if repeated_ids.isEmpty():
        return unique_docs.select(columns)
    repeated_docs = docs.join(broadcast_if_small(repeated_ids), "doc_id", "semi")
    deduplicated = repeated_docs.groupBy("doc_id").agg(
        F.min_by(F.struct(columns), F.to_json(F.struct(columns))).alias("row")
    )
    return unique_docs.select(columns).union(deduplicated.select("row.*"))


def _build_shingle_sets(
    block: Block, shingle_words: int
) -> tuple[np.ndarray, np.ndarray]:
    hashes, offsets = shingle_hashes(
        split_words(block.rows["text"], lower=True), shingle_words
    )
    _sort_rows(hashes, offsets)
    distinct_indices = find_run_offsets(hashes, offsets_to_row_indices(offsets))[:-1]
    return hashes[distinct_indices], np.searchsorted(distinct_indices, offsets)


def _sort_rows(values: np.ndarray, offsets: np.ndarray) -> None:
    for start, end in pairwise(np.unique(offsets).tolist()):
        values[start:end].sort()


def _build_ordered_sets(
    blocks: Blocks, shingle_words: int, similarity: Fraction
) -> DataFrame:
    """Return each row's set size and, for link candidates, its globally ordered `shared` shingles and the `rarest`."""
    shingle_counter = DistributedHashCounter.sized_for(blocks, "shingles")

    def extract_shingles(block: Block) -> tuple[np.ndarray, np.ndarray]:
        hashes, offsets = _build_shingle_sets(block, shingle_words)
        hashes = hashes[np.repeat(block.is_original, np.diff(offsets))]
        return hashes, np.zeros(len(hashes), np.uint8)

    def order_sets(block: Block) -> pa.Table:
        hashes, offsets = _build_shingle_sets(block, shingle_words)
        magnitudes = shingle_counter.reader(block)(hashes).magnitudes
        sizes = np.diff(offsets)
        n_shared = np.diff(lengths_to_offsets(magnitudes > 0)[offsets])
        min_overlap = np.maximum(
            -(-sizes * similarity.numerator // similarity.denominator), 1
        )
        is_candidate = block.is_original & (n_shared >= min_overlap)
        shared_mask = np.repeat(is_candidate, sizes) & (magnitudes > 0)
        # Encode rarity in the top six bits, so that sorting shingles by value gives the global order.
        shared = (63 - magnitudes[shared_mask]).astype(np.uint64) << 58 | hashes[
            shared_mask
        ] >> 6
        shared_offsets = lengths_to_offsets(n_shared * is_candidate)
        n_rarest = (n_shared - min_overlap + 1) * is_candidate
        _sort_rows(shared, shared_offsets)
        rarest = shared[concat_ranges(shared_offsets[1:] - n_rarest, n_rarest)].view(
            np.int64
        )
        return pa.table(
            {
                "doc_id": block.doc_ids,
                "row_hash": block.rows["row_hash"],
                "first_id": block.first_ids,
                "n_shingles": sizes,
                "shared": to_binary_column(shared, shared_offsets),
                "rarest": pa.ListArray.from_arrays(
                    lengths_to_offsets(n_rarest).astype(np.int32), rarest
                ),
            }
        )

    return blocks.visit(
        order_sets, _SET_SCHEMA, shingle_counter.take(blocks, extract_shingles)
    )


def _assign_candidate_buckets(sets: DataFrame, similarity: Fraction) -> DataFrame:
    """Assign sets to buckets so that any two sets of compatible size with a common rare shingle share a bucket."""
    # Band sizes by powers of two, so a long text is not shuffled to the bucket of every short text it quotes.
    min_match_size_sql = (
        f"n_shingles * {similarity.numerator} DIV {similarity.denominator}"
    )
    bands = F.expr(
        f"explode(sequence(length(bin({min_match_size_sql})), length(bin(n_shingles))))"
    )
    postings = sets.select(
        *_SET_KEY, "n_shingles", F.explode("rarest").alias("shingle")
    ).withColumn("band", bands)
    id_ranges = postings.groupBy("shingle", "band").agg(
        F.min("doc_id").alias("host"), F.max("doc_id").alias("last")
    )
    members = lookup(
        postings, id_ranges.filter("host <> last"), ["shingle", "band"], "inner"
    )
    members = materialize_as_table(
        members.select("host", *_SET_KEY, "n_shingles").distinct()
    )
    # Merge each bucket into the lowest-keyed bucket containing its `host`, so a duplicate cluster is joined only once.
    bucket_mapping = (
        members.groupBy("doc_id").agg(F.min("host")).toDF("host", "meeting")
    )
    return lookup(members, bucket_mapping, ["host"], "inner").drop("host").distinct()


def _tile_count(tile_sets: int, condition: str = "true") -> Column:
    weight_sql = (
        f"greatest(least(n_shingles DIV {_SHINGLES_PER_SET}, {tile_sets // 4}), 1)"
    )
    return F.expr(f"ceil(sum(if({condition}, {weight_sql}, 0)) / {tile_sets})")


def _add_tile_counts(members: DataFrame, tile_sets: int) -> DataFrame:
    return lookup(
        members,
        members.groupBy("meeting").agg(_tile_count(tile_sets).alias("tiles")),
        ["meeting"],
        "inner",
    )


def _assign_neighbour_cells(members: DataFrame) -> DataFrame:
    """Arrange each bucket's tiles as a binary tree and assign tile t and its parent to cell t."""
    cells_sql = "filter(array(tile, 2 * tile + 1, 2 * tile + 2), cell -> cell < tiles AND (cell > 0 OR tiles = 1))"
    tiled = members.selectExpr("*", "pmod(xxhash64(row_hash), tiles) AS tile")
    return tiled.selectExpr("meeting", *_SET_KEY, f"{cells_sql} AS cells")


def _assign_cross_component_cells(
    members: DataFrame, components: DataFrame, tile_sets: int
) -> DataFrame:
    """Re-tile each bucket, sets outside its largest component first, and pair their tiles with every other tile."""
    labelled = lookup(
        members.drop("tiles"), components.toDF("doc_id", "component"), ["doc_id"]
    )
    labelled = labelled.withColumn("component", F.coalesce("component", "doc_id"))
    component_sizes = labelled.groupBy("meeting", "component").count()
    largest_components = component_sizes.groupBy("meeting").agg(
        F.max(F.struct("count", "component"))["component"].alias("core")
    )
    flagged = materialize_as_table(
        lookup(labelled, largest_components, ["meeting"]).selectExpr(
            "*", "component <> core AS outside"
        )
    )
    tile_counts = flagged.groupBy("meeting").agg(
        _tile_count(tile_sets, "outside").alias("outer"),
        _tile_count(tile_sets, "NOT outside").alias("inner"),
    )
    return _assign_tile_pair_cells(
        lookup(flagged, tile_counts.filter("`outer` > 0"), ["meeting"], "inner")
    )


def _assign_tile_pair_cells(members: DataFrame) -> DataFrame:
    """Assign a cell to each pair of an `outer` tile and another tile in its bucket, or to a bucket's only tile."""
    tiled = members.selectExpr(
        "*",
        "if(outside, pmod(xxhash64(row_hash), `outer`), `outer` + pmod(xxhash64(row_hash), `inner`)) AS tile",
        "sequence(0L, `outer` - 1 + if(outside, `inner`, 0)) AS partners",
    )
    cell_id_sql = "least(tile, other) * (`outer` + `inner`) + greatest(tile, other)"
    other_tiles_sql = (
        "if(`outer` + `inner` = 1, partners, array_remove(partners, tile))"
    )
    return tiled.selectExpr(
        "meeting",
        *_SET_KEY,
        f"transform({other_tiles_sql}, other -> {cell_id_sql}) AS cells",
    )


def _join_cells(cells: DataFrame, sets: DataFrame, similarity: Fraction) -> DataFrame:
    """Self-join the sets in each cell, emitting one edge per linked set to the smallest id reachable in that cell."""

    def join_cell(rows: pa.Table) -> pa.Table:
        links = _find_links_in_cell(rows, similarity).drop_columns("similarity")
        edges = pa.Table.from_batches(label_by_lowest([links]))
        return edges.filter(pc.not_equal(edges["node"], edges["label"]))

    # Materialize, because a second Python UDF in the same task would double the Python workers per executor.
    return materialize_as_table(
        _group_sets_by_cell(cells, sets).applyInArrow(
            join_cell, "node bigint, label bigint"
        )
    )


def _group_sets_by_cell(cells: DataFrame, sets: DataFrame) -> GroupedData:
    candidate_sets = sets.filter("length(shared) > 0").select(
        *_SET_KEY, "n_shingles", "shared"
    )
    exploded = (
        cells.join(candidate_sets, _SET_KEY)
        .withColumn("cell", F.explode("cells"))
        .drop("cells", "row_hash")
    )
    return exploded.groupBy("meeting", "cell")


def _find_links_in_cell(rows: pa.Table, similarity: Fraction) -> pa.RecordBatch:
    pairs, similarities = find_similar_pairs(
        *flatten_binary_column(rows["shared"], "<u8"),
        rows["n_shingles"].to_numpy(),
        similarity,
    )
    doc_ids, other_ids = np.sort(rows["doc_id"].to_numpy()[pairs], axis=0)
    return pa.record_batch(
        {"doc_id": doc_ids, "other_id": other_ids, "similarity": similarities}
    )


def _exact_duplicate_edges(sets: DataFrame) -> DataFrame:
    return sets.filter("doc_id <> first_id AND n_shingles > 0").select(
        "first_id", "doc_id"
    )
