"""Hash partitioning of the corpus into evenly sized blocks for multi-pass deduplication operators.

Texts are shuffled once per query, regardless of the number of passes. Each pass receives what it needs from the
rest of the corpus as side inputs (`Block.notes`). A block emits each key once, so the number of rows per key is
bounded by the number of blocks, which limits skew.
"""

from collections.abc import Callable
from dataclasses import dataclass
from math import ceil, isqrt
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyfold.llm.arrays import MAX_BATCH_BYTES
from tallyfold.llm.corpus import select_document_texts
from tallyfold.operators.joins import lookup
from tallyfold.session import materialize_as_table

_BYTES_PER_ROW = 32


class Block(NamedTuple):
    """One block's rows in deterministic order, their exact-duplicate metadata and the block's side inputs (`notes`).

    For each row, `first_ids` holds the smallest `doc_id` in the corpus with the same text, and `copies` holds
    the number of rows with that text.
    """

    rows: pa.Table
    first_ids: np.ndarray
    copies: np.ndarray
    notes: pa.Table

    @property
    def number(self) -> int:
        """The block ID."""
        return self.rows["block"][0].as_py()

    @property
    def doc_ids(self) -> np.ndarray:
        """The document IDs in ascending order."""
        return self.rows["doc_id"].to_numpy()

    @property
    def is_original(self) -> np.ndarray:
        """Boolean mask of canonical rows, which have the smallest `doc_id` for their text."""
        return self.doc_ids == self.first_ids


@dataclass(frozen=True)
class Blocks:
    """A partitioned corpus. `rows` has `block`, `doc_id`, `row_hash` and `text`; `copied` lists exact duplicates."""

    rows: DataFrame
    copied: DataFrame
    total_bytes: int

    @classmethod
    def deal(
        cls, docs: DataFrame, *extra_columns: Column, block_bytes: int = MAX_BATCH_BYTES
    ) -> "Blocks":
        """Compute the corpus size, find exact duplicates and hash-partition the rows into blocks.

        Above a terabyte, block size grows with the square root of the corpus size, so the number of blocks stays
        below the block size in bytes.
        """
        rows = select_document_texts(docs, *extra_columns).withColumn(
            "row_hash", F.xxhash64("doc_id", "text")
        )
        digests = materialize_as_table(
            rows.selectExpr(
                "doc_id",
                "row_hash",
                "unhex(sha2(text, 256)) AS digest",
                "octet_length(text) AS bytes",
            )
        )
        total_bytes = (
            digests.agg(F.sum(F.col("bytes").cast("bigint") + _BYTES_PER_ROW)).first()[
                0
            ]
            or 1
        )
        num_blocks = ceil(total_bytes / max(block_bytes, 2 * isqrt(total_bytes)))
        block_id = F.pmod("row_hash", F.lit(num_blocks)).alias("block")
        digest_stats = digests.groupBy("digest").agg(
            F.min("doc_id").alias("first_id"), F.count("*").alias("copies")
        )
        duplicates = lookup(
            digests, digest_stats.filter("copies > 1"), ["digest"], "inner"
        )
        duplicates = materialize_as_table(
            duplicates.select(block_id, "doc_id", "row_hash", "first_id", "copies")
        )
        return cls(rows.select("*", block_id), duplicates, total_bytes)

    def visit(
        self, func: Callable[[Block], pa.Table], schema: str, *side_inputs: DataFrame
    ) -> DataFrame:
        """Apply `func` to every block. Rows of `side_inputs` are routed to blocks by their `block` column."""
        side_df = self.copied
        for side_input in side_inputs:
            side_df = side_df.unionByName(side_input, allowMissingColumns=True)

        def process_block(rows: pa.Table, side_rows: pa.Table) -> pa.Table:
            return func(_load_block(rows, side_rows))

        return (
            self.rows.groupBy("block")
            .cogroup(side_df.groupBy("block"))
            .applyInArrow(process_block, schema)
        )


def _load_block(rows: pa.Table, side_rows: pa.Table) -> Block:
    rows = rows.sort_by([("doc_id", "ascending"), ("row_hash", "ascending")])
    duplicates = side_rows.select(
        ["doc_id", "row_hash", "first_id", "copies"]
    ).drop_null()
    duplicates_by_key = {
        row[:2]: row[2:] for row in zip(*duplicates.to_pydict().values())
    }
    keys = zip(rows["doc_id"].to_pylist(), rows["row_hash"].to_pylist())
    first_ids, copy_counts = np.array(
        [duplicates_by_key.get(key, (key[0], 1)) for key in keys], np.int64
    ).T
    return Block(rows, first_ids, copy_counts, side_rows)
