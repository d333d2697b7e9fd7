"""Pack documents into training sequences using shortest-pack-first histogram packing.

Based on Krell et al., "Efficient Sequence Packing without Cross-contamination", 2021. The packing plan is built
from the length histogram alone, so its size depends on the sequence length and not on the corpus size.
"""

import heapq
from collections import Counter
from collections.abc import Iterable, Iterator, Mapping
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyfold.llm.arrays import to_binary_column, concat_ranges
from tallyfold.llm.corpus import select_document_texts
from tallyfold.llm.tokens import (
    CACHE_BYTES,
    END_ID,
    ID_TYPE,
    broadcast_tokenizer,
    tokenize_batches,
)
from tallyfold.session import materialize_as_table

SEQUENCE_LENGTH = 1024

_PIECE_SCHEMA = (
    "doc_id bigint, start bigint, length bigint, doc_tokens bigint, ids binary"
)
_SLOT_COLUMNS = (
    "slot_length",
    "first_rank",
    "end_rank",
    "first_sequence",
    "first_offset",
    "per_sequence",
)


class Pattern(NamedTuple):
    """A layout shared by `count` sequences: `runs` of (chunk length, number of chunks), totalling `used` tokens."""

    used: int
    runs: tuple[tuple[int, int], ...]
    count: int

    def extended(self, length: int, count: int) -> "Pattern":
        """Return a pattern for `count` of these sequences with one chunk appended, no longer than their last chunk."""
        *previous_runs, (last_length, n_chunks) = self.runs
        runs = (
            (*previous_runs, (length, n_chunks + 1))
            if length == last_length
            else (*self.runs, (length, 1))
        )
        return Pattern(self.used + length, runs, count)


def pack_documents(
    docs: DataFrame,
    capacity: int = SEQUENCE_LENGTH,
    tokenizer_path: str | None = None,
    end_id: int = END_ID,
    with_ids: bool = True,
    cache_bytes: int = CACHE_BYTES,
) -> DataFrame:
    """Tokenize documents, split them every `capacity` tokens and assign each chunk a position in a sequence.

    Returns one row per chunk: `doc_id`, `start` in the document, `length`, `ids_crc32`, `doc_tokens`, `sequence_id`,
    `offset` in the sequence and, if `with_ids` is set, `ids`. Sequence ids are contiguous.

    A null or empty text yields a chunk containing only `end_id`, and a long text spans as many sequences as needed.
    Duplicate rows are each packed, rows with a null id are dropped, and empty input returns no rows.
    Chunks of equal length are assigned in an order that depends only on their content. Other columns are ignored.
    """
    if capacity < 1:
        raise ValueError("A sequence must hold at least one token.")
    payload_columns = ["ids"] if with_ids else []
    metadata_columns = ["doc_id", "start", "length", "ids_crc32", "doc_tokens"]
    tokenizer = broadcast_tokenizer(docs.sparkSession, tokenizer_path, cache_bytes)
    chunked_docs = _split_into_chunks(docs, capacity, tokenizer, end_id).withColumn(
        "ids_crc32", F.crc32("ids")
    )
    chunks = materialize_as_table(
        chunked_docs.select(*metadata_columns, *payload_columns)
    )
    histogram = dict(chunks.groupBy("length").count().collect())
    # Safe to broadcast: at most 3 * capacity patterns, each with fewer than sqrt(2 * capacity) distinct lengths.
    slots = F.broadcast(
        docs.sparkSession.createDataFrame(
            _build_slot_table(plan_packing_patterns(histogram, capacity))
        )
    )
    join_condition = F.expr(
        "length = slot_length AND rank >= first_rank AND rank < end_rank"
    )
    return (
        _rank_within_length(chunks, histogram)
        .join(slots, join_condition)
        .selectExpr(
            *metadata_columns,
            "first_sequence + (rank - first_rank) DIV per_sequence AS sequence_id",
            "first_offset + (rank - first_rank) % per_sequence * length AS offset",
            *payload_columns,
        )
    )


def assemble_sequences(
    chunks: DataFrame, capacity: int = SEQUENCE_LENGTH, pad_id: int = END_ID
) -> DataFrame:
    """Return one row per sequence: `ids` padded to `capacity`, unpadded `n_tokens`, chunk `doc_ids` and `offsets`."""
    padding = F.lit(np.array([pad_id], ID_TYPE).tobytes())
    sorted_chunks = F.array_sort(F.collect_list(F.struct("offset", "doc_id", "ids")))
    concatenated_ids = F.aggregate(
        "pieces.ids", F.lit(b""), lambda acc, ids: F.concat(acc, ids)
    )
    return (
        chunks.groupBy("sequence_id")
        .agg(sorted_chunks.alias("pieces"), F.sum("length").alias("n_tokens"))
        .select(
            "sequence_id",
            F.rpad(concatenated_ids, capacity * ID_TYPE.itemsize, padding).alias("ids"),
            "n_tokens",
            F.col("pieces.doc_id").alias("doc_ids"),
            F.col("pieces.offset").alias("offsets"),
        )
    )


def plan_packing_patterns(histogram: Mapping[int, int], capacity: int) -> list[Pattern]:
    """Assign chunk lengths, longest first, to the shortest packs with enough room, a whole pattern at a time."""
    patterns: list[Pattern] = []
    for length, n_remaining in sorted(histogram.items(), reverse=True):
        while n_remaining and patterns and patterns[0].used + length <= capacity:
            shortest = heapq.heappop(patterns)
            n_assigned = min(n_remaining, shortest.count)
            heapq.heappush(patterns, shortest.extended(length, n_assigned))
            if n_assigned < shortest.count:
                heapq.heappush(
                    patterns, shortest._replace(count=shortest.count - n_assigned)
                )
            n_remaining -= n_assigned
        # A new pack is the only one with room, so fill it with as many chunks of this length as fit.
        n_full_packs, remainder = divmod(n_remaining, capacity // length)
        for n_chunks, count in ((capacity // length, n_full_packs), (remainder, 1)):
            if n_chunks and count:
                heapq.heappush(
                    patterns, Pattern(n_chunks * length, ((length, n_chunks),), count)
                )
    return sorted(patterns, reverse=True)


def _build_slot_table(patterns: Iterable[Pattern]) -> pa.Table:
    """Map each run of each pattern to the range of ranks, among chunks of that length, that fills it."""
    slots = []
    next_rank = Counter()
    first_sequence = 0
    for pattern in patterns:
        offset = 0
        for length, n_chunks in pattern.runs:
            first_rank = next_rank[length]
            next_rank[length] += n_chunks * pattern.count
            slots.append(
                (
                    length,
                    first_rank,
                    next_rank[length],
                    first_sequence,
                    offset,
                    n_chunks,
                )
            )
            offset += n_chunks * length
        first_sequence += pattern.count
    return pa.table(
        dict(
            zip(
                _SLOT_COLUMNS,
                np.array(slots, np.int64).reshape(-1, len(_SLOT_COLUMNS)).T,
            )
        )
    )


def _split_into_chunks(
    docs: DataFrame, capacity: int, tokenizer: Broadcast, end_id: int
) -> DataFrame:
    def chunk_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for doc_ids, token_ids, offsets in tokenize_batches(batches, tokenizer, end_id):
            doc_tokens = np.diff(offsets)
            n_chunks = -(-doc_tokens // capacity)
            starts = concat_ranges(np.zeros_like(n_chunks), n_chunks) * capacity
            chunk_offsets = np.append(
                np.repeat(offsets[:-1], n_chunks) + starts, len(token_ids)
            )
            yield pa.record_batch(
                {
                    "doc_id": np.repeat(doc_ids, n_chunks),
                    "start": starts,
                    "length": np.diff(chunk_offsets),
                    "doc_tokens": np.repeat(doc_tokens, n_chunks),
                    "ids": to_binary_column(token_ids, chunk_offsets),
                }
            )

    return select_document_texts(docs).mapInArrow(chunk_batches, _PIECE_SCHEMA)


def _rank_within_length(chunks: DataFrame, histogram: Mapping[int, int]) -> DataFrame:
    """Assign a zero-based rank to the chunks of each length.

    Most tokens are in full-length chunks, so partitioning by length alone would be skewed. The n chunks of each
    length are hashed into sqrt(n) buckets (the `hand` column), which keeps both the window within a bucket and
    the window across buckets small.
    """
    bucket_counts_sql = ", ".join(
        str(int(histogram.get(length, 1) ** 0.5))
        for length in range(max(histogram, default=0) + 1)
    )
    bucketed = chunks.withColumn(
        "hand",
        F.expr(
            f"pmod(xxhash64(doc_id, start, ids_crc32), array({bucket_counts_sql})[length])"
        ),
    )
    running_total = F.sum("count").over(Window.partitionBy("length").orderBy("hand"))
    bucket_offsets = (
        bucketed.groupBy("length", "hand")
        .count()
        .select("length", "hand", (running_total - F.col("count")).alias("rank"))
    )
    bucket_window = Window.partitionBy("length", "hand").orderBy(
        "doc_id", "start", "ids_crc32", "doc_tokens"
    )
    numbered = bucketed.withColumn("place", F.row_number().over(bucket_window)).join(
        bucket_offsets, ["length", "hand"]
    )
    return numbered.withColumn("rank", F.expr("rank + place - 1"))
