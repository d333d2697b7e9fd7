"""Corpus-wide hash counting that tells each block which of its hashes occur more than once.

Nearly all hashes are unique, so they are shuffled as packed arrays of four-byte keys instead of as rows.
Keys occasionally collide. Collisions are consistent across blocks and can only increase a count,
so a hash reported as unique is guaranteed to be unique.
"""

from __future__ import annotations

from collections.abc import Callable
from math import ceil
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyfold.llm.arrays import (
    to_binary_column,
    flatten_binary_column,
    concat_ranges,
    find_run_offsets,
)
from tallyfold.llm.blocks import Block, Blocks

TEXT_BYTES_PER_BUCKET = 12 * 2**20

_MAX_BUCKETS = 2**24
_LOW_BITS = np.uint64(2**32 - 1)


class HashCounts(NamedTuple):
    """Per-hash floor(log2(count)) in `magnitudes` and distinct tag count in `varieties`. Both are 0 if unique."""

    magnitudes: np.ndarray
    varieties: np.ndarray


class DistributedHashCounter(NamedTuple):
    """A counter partitioned by hash into `buckets`. `name` distinguishes its side inputs from other counters'."""

    name: str
    buckets: int

    @staticmethod
    def sized_for(blocks: Blocks, name: str) -> DistributedHashCounter:
        """Create a counter with enough buckets for each one to fit in a single task."""
        return DistributedHashCounter(
            name, min(ceil(blocks.total_bytes / TEXT_BYTES_PER_BUCKET), _MAX_BUCKETS)
        )

    def take(
        self,
        blocks: Blocks,
        extract_hashes: Callable[[Block], tuple[np.ndarray, np.ndarray]],
        *side_inputs: DataFrame,
    ) -> DataFrame:
        """Count the 64-bit hashes from `extract_hashes`, each with an 8-bit tag. Return a side input for `reader`."""

        def count_block(block: Block) -> pa.Table:
            hashes, tags = extract_hashes(block)
            entries = np.sort(self.keys(hashes) << 8 | tags)
            run_offsets = find_run_offsets(entries)
            entries = entries[run_offsets[:-1]]
            bucket_offsets = find_run_offsets(entries >> 40)
            return pa.table(
                {
                    "bucket": (entries[bucket_offsets[:-1]] >> 40).astype(np.int64),
                    "block": np.full(len(bucket_offsets) - 1, block.number),
                    "keys": to_binary_column(
                        (entries >> 8).astype("<u4"), bucket_offsets
                    ),
                    "tags": to_binary_column(entries.astype(np.uint8), bucket_offsets),
                    "counts": to_binary_column(
                        np.minimum(np.diff(run_offsets), 255).astype(np.uint8),
                        bucket_offsets,
                    ),
                }
            )

        partial_counts = blocks.visit(
            count_block,
            "bucket bigint, block bigint, keys binary, tags binary, counts binary",
            *side_inputs,
        )
        schema = "bucket bigint, block bigint, keys binary, magnitudes binary, varieties binary"
        return (
            partial_counts.groupBy("bucket")
            .applyInArrow(_count_bucket, schema)
            .withColumn("census", F.lit(self.name))
        )

    def reader(self, block: Block) -> Callable[[np.ndarray], HashCounts]:
        """Return a function that looks up counts for the hashes of `block` in its side inputs."""
        side_rows = block.notes.filter(pc.equal(block.notes["census"], self.name))
        low_bits, offsets = flatten_binary_column(side_rows["keys"], "<u4")
        duplicate_keys = pa.array(
            np.repeat(
                side_rows["bucket"].to_numpy().astype(np.uint64), np.diff(offsets)
            )
            << 32
            | low_bits
        )
        stats = [
            np.append(flatten_binary_column(side_rows[name])[0], np.uint8(0))
            for name in HashCounts._fields
        ]

        def lookup_counts(hashes: np.ndarray) -> HashCounts:
            indices = (
                pc.index_in(self.keys(hashes), duplicate_keys).fill_null(-1).to_numpy()
            )
            return HashCounts(*(stat[indices] for stat in stats))

        return lookup_counts

    def keys(self, hashes: np.ndarray) -> np.ndarray:
        """Build the count key for each hash: its bucket in the high 32 bits, followed by its own low 32 bits."""
        return (hashes >> 32) * np.uint64(
            self.buckets
        ) & ~_LOW_BITS | hashes & _LOW_BITS


def _count_bucket(reports: pa.Table) -> pa.Table:
    keys, row_offsets = flatten_binary_column(reports["keys"], "<u4")
    tags = flatten_binary_column(reports["tags"])[0]
    counts = flatten_binary_column(reports["counts"])[0]
    sorted_entries = np.sort(
        keys.astype(np.uint64) << 32 | np.arange(len(keys), dtype=np.uint64)
    )
    key_order = sorted_entries.astype(np.uint32)
    key_offsets = find_run_offsets(sorted_entries >> 32)
    totals = np.diff(
        np.append(0, np.cumsum(counts[key_order], dtype=np.int64))[key_offsets]
    )
    duplicate_runs = np.flatnonzero(totals > 1)
    run_lengths = key_offsets[duplicate_runs + 1] - key_offsets[duplicate_runs]
    entry_indices = key_order[concat_ranges(key_offsets[duplicate_runs], run_lengths)]
    key_ids = np.repeat(np.arange(len(duplicate_runs)), run_lengths)
    key_tags = np.sort(key_ids << 8 | tags[entry_indices])
    distinct_tag_counts = np.minimum(
        np.bincount(key_tags[find_run_offsets(key_tags)[:-1]] >> 8), 255
    ).astype(np.uint8)
    log2_counts = np.log2(totals[duplicate_runs]).astype(np.uint8)
    input_order = np.argsort(entry_indices)
    entry_indices = entry_indices[input_order]
    key_ids = key_ids[input_order]
    output_offsets = np.searchsorted(entry_indices, row_offsets)
    output_columns = {
        "bucket": reports["bucket"],
        "block": reports["block"],
        "keys": to_binary_column(keys[entry_indices], output_offsets),
        "magnitudes": to_binary_column(log2_counts[key_ids], output_offsets),
        "varieties": to_binary_column(distinct_tag_counts[key_ids], output_offsets),
    }
    return pa.table(output_columns).filter(np.diff(output_offsets) > 0)
