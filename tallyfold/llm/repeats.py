"""Find duplicate spans by co-locating identical windows in one task, without shuffling a row per window.

1. Count the winnowed anchors to find those that occur more than once. Only their segments can contain a duplicate.
2. Each block emits each distinct candidate segment once, keyed by its anchor. An anchor with many distinct
   contexts is a hot key ("crowded"). Its segments are split into windows, and a second count keeps the windows
   that occur more than once, which are keyed by their own content.
3. The operator's `DedupStrategy` compares the distinct segments of each key and marks the duplicate ranges.
4. The ranges are shuffled back to the blocks, which apply them to every occurrence of their segments.
"""

from collections.abc import Callable
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tallyfold.llm.arrays import (
    to_binary_column,
    lengths_to_offsets,
    compress_column,
    decompress_column,
    merge_ranges,
    concat_ranges,
    offsets_to_row_indices,
    find_run_offsets,
)
from tallyfold.llm.blocks import Block, Blocks
from tallyfold.llm.census import DistributedHashCounter
from tallyfold.llm.winnowing import Segments, Winnower

CROWDED_VARIETY = 32
COMPARED_BYTES = 6 * 2**20
SPANS_TYPE = "array<struct<start: bigint, end: bigint>>"

_SEGMENTS_PER_GATHER = 2**13

# Segment and range records are small and numerous, so they are shuffled as one compressed row per (block, bucket).
_SEGMENT_TYPE = np.dtype(
    [
        ("anchor", "<u4"),
        ("number", "<u4"),
        ("n_bytes", "<i4"),
        ("anchor_offset", "<i4"),
        ("occurrences", "<i4"),
        ("first_id", "<i8"),
        ("has_later_ids", "?"),
    ]
)
_MARK_TYPE = np.dtype(
    [("number", "<u4"), ("start", "<i4"), ("end", "<i4"), ("from_id", "<i8")]
)


class TextUnits(NamedTuple):
    """A block's texts as ragged `values`. Unit i is `data[offsets[i]:offsets[i + 1]]`, or byte i if `offsets` is None."""

    values: np.ndarray
    bounds: np.ndarray
    data: np.ndarray
    offsets: np.ndarray | None = None

    def byte_positions(self, positions: np.ndarray) -> np.ndarray:
        """Convert unit positions to byte offsets in `data`."""
        return positions if self.offsets is None else self.offsets[positions]


class SegmentGroups(NamedTuple):
    """Distinct segments with their minimum `doc_id` and occurrence count. `bounds` delimits each anchor's group."""

    texts: pa.Array
    bounds: np.ndarray
    anchor_offsets: np.ndarray
    first_ids: np.ndarray
    occurrences: np.ndarray


class DuplicateRanges(NamedTuple):
    """Unit ranges, sorted by `segments`, that count as duplicates in documents with `doc_id` >= `from_ids`."""

    segments: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    from_ids: np.ndarray


class DedupStrategy(NamedTuple):
    """Defines how an operator splits texts into units, compares segments, and selects exact duplicates to remove."""

    window: int
    gram: int
    split: Callable[[pa.ChunkedArray], TextUnits]
    compare: Callable[[SegmentGroups, int], DuplicateRanges]
    is_repeated_whole: Callable[[Block], np.ndarray]


class RemovalResult(NamedTuple):
    """Per-row results for a block: unit count, removed unit count, maximal removed spans, and remaining bytes."""

    n_units: np.ndarray
    n_removed: np.ndarray
    spans: pa.Array
    kept: pa.Array


def remove_duplicate_spans(
    blocks: Blocks,
    strategy: DedupStrategy,
    format_result: Callable[[Block, RemovalResult], pa.Table],
    schema: str,
) -> DataFrame:
    """Remove the duplicate spans found by `strategy` and convert each block's result to rows with `format_result`."""
    if not 1 <= strategy.gram <= strategy.window:
        raise ValueError(
            "An anchor must be at least 1 long and no longer than a window."
        )
    segmenter = _BlockSegmenter(
        strategy,
        DistributedHashCounter.sized_for(blocks, "anchors"),
        DistributedHashCounter.sized_for(blocks, "windows"),
    )

    def emit_segments(block: Block) -> pa.Table:
        units = strategy.split(block.rows["text"])
        return _deduplicate_segments(
            block, units, *segmenter.shared_segments(block, units)
        )

    def find_duplicates(segment_batches: pa.Table) -> pa.Table:
        return _find_bucket_duplicates(segment_batches, strategy)

    def remove_duplicates(block: Block) -> pa.Table:
        units = strategy.split(block.rows["text"])
        starts, ends = _resolve_duplicate_ranges(
            block, units, *segmenter.shared_segments(block, units)
        )
        duplicate_rows = np.flatnonzero(
            strategy.is_repeated_whole(block)
            & (np.diff(units.bounds) >= strategy.window)
        )
        starts = np.append(starts, units.bounds[duplicate_rows])
        ends = np.append(ends, units.bounds[duplicate_rows + 1])
        return format_result(block, _remove_ranges(units, starts, ends))

    anchor_counts = segmenter.anchors.take(blocks, segmenter.list_anchors)
    counts = anchor_counts, segmenter.windows.take(
        blocks, segmenter.list_crowded_windows, anchor_counts
    )
    segment_batches = blocks.visit(
        emit_segments,
        "bucket bigint, block bigint, segments binary, texts binary",
        *counts
    )
    duplicate_ranges = segment_batches.groupBy("bucket").applyInArrow(
        find_duplicates, "block bigint, marks binary"
    )
    return blocks.visit(remove_duplicates, schema, *counts, duplicate_ranges)


class _BlockSegmenter(NamedTuple):
    """Computes a block's anchors and candidate segments. Recomputing them on each pass is cheaper than persisting them."""

    method: DedupStrategy
    anchors: DistributedHashCounter
    windows: DistributedHashCounter

    def list_anchors(self, block: Block) -> tuple[np.ndarray, np.ndarray]:
        """Return every anchor, tagged with a one-byte fingerprint of its segment."""
        units = self.method.split(block.rows["text"])
        winnower = Winnower(self.method.window, self.method.gram)
        segments = winnower.segments(units.values, units.bounds, block.is_original)
        return segments.anchors, winnower.fingerprints(
            units.values, segments.starts, segments.lengths
        ).astype(np.uint8)

    def list_crowded_windows(self, block: Block) -> tuple[np.ndarray, np.ndarray]:
        """Return the fingerprint of every window whose anchor is a hot key."""
        _, windows = self._candidates(block, self.method.split(block.rows["text"]))
        return windows.anchors, np.zeros(len(windows.anchors), np.uint8)

    def shared_segments(
        self, block: Block, units: TextUnits
    ) -> tuple[Segments, np.ndarray]:
        """Return the candidate segments sorted by bucket and content, and the offsets of each run of identical ones."""
        segments, windows = self._candidates(block, units)
        windows = windows.select(
            self.windows.reader(block)(windows.anchors).magnitudes > 0
        )
        winnower = Winnower(self.method.window, self.method.gram)
        content_hashes = np.append(
            winnower.fingerprints(units.values, segments.starts, segments.lengths),
            windows.anchors,
        )
        shared = Segments(*map(np.append, segments, windows))
        keys = self.anchors.keys(shared.anchors)
        order = np.argsort(keys >> 32 << 40 | content_hashes >> 24, kind="stable")
        return shared._replace(anchors=keys).select(order), find_run_offsets(
            content_hashes[order], keys[order]
        )

    def _candidates(self, block: Block, units: TextUnits) -> tuple[Segments, Segments]:
        window = self.method.window
        winnower = Winnower(self.method.window, self.method.gram)
        segments = winnower.segments(units.values, units.bounds, block.is_original)
        counts = self.anchors.reader(block)(segments.anchors)
        hot_segments = segments.select(counts.varieties > CROWDED_VARIETY)
        starts = concat_ranges(hot_segments.starts, hot_segments.lengths - window + 1)
        lengths = np.full(len(starts), window)
        windows = Segments(
            starts,
            lengths,
            np.zeros_like(starts),
            winnower.fingerprints(units.values, starts, lengths),
        )
        return (
            segments.select(
                (counts.magnitudes > 0) & (counts.varieties <= CROWDED_VARIETY)
            ),
            windows,
        )


def _positions_to_rows(units: TextUnits, positions: np.ndarray) -> np.ndarray:
    return np.searchsorted(units.bounds, positions, side="right") - 1


def _deduplicate_segments(
    block: Block, units: TextUnits, shared: Segments, run_offsets: np.ndarray
) -> pa.Table:
    distinct = shared.select(run_offsets[:-1])
    doc_ids = block.doc_ids[_positions_to_rows(units, shared.starts)]
    starts = units.byte_positions(distinct.starts)
    sizes = units.byte_positions(distinct.starts + distinct.lengths) - starts
    first_ids = doc_ids[run_offsets[:-1]]
    last_ids = doc_ids[run_offsets[1:] - 1]
    fields = (
        distinct.anchors,
        np.arange(len(starts)),
        sizes,
        distinct.anchor_offsets,
        np.diff(run_offsets),
        first_ids,
    )
    records = np.rec.fromarrays([*fields, last_ids > first_ids], _SEGMENT_TYPE)
    chunks = (
        slice(start, start + _SEGMENTS_PER_GATHER)
        for start in range(0, len(starts) + 1, _SEGMENTS_PER_GATHER)
    )
    texts = np.concatenate(
        [units.data[concat_ranges(starts[chunk], sizes[chunk])] for chunk in chunks]
    )
    buckets = (distinct.anchors >> 32).astype(np.int64)
    bucket_offsets = find_run_offsets(buckets)
    return pa.table(
        {
            "bucket": buckets[bucket_offsets[:-1]],
            "block": np.full(len(bucket_offsets) - 1, block.number),
            "segments": compress_column(records, bucket_offsets),
            "texts": compress_column(texts, lengths_to_offsets(sizes)[bucket_offsets]),
        }
    )


def _find_bucket_duplicates(
    segment_batches: pa.Table, strategy: DedupStrategy
) -> pa.Table:
    """Compare a bucket's distinct segments and return the duplicate ranges for each block that emitted them."""
    entries, batch_offsets = decompress_column(
        segment_batches["segments"], _SEGMENT_TYPE
    )
    order = np.lexsort((entries["first_id"], entries["anchor"]))
    anchor_indices = offsets_to_row_indices(find_run_offsets(entries["anchor"][order]))
    order = order[
        np.bincount(anchor_indices, entries["occurrences"][order])[anchor_indices] > 1
    ]
    texts = to_binary_column(
        decompress_column(segment_batches["texts"])[0],
        lengths_to_offsets(entries["n_bytes"]),
    )
    # Identical segments share an anchor, so dictionary encoding in first-seen order keeps each anchor's group contiguous.
    encoded = texts.take(order).dictionary_encode()
    segment_ids = encoded.indices.to_numpy()
    distinct = entries[order[np.unique(segment_ids, return_index=True)[1]]]
    ranges = _compare_segments(
        strategy,
        encoded.dictionary,
        distinct,
        np.bincount(segment_ids, entries["occurrences"][order]),
    )

    input_order = np.argsort(order)
    range_offsets = np.searchsorted(ranges.segments, np.arange(len(distinct) + 1))
    n_ranges = np.diff(range_offsets)[segment_ids[input_order]]
    range_indices, entry_indices = concat_ranges(
        range_offsets[segment_ids[input_order]], n_ranges
    ), np.repeat(order[input_order], n_ranges)
    may_apply = entries["has_later_ids"][entry_indices] | (
        ranges.from_ids[range_indices] <= entries["first_id"][entry_indices]
    )
    range_indices, entry_indices = range_indices[may_apply], entry_indices[may_apply]
    records = np.rec.fromarrays(
        [
            entries["number"][entry_indices],
            *(column[range_indices] for column in ranges[1:]),
        ],
        _MARK_TYPE,
    )
    block_offsets = np.searchsorted(entry_indices, batch_offsets)
    ranges_by_block = pa.table(
        {
            "block": segment_batches["block"],
            "marks": compress_column(records, block_offsets),
        }
    )
    return ranges_by_block.filter(np.diff(block_offsets) > 0)


def _compare_segments(
    strategy: DedupStrategy,
    texts: pa.Array,
    distinct: np.ndarray,
    occurrences: np.ndarray,
) -> DuplicateRanges:
    """Run `strategy.compare` on size-bounded chunks of anchor groups."""
    group_offsets = find_run_offsets(distinct["anchor"])
    results = [DuplicateRanges(*np.empty((4, 0), np.int64))]
    for low, high in pairwise(
        find_run_offsets(
            lengths_to_offsets(distinct["n_bytes"])[group_offsets[:-1]]
            // COMPARED_BYTES
        )
    ):
        chunk = slice(group_offsets[low], group_offsets[high])
        bounds = group_offsets[low : high + 1] - group_offsets[low]
        anchor_offsets = distinct["anchor_offset"][chunk]
        first_ids = distinct["first_id"][chunk]
        ranges = strategy.compare(
            SegmentGroups(
                texts[chunk], bounds, anchor_offsets, first_ids, occurrences[chunk]
            ),
            strategy.window,
        )
        results.append(ranges._replace(segments=ranges.segments + chunk.start))
    return DuplicateRanges(*map(np.concatenate, zip(*results)))


def _resolve_duplicate_ranges(
    block: Block, units: TextUnits, shared: Segments, run_offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    ranges, _ = decompress_column(block.notes["marks"].drop_null(), _MARK_TYPE)
    occurrences = np.diff(run_offsets)[ranges["number"]]
    range_indices = offsets_to_row_indices(lengths_to_offsets(occurrences))
    starts = shared.starts[concat_ranges(run_offsets[ranges["number"]], occurrences)]
    applies = (
        block.doc_ids[_positions_to_rows(units, starts)]
        >= ranges["from_id"][range_indices]
    )
    range_indices = range_indices[applies]
    starts = starts[applies]
    return (
        starts + ranges["start"][range_indices],
        starts + ranges["end"][range_indices],
    )


def _remove_ranges(
    units: TextUnits, starts: np.ndarray, ends: np.ndarray
) -> RemovalResult:
    # Shift each text by its row index so that ranges in adjacent texts are not merged.
    rows = _positions_to_rows(units, starts)
    shifted_bounds = units.bounds + np.arange(len(units.bounds))
    starts, ends = merge_ranges(starts + rows, ends + rows)
    span_offsets = np.searchsorted(starts, shifted_bounds)
    rows = offsets_to_row_indices(span_offsets)
    spans = pa.StructArray.from_arrays(
        [starts - shifted_bounds[rows], ends - shifted_bounds[rows]], ["start", "end"]
    )
    byte_ranges = units.byte_positions(np.column_stack([starts - rows, ends - rows]))
    run_lengths = np.diff(byte_ranges.ravel(), prepend=0, append=len(units.data))
    remaining_bytes = units.data[
        np.repeat(np.arange(len(run_lengths)) % 2 == 0, run_lengths)
    ]
    return RemovalResult(
        np.diff(units.bounds),
        np.diff(lengths_to_offsets(ends - starts)[span_offsets]),
        pa.ListArray.from_arrays(span_offsets.astype(np.int32), spans),
        to_binary_column(
            remaining_bytes,
            units.byte_positions(units.bounds)
            - lengths_to_offsets(run_lengths[1::2])[span_offsets],
        ),
    )
