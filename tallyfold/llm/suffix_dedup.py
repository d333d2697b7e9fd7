"""Exact substring deduplication with suffix arrays: remove byte strings that occur in an earlier document.

A suffix array over the whole corpus would not fit in one task. Suffixes are therefore partitioned by the winnowed
anchor of their leading bytes, and each partition gets its own suffix array, in which equal substrings are adjacent.
"""

from itertools import pairwise

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tallyfold.functions.text import quoted
from tallyfold.llm.arrays import (
    MAX_BATCH_BYTES,
    flatten_binary_column,
    concat_ranges,
    find_run_offsets,
)
from tallyfold.llm.blocks import Block, Blocks
from tallyfold.llm.repeats import (
    SPANS_TYPE,
    DuplicateRanges,
    SegmentGroups,
    DedupStrategy,
    RemovalResult,
    TextUnits,
    remove_duplicate_spans,
)
from tallyfold.llm.suffix_arrays import build_suffix_arrays

MIN_BYTES = 50
ANCHOR_BYTES = 24

_STRINGS_PER_COMPARISON = 2**15


def remove_earlier_bytes(
    docs: DataFrame,
    min_bytes: int = MIN_BYTES,
    anchor_bytes: int = ANCHOR_BYTES,
    block_bytes: int = MAX_BATCH_BYTES,
) -> DataFrame:
    """Remove every substring of `min_bytes` UTF-8 bytes that also occurs in a document with a smaller `doc_id`.

    Substrings are matched against the original input and never span documents. Returns one row per document:
    `doc_id`, `n_bytes`, `n_removed`, the maximal removed `spans`, and the `kept` bytes, which may contain partial
    characters at span boundaries. `anchor_bytes` and `block_bytes` affect performance but not the result.

    Null texts, empty texts and texts shorter than `min_bytes` are unchanged, and repeats within a single text are
    not removed. Very long texts are searched in full. Rows that share an id each produce a result and are not
    deduplicated against each other; rows with a null id are dropped. Empty input returns no rows, and other
    columns are ignored.
    """

    def build_output(block: Block, removal: RemovalResult) -> pa.Table:
        return pa.table(
            [block.doc_ids, *removal],
            ["doc_id", "n_bytes", "n_removed", "spans", "kept"],
        )

    schema = f"doc_id bigint, n_bytes bigint, n_removed bigint, spans {SPANS_TYPE}, kept binary"
    blocks = Blocks.deal(docs, block_bytes=block_bytes)
    return remove_duplicate_spans(
        blocks, _build_dedup_strategy(min_bytes, anchor_bytes), build_output, schema
    )


def trim_documents(docs: DataFrame, min_bytes: int = MIN_BYTES) -> DataFrame:
    """Deduplicate each text as in `remove_earlier_bytes`, preserving all columns of `docs`.

    Partial characters at span boundaries are also removed. Documents that become empty or whitespace-only are
    dropped. A text with no duplicate spans is returned unchanged, even if it is null or empty.
    """
    aliases = {
        name: f"column_{position}"
        for position, name in enumerate(docs.columns)
        if name != "text"
    }
    row = F.struct(
        F.isnull("text").alias("no_text"),
        *(F.col(quoted(name)).alias(aliases[name]) for name in aliases),
    )
    blocks = Blocks.deal(docs, row.alias("row"))

    def build_output(block: Block, removal: RemovalResult) -> pa.Table:
        texts = list(
            map(
                _decode_retained_text,
                removal.kept.to_pylist(),
                removal.spans.to_pylist(),
            )
        )
        keep_mask = (removal.n_removed == 0) | np.array(
            [bool(text.strip()) for text in texts]
        )
        return pa.table({"row": block.rows["row"], "text": texts}).filter(keep_mask)

    schema = StructType([blocks.rows.schema["row"]]).add("text", "string")
    trimmed = remove_duplicate_spans(
        blocks, _build_dedup_strategy(min_bytes, ANCHOR_BYTES), build_output, schema
    )
    text = F.when(~F.col("row.no_text"), F.col("text"))
    columns = {
        name: F.col("row")[aliases[name]] if name in aliases else text
        for name in docs.columns
    }
    return trimmed.select([column.alias(name) for name, column in columns.items()])


def first_holders(meeting: SegmentGroups, min_bytes: int) -> DuplicateRanges:
    """Mark each `min_bytes` window of each segment as a duplicate in all documents after the first that contains it."""
    data, offsets = flatten_binary_column(meeting.texts)
    window_counts = np.diff(offsets) - min_bytes + 1
    starts = concat_ranges(offsets[:-1], window_counts)
    segment_idx = np.repeat(np.arange(len(window_counts)), window_counts)
    position_to_window = np.full(len(data), -1, np.int32)
    position_to_window[starts] = np.arange(len(starts))
    sorted_windows = position_to_window[
        build_suffix_arrays(data, offsets[meeting.bounds])
    ]
    sorted_windows = sorted_windows[sorted_windows >= 0]
    match_offsets = _find_common_prefix_runs(data, starts[sorted_windows], min_bytes)
    first_doc_ids = np.empty(len(starts), np.int64)
    min_id_per_match = np.minimum.reduceat(
        meeting.first_ids[segment_idx[sorted_windows]], match_offsets[:-1]
    )
    first_doc_ids[sorted_windows] = np.repeat(min_id_per_match, np.diff(match_offsets))

    run_offsets = find_run_offsets(segment_idx, first_doc_ids)
    has_later_ids = first_doc_ids[run_offsets[:-1]] < np.iinfo(np.int64).max
    first_idx = run_offsets[:-1][has_later_ids]
    last_idx = run_offsets[1:][has_later_ids] - 1
    segment_starts = offsets[segment_idx[first_idx]]
    return DuplicateRanges(
        segment_idx[first_idx],
        starts[first_idx] - segment_starts,
        starts[last_idx] + min_bytes - segment_starts,
        first_doc_ids[first_idx] + 1,
    )


def _find_common_prefix_runs(
    data: np.ndarray, starts: np.ndarray, length: int
) -> np.ndarray:
    """Return the offsets of the runs of adjacent suffixes that share their first `length` bytes."""
    windows = sliding_window_view(data, length)
    is_run_start = np.ones(len(starts) + 1, bool)
    for batch_start, batch_end in pairwise(
        [*range(1, len(starts), _STRINGS_PER_COMPARISON), len(starts)]
    ):
        prefixes = windows[starts[batch_start - 1 : batch_end]].view(f"S{length}")[:, 0]
        is_run_start[batch_start:batch_end] = prefixes[1:] != prefixes[:-1]
    return np.flatnonzero(is_run_start)


def _decode_retained_text(kept: bytes, spans: list[dict]) -> str:
    """Decode each retained range separately, so that fragments of two characters cannot combine into a new one."""
    split_offsets, n_removed = [0], 0
    for span in spans:
        split_offsets.append(span["start"] - n_removed)
        n_removed += span["end"] - span["start"]
    return "".join(
        kept[start:end].decode(errors="ignore")
        for start, end in pairwise([*split_offsets, len(kept)])
    )


def _build_dedup_strategy(min_bytes: int, anchor_bytes: int) -> DedupStrategy:
    return DedupStrategy(
        min_bytes,
        min(anchor_bytes, min_bytes),
        _to_byte_units,
        first_holders,
        lambda block: ~block.is_original,
    )


def _to_byte_units(texts: pa.ChunkedArray) -> TextUnits:
    data, offsets = flatten_binary_column(texts)
    return TextUnits(data, offsets, data)
