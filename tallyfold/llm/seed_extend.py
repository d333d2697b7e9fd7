"""Remove repeated word runs using seed-and-extend matching.

Documents are joined on winnowed anchors. All occurrences of an anchor are extended together, one word at a time
in both directions, and the group is split wherever their words differ, so pairs are never materialized. Matches
that reach the length threshold are merged into maximal repeats.
"""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from tallyfold.llm.arrays import (
    MAX_BATCH_BYTES,
    flatten_binary_column,
    merge_ranges,
    offsets_to_row_indices,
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
from tallyfold.llm.words import split_words

_NO_MATCH = -1


def remove_repeated_words(
    docs: DataFrame,
    min_words: int = 35,
    anchor_words: int = 12,
    block_bytes: int = MAX_BATCH_BYTES,
) -> DataFrame:
    """Remove every run of `min_words` words that also occurs at another position, in the same or another document.

    All occurrences are removed, and matching uses the original text. Returns one row per document: `doc_id`, `n_words`,
    `n_removed`, the maximal removed `spans` as word offsets, and `text`, the remaining words joined by single spaces.
    `anchor_words` and `block_bytes` affect performance but not the result.

    Nothing is removed from null, empty or shorter texts, and long texts are never truncated. Identical texts get the
    same result regardless of id. Duplicate rows count as repeats and each produces an output row; rows with a null id
    are dropped. An empty input yields no rows, and other columns are ignored.
    """
    ngram_size = min(anchor_words, min_words)
    strategy = DedupStrategy(
        min_words,
        ngram_size,
        _to_word_units,
        extend_matches,
        lambda block: block.copies > 1,
    )
    schema = f"doc_id bigint, n_words bigint, n_removed bigint, spans {SPANS_TYPE}, text string"
    return remove_duplicate_spans(
        Blocks.deal(docs, block_bytes=block_bytes),
        strategy,
        _format_removal_result,
        schema,
    )


def extend_matches(meeting: SegmentGroups, min_words: int) -> DuplicateRanges:
    """Return the maximal ranges of each segment that are covered by matches of at least `min_words` words."""
    words = split_words(meeting.texts)
    segment_starts = words.bounds[:-1]
    segment_ends = words.bounds[1:]
    seeds = segment_starts + meeting.anchor_offsets

    def extend(steps: range) -> list[np.ndarray]:
        matches = [offsets_to_row_indices(meeting.bounds)]
        for step in steps:
            in_bounds = (segment_starts <= seeds + step) & (seeds + step < segment_ends)
            next_words = np.where(
                in_bounds, words.codes.take(seeds + step, mode="clip"), _NO_MATCH
            )
            matches.append(
                _refine_matches(matches[-1], next_words, meeting.occurrences)
            )
        return matches

    left_extensions = extend(range(-1, -meeting.anchor_offsets.max() - 1, -1))
    right_extensions = extend(range(min_words))
    shifted_starts = segment_starts + np.arange(len(segment_starts))
    match_starts = []
    for n_left, left_matches in enumerate(left_extensions):
        is_full_match = (
            _refine_matches(
                left_matches, right_extensions[min_words - n_left], meeting.occurrences
            )
            != _NO_MATCH
        )
        match_starts.append(
            (shifted_starts + meeting.anchor_offsets - n_left)[is_full_match]
        )
    starts = np.concatenate(match_starts)
    starts, ends = merge_ranges(starts, starts + min_words)
    segments = np.searchsorted(shifted_starts, starts, side="right") - 1
    from_ids = np.full(len(segments), np.iinfo(np.int64).min)
    return DuplicateRanges(
        segments,
        starts - shifted_starts[segments],
        ends - shifted_starts[segments],
        from_ids,
    )


def _refine_matches(
    group_ids: np.ndarray, keys: np.ndarray, occurrences: np.ndarray
) -> np.ndarray:
    """Split match groups by `keys`. Groups left with a single occurrence become `_NO_MATCH`."""
    active = np.flatnonzero((group_ids != _NO_MATCH) & (keys != _NO_MATCH))
    _, subgroup_ids = np.unique(
        group_ids[active] << 32 | keys[active], return_inverse=True
    )
    refined_ids = np.full(len(group_ids), _NO_MATCH)
    refined_ids[active] = np.where(
        np.bincount(subgroup_ids, occurrences[active])[subgroup_ids] > 1,
        subgroup_ids,
        _NO_MATCH,
    )
    return refined_ids


def _to_word_units(texts: pa.ChunkedArray) -> TextUnits:
    words = split_words(texts)
    delimited_words = pc.binary_join_element_wise(words.vocabulary, b"", b" ").take(
        words.codes
    )
    return TextUnits(
        words.hashes(), words.bounds, *flatten_binary_column(delimited_words)
    )


def _format_removal_result(block: Block, result: RemovalResult) -> pa.Table:
    return pa.table(
        {
            "doc_id": block.doc_ids,
            "n_words": result.n_units,
            "n_removed": result.n_removed,
            "spans": result.spans,
            "text": pc.ascii_rtrim(result.kept.cast(pa.string()), " "),
        }
    )
