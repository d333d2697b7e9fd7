"""Batched suffix array construction by grouping (Baier, "Linear-time Suffix Sorting", 2016).

Suffixes are initially grouped by their first byte. Groups are processed in descending order: each member's prefix
is appended to that of its previous smaller suffix, which is then promoted to a new, higher group. Each final
group contains the suffixes that share a Lyndon prefix, and one ascending pass induces the order within the groups.
No recursion or lexicographic renaming is needed. Each vectorised step advances all texts by one group.
"""

from itertools import pairwise

import numpy as np

from tallyfold.llm.arrays import (
    lengths_to_offsets,
    concat_ranges,
    offsets_to_row_indices,
    find_run_offsets,
)

_MAX_BYTES_PER_PASS = 2**18


def build_suffix_arrays(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return each text's suffix positions in `data` in lexicographic order, as a ragged array with the same offsets."""
    lengths = np.diff(offsets)
    suffixes = np.empty(len(data), np.int32 if len(data) < 2**31 else np.int64)
    # Batch texts of similar length, since they need a similar number of steps.
    length_order = np.argsort(lengths, kind="stable")
    for batch_start, batch_end in pairwise(
        find_run_offsets(np.cumsum(lengths[length_order]) // _MAX_BYTES_PER_PASS)
    ):
        text_idx = length_order[batch_start:batch_end]
        positions = concat_ranges(offsets[text_idx], lengths[text_idx])
        # Prepend a sentinel smaller than any byte to each text. It also terminates the preceding text.
        starts = lengths_to_offsets(lengths[text_idx])[:-1]
        symbols = np.insert(data[positions].astype(np.int64) + 1, starts, 0)
        symbol_offsets = lengths_to_offsets(lengths[text_idx] + 1)
        order = _induce_suffix_order(
            *_group_by_lyndon_prefix(symbols, symbol_offsets), symbol_offsets
        )
        suffixes[positions] = np.insert(positions, starts, 0)[
            np.delete(order, symbol_offsets[:-1])
        ]
    return suffixes


class _SuffixGroups:
    """An ordered partition of the suffixes. A group's id is the index of its first slot in the suffix array."""

    def __init__(self, keys: np.ndarray):
        size = len(keys)
        self.of_suffix = np.empty(size, np.int64)
        self.end = np.empty(size, np.int64)
        self.ending_at = np.empty(size + 1, np.int64)
        # Member lists are append-only. A promoted suffix leaves a stale entry, which is filtered out on read.
        self._listed = np.empty(2 * size, np.int64)
        self._n_listed = 0
        self._list_start = np.empty(size, np.int64)
        self._list_size = np.empty(size, np.int64)
        order = _stable_argsort(keys)
        run_offsets = find_run_offsets(keys[order])
        self._found(order, run_offsets, run_offsets[:-1])

    def members(self, group_ids: np.ndarray) -> np.ndarray:
        """Return the suffixes of the given groups, in text order."""
        sizes = self._list_size[group_ids]
        candidates = self._listed[concat_ranges(self._list_start[group_ids], sizes)]
        return candidates[self.of_suffix[candidates] == np.repeat(group_ids, sizes)]

    def promote(self, suffixes: np.ndarray, n_appended: np.ndarray) -> None:
        """Split suffixes into new groups at the top of their current ones, ordered by number of appended prefixes."""
        old_groups = self.of_suffix[suffixes]
        move_idx = np.flatnonzero(self.end[old_groups] - old_groups > 1)
        if not len(move_idx):
            return
        keys = old_groups[move_idx] * (n_appended.max() + 1) + n_appended[move_idx]
        order = _stable_argsort(keys)
        run_offsets = find_run_offsets(keys[order])
        move_idx = move_idx[order]
        source_groups = old_groups[move_idx[run_offsets[:-1]]]
        source_offsets = find_run_offsets(source_groups)
        split_groups = source_groups[source_offsets[:-1]]
        new_groups = run_offsets[:-1] + np.repeat(
            self.end[split_groups] - run_offsets[source_offsets[1:]],
            np.diff(source_offsets),
        )
        remainder_ends = new_groups[source_offsets[:-1]]
        has_remainder = remainder_ends > split_groups
        self.end[split_groups] = remainder_ends
        self.ending_at[remainder_ends[has_remainder]] = split_groups[has_remainder]
        self._found(suffixes[move_idx], run_offsets, new_groups)

    def _found(
        self, suffixes: np.ndarray, run_offsets: np.ndarray, group_ids: np.ndarray
    ) -> None:
        sizes = np.diff(run_offsets)
        self.of_suffix[suffixes] = np.repeat(group_ids, sizes)
        self.end[group_ids], self.ending_at[group_ids + sizes] = (
            group_ids + sizes,
            group_ids,
        )
        self._list_start[group_ids], self._list_size[group_ids] = (
            self._n_listed + run_offsets[:-1],
            sizes,
        )
        self._listed[self._n_listed : self._n_listed + len(suffixes)] = suffixes
        self._n_listed += len(suffixes)


def _group_by_lyndon_prefix(
    symbols: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each suffix's final group and the end of its Lyndon prefix, which is its next smaller suffix."""
    groups = _SuffixGroups(offsets_to_row_indices(offsets) << 9 | symbols)
    # Among suffixes in unprocessed groups, the nearest one to the left is the previous smaller or equal suffix.
    previous = np.arange(-1, len(symbols))
    prefix_end = np.arange(1, len(symbols) + 1)
    sentinels = offsets[:-1]
    current_groups = offsets[1:]
    while True:
        current_groups = groups.ending_at[current_groups]
        is_active = current_groups > sentinels
        sentinels = sentinels[is_active]
        current_groups = current_groups[is_active]
        if not len(current_groups):
            return groups.of_suffix, prefix_end
        members = groups.members(current_groups)
        # Adjacent members share the same previous smaller suffix.
        predecessors = previous[members]
        is_run_start = np.ones(len(members) + 1, bool)
        is_run_start[1:-1] = predecessors[1:] != members[:-1]
        run_offsets = np.flatnonzero(is_run_start)
        prev_smaller = predecessors[run_offsets[:-1]]
        next_smaller = prefix_end[members[run_offsets[1:] - 1]]
        prefix_end[prev_smaller], previous[next_smaller] = next_smaller, prev_smaller
        groups.promote(prev_smaller, np.diff(run_offsets))


def _induce_suffix_order(
    suffix_groups: np.ndarray, prefix_end: np.ndarray, offsets: np.ndarray
) -> np.ndarray:
    """Scan in ascending order, placing each suffix whose prefix ends at the current one in its group's next free slot."""
    size = len(suffix_groups)
    sentinels = offsets[:-1]
    lengths = np.diff(offsets)
    prefix_end[sentinels] = 0
    by_prefix_end = _stable_argsort(prefix_end)
    counts = np.bincount(prefix_end, minlength=size + 1)
    bucket_offsets = lengths_to_offsets(counts)
    next_slot = np.arange(size)
    order = np.empty(size, np.int64)
    order[sentinels] = offsets[1:]
    for step in range(lengths.max() - 1):
        current = order[sentinels[lengths > step] + step]
        induced = by_prefix_end[concat_ranges(bucket_offsets[current], counts[current])]
        group_ids = suffix_groups[induced]
        slots = next_slot[group_ids]
        order[slots], next_slot[group_ids] = induced, slots + 1
    return order


def _stable_argsort(keys: np.ndarray) -> np.ndarray:
    """Return a stable argsort of small non-negative keys. Sorting packed (key, index) values is much faster."""
    index_bits = len(keys).bit_length()
    return np.sort(keys << index_bits | np.arange(len(keys))) & (2**index_bits - 1)
