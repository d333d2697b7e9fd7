"""Jaccard similarity self-join over a bounded collection of sets, using a prefix tree (trie).

Each set is stored as a path of its elements in global order, most frequent first, so similar sets share long prefixes.
All sets traverse the trie together as probes. A probe's overlap with an edge is computed once for the whole
subtree below it, and a probe is pruned as soon as the remaining lengths cannot reach the threshold.
"""

from collections.abc import Iterator
from fractions import Fraction
from itertools import pairwise
from typing import NamedTuple

import numpy as np

from tallyfold.llm.arrays import lengths_to_offsets, offsets_to_row_indices


class Node(NamedTuple):
    """A trie node covering the sets with indices in [`first`, `end`), whose common prefix ends with `edge`.

    `smallest` is their minimum set size, and `longest_rest` is the maximum number of elements after the edge.
    """

    edge: np.ndarray
    first: int
    end: int
    smallest: int
    longest_rest: int
    children: list["Node"]


def find_similar_pairs(
    elements: np.ndarray, offsets: np.ndarray, sizes: np.ndarray, threshold: Fraction
) -> tuple[np.ndarray, np.ndarray]:
    """Return the pairs with Jaccard similarity >= `threshold`, as a 2 x n array of set indices, and their similarities.

    `elements` is a ragged array of sets, each sorted ascending. `sizes` may also count omitted elements unique to a set.
    """
    paths, n_elements = _build_local_paths(elements, offsets)
    order = np.array(
        sorted(range(len(paths)), key=lambda i: paths[i].astype(">u4").tobytes())
    )
    paths, sizes = [paths[i] for i in order], sizes[order]
    matches = _traverse_trie(
        build_trie(paths, sizes), _ProbeSets(paths, n_elements), sizes, threshold
    )
    pairs, (overlaps,) = np.split(
        np.hstack([np.empty((3, 0), np.int64), *matches]), [2]
    )
    return order[pairs], overlaps / (sizes[pairs].sum(axis=0) - overlaps)


def build_trie(paths: list[np.ndarray], sizes: np.ndarray) -> Node:
    """Build a path-compressed trie from sorted paths and return its root."""
    lengths = np.array([len(path) for path in paths])
    prefix_lengths = np.array(
        [_common_prefix_length(*pair) for pair in pairwise(paths)], np.int64
    )
    roots: list[Node] = []
    stack = [(roots, 0, len(paths), 0)]
    while stack:
        siblings, start, end, depth = stack.pop()
        node_prefix_lengths = prefix_lengths[start : end - 1]
        branch_depth = node_prefix_lengths.min(initial=lengths[start])
        node = Node(
            paths[start][depth:branch_depth],
            start,
            end,
            sizes[start:end].min(),
            lengths[start:end].max() - branch_depth,
            [],
        )
        siblings.append(node)
        if len(node_prefix_lengths):
            child_offsets = [
                start,
                *(
                    start + 1 + np.flatnonzero(node_prefix_lengths == branch_depth)
                ).tolist(),
                end,
            ]
            stack.extend(
                (node.children, *child_range, branch_depth)
                for child_range in pairwise(child_offsets)
            )
    return roots[0]


class _ProbeSets:
    """Vectorized lookups of each probe set's overlap with an edge and its number of elements after that edge."""

    def __init__(self, paths: list[np.ndarray], n_elements: int):
        self._width = -(-n_elements // 64) * 64
        self._bounds = lengths_to_offsets(np.array([len(path) for path in paths]))
        self._cells = offsets_to_row_indices(
            self._bounds
        ) * self._width + np.concatenate(paths)
        self._bits = np.zeros((len(paths), self._width // 64), np.uint64)
        _set_bits(self._bits.reshape(-1), self._cells)

    def overlap(self, probes: np.ndarray, edge: np.ndarray) -> np.ndarray:
        first_word = edge[0] // 64
        end_word = edge[-1] // 64 + 1
        mask = np.zeros(end_word - first_word, np.uint64)
        _set_bits(mask, edge - 64 * first_word)
        return np.bitwise_count(self._bits[probes, first_word:end_word] & mask).sum(
            axis=1, dtype=np.int64
        )

    def beyond(self, probes: np.ndarray, element: int) -> np.ndarray:
        return self._bounds[probes + 1] - np.searchsorted(
            self._cells, probes * self._width + element, side="right"
        )


def _traverse_trie(
    root: Node, probe_sets: _ProbeSets, sizes: np.ndarray, threshold: Fraction
) -> Iterator[np.ndarray]:
    size_factor = threshold.numerator
    overlap_factor = threshold.numerator + threshold.denominator
    stack = [(root, np.arange(root.end), np.zeros(root.end, np.int64))]
    while stack:
        node, probes, overlaps = stack.pop()
        # Each set probes only the sets that sort after it, so each pair is compared once.
        n_probes = np.searchsorted(probes, node.end - 1)
        probes, overlaps, max_remaining = (
            probes[:n_probes],
            overlaps[:n_probes],
            node.longest_rest,
        )
        if n_probes and len(node.edge):
            overlaps = overlaps + probe_sets.overlap(probes, node.edge)
            if max_remaining:
                max_remaining = np.minimum(
                    max_remaining, probe_sets.beyond(probes, node.edge[-1])
                )
        is_candidate = (overlaps + max_remaining) * overlap_factor >= (
            sizes[probes] + node.smallest
        ) * size_factor
        probes, overlaps = probes[is_candidate], overlaps[is_candidate]
        if len(probes) and node.children:
            stack.extend((child, probes, overlaps) for child in node.children)
        elif len(probes):
            yield np.array([probes, np.full(len(probes), node.first), overlaps])


def _build_local_paths(
    elements: np.ndarray, offsets: np.ndarray
) -> tuple[list[np.ndarray], int]:
    """Drop elements unique to one set and densely renumber the rest. Return the paths and the distinct element count."""
    _, element_indices, frequencies = np.unique(
        elements, return_inverse=True, return_counts=True
    )
    is_shared = frequencies[element_indices] > 1
    dense_ids = lengths_to_offsets(frequencies > 1)
    return (
        np.split(
            dense_ids[element_indices[is_shared]],
            lengths_to_offsets(is_shared)[offsets[1:-1]],
        ),
        dense_ids[-1],
    )


def _common_prefix_length(left: np.ndarray, right: np.ndarray) -> int:
    min_length = min(len(left), len(right))
    return np.append(left[:min_length] != right[:min_length], True).argmax()


def _set_bits(bitset: np.ndarray, positions: np.ndarray) -> None:
    np.add.at(
        bitset, positions >> 6, np.uint64(1) << (positions & 63).astype(np.uint64)
    )
