"""Build one shard of an impact-ordered index over integer vectors and search it score-at-a-time.

Based on Anh and Moffat, "Pruned query evaluation using pre-computed impacts", 2006, extended to signed weights.
"""

from typing import NamedTuple

import numpy as np

from tallyfold.llm.arrays import find_run_offsets

IMPACT_LEVELS = 24

# Fractions of a query's postings after which the early termination condition is checked.
_EARLY_STOP_CHECKPOINTS = (0.6, 0.7, 0.8, 0.9, 1.0)
# Once only this fraction of the vectors remain candidates, rescoring is cheaper than reading more postings.
_RESCORE_FRACTION = 1 / 8
_SCORE_RANGE = np.iinfo(np.int64)


class ImpactIndex(NamedTuple):
    """An index of `vectors` sorted by their `ids`, with one posting per non-zero component.

    A segment holds the `postings` (row numbers) of one dimension whose components quantise to the same impact.
    `segments` has one row per segment: dimension, minimum component, maximum component, number of postings.
    """

    ids: np.ndarray
    vectors: np.ndarray
    segments: np.ndarray
    postings: np.ndarray


class SearchHits(NamedTuple):
    """A query's top hits in descending score order, and the number of postings read before the search stopped."""

    ids: np.ndarray
    scores: np.ndarray
    postings_read: int


def build_index(ids: np.ndarray, vectors: np.ndarray) -> ImpactIndex:
    """Index the rows of an integer matrix."""
    id_order = np.argsort(ids, kind="stable")
    ids, vectors = ids[id_order], vectors[id_order]
    dimensions, rows = np.nonzero(vectors.T)
    components = vectors[rows, dimensions]
    impacts = components // (np.abs(components // IMPACT_LEVELS).max(initial=0) + 1)
    order = np.lexsort((-impacts, dimensions))
    dimensions = dimensions[order]
    components = components[order]
    offsets = find_run_offsets(dimensions, impacts[order])
    min_max = np.minimum.reduceat(components, offsets[:-1]), np.maximum.reduceat(
        components, offsets[:-1]
    )
    segments = np.column_stack([dimensions[offsets[:-1]], *min_max, np.diff(offsets)])
    return ImpactIndex(ids, vectors, segments, rows[order].astype(np.int32))


class ShardSearcher:
    """Runs top-k queries against one index shard."""

    def __init__(self, index: ImpactIndex):
        self._index = index
        self._dimensions, self._lowest, self._highest, self._sizes = (
            np.ascontiguousarray(index.segments.T)
        )
        self._postings = np.split(
            index.postings.astype(np.intp), np.cumsum(self._sizes)
        )

    def top_k(
        self, query: np.ndarray, k: int, excluded_id: int | None = None
    ) -> SearchHits:
        """Return the `k` vectors with the highest inner product with `query`, breaking ties by smaller id.

        Segments are added to the accumulators in descending order of their impact on this query. An
        accumulator plus the maximum contribution of each dimension's unread segments is an upper bound on that
        vector's score, and the exact scores of the current top k give a lower bound on the k-th best score.
        Vectors whose upper bound is below this lower bound are pruned; the rest are rescored exactly.
        """
        ids = self._index.ids
        vectors = self._index.vectors
        accumulators = np.where(ids == excluded_id, -np.inf, 0.0)
        k = min(k, np.count_nonzero(accumulators == 0))
        if not k:
            return SearchHits(ids[:0], ids[:0], 0)
        weights = query[self._dimensions].astype(np.float64)
        max_contributions = np.maximum(weights * self._lowest, weights * self._highest)
        order = np.argsort(-np.abs(max_contributions))[
            : np.count_nonzero(max_contributions)
        ]
        postings_read = np.append(0, np.cumsum(self._sizes[order]))
        tolerance = np.abs(max_contributions).sum() * 1e-12
        segments_read = 0
        for checkpoint in np.searchsorted(
            postings_read, np.multiply(_EARLY_STOP_CHECKPOINTS, postings_read[-1])
        ):
            self._accumulate(
                accumulators, order[segments_read:checkpoint], max_contributions
            )
            segments_read = checkpoint
            max_remaining = np.zeros(len(query))
            np.maximum.at(
                max_remaining,
                self._dimensions[order[segments_read:]],
                max_contributions[order[segments_read:]],
            )
            lower_bound = _compute_exact_scores(
                vectors[np.argpartition(accumulators, -k)[-k:]], query
            ).min()
            prune_threshold = (
                lower_bound - max_remaining.sum() - tolerance
                if lower_bound > _SCORE_RANGE.min
                else np.finfo(np.float64).min
            )
            candidates = np.flatnonzero(accumulators >= prune_threshold)
            if len(candidates) <= max(k, _RESCORE_FRACTION * len(ids)):
                break
        scores = _compute_exact_scores(vectors[candidates], query)
        top_indices = np.argsort(~scores, kind="stable")[:k]
        return SearchHits(
            ids[candidates[top_indices]],
            scores[top_indices],
            int(postings_read[segments_read]),
        )

    def _accumulate(
        self,
        accumulators: np.ndarray,
        segments: np.ndarray,
        max_contributions: np.ndarray,
    ) -> None:
        if len(segments):
            rows = np.concatenate(
                [self._postings[segment] for segment in segments.tolist()]
            )
            np.add.at(
                accumulators,
                rows,
                np.repeat(max_contributions[segments], self._sizes[segments]),
            )


def _compute_exact_scores(vectors: np.ndarray, query: np.ndarray) -> np.ndarray:
    if (
        np.abs(vectors, dtype=np.float64) @ np.abs(query, dtype=np.float64)
    ).max() < _SCORE_RANGE.max / 2:
        return vectors @ query
    return (
        (vectors.astype(object) @ query.astype(object))
        .clip(_SCORE_RANGE.min, _SCORE_RANGE.max)
        .astype(np.int64)
    )
