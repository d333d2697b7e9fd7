"""Brute-force reference implementations of the deduplication operators over in-memory (doc_id, text) rows."""

import re
from collections import Counter
from itertools import combinations, groupby

from tests.llm.made_up import normalize_rows


def remove_windows(tokens, starts, window_size):
    """Return the token count, the covered token count, the merged covered spans and the remaining tokens."""
    covered = [False] * len(tokens)
    for start in starts:
        covered[start : start + window_size] = [True] * window_size
    runs = [
        list(run)
        for is_covered, run in groupby(range(len(tokens)), covered.__getitem__)
        if is_covered
    ]
    remaining = [token for token, is_covered in zip(tokens, covered) if not is_covered]
    return len(tokens), sum(covered), [(run[0], run[-1] + 1) for run in runs], remaining


def sliding_windows(tokens, window_size):
    return [
        tokens[start : start + window_size]
        for start in range(len(tokens) - window_size + 1)
    ]


def repeated_words(rows, window_size):
    docs = [
        (doc_id, tuple(re.findall(r"[^\x20\x09-\x0D]+", text)))
        for doc_id, text in normalize_rows(rows)
    ]
    ngram_counts = Counter(
        ngram for _, words in docs for ngram in sliding_windows(words, window_size)
    )
    for doc_id, words in docs:
        starts = [
            start
            for start, ngram in enumerate(sliding_windows(words, window_size))
            if ngram_counts[ngram] > 1
        ]
        *stats, remaining = remove_windows(words, starts, window_size)
        yield doc_id, *stats, " ".join(remaining)


def earlier_bytes(rows, window_size):
    first_doc_ids = {}
    for doc_id, text in sorted(normalize_rows(rows)):
        ngrams = enumerate(sliding_windows(text.encode(), window_size))
        starts = [
            start
            for start, ngram in ngrams
            if first_doc_ids.setdefault(ngram, doc_id) < doc_id
        ]
        *stats, remaining = remove_windows(text.encode(), starts, window_size)
        yield doc_id, *stats, bytes(remaining)


def is_similar(left, right, threshold):
    return bool(left and right) and len(left & right) >= threshold * len(left | right)


def build_shingle_sets(rows, shingle_size):
    shingle_sets = []
    for doc_id, text in normalize_rows(rows):
        words = re.findall(rb"[^\x20\x09-\x0D]+", text.encode().lower())
        starts = range(max(len(words) - shingle_size + 1, bool(words)))
        shingle_sets.append(
            (doc_id, {tuple(words[start : start + shingle_size]) for start in starts})
        )
    return shingle_sets


def links(rows, shingle_size, threshold):
    for (left_id, left), (right_id, right) in combinations(
        build_shingle_sets(rows, shingle_size), 2
    ):
        if is_similar(left, right, threshold):
            yield *sorted((left_id, right_id)), len(left & right) / len(left | right)


def find_components(rows, shingle_size, threshold):
    shingle_sets = build_shingle_sets(rows, shingle_size)
    component_ids = {doc_id: doc_id for doc_id, _ in shingle_sets}
    for left_id, right_id, _ in links(rows, shingle_size, threshold):
        low, high = sorted((component_ids[left_id], component_ids[right_id]))
        component_ids = {
            doc_id: low if label == high else label
            for doc_id, label in component_ids.items()
        }
    return [
        (doc_id, len(shingles), component_ids[doc_id])
        for doc_id, shingles in shingle_sets
    ]
