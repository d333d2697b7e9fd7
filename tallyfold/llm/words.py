"""Split a batch of texts into words, stored as flat arrays. Words are delimited by ASCII whitespace."""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from xxhash import xxh3_64_intdigest

from tallyfold.llm.arrays import (
    to_binary_column,
    lengths_to_offsets,
    flatten_binary_column,
    mix64,
    concat_ranges,
    offsets_to_row_indices,
)


class EncodedWords(NamedTuple):
    """Dictionary-encoded words: a vocabulary of distinct words, and each text as indices into it."""

    vocabulary: pa.Array
    codes: np.ndarray
    bounds: np.ndarray

    def vocabulary_hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each distinct word, stable across batches."""
        return np.fromiter(
            map(xxh3_64_intdigest, self.vocabulary.to_numpy(zero_copy_only=False)),
            np.uint64,
        )

    def hashes(self) -> np.ndarray:
        """Return the hash of every word in every text."""
        return self.vocabulary_hashes()[self.codes]


def split_words(texts: pa.Array | pa.ChunkedArray, lower: bool = False) -> EncodedWords:
    """Split non-null texts into words. `lower` lowercases ASCII letters only."""
    data, offsets = flatten_binary_column(texts)
    if lower:
        data = data + (data - np.uint8(ord("A")) < 26) * np.uint8(32)
    is_word_byte = (data != ord(" ")) & (
        data - np.uint8(ord("\t")) > ord("\r") - ord("\t")
    )
    follows_word_byte = np.append(False, is_word_byte)
    follows_word_byte[offsets] = False
    is_word_start = is_word_byte & ~follows_word_byte[:-1]
    word_bytes = data[is_word_byte]
    words = to_binary_column(
        word_bytes,
        np.append(np.flatnonzero(is_word_start[is_word_byte]), len(word_bytes)),
    ).dictionary_encode()
    return EncodedWords(
        words.dictionary,
        words.indices.to_numpy(),
        np.searchsorted(np.flatnonzero(is_word_start), offsets),
    )


def shingle_hashes(words: EncodedWords, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the hashes of all `width`-word shingles, with per-text offsets. A shorter non-empty text is one shingle."""
    word_counts = np.diff(words.bounds)
    padded_starts = words.bounds[:-1] + width * np.arange(len(word_counts))
    padded = np.zeros(len(words.codes) + width * (len(word_counts) + 1), np.uint64)
    padded[
        np.arange(len(words.codes)) + width * offsets_to_row_indices(words.bounds)
    ] = words.hashes()
    hashes = np.zeros(len(padded) - width, np.uint64)
    for offset in range(width):
        hashes = mix64(hashes + padded[offset : offset - width])
    shingle_counts = np.maximum(word_counts - width + 1, word_counts > 0)
    return hashes[concat_ranges(padded_starts, shingle_counts)], lengths_to_offsets(
        shingle_counts
    )
