"""Tokenize whole documents using a `tokenizers` vocabulary file.

In DataFrames, token ids are stored as a binary column of little-endian unsigned 32-bit integers. Spark can move
it without per-element serialization, and a trainer can read it with `numpy.frombuffer(ids, "<u4")`.
"""

import json
import os
from collections.abc import Iterable, Iterator
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from tallyfold.llm.arrays import (
    to_binary_column,
    lengths_to_offsets,
    flatten_binary_column,
    concat_ranges,
    split_batches_by_size,
)

ID_TYPE = np.dtype("<u4")
END_ID = 0
DEFAULT_VOCABULARY = "byte_bpe_50k.json"
# Memory budget for each Python worker's cache of encoded words.
CACHE_BYTES = 160 * 2**20

_BYTES_PER_ENTRY = 110
_BYTES_PER_CALL = 2**12


def broadcast_tokenizer(
    spark: SparkSession, path: str | None = None, cache_bytes: int = CACHE_BYTES
) -> Broadcast:
    """Broadcast a vocabulary file to the executors. `path` defaults to `DEFAULT_VOCABULARY` in `$TOKENIZER_DIR`."""
    path = path or os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_VOCABULARY)
    definition = Path(path).read_text(encoding="utf-8")
    cache_bytes = (
        cache_bytes if _supports_word_level_encoding(json.loads(definition)) else 0
    )
    return spark.sparkContext.broadcast(
        {"definition": definition, "cache_bytes": cache_bytes}
    )


def tokenize_batches(
    batches: Iterable[pa.RecordBatch], tokenizer: Broadcast, end_id: int
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Yield (doc ids, token ids, offsets) for batches of (doc_id, text), appending `end_id` to each document."""
    for batch in split_batches_by_size(batches):
        # Workers reuse the broadcast value across tasks, so storing the encoder in it preserves the word cache.
        worker_state = tokenizer.value
        if "encoder" not in worker_state:
            definition = worker_state["definition"]
            cache_bytes = worker_state["cache_bytes"]
            worker_state["encoder"] = (
                _CachedWordEncoder(definition, cache_bytes)
                if cache_bytes
                else _TextEncoder(definition)
            )
        ids, offsets = worker_state["encoder"].encode(batch["text"])
        yield batch["doc_id"].to_numpy(), np.insert(
            ids, offsets[1:], end_id
        ), offsets + np.arange(len(offsets))


def _supports_word_level_encoding(definition: dict) -> bool:
    """Return whether tokens reproduce the input bytes exactly and never extend from a word across the next space."""
    pre_tokenizer = definition["pre_tokenizer"] or {}
    model = definition["model"]
    return (
        definition["normalizer"] is None
        and pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer["add_prefix_space"]
        and not any(
            model.get(option)
            for option in ("dropout", "continuing_subword_prefix", "end_of_word_suffix")
        )
        and all(map(_is_word_local_token, definition["added_tokens"]))
    )


def _is_word_local_token(token: dict) -> bool:
    is_context_sensitive = any(
        token[option] for option in ("lstrip", "rstrip", "single_word")
    )
    return (
        not is_context_sensitive
        and token["content"].isascii()
        and set(token["content"]).isdisjoint(" ,.")
    )


class _TextEncoder:
    """Encodes each text directly with the tokenizer."""

    def __init__(self, definition: str):
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        encode_batch = self._tokenizer.encode_batch_fast
        # Encode one text per call so that the tokenizer uses only the task's own core.
        ids = [
            encode_batch([text], add_special_tokens=False)[0].ids
            for text in texts.to_pylist()
        ]
        return np.fromiter(chain.from_iterable(ids), ID_TYPE), lengths_to_offsets(
            np.fromiter(map(len, ids), np.int64)
        )


class _CachedWordEncoder(_TextEncoder):
    """Encodes each distinct word once and caches the result, producing the same ids several times faster."""

    def __init__(self, definition: str, cache_bytes: int):
        super().__init__(definition)
        vocabulary = self._tokenizer.get_vocab()
        self._token_bytes = np.zeros(max(vocabulary.values()) + 1, np.int64)
        self._token_bytes[list(vocabulary.values())] = list(map(len, vocabulary))
        self._known: dict[bytes, bytes] = {}
        self._known_bytes = 0
        self._cache_bytes = cache_bytes

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        data, text_offsets = flatten_binary_column(texts)
        is_boundary = _find_word_boundaries(data)
        is_boundary[text_offsets] = True
        word_offsets = np.flatnonzero(is_boundary)
        words = to_binary_column(data, word_offsets).dictionary_encode()
        ids, id_offsets = flatten_binary_column(
            self._look_up(words.dictionary), ID_TYPE
        )
        codes = words.indices.to_numpy()
        lengths = np.diff(id_offsets)[codes]
        return (
            ids[concat_ranges(id_offsets[codes], lengths)],
            lengths_to_offsets(lengths)[np.searchsorted(word_offsets, text_offsets)],
        )

    def _look_up(self, words: pa.Array) -> pa.Array:
        if self._known_bytes > self._cache_bytes:
            self._known, self._known_bytes = {}, 0
        keys = words.to_numpy(zero_copy_only=False)
        cached_ids = pa.array(list(map(self._known.get, keys)), pa.binary())
        is_cache_miss = cached_ids.is_null()
        new_words = words.filter(is_cache_miss)
        new_ids = self._encode_words(new_words)
        self._known.update(
            zip(
                keys[is_cache_miss.to_numpy(zero_copy_only=False)],
                new_ids.to_numpy(zero_copy_only=False),
            )
        )
        self._known_bytes += (
            new_words.nbytes + new_ids.nbytes + _BYTES_PER_ENTRY * len(new_words)
        )
        return pc.replace_with_mask(cached_ids, is_cache_miss, new_ids)

    def _encode_words(self, words: pa.Array) -> pa.Array:
        """Encode many words per tokenizer call, then split the ids by word using each token's byte length."""
        data, offsets = flatten_binary_column(words)
        is_batch_start = ~_find_word_boundaries(data)[offsets] | (
            np.diff(offsets // _BYTES_PER_CALL, prepend=0) > 0
        )
        ids, _ = super().encode(
            to_binary_column(data, offsets[is_batch_start]).cast(pa.string())
        )
        return to_binary_column(
            ids, np.searchsorted(lengths_to_offsets(self._token_bytes[ids]), offsets)
        )


def _find_word_boundaries(data: np.ndarray) -> np.ndarray:
    """Return a mask of boundaries no token can span: a space after a word, or a comma or period after a letter."""
    after_letter, after_word = np.zeros((2, len(data) + 1), bool)
    after_letter[1:] = (data | 32) - np.uint8(ord("a")) < 26
    after_word[1:] = (data > ord(" ")) & (data < 0x7F)
    # Among non-ASCII characters, two-byte characters from U+00C0 onward are never whitespace.
    after_word[2:] |= data[:-1] >= 0xC3
    next_byte = np.append(data, np.uint8(0))
    return after_word & (next_byte == ord(" ")) | after_letter & (
        (next_byte == ord(",")) | (next_byte == ord("."))
    )
