"""Simple-8b encoding of token ids (Anh and Moffat, "Index compression using 64-bit words", 2010), with escapes.

The top four bits of a 64-bit word select how the other 60 are divided into slots, least significant slot first.
An all-ones slot is an escape code: its id is the next entry of a separate array, so one large id does not have
to widen the neighbouring slots. Each block of `IDS_PER_BLOCK` ids starts a new word. Offsets to each block's
first word and first escape allow any range of blocks to be decoded independently in one vectorised pass.
"""

from typing import NamedTuple

import numpy as np

from tallyfold.llm.arrays import lengths_to_offsets, offsets_to_row_indices

IDS_PER_BLOCK = 512

# Slots per word and bits per slot for each of the 16 selectors. The first two encode runs of zeros.
SLOTS = np.array([240, 120, 60, 30, 20, 15, 12, 10, 8, 7, 6, 5, 4, 3, 2, 1])
BITS = np.array([0, 0, 1, 2, 3, 4, 5, 6, 7, 8, 10, 12, 15, 20, 30, 60], np.uint64)

_SELECTOR_SHIFT = 60
_MASKS = (np.uint64(1) << BITS) - np.uint64(1)
_ESCAPE_CODES = np.maximum(_MASKS, np.uint64(1))
_COST_SCALE = 2**8


class Coded(NamedTuple):
    """An encoded sequence of `n_ids` ids. Both offset arrays have one entry per block plus an end offset."""

    n_ids: int
    words: np.ndarray
    escapes: np.ndarray
    word_offsets: np.ndarray
    escape_offsets: np.ndarray

    def to_bytes(self) -> bytes:
        """Serialize as little-endian: id count and bytes per escape (32 bits each), both offset arrays, words, escapes."""
        header = np.concatenate(
            [
                [self.n_ids, self.escapes.itemsize],
                self.word_offsets,
                self.escape_offsets,
            ]
        )
        return (
            header.astype("<u4").tobytes()
            + self.words.astype("<u8", copy=False).tobytes()
            + self.escapes.tobytes()
        )

    @staticmethod
    def from_bytes(data: bytes) -> "Coded":
        """Deserialize `to_bytes` output without copying the payload. Raises ValueError if the data is truncated."""
        n_ids, escape_bytes = np.frombuffer(data, "<u4", 2).tolist()
        n_offsets = -(-n_ids // IDS_PER_BLOCK) + 1
        word_offsets, escape_offsets = (
            np.frombuffer(data, "<u4", 2 * n_offsets, 8).astype(np.int64).reshape(2, -1)
        )
        words = np.frombuffer(data, "<u8", word_offsets[-1], 8 + 8 * n_offsets)
        escapes = np.frombuffer(
            data,
            f"<u{escape_bytes}",
            escape_offsets[-1],
            8 + 8 * n_offsets + words.nbytes,
        )
        return Coded(n_ids, words, escapes, word_offsets, escape_offsets)


def encode(ids: np.ndarray) -> Coded:
    """Encode unsigned 32-bit ids."""
    escape_dtype = np.dtype("<u2" if ids.max(initial=0) < 2**16 else "<u4")
    best_selectors = _choose_selectors(ids, 8 * escape_dtype.itemsize)
    block_offsets = np.append(np.arange(0, len(ids), IDS_PER_BLOCK), len(ids))
    word_starts = _find_word_starts(best_selectors, block_offsets)
    selectors = best_selectors[word_starts]
    ids_per_word = np.diff(word_starts, append=len(ids))
    words = selectors.astype(np.uint64) << _SELECTOR_SHIFT
    for selector in np.flatnonzero(np.bincount(selectors)):
        word_idx = np.flatnonzero(selectors == selector)
        slots = np.arange(SLOTS[selector])[:, None]
        values = np.minimum(
            ids.take(word_starts[word_idx] + slots, mode="clip"), _MASKS[selector]
        ) * (slots < ids_per_word[word_idx])
        words[word_idx] |= np.bitwise_or.reduce(
            values << (slots.astype(np.uint64) * BITS[selector])
        )
    escape_positions = np.flatnonzero(
        ids >= np.repeat(_ESCAPE_CODES[selectors], ids_per_word)
    )
    offsets = np.searchsorted(word_starts, block_offsets), np.searchsorted(
        escape_positions, block_offsets
    )
    return Coded(len(ids), words, ids[escape_positions].astype(escape_dtype), *offsets)


def decode(encoded: Coded, start: int = 0, stop: int | None = None) -> np.ndarray:
    """Decode the ids in the range [`start`, `stop`), unpacking only the blocks that contain them."""
    stop = encoded.n_ids if stop is None else stop
    first_block = start // IDS_PER_BLOCK
    end_block = -(-stop // IDS_PER_BLOCK)
    offsets = encoded.word_offsets[first_block : end_block + 1]
    words = encoded.words[offsets[0] : offsets[-1]]
    selectors = (words >> _SELECTOR_SHIFT).astype(np.intp)
    slot_offsets = lengths_to_offsets(SLOTS[selectors])
    block_idx = offsets_to_row_indices(offsets)
    word_starts = (
        slot_offsets[:-1]
        - slot_offsets[offsets - offsets[0]][block_idx]
        + block_idx * IDS_PER_BLOCK
    )
    n_skipped = first_block * IDS_PER_BLOCK
    word_idx = offsets_to_row_indices(
        np.append(
            word_starts, min(end_block * IDS_PER_BLOCK, encoded.n_ids) - n_skipped
        )
    )
    id_selectors = selectors[word_idx]
    slot_idx = (np.arange(len(word_idx)) - word_starts[word_idx]).view(np.uint64)
    ids = (words[word_idx] >> (slot_idx * BITS[id_selectors])) & _MASKS[id_selectors]
    escapes = encoded.escapes[
        encoded.escape_offsets[first_block] : encoded.escape_offsets[end_block]
    ]
    ids[ids == _ESCAPE_CODES[id_selectors]] = escapes
    return ids[start - n_skipped : stop - n_skipped].astype("<u4")


def _choose_selectors(ids: np.ndarray, escape_bits: int) -> np.ndarray:
    """Return, for each position, the selector that minimises bits per id for a word starting there."""
    padded = np.concatenate(
        [np.zeros(1, ids.dtype), ids, np.zeros(SLOTS.max(), ids.dtype)]
    )
    min_cost = np.full(len(ids), np.iinfo(np.uint32).max, np.uint32)
    for selector, (slots, bits, escape_code) in enumerate(
        zip(SLOTS.tolist(), BITS.tolist(), _ESCAPE_CODES.tolist())
    ):
        # uint8 wraparound is safe because every word has fewer than 256 slots.
        cumulative_escapes = np.cumsum(padded >= escape_code, dtype=np.uint8)
        n_escapes = (
            cumulative_escapes[slots : slots + len(ids)]
            - cumulative_escapes[: len(ids)]
        )
        # Zero-run selectors cannot encode an escape, so a single nonzero id must cost more than one word per id.
        escape_cost = _COST_SCALE * escape_bits // slots if bits else _COST_SCALE * 128
        cost = n_escapes * np.uint32(escape_cost * len(SLOTS))
        cost += _COST_SCALE * 64 // slots * len(SLOTS) + selector
        np.minimum(min_cost, cost, out=min_cost)
    return (min_cost & (len(SLOTS) - 1)).astype(np.uint8)


def _find_word_starts(selectors: np.ndarray, block_offsets: np.ndarray) -> np.ndarray:
    """Return the position of each word's first id, advancing all blocks by one word per iteration."""
    is_start = np.zeros(len(selectors), bool)
    positions = block_offsets[:-1]
    ends = block_offsets[1:]
    while len(positions):
        is_start[positions] = True
        positions = positions + SLOTS[selectors[positions]]
        is_active = positions < ends
        positions = positions[is_active]
        ends = ends[is_active]
    return np.flatnonzero(is_start)
