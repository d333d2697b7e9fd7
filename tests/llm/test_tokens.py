import json
from pathlib import Path
from types import SimpleNamespace

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tallyfold.llm import tokens
from tests.llm.made_up import (
    normalize_rows,
    make_edge_case_documents,
    reference_token_ids,
    generate_text,
    get_vocabulary_path,
)

SPACES = [" ", "  ", "\n", "\t", "\x1c", "\x85", "\xa0", "\u2003", "\u3000"]
PARTS = [
    *SPACES,
    "'",
    "s",
    "'ll",
    "a",
    "Z",
    "é",
    "à",
    "語",
    "😀",
    "7",
    "!",
    ".",
    ",",
    "[",
    "<|endoftext|>",
]
TEXTS = st.lists(st.sampled_from(PARTS), max_size=25).map("".join) | st.text(
    max_size=20
)


@pytest.fixture(scope="module")
def word_encoder():
    return tokens._CachedWordEncoder(
        Path(get_vocabulary_path()).read_text(), tokens.CACHE_BYTES
    )


def rows_of(token_ids, offsets):
    return [token_ids[start:end].tolist() for start, end in zip(offsets, offsets[1:])]


@settings(max_examples=300, deadline=None)
@given(st.lists(TEXTS, min_size=1, max_size=6))
def test_cached_encoder_matches_reference_tokenizer(word_encoder, texts):
    assert rows_of(*word_encoder.encode(pa.array(texts))) == [
        reference_token_ids(text)[:-1] for text in texts
    ]


def test_cache_reset_preserves_token_ids():
    word_encoder = tokens._CachedWordEncoder(
        Path(get_vocabulary_path()).read_text(), cache_bytes=100
    )
    for seed in range(3):
        text = generate_text(seed, 3000)
        assert rows_of(*word_encoder.encode(pa.array([text]))) == [
            reference_token_ids(text)[:-1]
        ]


@pytest.mark.parametrize(
    "name, words_apart", [("byte_bpe_50k.json", True), ("word_bpe_49k.json", False)]
)
def test_tokenize_batches_matches_reference_for_each_vocabulary(name, words_apart):
    definition = Path(get_vocabulary_path(name)).read_text()
    assert tokens._supports_word_level_encoding(json.loads(definition)) == words_apart
    doc_ids, texts = zip(*normalize_rows(make_edge_case_documents()))
    batch = pa.record_batch({"doc_id": doc_ids, "text": texts})
    broadcast_stub = SimpleNamespace(
        value={
            "definition": definition,
            "cache_bytes": tokens.CACHE_BYTES * words_apart,
        }
    )
    ((actual_doc_ids, token_ids, offsets),) = tokens.tokenize_batches(
        [batch], broadcast_stub, 0
    )
    assert tuple(actual_doc_ids) == doc_ids
    assert rows_of(token_ids, offsets) == [
        reference_token_ids(text, name) for text in texts
    ]
