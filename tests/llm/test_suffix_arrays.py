import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tallyfold.llm.arrays import flatten_binary_column
from tallyfold.llm.suffix_arrays import _group_by_lyndon_prefix, build_suffix_arrays
from tests.llm.made_up import generate_text

TEXTS = st.binary(max_size=30) | st.lists(
    st.sampled_from([b"a", b"b", b"ab", b"abb", b"\x00", b"\xff"])
).map(b"".join)


def assert_matches_naive_sort(texts):
    data, offsets = flatten_binary_column(pa.array(texts, pa.binary()))
    suffix_arrays = build_suffix_arrays(data, offsets)
    for text, start in zip(texts, offsets):
        assert (suffix_arrays[start : start + len(text)] - start).tolist() == sorted(
            range(len(text)), key=lambda i: text[i:]
        )


@settings(max_examples=200, deadline=None)
@given(st.lists(TEXTS, max_size=6))
def test_arbitrary_text_batches_match_naive_sort(texts):
    assert_matches_naive_sort(texts)


@pytest.mark.parametrize(
    "text", [b"a" * 500, b"aab" * 99 + b"b", bytes(range(256)), bytes(range(256))[::-1]]
)
def test_periodic_and_monotone_texts(text):
    assert_matches_naive_sort([text, b"", text[1:], b"ab" * 300])


def test_input_spanning_multiple_batches():
    assert_matches_naive_sort(
        [generate_text(seed, seed % 40).encode() for seed in range(3000)]
    )


def test_final_groups_match_lyndon_prefixes():
    text = "$graindraining"
    symbols = np.array([0, *text[1:].encode()])
    groups, ends = _group_by_lyndon_prefix(symbols, np.array([0, len(text)]))
    prefixes = {
        groups[start]: text[start : ends[start]] for start in range(1, len(text))
    }
    assert [prefixes[group] for group in sorted(prefixes)] == [
        "aindraining",
        "aining",
        "dr",
        "g",
        "gr",
        "in",
        "n",
        "r",
    ]
