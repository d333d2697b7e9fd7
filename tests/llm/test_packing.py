import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from tallyfold.llm.packing import (
    assemble_sequences,
    pack_documents,
    plan_packing_patterns,
)
from tallyfold.llm.queries import packed_pieces
from tests.llm.made_up import (
    make_documents_df,
    normalize_rows,
    make_edge_case_documents,
    reference_token_ids,
    generate_text,
)
from tests.support import LARGE_TABLE_CONF, assert_same_rows, settings


def reference_pack_sizes(lengths, capacity):
    """Return the sorted pack sizes from worst-fit decreasing bin packing (longest item into the emptiest pack)."""
    packs = []
    for length in sorted(lengths, reverse=True):
        packs.sort()
        if packs and packs[0] + length <= capacity:
            packs[0] += length
        else:
            packs.append(length)
    return sorted(packs)


def expected_pieces(rows, capacity):
    for doc_id, text in normalize_rows(rows):
        token_ids = np.array(reference_token_ids(text), "<u4")
        for start in range(0, len(token_ids), capacity):
            piece = token_ids[start : start + capacity]
            yield doc_id, start, len(piece), zlib.crc32(piece), len(
                token_ids
            ), piece.tobytes()


def get_sequence_lengths(pieces):
    """Return the sorted sequence lengths, asserting that piece offsets and sequence ids are contiguous."""
    sequence_lengths = defaultdict(int)
    for piece in sorted(pieces, key=lambda piece: piece.offset):
        assert piece.offset == sequence_lengths[piece.sequence_id]
        sequence_lengths[piece.sequence_id] += piece.length
    assert sorted(sequence_lengths) == list(range(len(sequence_lengths)))
    return sorted(sequence_lengths.values())


def test_packing_plan_matches_known_example():
    plan = plan_packing_patterns({7: 2, 5: 1, 3: 4, 2: 1}, 10)
    assert [(pattern.runs, pattern.count) for pattern in plan] == [
        (((7, 1), (3, 1)), 2),
        (((5, 1), (3, 1)), 1),
        (((3, 1), (2, 1)), 1),
    ]


@given(st.lists(st.integers(1, 24), max_size=80))
def test_histogram_plan_matches_worst_fit_decreasing(lengths):
    packs = [
        pattern
        for pattern in plan_packing_patterns(Counter(lengths), 24)
        for _ in range(pattern.count)
    ]
    assert sorted(pack.used for pack in packs) == reference_pack_sizes(lengths, 24)
    assert sorted(
        length
        for pack in packs
        for length, n_pieces in pack.runs
        for _ in range(n_pieces)
    ) == sorted(lengths)


def test_plan_size_is_bounded_for_large_corpus():
    histogram = {length: 10**12 // length + length**2 for length in range(1, 257)}
    assert len(plan_packing_patterns(histogram, 256)) <= 3 * 256


def test_packs_each_token_once_for_edge_case_and_long_documents(spark):
    rows = [
        *make_edge_case_documents(),
        (50, generate_text("long", 30_000)),
        *((100 + n, generate_text(n, n)) for n in range(60)),
    ]
    packed_df = pack_documents(make_documents_df(spark, rows), capacity=64)
    pieces = packed_df.collect()
    assert_same_rows(
        [(*piece[:5], bytes(piece.ids)) for piece in pieces], expected_pieces(rows, 64)
    )
    assert get_sequence_lengths(pieces) == reference_pack_sizes(
        [piece.length for piece in pieces], 64
    )

    sequences = {
        row.sequence_id: row
        for row in assemble_sequences(packed_df, 64, pad_id=9).collect()
    }
    for piece in pieces:
        assert (
            sequences[piece.sequence_id].ids[4 * piece.offset :][: 4 * piece.length]
            == piece.ids
        )
    for row in sequences.values():
        assert np.frombuffer(row.ids, "<u4")[row.n_tokens :].tolist() == [9] * (
            64 - row.n_tokens
        )

    with settings(spark, LARGE_TABLE_CONF):
        layout_df = pack_documents(
            make_documents_df(spark, rows[::-1]), capacity=64, with_ids=False
        )
        assert_same_rows(layout_df, [piece[:-1] for piece in pieces])


def test_empty_input_returns_no_pieces(spark):
    assert pack_documents(make_documents_df(spark, [])).collect() == []


def test_rejects_zero_capacity(spark):
    with pytest.raises(ValueError, match="at least one token"):
        pack_documents(make_documents_df(spark, []), capacity=0)


def test_sample_corpus_has_low_padding_overhead(spark, sample_dir):
    lengths = get_sequence_lengths(packed_pieces(spark, sample_dir).collect())
    assert max(lengths) == 1024
    assert sum(lengths) > 0.97 * 1024 * len(lengths)
