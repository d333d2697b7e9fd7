import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import AnalysisException

from tallyfold.llm.simple8b import IDS_PER_BLOCK, Coded, decode, encode
from tallyfold.llm.token_files import read_token_files, write_token_files
from tests import support
from tests.llm.made_up import (
    make_documents_df,
    normalize_rows,
    make_edge_case_documents,
    reference_token_ids,
    generate_text,
)

NEAR_POWERS_OF_TWO = st.builds(
    lambda bits, delta: max(2**bits - delta, 0), st.integers(0, 32), st.integers(1, 3)
)
RUNS = st.lists(
    st.tuples(
        NEAR_POWERS_OF_TWO | st.integers(0, 60_000),
        st.integers(1, 5) | st.integers(1, 300),
    )
)


def test_encoded_word_has_expected_bit_layout():
    encoded = encode(np.arange(20_000, 20_000 + IDS_PER_BLOCK, dtype="<u4"))
    assert (
        encoded.words[0]
        == 12 << 60 | 20_003 << 45 | 20_002 << 30 | 20_001 << 15 | 20_000
    )


def test_selector_depends_on_id_bit_width():
    word_counts = {
        value: len(encode(np.full(480, value, "<u4")).words) for value in (0, 2, 200)
    }
    assert (
        word_counts[0] == 2
        and word_counts[2] <= 480 / 30
        and 480 / 15 < word_counts[200] <= 480 / 7 + 1
    )


def test_outlier_id_is_escaped_without_increasing_bit_width():
    ids = np.full(IDS_PER_BLOCK, 2, "<u4")
    ids[7] = 50_000
    encoded = encode(ids)
    assert encoded.words[0] >> 60 == 3 and encoded.escapes[0] == 50_000


@settings(deadline=None)
@given(RUNS, st.data())
def test_any_range_round_trips(runs, data):
    ids = np.array([value for value, count in runs for _ in range(count)], "<u4")
    encoded = Coded.from_bytes(encode(ids).to_bytes())
    assert decode(encoded).tolist() == ids.tolist()
    start, stop = sorted(data.draw(st.integers(0, len(ids))) for _ in range(2))
    assert decode(encoded, start, stop).tolist() == ids[start:stop].tolist()


def test_blocks_decode_independently():
    ids = np.random.default_rng(1).integers(0, 50_257, 3 * IDS_PER_BLOCK).astype("<u4")
    encoded = encode(ids)
    encoded.words[: encoded.word_offsets[1]] = encoded.words[
        encoded.word_offsets[2] :
    ] = 0
    assert (
        decode(encoded, IDS_PER_BLOCK, 2 * IDS_PER_BLOCK).tolist()
        == ids[IDS_PER_BLOCK : 2 * IDS_PER_BLOCK].tolist()
    )


def test_rejects_truncated_data():
    with pytest.raises(ValueError):
        Coded.from_bytes(encode(np.arange(1000, dtype="<u4")).to_bytes()[:-1])


def test_edge_case_and_long_documents_round_trip_in_order(spark, tmp_path):
    rows = [
        *make_edge_case_documents(),
        (50, generate_text("long", 1000) * 400),
        *((900 - n, generate_text(n, n)) for n in range(60)),
    ]
    expected, start = [], 0
    for doc_id, text in sorted(normalize_rows(rows)):
        ids = np.array(reference_token_ids(text), "<u4")
        expected.append((doc_id, start, len(ids), ids.tobytes()))
        start += len(ids)
    with support.settings(spark, support.LARGE_TABLE_CONF):
        write_token_files(make_documents_df(spark, rows), str(tmp_path))
        support.assert_same_rows(read_token_files(spark, str(tmp_path)), expected)


def test_empty_input_round_trips_and_overwrite_raises(spark, tmp_path):
    write_token_files(make_documents_df(spark, []), str(tmp_path))
    assert read_token_files(spark, str(tmp_path)).collect() == []
    with pytest.raises(AnalysisException, match="already exists"):
        write_token_files(make_documents_df(spark, [(1, "a")]), str(tmp_path))
