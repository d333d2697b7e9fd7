import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tallyfold.operators import joins, repeated_keys, task_code
from tallyfold.sources import upserts
from tests.support import assert_same_rows, create_df


@pytest.mark.parametrize("words", [1, 50, repeated_keys.FILTER_WORDS])
def test_duplicate_keys_are_never_classified_as_unique_at_any_filter_size(
    spark, monkeypatch, words
):
    monkeypatch.setattr(repeated_keys, "FILTER_WORDS", words)
    rows = [(n % 700, n) for n in range(1000)] + [(None, 1), (None, 2)]
    unique_df, maybe_duplicate_df = repeated_keys.split_by_key_uniqueness(
        create_df(spark, "key int, n int", rows), ["key"]
    )
    assert_same_rows(unique_df.union(maybe_duplicate_df), rows)
    assert unique_df.filter("key IS NULL OR key < 300").isEmpty()


def test_hot_hash_is_emitted_twice_per_pack_and_duplicates_are_found_across_packs(
    monkeypatch,
):
    monkeypatch.setattr(task_code, "_HASHES_PER_PACK", 100)
    hashes = pa.table({"hash": [-5, 2**62, *[7] * 196, -5, 9]})
    packs = pa.Table.from_batches(task_code.pack_hashes(hashes.to_batches(50)))
    assert len(np.frombuffer(b"".join(packs["hashes"].to_pylist()), np.int64)) == 8
    assert task_code.repeated_hashes(packs).column(0).to_pylist() == [-5, 7]


def test_large_upsert_groups_only_rows_with_duplicate_keys(spark, store, monkeypatch):
    grouped_row_counts = []
    original_last_per_key = upserts.last_per_key
    monkeypatch.setattr(
        upserts,
        "last_per_key",
        lambda df, *args: grouped_row_counts.append(df.count())
        or original_last_per_key(df, *args),
    )
    monkeypatch.setattr(joins, "MAX_BROADCAST_BYTES", 10)
    draft = store.draft()
    for rows in (
        [(key, 5) for key in range(500)] + [(0, 6)],
        [(1, 4), (2, 7), (500, 1)],
    ):
        upserts.upsert_latest(
            draft,
            "rows",
            create_df(spark, "key int, at int", rows),
            ["key"],
            ["at"],
            F.col("key") % 2,
        )
    assert_same_rows(
        draft.table("rows"),
        (dict.fromkeys(range(500), 5) | {0: 6, 2: 7, 500: 1}).items(),
    )
    assert grouped_row_counts == [2, 0, 4]
