from itertools import count

import pytest

from tallyfold.sources.feeds import Feed, UnmanagedPathError
from tallyfold.sources.files import HadoopFileSystem


@pytest.fixture
def feed(spark, tmp_path):
    return Feed(spark, str(tmp_path))


def get_row_counts(feed):
    return [
        feed.spark.read.parquet(feed.path(name), recursiveFileLookup=True).count()
        for name in "ab"
    ]


def test_refresh_replaces_table_and_archives_previous_version(spark, feed, tmp_path):
    feed.refresh({"a": spark.range(1), "b": spark.range(2)})
    feed.refresh({"a": spark.range(10), "b": spark.range(0)})
    assert get_row_counts(feed) == [10, 0]
    (superseded_path,) = tmp_path.glob("_superseded/*/b")
    assert spark.read.parquet(str(superseded_path)).count() == 2


def test_failed_refresh_leaves_all_tables_unchanged(spark, feed):
    feed.refresh({"a": spark.range(1), "b": spark.range(2)})
    with pytest.raises(Exception, match="power cut"):
        feed.refresh(
            {
                "a": spark.range(10),
                "b": spark.range(5).selectExpr(
                    "if(id < 4, id, raise_error('power cut'))"
                ),
            }
        )
    assert get_row_counts(feed) == [1, 2]


@pytest.mark.parametrize("failing", [1, 2, 3])
def test_failed_rename_rolls_back_all_tables(spark, feed, monkeypatch, failing):
    feed.refresh({"a": spark.range(1), "b": spark.range(2)})
    rename_counter = count()
    original_rename = HadoopFileSystem.rename_if_free
    monkeypatch.setattr(
        HadoopFileSystem,
        "rename_if_free",
        lambda *args: next(rename_counter) != failing and original_rename(*args),
    )
    with pytest.raises(OSError, match="could not be renamed"):
        feed.refresh({"a": spark.range(10), "b": spark.range(20)})
    assert get_row_counts(feed) == [1, 2]


def test_refresh_does_not_overwrite_unmanaged_path(spark, feed):
    spark.range(3).write.parquet(feed.path("a"))
    with pytest.raises(UnmanagedPathError):
        feed.refresh({"a": spark.range(1)})
    assert spark.read.parquet(feed.path("a")).count() == 3
