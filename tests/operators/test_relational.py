from pyspark.sql import functions as F

from tallyfold.operators.relational import (
    delete_where,
    filter_optional,
    fingerprint,
    first_per_key,
    last_per_key,
    preview,
)
from tests.support import assert_same_rows, to_multiset, create_df


def test_filter_optional_ignores_only_case_and_trailing_spaces(spark):
    names_df = create_df(
        spark,
        "name string",
        [("Écluse",), ("ÉCLUSE  ",), (" Écluse",), ("Écluse\t",), ("",), (None,)],
    )
    assert_same_rows(
        filter_optional(names_df, name="écluse "), [("Écluse",), ("ÉCLUSE  ",)]
    )
    for blank_filter in ("", "  ", None):
        assert filter_optional(names_df, name=blank_filter).count() == 6


def test_delete_where_keeps_rows_with_null_condition(spark):
    df = create_df(spark, "n int", [(0,), (1,), (None,)])
    assert_same_rows(delete_where(df, F.col("n") == 0), [(1,), (None,)])


def test_deduplication_keeps_one_complete_row_per_key(spark):
    df = create_df(
        spark,
        "note string, key int, rank int",
        [("z", 1, 1), ("a", 1, 2), ("n", None, 5), ("m", None, None)],
    )
    assert_same_rows(
        first_per_key(df, ["key"], ["rank"]), [("z", 1, 1), ("m", None, None)]
    )
    assert_same_rows(last_per_key(df, ["key"], ["rank"]), [("a", 1, 2), ("n", None, 5)])


def test_preview_returns_input_rows_with_total_count(spark):
    preview_rows = to_multiset(preview(spark.range(50), 10))
    assert preview_rows.total() == 10 and preview_rows <= to_multiset(
        (n, 50) for n in range(50)
    )
    assert preview(spark.range(3), 10).count() == 3


def test_fingerprint_depends_on_content_but_not_row_order(spark):
    def fingerprint_rows(*rows):
        return fingerprint(create_df(spark, "a int, b int", rows))

    assert fingerprint_rows((1, 2), (3, 4)) == fingerprint_rows((3, 4), (1, 2))
    assert (
        len(
            {
                fingerprint_rows(),
                fingerprint_rows((1, None)),
                fingerprint_rows((None, 1)),
                fingerprint_rows((1, None), (1, None)),
                fingerprint_rows((2, 2), (2, 2)),
            }
        )
        == 5
    )
