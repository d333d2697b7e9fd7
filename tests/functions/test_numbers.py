import itertools
import math
import re
from decimal import Decimal
from fractions import Fraction

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tallyfold.functions.numbers import (
    add_null_safe,
    cell_class,
    clean_count,
    exact_ratio,
    integer_value,
)
from tests import support
from tests.made_up import DIRTY_NUMBERS
from tests.support import create_df

BIGINT_MAX = 2**63 - 1


def read(spark, texts, column_fn):
    return dict(
        create_df(spark, "text string", [(text,) for text in texts])
        .select("text", column_fn("text"))
        .collect()
    )


def parse_int_if_matches(pattern, text):
    matches = (
        text is not None
        and re.fullmatch(pattern, text)
        and -BIGINT_MAX - 1 <= int(text) <= BIGINT_MAX
    )
    return int(text) if matches else None


def assert_matches_reference(spark, texts):
    assert read(spark, texts, clean_count) == {
        text: parse_int_if_matches("[0-9]+", text) or 0 for text in texts
    }
    assert read(spark, texts, integer_value) == {
        text: parse_int_if_matches(" *[+-]?[0-9]+ *", text) for text in texts
    }


def test_clean_count_parses_only_plain_digits(spark):
    valid = {
        "12": 12,
        "9": 9,
        "007": 7,
        "2147483648": 2147483648,
        str(BIGINT_MAX): BIGINT_MAX,
    }
    invalid = (
        None,
        "",
        "  ",
        "0.33",
        "-5",
        "+5",
        " 12",
        "12 ",
        "12\n",
        "1e3",
        "1,000",
        "٣",
        str(BIGINT_MAX + 1),
    )
    expected = valid | dict.fromkeys(invalid, 0)
    assert read(spark, expected, clean_count) == expected


def test_parsing_matches_reference_for_short_strings(spark):
    short_texts = [
        "".join(chars)
        for size in range(5)
        for chars in itertools.product("07/: +-.\n", repeat=size)
    ]
    assert_matches_reference(spark, [*short_texts, *DIRTY_NUMBERS])


@settings(max_examples=10, deadline=None, database=None)
@given(
    texts=st.lists(
        st.text() | st.from_regex(r"\s?[+-]?\d{1,22}\s?", fullmatch=True), min_size=20
    )
)
def test_parsing_matches_reference_for_arbitrary_strings(spark, texts):
    assert_matches_reference(spark, texts)


def test_cell_class_returns_first_matching_class(spark):
    expected = {
        **dict.fromkeys((None, "", "   "), "blank"),
        **dict.fromkeys(("0", "007"), "digit"),
        "9" * 19: "oversized",
        **dict.fromkeys(("-1", " +2 ", "3 "), "signed_or_padded"),
        **dict.fromkeys(("\t", "\t4", "1.0", "-" + "9" * 19), "other"),
    }
    assert read(spark, expected, cell_class) == expected


@pytest.mark.parametrize("per", [1, 100_000])
def test_exact_ratio_rounds_half_away_from_zero(spark, per):
    just_below_half = (10**14, 2 * 10**18 + 1)
    pairs = [
        (57, 800),
        (3, 96),
        (-57, 800),
        (57, -800),
        just_below_half,
        (BIGINT_MAX, 1),
        (BIGINT_MAX, 7),
    ]
    pairs += itertools.product(range(40), range(1, 170))
    rows = (
        create_df(spark, "n bigint, d bigint", pairs)
        .select("n", "d", exact_ratio("n", "d", per, 29))
        .collect()
    )
    for n, d, ratio in rows:
        unscaled = math.floor(abs(Fraction(n * per * 10_000, d)) + Fraction(1, 2))
        assert Fraction(ratio) * 10_000 == (unscaled if n * d >= 0 else -unscaled)


def test_exact_ratio_returns_null_for_zero_denominator(spark):
    assert (
        create_df(spark, "n bigint, d bigint", [(1, 0)])
        .select(exact_ratio("n", "d"))
        .first()[0]
        is None
    )


def test_add_null_safe_treats_null_as_zero(spark):
    amounts_df = create_df(
        spark,
        "a decimal(19,4), b decimal(19,4)",
        [(None, None), (Decimal("1.5"), None)],
    )
    assert [
        row[0]
        for row in amounts_df.select(add_null_safe("a", "b", "decimal(19,4)")).collect()
    ] == [0, 1.5]


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_add_null_safe_raises_on_overflow(spark, ansi):
    amounts_df = create_df(
        spark, "a decimal(19,4), b decimal(19,4)", [(Decimal(9 * 10**14),) * 2]
    )
    with support.settings(spark, {"spark.sql.ansi.enabled": ansi}), pytest.raises(
        Exception, match="a is too large"
    ):
        amounts_df.select(add_null_safe("a", "b", "decimal(19,4)")).collect()
