import itertools
import re
from datetime import date, datetime

import pytest

from tallyfold.functions.dates import (
    date_parts,
    to_timestamp_ntz,
    month_start,
    parse_date,
    week_start,
)
from tests.made_up import DIRTY_DATES
from tests.support import create_df, settings


def reference_parse_date(text):
    try:
        return (
            date.fromisoformat(text)
            if re.fullmatch("[0-9]{4}-[0-9]{2}-[0-9]{2}", text or "")
            else None
        )
    except ValueError:
        return None


def test_parse_date_accepts_only_valid_iso_dates(spark):
    texts = {
        *DIRTY_DATES,
        "2020-02-29",
        "2021-02-29",
        "0000-01-01",
        "0001-01-01",
        "9999-12-31",
        "12345-03-4",
    }
    # Generate corrupted inputs by substituting characters at every pair of positions in a valid date.
    replacements = "1-+ T\n\x7f"
    for (i, j), a, b in itertools.product(
        itertools.combinations(range(10), 2), replacements, replacements
    ):
        chars = list("2021-03-04")
        chars[i], chars[j] = a, b
        texts.add("".join(chars))
    parsed_df = create_df(spark, "text string", [(text,) for text in texts]).select(
        "text", parse_date("text")
    )
    assert dict(parsed_df.collect()) == {
        text: reference_parse_date(text) for text in texts
    }


@pytest.mark.parametrize("text", ["14/03/2021", None])
def test_strict_parse_error_includes_invalid_value(spark, text):
    with pytest.raises(
        Exception, match=f"day is not a yyyy-MM-dd date: '{text or 'null'}'"
    ):
        create_df(spark, "day string", [(text,)]).select(
            parse_date("day", strict=True)
        ).collect()


def test_calendar_periods(spark):
    sunday_df = create_df(spark, "day date", [(date(2021, 1, 3),)])
    periods_df = sunday_df.select(
        week_start("day"), month_start("day"), *date_parts("day").values()
    )
    assert tuple(periods_df.first()) == (
        date(2020, 12, 28),
        date(2021, 1, 1),
        2021,
        1,
        "January",
    )


def test_to_timestamp_ntz_ignores_session_time_zone(spark):
    dst_gap_timestamp = datetime(2024, 3, 31, 2, 30)
    with settings(spark, {"spark.sql.session.timeZone": "Europe/Vienna"}):
        assert (
            spark.range(1).select(to_timestamp_ntz(dst_gap_timestamp)).first()[0]
            == dst_gap_timestamp
        )
