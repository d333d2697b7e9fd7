"""Test audits and trends against hand-computed results on small tables, and check the row order of sorted steps."""

from datetime import date, datetime
from decimal import Decimal

import pytest

from tallyfold.plans.regional import queries, steps
from tests.made_up import DEFAULT_TIMESTAMP
from tests.support import assert_same_rows, write_tables

DECEMBER = date(2020, 12, 1)
JANUARY = date(2021, 1, 1)
LOADED = date(2021, 2, 1)

EXPECTED_ROWS = {
    queries.fact_row_fates: [
        (LOADED, "purged", 2, 0, 0),
        (LOADED, "not_positive", 1, 0, 4),
        (LOADED, "unknown_location", 1, 5, 0),
        (LOADED, "kept", 9, 45, 1),
    ],
    queries.net_versus_cleaned_totals: [
        ("AA", 32, 24, 3, 3, 2),
        ("AA_N", 3, 3, 2, 2, 0),
        ("AA_S", 0, 0, 1, 1, 0),
        ("AA_N_1", 2, 2, 7, 7, 0),
        ("AA_N_2", 1, 1, 0, 0, 0),
        ("NA", 7, 7, 0, 0, 0),
        ("CC", 0, 5, 0, 0, 0),
        ("QQ", 5, 5, 0, 0, 0),
    ],
    queries.location_key_audit: [
        ("AA_N_2", 1, 1, 1, 1, 0),
        ("NA", 1, 1, 1, 1, 0),
        ("CC", 1, 0, 1, 1, 0),
        ("QQ", 0, 0, 0, 1, 0),
    ],
    queries.level_reconciliation: [
        ("avalon", DECEMBER, 20, None, None, None, None),
        ("avalon", JANUARY, 12, 3, 3, 9, 9),
        ("borvia", JANUARY, 7, None, None, None, None),
        ("cedonia", JANUARY, 0, None, None, None, None),
    ],
    queries.report_restatement: [("AA", DECEMBER, 1, 0, 20, datetime(2021, 2, 1))],
    queries.monthly_average_cases: [
        ("country", "AA", DECEMBER, 1, 20, 20),
        ("country", "AA", JANUARY, 2, 12, 6),
        ("country", "NA", JANUARY, 1, 7, 7),
        ("country", "CC", JANUARY, 1, 0, 0),
        ("state", "AA_N", JANUARY, 1, 3, 3),
        ("state", "AA_S", JANUARY, 1, 0, 0),
        ("county", "AA_N_1", JANUARY, 1, 2, 2),
        ("county", "AA_N_2", JANUARY, 1, 1, 1),
    ],
    queries.monthly_incidence: [
        ("AA", DECEMBER, 800, 20, 1, 2500, 125),
        ("AA", JANUARY, 800, 12, 2, 1500, 250),
        ("AA_N", JANUARY, 96, 3, 2, 3125, Decimal("2083.3333")),
        ("AA_S", JANUARY, 100, 0, 1, 0, 1000),
        ("AA_N_1", JANUARY, 9, 2, 7, Decimal("22222.2222"), Decimal("77777.7778")),
    ],
    queries.fatality_by_senior_share: [
        ("country", Decimal("0.05"), 1, 800, 32, 3, Decimal("0.0938")),
        ("state", 0, 1, 96, 3, 2, Decimal("0.6667")),
        ("county", Decimal("0.3"), 1, 9, 2, 7, Decimal("3.5")),
    ],
    queries.approx_heavy_locations: [
        ("country", DECEMBER, "AA", 1.0),
        ("country", JANUARY, "AA", 12 / 19),
        ("country", JANUARY, "NA", 7 / 19),
        ("state", JANUARY, "AA_N", 1.0),
        ("county", JANUARY, "AA_N_1", 2 / 3),
        ("county", JANUARY, "AA_N_2", 1 / 3),
    ],
}


@pytest.mark.parametrize("query", EXPECTED_ROWS)
def test_query_returns_expected_rows_on_small_tables(spark, small_dir, query):
    assert_same_rows(query(spark, small_dir), EXPECTED_ROWS[query])


def test_drill_down_narrows_with_each_call(spark, small_dir):
    calls_df = queries.regional_report_calls(spark, small_dir, "avalon", "n", "Oak")
    assert_same_rows(
        calls_df.select("call_number", "location_key", "new_confirmed_sum"),
        [
            (1, "AA", 32),
            (2, "AA", 32),
            (3, "AA_N", 3),
            (4, "AA_N", 3),
            (5, "AA_N_1", 2),
        ],
    )


def test_rolling_window_uses_calendar_days_and_gaps_require_seven_missing_days(
    spark, tmp_path
):
    def march_date(day):
        return date(2021, 3, day)

    reported_cases = [
        (1, "1"),
        (1, "2"),
        (7, "10"),
        (8, "100"),
        (15, "0"),
        (23, "1000"),
    ]
    facts = [
        ("AA", march_date(day).isoformat(), cases, "", "", "", "", DEFAULT_TIMESTAMP)
        for day, cases in reported_cases
    ]
    data_dir = write_tables(tmp_path, {"epidemiology": facts})
    expected_trend = [
        (1, 3, 3, 3),
        (7, 10, 13, 13),
        (8, 100, 110, 113),
        (15, 0, 0, 113),
        (23, 1000, 1000, 1113),
    ]
    assert_same_rows(
        queries.rolling_case_trend(spark, data_dir),
        [("AA", march_date(day), *metrics) for day, *metrics in expected_trend],
    )
    assert_same_rows(
        queries.reporting_gaps(spark, data_dir),
        [("AA", march_date(16), march_date(22), 7)],
    )


@pytest.mark.parametrize(
    "step, order",
    [
        (steps.places_by_name, "DBECA"),
        (steps.places_by_cases, "CAEDB"),
        (steps.places_by_region_and_cases, "DEBCA"),
    ],
)
def test_sorted_steps_return_rows_in_expected_order(spark, tmp_path, step, order):
    locations = [
        ("A", "Borvia", "S", "x", "5"),
        ("B", "avalon ", "N", "elm", "1"),
        ("C", "borvia", "N", "x", "9"),
        ("D", None, "N", "x", "2"),
        ("E", "Avalon", "n", "Oak", "5"),
    ]
    tables = {
        "location_index": [location[:4] for location in locations],
        "epidemiology": [
            (location[0], "2021-01-01", location[4]) for location in locations
        ],
    }
    assert (
        "".join(
            row.location_key
            for row in step(spark, write_tables(tmp_path, tables)).collect()
        )
        == order
    )
