"""Test regional reports for hand-computed results, row ordering and physical plan structure."""

import re
from decimal import Decimal

import pytest

from tallyfold.plans.regional import queries, sql_access
from tallyfold.plans.regional.exports import export_reports, refresh_dashboard_feed
from tallyfold.plans.regional.locations import LEVEL_NAME_COLUMNS, LEVELS
from tallyfold.plans.regional.reports import (
    build_dashboard_reports,
    read_published_reports,
    build_regional_report,
)
from tallyfold.sources.feeds import Feed
from tallyfold.streaming.batches import read_file_stream
from tallyfold.streaming.regional import maintain_reports
from tests.made_up import DEFAULT_TIMESTAMP, make_small_regional_tables
from tests.support import (
    assert_same_rows,
    to_multiset,
    get_executed_plan,
    settings,
    write_tables,
)


def test_location_profile_requires_coordinates_population_and_all_senior_bands(
    spark, small_dir
):
    profile_df = queries.location_profile(spark, small_dir)
    assert_same_rows(
        profile_df.select(
            "location_key",
            "aggregate_level",
            "population_senior",
            "population_senior_percentage",
        ),
        [
            ("AA", "country", 57, Decimal("0.0713")),
            ("AA_N", "state", 3, Decimal("0.0313")),
            ("AA_S", "state", 20, Decimal("0.2")),
            ("AA_N_1", "county", 3, Decimal("0.3333")),
            ("ZZ", None, 3, Decimal("0.3")),
        ],
    )


def test_summaries_aggregate_positive_counts_per_level(spark, small_dir):
    assert_same_rows(
        queries.summary_country(spark, small_dir),
        [("AA", "Avalon", 32, 3, 100, Decimal("0.0938")), ("NA", "Borvia", 7, 0, 0, 0)],
    )
    assert_same_rows(
        queries.summary_state(spark, small_dir),
        [("AA_N", "Avalon", "N", 3, 2, 0, Decimal("0.6667"))],
    )
    assert_same_rows(
        queries.summary_county(spark, small_dir),
        [
            ("AA_N_1", "Avalon", "N", "O'Pine", 2, 7, 0, Decimal("3.5")),
            ("AA_N_2", "Avalon", "N", "Oak", 1, 0, 0, 0),
        ],
    )


def test_monthly_totals_are_sorted_chronologically(spark, small_dir):
    assert queries.monthly_totals(spark, small_dir, "AVALON").collect() == [
        ("Avalon", 2020, 12, "December", 20, 1),
        ("Avalon", 2021, 1, "January", 12, 2),
    ]


def test_filters_finer_than_report_level_are_ignored(small):
    report_df = build_regional_report(
        small, "country", country_name="avalon ", state="X"
    )
    assert report_df.collect() == [
        (
            "AA",
            "Avalon",
            32,
            3,
            Decimal("0.0938"),
            "1.5",
            "2.25",
            800,
            57,
            Decimal("0.0713"),
        )
    ]
    assert build_regional_report(small, "state", state="X").isEmpty()


@pytest.mark.parametrize("level", ["", None, "city"])
def test_unknown_level_is_rejected(small, level):
    with pytest.raises(ValueError, match="country, state, county"):
        build_regional_report(small, level)


@pytest.mark.parametrize("level", LEVELS)
def test_reports_are_sorted_by_parent_names_then_cases_then_key(odd, level):
    def sort_key(row):
        parent_keys = [
            (row[name] is not None, (row[name] or "").rstrip(" ").lower())
            for name in LEVEL_NAME_COLUMNS[level][:-1]
        ]
        return parent_keys, -row.new_confirmed_sum, row.location_key

    rows = build_regional_report(odd, level).collect()
    assert len(rows) > 5 and rows == sorted(rows, key=sort_key)


@pytest.mark.parametrize("query", [queries.profile_by_level, queries.rank_by_fatality])
def test_multi_level_results_are_sorted_by_level_then_list_position(
    spark, odd_dir, query
):
    sort_keys = [
        (LEVELS.index(row.aggregate_level), row.list_position)
        for row in query(spark, odd_dir).collect()
    ]
    assert sort_keys == sorted(sort_keys)


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_bigint_overflow_fails_only_the_affected_summary(spark, tmp_path, ansi):
    tables = make_small_regional_tables()
    tables["epidemiology"] += [
        ("AA_S", "2021-01-01", str(2**63 - 1), "", "", "", "", DEFAULT_TIMESTAMP)
    ] * 2
    data_dir = write_tables(tmp_path, tables)
    with settings(spark, {"spark.sql.ansi.enabled": ansi}):
        assert len(queries.summary_county(spark, data_dir).collect()) == 2
        with pytest.raises(Exception, match="new_confirmed_sum is too large"):
            queries.summary_state(spark, data_dir).collect()


@pytest.mark.parametrize("broadcasts", ["10m", "-1"])
def test_bigint_overflow_on_unmatched_key_does_not_affect_results(
    spark, small, small_dir, store, tmp_path, broadcasts
):
    tables = make_small_regional_tables()
    tables["epidemiology"] += [
        ("QQ", "2021-01-01", str(2**63 - 1), "", "", "", "", DEFAULT_TIMESTAMP)
    ] * 2
    overflow_dir = write_tables(tmp_path / "huge", tables)
    pre_aggregating_queries = (
        queries.incremental_summary_refresh,
        queries.monthly_totals,
        queries.monthly_incidence,
        queries.monthly_average_cases,
        queries.level_reconciliation,
        queries.approx_heavy_locations,
    )
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": broadcasts}):
        for query in pre_aggregating_queries:
            country_args = ["Avalon"] if query is queries.monthly_totals else []
            assert_same_rows(
                query(spark, overflow_dir, *country_args),
                query(spark, small_dir, *country_args),
            )
        maintain_reports(
            read_file_stream(spark, f"{overflow_dir}/epidemiology*", "epidemiology"),
            small,
            store,
        ).awaitTermination()
    assert read_published_reports(store.current()).count() == 3


def test_monthly_totals_raise_on_bigint_overflow_in_output(spark, tmp_path):
    tables = make_small_regional_tables()
    tables["epidemiology"] += [
        ("AA", "2021-01-01", str(2**63 - 1), "", "", "", "", DEFAULT_TIMESTAMP)
    ] * 2
    with pytest.raises(Exception, match="new_confirmed is too large"):
        queries.monthly_totals(
            spark, write_tables(tmp_path, tables), "Avalon"
        ).collect()


def test_report_scans_facts_once_with_column_pruning_and_aggregates_before_joining(
    odd, capsys
):
    plan_lines = get_executed_plan(
        build_regional_report(odd, "county"), capsys
    ).splitlines()
    (scan_index,) = [
        index
        for index, line in enumerate(plan_lines)
        if "FileScan" in line and "new_confirmed" in line
    ]
    assert (
        "report_date" not in plan_lines[scan_index]
        and "new_recovered" not in plan_lines[scan_index]
    )
    first_wide_operator = next(
        line
        for line in reversed(plan_lines[:scan_index])
        if "Aggregate" in line or "Join" in line
    )
    assert "partial_try_sum" in first_wide_operator
    assert not any("Python" in line for line in plan_lines)


@pytest.mark.parametrize(
    "query",
    [
        queries.location_profile,
        queries.daily_facts,
        queries.fact_row_fates,
        queries.count_cell_audit,
    ],
)
def test_codegen_methods_stay_below_jit_size_limit(spark, odd_dir, capsys, query):
    with settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        query(spark, odd_dir).explain("codegen")
    assert (
        max(map(int, re.findall(r"maxMethodCodeSize:(\d+)", capsys.readouterr().out)))
        < 8000
    )


def test_fact_preview_returns_1000_input_rows(spark, odd_dir, odd):
    rows = queries.fact_preview(spark, odd_dir).collect()
    assert len(rows) == 1000 and {row.total_rows for row in rows} == {
        odd["epidemiology"].count()
    }
    assert to_multiset(row[:-1] for row in rows) <= to_multiset(odd["epidemiology"])


def test_export_overwrites_previous_export(spark, tmp_path, odd, small):
    export_reports(odd, Feed(spark, str(tmp_path)))
    exported = export_reports(small, Feed(spark, str(tmp_path)))
    assert_same_rows(
        exported["report_county_csv"], build_regional_report(small, "county")
    )
    direct_read_df = spark.read.parquet(
        f"{tmp_path}/report_state_parquet", recursiveFileLookup=True
    )
    assert_same_rows(direct_read_df, build_regional_report(small, "state"))


def test_dashboard_feed_writes_all_six_reports_by_name(spark, tmp_path, small):
    assert len(refresh_dashboard_feed(small, Feed(spark, str(tmp_path)), "Avalon")) == 6
    for name, report_df in build_dashboard_reports(small, "Avalon").items():
        assert_same_rows(spark.read.parquet(f"{tmp_path}/{name}"), report_df)


def test_sql_arguments_are_named_optional_and_treated_as_literals(spark, small):
    sql_access.create_report_functions(spark, small)

    def count_counties(name):
        return spark.sql(
            "SELECT * FROM report_county(county => :name)", {"name": name}
        ).count()

    # The fourth name simulates a SQL injection attempt.
    assert [
        count_counties(name) for name in ("o'pine ", " ", None, "x' OR '1' = '1", "Oak")
    ] == [1, 1, 1, 0, 0]


@pytest.mark.parametrize("level", LEVELS)
def test_sql_reports_match_dataframe_report_rows_and_order(spark, odd, level):
    sql_access.create_report_functions(spark, odd)
    actual = spark.sql(f"SELECT * FROM report_{level}()").collect()
    expected = build_regional_report(odd, level).collect()
    assert_same_rows(actual, expected)
    assert [row.location_key for row in actual] == [
        row.location_key for row in expected
    ]


def test_sql_report_filters_facts_by_location_before_aggregating(spark, odd, capsys):
    sql_access.create_report_functions(spark, odd)
    plan_lines = get_executed_plan(
        spark.sql("SELECT * FROM report_county(county => 'Oak')"), capsys
    ).splitlines()
    (scan_index,) = [
        index
        for index, line in enumerate(plan_lines)
        if "FileScan" in line and "new_confirmed" in line
    ]
    assert "LeftSemi" in next(
        line
        for line in reversed(plan_lines[:scan_index])
        if "Aggregate" in line or "Join" in line
    )
    assert "oak" in next(
        line for line in plan_lines[scan_index + 1 :] if "Filter" in line
    )


def test_clean_count_function_works_in_sql_filters(spark, small):
    sql_access.create_clean_count_function(spark)
    filtered_df = spark.sql(
        "SELECT location_key FROM {t} WHERE clean_count(new_confirmed) = 7",
        t=small["epidemiology"],
    )
    assert filtered_df.collect() == [("NA",)]


@pytest.mark.parametrize("level", LEVELS)
def test_summary_views_match_queries_and_reflect_daily_view_changes(
    spark, odd, odd_dir, level
):
    sql_access.create_views(spark, odd)
    assert_same_rows(
        spark.table(f"summary_{level}"),
        getattr(queries, f"summary_{level}")(spark, odd_dir),
    )
    queries.daily_facts(spark, odd_dir).limit(0).createOrReplaceTempView("daily_facts")
    assert spark.table(f"summary_{level}").isEmpty()


def test_audits_return_zero_counts_for_empty_tables(spark, empty_dir):
    assert [
        row[2:] for row in queries.count_cell_audit(spark, empty_dir).collect()
    ] == [(0,) * 5] * 16
    assert [row[1:] for row in queries.sql_named_views(spark, empty_dir).collect()] == [
        (0, 0)
    ] * 5
