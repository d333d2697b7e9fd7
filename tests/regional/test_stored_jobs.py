"""Test the jobs that persist tables: loading, purging, the end-to-end pipeline and incremental refreshes."""

import csv
from datetime import date
from itertools import takewhile

import pytest

from tallyfold.operators.joins import bucket_join
from tallyfold.plans.regional import queries, queries_sql, refresh, run, staging
from tallyfold.plans.regional.keyed import BucketedTables
from tallyfold.sources.schemas import EXTRACT_COLUMNS
from tallyfold.sources.tables import MissingColumnsError
from tests.made_up import make_edge_case_regional_tables, make_small_regional_tables
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    to_multiset,
    get_executed_plan,
    settings,
    write_tables,
)

REPORTS = (
    "report_country",
    "report_state",
    "report_county",
    "state_daily_extract",
    "monthly_totals",
    "state_fatality",
)


def write_extracts(extract_dir, tables):
    extract_dir.mkdir(exist_ok=True)
    for name, header in EXTRACT_COLUMNS.items():
        with open(
            staging.get_extract_path(extract_dir, name),
            "w",
            newline="",
            encoding="utf-8",
        ) as file:
            csv.writer(file).writerows(
                [header, *(row[: len(header)] for row in tables[name])]
            )
    return str(extract_dir)


def test_partial_run_resumes_and_publishes_all_six_reports(spark, tmp_path):
    tables = make_edge_case_regional_tables()
    run_args = (
        spark,
        write_extracts(tmp_path / "in", tables),
        str(tmp_path / "out"),
        queries.COUNTRY,
    )
    partial_snapshot = run.run_regional_reporting(*run_args, last_stage="purge")
    assert partial_snapshot.names == sorted(EXTRACT_COLUMNS)

    final_snapshot = run.run_regional_reporting(*run_args)
    assert final_snapshot.version == 3 and final_snapshot.paths(
        "epidemiology"
    ) == partial_snapshot.paths("epidemiology")
    null_filled_tables = {
        name: [
            tuple("" if value is None else value for value in row)
            for row in tables[name]
        ]
        for name in tables
    }
    loaded_dir = write_tables(tmp_path / "loaded", null_filled_tables)
    for name in REPORTS:
        assert_matches_sql(
            final_snapshot.table(name), getattr(queries_sql, name.upper()), loaded_dir
        )


def test_rerun_executes_only_stages_with_changed_input(spark, tmp_path):
    tables = make_small_regional_tables()
    run_args = (spark, write_extracts(tmp_path / "in", tables), str(tmp_path / "out"))
    assert run.run_regional_reporting(*run_args, "Avalon").version == 3
    assert run.run_regional_reporting(*run_args, "Avalon").version == 3
    assert run.run_regional_reporting(*run_args, "Borvia").version == 4

    write_extracts(
        tmp_path / "in", tables | {"epidemiology": tables["epidemiology"][:1]}
    )
    reloaded_snapshot = run.run_regional_reporting(*run_args, "Borvia")
    assert (
        reloaded_snapshot.version == 7
        and reloaded_snapshot.table("report_country").first().new_confirmed_sum == 20
    )


def test_staging_profile_covers_all_columns_including_empty_extracts(store, tmp_path):
    draft = store.draft()
    staging.load_extracts(
        draft,
        write_extracts(
            tmp_path / "in", make_small_regional_tables() | {"location_geography": []}
        ),
    )
    column_stats = {
        row[:2]: row[2:]
        for row in staging.profile_staging_tables(draft.publish()).collect()
    }
    assert len(column_stats) == 27
    assert column_stats["location_index", "subregion2_name"] == (8, 6, 3, 9)
    assert column_stats["location_geography", "latitude"] == (0, 0, 0, 0)


def test_extract_missing_required_column_aborts_load(spark, store, tmp_path):
    extract_dir = write_extracts(tmp_path / "in", make_small_regional_tables())
    (tmp_path / "in" / "location_geography.csv").write_text(
        "location_key,latitude\nAA,1\n"
    )
    with pytest.raises(MissingColumnsError, match="longitude"):
        run.run_regional_reporting(spark, extract_dir, store.root, "Avalon")
    assert store.current().version == 0


def test_purge_returns_deleted_row_count_and_is_idempotent(store, small_dir):
    store.start_from(small_dir, ["epidemiology"])
    draft = store.draft()
    assert [staging.purge_empty_facts(draft), staging.purge_empty_facts(draft)] == [
        2,
        0,
    ]
    assert store.current().table("epidemiology").count() == 13
    assert draft.publish().table("epidemiology").count() == 11


def test_union_of_passed_and_quarantined_facts_equals_input(store, odd):
    draft = store.draft()
    facts_df = odd["epidemiology"]
    staging.quarantine_facts(draft, facts_df, odd["location_index"])
    assert to_multiset(draft.table("passed_facts")) + to_multiset(
        draft.table("quarantined_facts").select(facts_df.columns)
    ) == to_multiset(facts_df)


def test_strict_validation_fails_only_on_invalid_dates(store, odd, small):
    staging.quarantine_facts(
        store.draft(), small["epidemiology"], small["location_index"], strict=True
    )
    with pytest.raises(Exception, match="report_date is not a yyyy-MM-dd date"):
        staging.quarantine_facts(
            store.draft(), odd["epidemiology"], odd["location_index"], strict=True
        )


def test_bucketed_tables_preserve_rows_and_prune_key_lookup_to_one_bucket(
    spark, odd, tmp_path
):
    bucketed_tables = BucketedTables(spark, "by_key_", str(tmp_path))
    bucketed_tables.write(odd, buckets=4)
    assert_same_rows(spark.table("by_key_epidemiology"), odd["epidemiology"])
    lookup_df = bucketed_tables.rows_of("epidemiology", "K7")
    assert [
        df.rdd.getNumPartitions()
        for df in (spark.table("by_key_epidemiology"), lookup_df)
    ] == [4, 1]
    assert_same_rows(lookup_df, odd["epidemiology"].filter("location_key = 'K7'"))


def test_bucketed_join_avoids_shuffle_and_report_shuffles_only_aggregates(
    spark, odd, tmp_path, capsys
):
    bucketed_tables = BucketedTables(spark, "for_reports_", str(tmp_path))
    bucketed_tables.write_for_reporting(odd, buckets=4)
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        joined_df = bucket_join(
            bucketed_tables.table("epidemiology"),
            bucketed_tables.table("location_index"),
            ["location_key"],
        )
        assert "Exchange" not in get_executed_plan(joined_df, capsys)
        bucketed_tables.serve_reports()
        plan_lines = get_executed_plan(
            spark.sql("SELECT * FROM report_state()"), capsys
        ).splitlines()
    shuffle_inputs = [
        child
        for line, child in zip(plan_lines, plan_lines[1:])
        if "Exchange hashpartitioning" in line
    ]
    assert (
        all("try_sum" in line for line in shuffle_inputs)
        and "partial_try_sum" in shuffle_inputs[-1]
    )


def test_monthly_refresh_skips_files_with_older_facts(spark, odd):
    batches = dict(refresh.iter_monthly_imports(odd["epidemiology"], date(2021, 11, 1)))
    assert list(batches) == ["initial", "2021-11-01", "2021-12-01", "2022-01-01"]
    november_df = odd["epidemiology"].filter("month(loaded_at) = 11")
    assert_same_rows(
        spark.read.parquet(*batches["2021-11-01"].inputFiles()), november_df
    )


def test_upserts_are_order_independent_and_idempotent(store, odd, odd_dir):
    batches = [
        batch_df
        for _, batch_df in refresh.iter_monthly_imports(
            odd["epidemiology"], date(2021, 11, 1)
        )
    ]
    for batch_df in [*reversed(batches), batches[1]]:
        refresh.upsert_latest_facts(store, batch_df)
    assert_matches_sql(
        store.current().table("latest_facts"), queries_sql.LATEST_FACT_UPSERT, odd_dir
    )


def test_refresh_totals_applies_each_batch_exactly_once(store, small):
    facts_df = small["epidemiology"]
    assert [
        refresh.refresh_totals(store, batch_name, facts_df)
        for batch_name in ("may", "june", "may")
    ] == [True, True, False]
    totals_df = refresh.read_stored_summaries(store.current(), small["location_index"])
    assert totals_df.filter("location_key = 'AA'").first().new_confirmed_sum == 64


@pytest.mark.parametrize(
    "report", [queries.state_daily_extract, queries.monthly_totals]
)
def test_single_country_report_filters_facts_before_parsing_counts(
    spark, odd_dir, capsys, report
):
    plan_lines = get_executed_plan(report(spark, odd_dir), capsys).splitlines()
    (scan_line,) = (
        line for line in plan_lines if "FileScan" in line and "new_confirmed" in line
    )
    pre_join_lines = takewhile(
        lambda line: "Join" not in line,
        reversed(plan_lines[: plan_lines.index(scan_line)]),
    )
    assert not any("RLIKE" in line for line in pre_join_lines)
