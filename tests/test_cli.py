import json

import pytest

from tallyfold import cli
from tallyfold.sources.schemas import REGIONAL_TABLES
from tests.made_up import make_small_regional_tables, make_small_sales_tables
from tests.support import write_rows, write_tables

pytestmark = pytest.mark.usefixtures("spark")


@pytest.fixture
def tables(tmp_path):
    return write_tables(
        tmp_path / "tables", make_small_regional_tables() | make_small_sales_tables()
    )


def test_report_prints_to_stdout(tables, capsys):
    cli.main(["report", "county", "--tables", tables, "--state", "n"])
    assert "O'Pine" in capsys.readouterr().out


def test_query_writes_csv_output(spark, tables, tmp_path):
    cli.main(
        [
            "query",
            "summary_country",
            "--tables",
            tables,
            "--output",
            str(tmp_path / "out"),
            "--format",
            "csv",
        ]
    )
    assert spark.read.csv(str(tmp_path / "out"), header=True).count() == 2


def test_merge_publishes_tables_listed_by_status(tables, store, capsys):
    cli.main(
        [
            "merge",
            "--tables",
            tables,
            "--requests",
            f"{tables}/merge_requests.parquet",
            "--output",
            store.root,
        ]
    )
    assert "rows_updated" in capsys.readouterr().out
    cli.main(["status", store.root])
    status = json.loads(capsys.readouterr().out)
    assert (
        status["version"] == 2
        and len(status["tables"]) == 9
        and status["superseded"] == []
    )


def test_merge_one_reads_address_from_options(tables, store):
    cli.main(
        [
            "merge-one",
            "1",
            "2",
            "--address-type-id=5",
            "--city=Town",
            "--tables",
            tables,
            "--output",
            store.root,
        ]
    )
    assert (
        store.current().table("addresses").filter("address_id = 13").first().city
        == "Town"
    )


def test_export_writes_reports_from_published_tables(spark, tables, store, tmp_path):
    store.start_from(tables, REGIONAL_TABLES)
    cli.main(["export", "--tables", store.root, "--output", str(tmp_path / "exports")])
    assert (
        spark.read.csv(
            str(tmp_path / "exports" / "report_state_csv"), header=True
        ).count()
        == 1
    )


def test_dashboard_prints_output_paths(spark, tables, tmp_path, capsys):
    cli.main(
        [
            "dashboard",
            "--tables",
            tables,
            "--country",
            "Avalon",
            "--output",
            str(tmp_path / "feed"),
        ]
    )
    assert (
        spark.read.parquet(
            json.loads(capsys.readouterr().out)["monthly_totals"]
        ).count()
        == 2
    )


def test_merge_backlog_processes_pending_requests(tables, store):
    requests_path = f"{tables}/merge_requests.parquet"
    cli.main(
        [
            "merge-backlog",
            "--tables",
            tables,
            "--requests",
            requests_path,
            "--output",
            store.root,
        ]
    )
    assert store.current().table("salespeople").count() == 2


def test_stream_processes_input_files(tables, store, tmp_path):
    write_rows(
        tmp_path / "inbox" / "facts.parquet",
        "epidemiology",
        make_small_regional_tables()["epidemiology"],
    )
    cli.main(
        [
            "stream",
            "reports",
            "--tables",
            tables,
            "--inbox",
            str(tmp_path / "inbox"),
            "--output",
            store.root,
        ]
    )
    assert store.current().table("report_country").first().new_confirmed_sum == 32
