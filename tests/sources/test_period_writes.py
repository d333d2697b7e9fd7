"""Test that partitioning rows by period does not buffer them in memory."""

from datetime import date

from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F

from tallyfold.plans.regional.refresh import iter_monthly_imports
from tallyfold.sources.tables import read_table
from tests.support import assert_same_rows, create_df


def test_partitioned_write_avoids_sort_and_restores_session_config(
    spark, store, tmp_path, monkeypatch
):
    spark.sql(
        f"CREATE TABLE by_day (n long, day long) USING parquet PARTITIONED BY (day) LOCATION '{tmp_path}/by_day'"
    )
    plans = []
    original_write = DataFrameWriter.parquet
    original_conf = spark.conf.getAll

    def capture_plan_and_write(writer, *args, **kwargs):
        plans.append(
            spark.sql(
                "EXPLAIN INSERT INTO by_day SELECT id, id % 3 FROM range(9)"
            ).first()[0]
        )
        original_write(writer, *args, **kwargs)

    monkeypatch.setattr(DataFrameWriter, "parquet", capture_plan_and_write)
    rows = [
        (1, date(2021, 3, 1)),
        (2, None),
        (3, date(987, 1, 1)),
        (4, date(2021, 3, 1)),
    ]
    draft = store.draft()
    draft.write_periods(
        "rows", create_df(spark, "n int, day date", rows).coalesce(1), F.col("day")
    )
    assert ["WriteFiles" in plan and "Sort" not in plan for plan in plans] == [True]
    assert draft.periods("rows") == {"2021-03-01", "0987-01-01", "undated"}
    assert_same_rows(draft.table("rows"), rows)
    assert spark.conf.getAll == original_conf


def test_initial_load_reads_source_files_without_copying(spark, odd_dir):
    facts_df = read_table(spark, odd_dir, "epidemiology")
    initial_df = dict(iter_monthly_imports(facts_df, date(2021, 11, 1)))["initial"]
    assert initial_df.inputFiles() == facts_df.inputFiles()
    assert_same_rows(
        initial_df, facts_df.filter("loaded_at < TIMESTAMP_NTZ '2021-11-01 00:00:00'")
    )
