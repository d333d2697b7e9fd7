"""Test skew joins with broadcasting disabled and one hot key holding a third of a table's rows."""

import pytest
from pyspark.sql import functions as F

from tallyfold.plans.regional.facts import daily_facts
from tallyfold.plans.regional.reports import build_all_reports
from tallyfold.sources.schemas import EXTRACT_COLUMNS, LOCATION_TABLES
from tests.support import SKEW_JOIN_CONF, get_executed_plan, settings


def make_tables_with_hot_key(spark, hot_table):
    def make_table(name):
        key_expr = "if(id % 3 = 0, 7, id)" if name == hot_table else "id"
        column_exprs = [
            f"string(id) AS {column}" for column in EXTRACT_COLUMNS[name][1:]
        ]
        return spark.range(1, 30_000, numPartitions=8).selectExpr(
            f"string({key_expr}) AS location_key", *column_exprs
        )

    return {name: make_table(name) for name in EXTRACT_COLUMNS}


def get_final_join_plan(df, capsys):
    with settings(df.sparkSession, SKEW_JOIN_CONF):
        plan = get_executed_plan(
            df.groupBy("location_key").agg(F.max(F.xxhash64("*"))), capsys
        )
    return next(line for line in plan.splitlines() if "Join" in line)


def test_daily_facts_use_skew_join_even_when_grouped_by_join_key(spark, capsys):
    tables = make_tables_with_hot_key(spark, "epidemiology")
    assert "skew=true" in get_final_join_plan(
        daily_facts(tables["epidemiology"], tables["location_index"]), capsys
    )


@pytest.mark.parametrize("hot_table", LOCATION_TABLES[1:])
def test_reports_use_skew_join_for_hot_key(spark, capsys, hot_table):
    assert "skew=true" in get_final_join_plan(
        build_all_reports(make_tables_with_hot_key(spark, hot_table)), capsys
    )
