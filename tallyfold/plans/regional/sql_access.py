"""Spark SQL interface to regional reporting: named views, a count-cleaning UDF and report table functions.

All views and functions are session-scoped and store no data.
"""

from pyspark.sql import SparkSession

from tallyfold.functions.numbers import CLEAN_COUNT_TEMPLATE, exact_ratio_sql
from tallyfold.operators.joins import bucket_join, fits_broadcast, lookup
from tallyfold.plans.regional.facts import SUMMED_COUNT_COLUMNS, daily_facts
from tallyfold.plans.regional.locations import (
    LEVEL_NAME_COLUMNS,
    LEVELS,
    build_location_profile,
    classify_locations,
)
from tallyfold.plans.regional.reports import PROFILE_MEASURES, REPORT_MEASURES
from tallyfold.plans.regional.summaries import FATALITY_COLUMN
from tallyfold.sources.tables import Tables

VIEW_NAMES = (
    "location_profile",
    "daily_facts",
    *(f"summary_{level}" for level in LEVELS),
)

_REPORTED_COUNTS = ("new_confirmed", "new_deceased")


def create_views(spark: SparkSession, tables: Tables) -> None:
    """Create or replace the temporary views in `VIEW_NAMES`. The summary views select from `daily_facts`."""
    build_location_profile(tables).createOrReplaceTempView("location_profile")
    daily_facts(
        tables["epidemiology"], tables["location_index"]
    ).createOrReplaceTempView("daily_facts")
    sum_exprs = ", ".join(f"sum({name}) AS {name}_sum" for name in SUMMED_COUNT_COLUMNS)
    fatality_expr = exact_ratio_sql("new_deceased_sum", "new_confirmed_sum")
    for level, name_columns in LEVEL_NAME_COLUMNS.items():
        spark.sql(f"""
            CREATE OR REPLACE TEMPORARY VIEW summary_{level} AS
            FROM daily_facts
            |> WHERE aggregate_level = '{level}'
            |> AGGREGATE {sum_exprs} GROUP BY location_key, {", ".join(name_columns)}
            |> WHERE new_confirmed_sum > 0
            |> EXTEND {fatality_expr} AS {FATALITY_COLUMN}""")


def create_clean_count_function(spark: SparkSession) -> None:
    """Register the SQL UDF `clean_count(text)` for select lists and filters. Spark inlines it into the plan."""
    spark.sql(f"""
        CREATE OR REPLACE TEMPORARY FUNCTION clean_count(cell STRING) RETURNS BIGINT
        RETURN {CLEAN_COUNT_TEMPLATE.format(text="cell")}""")


def create_report_functions(
    spark: SparkSession, tables: Tables, num_buckets: int | None = None
) -> None:
    """Make each report callable, as in `SELECT * FROM report_county(state => 'KT')`, with its rows in order.

    A function takes the names of its level, and an omitted or blank one means all. If the index's keys fit a
    broadcast, the facts of other places are dropped before any is cleaned or summed. If the location tables
    are stored in `buckets` by key, they are joined where they lie and only the facts' sums travel to them.
    """
    index = tables["location_index"]
    classify_locations(index).createOrReplaceTempView("report_places")
    build_location_profile(
        tables, bucket_join if num_buckets else lookup
    ).createOrReplaceTempView("report_profiles")
    tables["epidemiology"].createOrReplaceTempView("report_facts")
    facts_source = "report_facts"
    if fits_broadcast(index.select("location_key")):
        facts_source = "(SELECT /*+ BROADCAST(chosen) */ * FROM report_facts LEFT SEMI JOIN chosen USING (location_key))"
    sum_exprs = ", ".join(
        f"try_sum({CLEAN_COUNT_TEMPLATE.format(text=column)}) AS {column}"
        for column in _REPORTED_COUNTS
    )
    hint = f"/*+ REPARTITION({num_buckets}, location_key) */" if num_buckets else ""
    for level in LEVELS:
        spark.sql(
            _report_function_sql(
                level,
                f"SELECT {hint} location_key, {sum_exprs} FROM {facts_source} GROUP BY location_key",
            )
        )


def _report_function_sql(level: str, totals_query: str) -> str:
    function_name = f"report_{level}"
    name_columns = LEVEL_NAME_COLUMNS[level]
    parameters = ", ".join(f"{name} STRING DEFAULT ''" for name in name_columns)
    # Qualify each parameter with the function name, or the column of the same name would shadow it.
    filters = [
        f"lower(rtrim(coalesce({function_name}.{name}, ''))) IN ('', lower(rtrim(place.{name})))"
        for name in name_columns
    ]
    sum_exprs = [
        f"coalesce(try_multiply({column}, copies), raise_error('{column}_sum is too large for its type')) AS {column}_sum"
        for column in _REPORTED_COUNTS
    ]
    sort_exprs = [
        *(f"lower(rtrim(report.{name}))" for name in name_columns[:-1]),
        "new_confirmed_sum DESC",
        "location_key",
    ]
    return f"""
        CREATE OR REPLACE TEMPORARY FUNCTION {function_name}({parameters}) RETURNS TABLE RETURN
        WITH chosen AS (SELECT location_key, {", ".join(name_columns)} FROM report_places AS place
                        WHERE aggregate_level = '{level}' AND {" AND ".join(filters)}),
             listed AS (SELECT *, count(*) AS copies FROM chosen GROUP BY ALL),
             totals AS ({totals_query}),
             summaries AS (SELECT listed.*, {", ".join(sum_exprs)} FROM listed JOIN totals USING (location_key)),
             report AS (SELECT summaries.*, {", ".join(PROFILE_MEASURES)},
                               {exact_ratio_sql("new_deceased_sum", "new_confirmed_sum")} AS {FATALITY_COLUMN}
                        FROM summaries JOIN report_profiles USING (location_key) WHERE new_confirmed_sum > 0)
        SELECT location_key, {", ".join((*name_columns, *REPORT_MEASURES))} FROM report ORDER BY {", ".join(sort_exprs)}"""
