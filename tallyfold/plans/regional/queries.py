"""Query entry points for the regional jobs, run against a directory of Parquet tables.

Each query takes a SparkSession and the data directory, and returns one DataFrame. Queries that write
tables use a new directory under `spark.checkpoint.dir` and return the data read back from it.
"""

import uuid
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyfold.functions.text import name_key
from tallyfold.operators.profiling import cell_class_counts
from tallyfold.operators.ranking import add_rank
from tallyfold.operators.relational import preview, union_by_name, union_with_label
from tallyfold.plans.regional import (
    audits,
    estimates,
    exports,
    facts,
    locations,
    refresh,
    reports,
    sql_access,
    staging,
    summaries,
    trends,
)
from tallyfold.plans.regional.keyed import BucketedTables
from tallyfold.session import run_concurrently, materialize, new_scratch_path
from tallyfold.sources.feeds import Feed
from tallyfold.sources.schemas import (
    COUNT_COLUMNS,
    LOCATION_TABLES,
    POPULATION_COLUMNS,
    REGIONAL_TABLES,
)
from tallyfold.sources.store import TableStore
from tallyfold.sources.tables import Tables, read_table, read_tables

# Default locations for the filtered reports.
COUNTRY = "United Provinces of Velmara"
STATE = "KT"
COUNTY = "Tessmoor County"

# Rows loaded before this month form the initial load of the incremental jobs.
FIRST_REFRESH = date(2021, 10, 1)


def _read_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "epidemiology")


def _read_facts_and_index(spark: SparkSession, data_dir: str) -> list[DataFrame]:
    return list(
        read_tables(spark, data_dir, ("epidemiology", "location_index")).values()
    )


def _read_regional_tables(spark: SparkSession, data_dir: str) -> Tables:
    return read_tables(spark, data_dir, REGIONAL_TABLES)


def _read_numeric_text_columns(spark: SparkSession, data_dir: str) -> Tables:
    columns = {
        "epidemiology": COUNT_COLUMNS,
        "location_demographics": POPULATION_COLUMNS,
    }
    return {
        name: table.select(*columns[name])
        for name, table in read_tables(spark, data_dir, columns).items()
    }


def _create_bucketed_tables(spark: SparkSession) -> BucketedTables:
    return BucketedTables(
        spark, f"keyed_{uuid.uuid4().hex}_", new_scratch_path(spark, "keyed")
    )


def _build_drill_down_calls(
    country: str, state: str, county: str
) -> list[tuple[str, ...]]:
    return [
        ("country",),
        ("country", country),
        ("state", country),
        ("state", country, state),
        ("county", country, state),
        ("county", country, state, county),
    ]


# Staging


def fact_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return 1,000 arbitrary raw facts with the table's total row count."""
    return preview(_read_facts(spark, data_dir))


def empty_fact_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw facts with no usable count, for review before they are purged."""
    return _read_facts(spark, data_dir).filter(facts.is_empty())


def purge_empty_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Purge empty rows from the stored fact table and return the result."""
    store = TableStore(spark, new_scratch_path(spark, "purge"))
    store.start_from(data_dir, ["epidemiology"])
    draft = store.draft()
    staging.purge_empty_facts(draft)
    return draft.publish().table("epidemiology")


def fact_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the facts quarantined for an invalid date, invalid count or unknown location, with the reasons."""
    draft = TableStore(spark, new_scratch_path(spark, "quarantine")).draft()
    staging.quarantine_facts(draft, *_read_facts_and_index(spark, data_dir))
    return draft.publish().table("quarantined_facts")


def keyed_store_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the four-table join cardinality per location key, computed from tables bucketed by that key."""
    bucketed_tables = _create_bucketed_tables(spark)
    bucketed_tables.write(
        _read_regional_tables(spark, data_dir),
        buckets=spark.sparkContext.defaultParallelism,
    )
    return bucketed_tables.join_sizes()


def latest_fact_upsert(
    spark: SparkSession, data_dir: str, first_month: date = FIRST_REFRESH
) -> DataFrame:
    """Upsert the facts in monthly batches and return the latest revision of each submission."""
    store = TableStore(spark, new_scratch_path(spark, "latest"))
    for _, batch in refresh.iter_monthly_imports(
        _read_facts(spark, data_dir), first_month
    ):
        refresh.upsert_latest_facts(store, batch)
    return store.current().table("latest_facts")


def incremental_summary_refresh(
    spark: SparkSession, data_dir: str, first_month: date = FIRST_REFRESH
) -> DataFrame:
    """Build the summaries for all levels from monthly batches, replaying the last batch to simulate a retry."""
    raw_facts, index = _read_facts_and_index(spark, data_dir)
    store = TableStore(spark, new_scratch_path(spark, "totals"))
    batches = list(refresh.iter_monthly_imports(raw_facts, first_month))
    for batch_name, batch in [*batches, batches[-1]]:
        refresh.refresh_totals(store, batch_name, batch)
    return refresh.read_stored_summaries(store.current(), index)


# Locations, daily facts and summaries


def location_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the level, names, coordinates, population counts and senior share of each location."""
    return locations.build_location_profile(
        read_tables(spark, data_dir, LOCATION_TABLES)
    )


def profile_by_level(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the location profile ranked by name within each level."""
    return locations.build_profile_lists(location_profile(spark, data_dir))


def daily_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return typed daily counts with each location's level and names."""
    return facts.daily_facts(*_read_facts_and_index(spark, data_dir))


def summary_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return cases, deaths, tests and fatality rate per country."""
    return summaries.build_level_summary(
        *_read_facts_and_index(spark, data_dir), "country"
    )


def summary_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return cases, deaths, tests and fatality rate per state."""
    return summaries.build_level_summary(
        *_read_facts_and_index(spark, data_dir), "state"
    )


def summary_county(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return cases, deaths, tests and fatality rate per county."""
    return summaries.build_level_summary(
        *_read_facts_and_index(spark, data_dir), "county"
    )


def rank_by_confirmed(
    spark: SparkSession, data_dir: str, country: str = COUNTRY, state: str = STATE
) -> DataFrame:
    """Rank all countries, one country's states and one state's counties by confirmed cases."""
    return summaries.build_ranked_lists(
        *_read_facts_and_index(spark, data_dir), "new_confirmed_sum", country, state
    )


def rank_by_fatality(
    spark: SparkSession, data_dir: str, country: str = COUNTRY, state: str = STATE
) -> DataFrame:
    """Rank all countries, one country's states and one state's counties by fatality rate."""
    return summaries.build_ranked_lists(
        *_read_facts_and_index(spark, data_dir),
        summaries.FATALITY_COLUMN,
        country,
        state,
    )


def top_counties_per_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top three counties by cases in each state, with their share of the state's county total."""
    return summaries.get_top_counties(summary_county(spark, data_dir))


# Reports


def report_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each country's totals with its coordinates, population and senior share."""
    return reports.build_regional_report(
        _read_regional_tables(spark, data_dir), "country"
    )


def report_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each state's totals with its coordinates, population and senior share."""
    return reports.build_regional_report(
        _read_regional_tables(spark, data_dir), "state"
    )


def report_county(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each county's totals with its coordinates, population and senior share."""
    return reports.build_regional_report(
        _read_regional_tables(spark, data_dir), "county"
    )


def regional_report_calls(
    spark: SparkSession,
    data_dir: str,
    country: str = COUNTRY,
    state: str = STATE,
    county: str = COUNTY,
) -> DataFrame:
    """Run the six report calls a dashboard makes to drill down from all countries to one county."""
    all_reports = materialize(
        reports.build_all_reports(_read_regional_tables(spark, data_dir))
    )
    calls = _build_drill_down_calls(country, state, county)
    results = {
        call_number: reports.serve_report(all_reports, *call)
        for call_number, call in enumerate(calls, start=1)
    }
    return union_with_label(results, "call_number").select(
        "call_number", "location_key", *locations.NAME_COLUMNS, *reports.REPORT_MEASURES
    )


def state_daily_extract(
    spark: SparkSession, data_dir: str, country: str = COUNTRY
) -> DataFrame:
    """Return the state-level daily facts for one country."""
    return facts.state_daily_extract(*_read_facts_and_index(spark, data_dir), country)


def monthly_totals(
    spark: SparkSession, data_dir: str, country: str = COUNTRY
) -> DataFrame:
    """Return cases and deaths per calendar month for one country."""
    return summaries.monthly_totals(*_read_facts_and_index(spark, data_dir), country)


def state_fatality(
    spark: SparkSession, data_dir: str, country: str = COUNTRY
) -> DataFrame:
    """Return totals and fatality rate for each state in one country."""
    return summaries.build_level_summary(
        *_read_facts_and_index(spark, data_dir), "state", country_name=country
    )


def report_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the three reports as Parquet and CSV, and read them back."""
    exported = exports.export_reports(
        _read_regional_tables(spark, data_dir),
        Feed(spark, new_scratch_path(spark, "export")),
    )

    def union_exports(file_format: str) -> DataFrame:
        return reports.union_levels(
            {
                level: exported[f"report_{level}_{file_format}"]
                for level in locations.LEVELS
            }
        )

    return union_with_label(
        {name: union_exports(name) for name in exports.EXPORT_FORMATS}, "file_format"
    )


def fatality_by_senior_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the fatality rate per level and senior share band."""
    return reports.aggregate_fatality_by_senior_share(
        reports.build_all_reports(_read_regional_tables(spark, data_dir))
    )


# SQL access


def sql_named_views(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows and distinct locations in each named view using SQL."""
    sql_access.create_views(spark, _read_regional_tables(spark, data_dir))
    count_queries = [
        f"""SELECT '{view}' AS view_name, count(*) AS row_count, count(DISTINCT location_key) AS location_count
            FROM {view}"""
        for view in sql_access.VIEW_NAMES
    ]
    return spark.sql(" UNION ALL ".join(count_queries))


def sql_clean_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each distinct raw numeric string with its frequency and the result of the SQL `clean_count` function."""
    sql_access.create_clean_count_function(spark)
    raw_values = union_by_name(
        table.select(F.explode(F.array(*table.columns)).alias("raw_text"))
        for table in _read_numeric_text_columns(spark, data_dir).values()
    )
    value_counts = raw_values.groupBy("raw_text").agg(F.count("*").alias("cells"))
    return spark.sql(
        "SELECT raw_text, cells, clean_count(raw_text) AS cleaned FROM {texts}",
        texts=value_counts,
    )


def sql_report_calls(
    spark: SparkSession,
    data_dir: str,
    state: str = "kt",
    county: str = "TESSMOOR COUNTY ",
) -> DataFrame:
    """Query the SQL report functions for all countries, and for one state and one county with no country filter."""
    sql_access.create_report_functions(spark, _read_regional_tables(spark, data_dir))
    return reports.union_levels(
        {
            "country": spark.sql("SELECT * FROM report_country()"),
            "state": spark.sql(
                "SELECT * FROM report_state(state => :name)", {"name": state}
            ),
            "county": spark.sql(
                "SELECT * FROM report_county(county => :name)", {"name": county}
            ),
        }
    )


def regional_report_store(
    spark: SparkSession,
    data_dir: str,
    country: str = COUNTRY,
    state: str = STATE,
    county: str = COUNTY,
) -> DataFrame:
    """Run a drill-down and the full state and county reports in SQL against tables bucketed by location key."""
    bucketed_tables = _create_bucketed_tables(spark)
    bucketed_tables.write_for_reporting(
        _read_regional_tables(spark, data_dir),
        buckets=spark.sparkContext.defaultParallelism,
    )
    bucketed_tables.serve_reports()
    calls = dict(
        enumerate(
            [*_build_drill_down_calls(country, state, county), ("state",), ("county",)],
            start=1,
        )
    )

    def run_report(call_number: int) -> DataFrame:
        level, *names = calls[call_number]
        report = spark.sql(
            f"SELECT * FROM report_{level}({', '.join('?' * len(names))})", names
        )
        parent_columns = locations.LEVEL_NAME_COLUMNS[level][:-1]
        return materialize(
            report.withColumns({f"_{name}": name_key(name) for name in parent_columns})
        )

    results = union_with_label(
        run_concurrently(spark, run_report, calls), "call_number"
    )
    sort_keys = [
        F.col("_country_name"),
        F.col("_state"),
        -F.col("new_confirmed_sum"),
        F.col("location_key"),
    ]
    return add_rank(results, ["call_number"], sort_keys, "list_position").select(
        "call_number",
        "list_position",
        "location_key",
        *locations.NAME_COLUMNS,
        *reports.REPORT_MEASURES,
    )


# Audits


def count_cell_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the values in each numeric string column that are blank, valid or set to 0 by cleaning."""
    tables = _read_numeric_text_columns(spark, data_dir)
    return union_with_label(
        {name: cell_class_counts(table) for name, table in tables.items()}, "table_name"
    )


def net_versus_cleaned_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare cleaned totals with net totals, which include negative corrections, per location."""
    return audits.compare_net_and_cleaned_totals(_read_facts(spark, data_dir))


def fact_row_fates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the purged, filtered, unmatched and kept facts per load date."""
    return audits.count_fact_outcomes(*_read_facts_and_index(spark, data_dir))


def location_key_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the keys that are dropped or fan out in reports because they are missing or duplicated in a table."""
    return audits.audit_location_keys(_read_regional_tables(spark, data_dir))


def level_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile each country's monthly cases with the totals reported by its states and counties."""
    return audits.reconcile_levels(*_read_facts_and_index(spark, data_dir))


def report_restatement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the original and restated totals for each location-month with late-arriving rows."""
    return audits.find_restatements(_read_facts(spark, data_dir))


# Trends and estimates


def monthly_average_cases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the average new cases per reporting day for each location and month."""
    return trends.compute_monthly_averages(*_read_facts_and_index(spark, data_dir))


def monthly_incidence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly cases and deaths per 100,000 population."""
    return trends.compute_monthly_incidence(_read_regional_tables(spark, data_dir))


def rolling_case_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each location's daily cases with rolling seven-day and cumulative totals."""
    return trends.compute_rolling_trend(_read_facts(spark, data_dir))


def reporting_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the periods of a week or more in which a location submitted no data."""
    return trends.find_reporting_gaps(_read_facts(spark, data_dir))


def approx_reporting_locations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct reporting locations and location-days per level and month."""
    return estimates.estimate_reporting_locations(daily_facts(spark, data_dir))


def approx_case_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and upper quantiles of case counts per level and month."""
    return estimates.estimate_case_quantiles(daily_facts(spark, data_dir))


def approx_heavy_locations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the locations with at least 1% of their level's cases in a month."""
    return estimates.find_heavy_hitters(*_read_facts_and_index(spark, data_dir))
