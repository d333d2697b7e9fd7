"""Intermediate results of regional reporting, one function per step, for tracing a value back to its source."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyfold.functions.dates import date_parts, parse_date
from tallyfold.functions.numbers import integer_value
from tallyfold.functions.text import has_non_digit, is_blank, name_key
from tallyfold.operators.relational import (
    clean_counts,
    filter_equals,
    filter_optional,
    sort_within_parents,
)
from tallyfold.plans.regional.facts import has_positive_count
from tallyfold.plans.regional.locations import (
    NAME_COLUMNS,
    SENIOR_COLUMNS,
    clean_demographics,
    join_dimensions,
    classify_locations,
)
from tallyfold.plans.regional.queries import COUNTRY, STATE
from tallyfold.plans.regional.reports import build_all_reports
from tallyfold.plans.regional.summaries import (
    FATALITY_COLUMN,
    build_all_summaries,
    sum_counts_by_key_and_month,
    sum_counts_by_key,
)
from tallyfold.sources.schemas import (
    COUNT_COLUMNS,
    LOCATION_TABLES,
    POPULATION_COLUMNS,
    REGIONAL_TABLES,
    SENIOR_BANDS,
)
from tallyfold.sources.tables import read_table, read_tables

# Location index


def index_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the raw location index."""
    return read_table(spark, data_dir, "location_index")


def place_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the location index with its columns renamed to match the reports."""
    return place_levels(spark, data_dir).drop("aggregate_level")


def place_levels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every index row with its aggregate level."""
    return classify_locations(index_rows(spark, data_dir))


def places_of_state(
    spark: SparkSession, data_dir: str, country: str = COUNTRY, state: str = STATE
) -> DataFrame:
    """Return the locations that match the given country name and state code."""
    return filter_equals(
        place_levels(spark, data_dir), country_name=country, state=state
    )


def places_matching(
    spark: SparkSession,
    data_dir: str,
    country: str = "",
    state: str = STATE,
    county: str = "",
) -> DataFrame:
    """Return the locations selected by a report's name filters. A blank filter matches all locations."""
    return filter_optional(
        place_levels(spark, data_dir), country_name=country, state=state, county=county
    )


def places_by_name(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all locations sorted by normalized name."""
    return place_levels(spark, data_dir).orderBy(
        *map(name_key, NAME_COLUMNS), "location_key"
    )


# Demographics


def _read_demographics(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "location_demographics")


def blank_head_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag whether each population value is blank."""
    return _read_demographics(spark, data_dir).withColumns(
        {name: is_blank(name) for name in POPULATION_COLUMNS}
    )


def garbled_head_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag whether each population value contains non-digit characters."""
    return _read_demographics(spark, data_dir).withColumns(
        {name: has_non_digit(name) for name in POPULATION_COLUMNS}
    )


def cleaned_head_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all demographics rows with their population columns cleaned."""
    return clean_counts(_read_demographics(spark, data_dir), POPULATION_COLUMNS)


def usable_head_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cleaned demographics rows where the population and every senior age band are positive."""
    return clean_demographics(_read_demographics(spark, data_dir)).drop(*SENIOR_COLUMNS)


def senior_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the three senior age bands and their sum."""
    return clean_demographics(_read_demographics(spark, data_dir)).select(
        "location_key", *SENIOR_BANDS, "population_senior"
    )


def senior_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the total population, senior population and senior share."""
    return clean_demographics(_read_demographics(spark, data_dir)).select(
        "location_key", "population", *SENIOR_COLUMNS
    )


def raw_locations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join the three location tables without cleaning them."""
    return join_dimensions(*read_tables(spark, data_dir, LOCATION_TABLES).values())


# Facts


def _read_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "epidemiology")


def fact_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the raw fact rows."""
    return _read_facts(spark, data_dir).select(F.count("*").alias("row_count"))


def fact_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each fact's raw and parsed report date."""
    return _read_facts(spark, data_dir).select(
        "location_key", "report_date", parse_date("report_date").alias("date")
    )


def fact_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct report dates with the year and month used for aggregation."""
    return (
        fact_dates(spark, data_dir)
        .select("date")
        .distinct()
        .withColumns(date_parts("date"))
    )


def signed_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each fact's counts as integers, allowing signs and padding. Blanks become 0 and invalid values null."""
    parsed_counts = [
        F.when(is_blank(name), 0).otherwise(integer_value(name)).alias(name)
        for name in COUNT_COLUMNS
    ]
    return _read_facts(spark, data_dir).select(
        "location_key", "report_date", *parsed_counts
    )


def positive_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw facts with a positive case, death or test count."""
    return _read_facts(spark, data_dir).filter(has_positive_count())


def indexed_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Inner join the raw facts to the location index."""
    return _read_facts(spark, data_dir).join(
        index_rows(spark, data_dir), "location_key"
    )


# Totals


def totals_per_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum cases, deaths and tests per location key, including keys missing from the index."""
    return sum_counts_by_key(_read_facts(spark, data_dir))


def totals_per_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum cases and deaths per location key and calendar month."""
    return (
        sum_counts_by_key_and_month(_read_facts(spark, data_dir))
        .withColumns(date_parts("month_start"))
        .drop("month_start")
    )


def _build_summaries(spark: SparkSession, data_dir: str) -> DataFrame:
    return build_all_summaries(
        _read_facts(spark, data_dir), index_rows(spark, data_dir)
    )


def places_with_cases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the summary totals, which cover only locations with at least one confirmed case."""
    return _build_summaries(spark, data_dir).drop(FATALITY_COLUMN)


def fatality_ratios(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each location's cases, deaths and fatality ratio."""
    return _build_summaries(spark, data_dir).drop("new_tested_sum")


def places_by_cases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the totals for all levels, sorted by confirmed cases descending."""
    return sort_within_parents(
        places_with_cases(spark, data_dir), [], "new_confirmed_sum", "location_key"
    )


def places_by_region_and_cases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the totals for all levels, sorted by country and state, then by confirmed cases descending."""
    parent_columns = ["country_name", "state"]
    return sort_within_parents(
        places_with_cases(spark, data_dir),
        parent_columns,
        "new_confirmed_sum",
        "location_key",
    )


def report_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all summaries joined to the location profile, before they are split into per-level reports."""
    return build_all_reports(read_tables(spark, data_dir, REGIONAL_TABLES))
