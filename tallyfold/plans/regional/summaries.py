"""Totals per location and per month.

Each level is reported independently, so nothing is rolled up: a country's total is the sum of its
country-level rows.

Facts are aggregated by key before they are joined to the index. Partial aggregation reduces a hot key to one
row per task before the only large shuffle, and name columns stay out of that shuffle. The row filters of
`daily_facts` can be skipped here, since the rows they drop contribute 0 to every total.
"""

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyfold.functions.dates import date_parts, month_start
from tallyfold.functions.numbers import clean_count, exact_ratio, fail_on_overflow
from tallyfold.functions.text import name_key
from tallyfold.operators.joins import lookup, prefilter
from tallyfold.operators.ranking import filter_top_ranks, add_rank
from tallyfold.operators.relational import union_by_name
from tallyfold.plans.regional.facts import (
    SUMMED_COUNT_COLUMNS,
    filter_valid_dates,
    filter_reportable_after_join,
)
from tallyfold.plans.regional.locations import (
    NAME_COLUMNS,
    LOCATION_COLUMNS,
    filter_by_level,
    sort_by_list_position,
    get_level_name_columns,
    mask_names_below_level,
    classify_locations,
)
from tallyfold.session import materialize

FATALITY_COLUMN = "deceased_percentage_over_confirmed"
SUMMARY_MEASURES = (*(f"{name}_sum" for name in SUMMED_COUNT_COLUMNS), FATALITY_COLUMN)


def sum_counts_by_key(facts: DataFrame) -> DataFrame:
    """Sum the cleaned counts per location key.

    A total that overflows 64 bits becomes null here, so only summaries that include its key fail.
    """
    return facts.groupBy("location_key").agg(
        *[F.try_sum(clean_count(name)).alias(name) for name in SUMMED_COUNT_COLUMNS]
    )


def check_overflow(totals: DataFrame, measures: Iterable[str]) -> DataFrame:
    """Fail the job if any total overflowed 64 bits. Apply this after filtering to the output rows."""
    return totals.withColumns(
        {name: fail_on_overflow(F.col(name), name) for name in measures}
    )


def with_fatality(totals: DataFrame) -> DataFrame:
    """Add the ratio of total deaths to total confirmed cases, as a fraction that may exceed 1."""
    return totals.withColumn(
        FATALITY_COLUMN, exact_ratio("new_deceased_sum", "new_confirmed_sum")
    )


def count_index_duplicates(locations: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Count the index rows for each location. A location's facts are counted once per index row."""
    return (
        locations.filter("aggregate_level IS NOT NULL")
        .groupBy(*columns)
        .agg(F.count("*").alias("copies"))
    )


def summarize(totals: DataFrame, locations: DataFrame) -> DataFrame:
    """Summarize `locations` at all levels from the output of `sum_counts_by_key`.

    Locations with no confirmed cases are excluded, even if they report deaths or tests.
    """
    sums = [
        fail_on_overflow(F.try_multiply(name, "copies"), f"{name}_sum").alias(
            f"{name}_sum"
        )
        for name in SUMMED_COUNT_COLUMNS
    ]
    joined = totals.join(
        count_index_duplicates(
            locations.withColumns(mask_names_below_level()), LOCATION_COLUMNS
        ),
        "location_key",
    )
    return with_fatality(
        joined.select(*LOCATION_COLUMNS, *sums).filter("new_confirmed_sum > 0")
    )


def build_all_summaries(facts: DataFrame, index: DataFrame) -> DataFrame:
    """Build the summaries of all three levels as one DataFrame, in a single pass over the facts."""
    return summarize(sum_counts_by_key(facts), classify_locations(index))


def summarize_locations(facts: DataFrame, locations: DataFrame) -> DataFrame:
    """Summarize a subset of locations. If the subset is small, the facts are prefiltered before cleaning."""
    return summarize(
        sum_counts_by_key(prefilter(facts, locations.select("location_key"))), locations
    )


def build_level_summary(
    facts: DataFrame, index: DataFrame, level: str, **name_filters: str | None
) -> DataFrame:
    """Build the summary for one level with that level's columns, optionally filtered by name."""
    locations = filter_by_level(classify_locations(index), level, **name_filters)
    # Most facts are county-level, so prefiltering on all counties would save nothing.
    is_selective = level != "county" or any(name_filters.values())
    summaries = (
        summarize_locations(facts, locations)
        if is_selective
        else summarize(sum_counts_by_key(facts), locations)
    )
    return summaries.select(
        "location_key", *get_level_name_columns(level), *SUMMARY_MEASURES
    )


def build_ranked_lists(
    facts: DataFrame, index: DataFrame, measure: str, country_name: str, state: str
) -> DataFrame:
    """Rank all countries, one country's states and one state's counties, each by `measure` descending."""
    all_locations = classify_locations(index)
    locations = union_by_name(
        [
            filter_by_level(all_locations, "country"),
            filter_by_level(all_locations, "state", country_name=country_name),
            filter_by_level(
                all_locations, "county", country_name=country_name, state=state
            ),
        ]
    )
    ranked = add_rank(
        summarize_locations(facts, locations),
        ["aggregate_level"],
        [-F.col(measure)],
        "list_position",
    )
    return sort_by_list_position(ranked).select(
        "aggregate_level",
        "list_position",
        "location_key",
        *NAME_COLUMNS,
        *SUMMARY_MEASURES,
    )


def sum_counts_by_key_and_month(
    facts: DataFrame, locations: DataFrame | None = None
) -> DataFrame:
    """Sum confirmed cases and deaths per location key and `month_start`, then join to `locations` if given.

    A total that overflows 64 bits fails the job only if its key is in the output.
    """
    measures = ("new_confirmed", "new_deceased")
    by_month = filter_valid_dates(facts).groupBy(
        "location_key", month_start("date").alias("month_start")
    )
    monthly_totals = by_month.agg(*[F.try_sum(name).alias(name) for name in measures])
    return check_overflow(
        (
            monthly_totals
            if locations is None
            else monthly_totals.join(locations, "location_key")
        ),
        measures,
    )


def monthly_totals(facts: DataFrame, index: DataFrame, country_name: str) -> DataFrame:
    """Sum one country's country-level cases and deaths per calendar month, for each stored spelling of its name."""
    locations = filter_by_level(
        classify_locations(index), "country", country_name=country_name
    )
    country_facts = filter_reportable_after_join(
        prefilter(facts, locations.select("location_key"))
    )
    date_columns = date_parts("month_start")
    return (
        sum_counts_by_key_and_month(
            country_facts,
            count_index_duplicates(locations, ["location_key", "country_name"]),
        )
        .withColumns(date_columns)
        .groupBy("country_name", *date_columns)
        .agg(
            F.expr("sum(new_confirmed * copies)").alias("sum_new_confirmed"),
            F.expr("sum(new_deceased * copies)").alias("sum_new_deceased"),
        )
        .orderBy("year", "month_number", "country_name")
    )


def get_top_counties(county_summary: DataFrame, max_rank: int = 3) -> DataFrame:
    """Return each state's top counties by confirmed cases, with their share of the total across its counties."""
    state_keys = {"_country": name_key("country_name"), "_state": name_key("state")}
    columns = ("location_key", *NAME_COLUMNS, "new_confirmed_sum")
    counties = materialize(county_summary.select(*columns).withColumns(state_keys))
    state_totals = counties.groupBy(*state_keys).agg(
        F.sum(F.col("new_confirmed_sum").cast("decimal(20,0)")).alias("_total")
    )
    top_counties = filter_top_ranks(
        counties, list(state_keys), "new_confirmed_sum", max_rank, "county_rank"
    )
    return lookup(top_counties, state_totals, list(state_keys)).select(
        *columns,
        "county_rank",
        exact_ratio("new_confirmed_sum", "_total").alias("share_of_state"),
    )
