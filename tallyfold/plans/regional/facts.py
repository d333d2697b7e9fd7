"""Transform raw string-typed submissions into typed daily counts."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyfold.functions.dates import parse_date
from tallyfold.functions.numbers import clean_count, signed_count
from tallyfold.operators.joins import broadcast_if_small, lookup
from tallyfold.operators.relational import all_of, any_of, clean_counts, delete_where
from tallyfold.plans.regional.locations import (
    NAME_COLUMNS,
    filter_by_level,
    classify_locations,
)
from tallyfold.sources.schemas import COUNT_COLUMNS

# Recoveries are passed through, but do not make a row reportable and are not summed in reports.
SUMMED_COUNT_COLUMNS = ("new_confirmed", "new_deceased", "new_tested")
_DAILY_COLUMNS = (
    "aggregate_level",
    "location_key",
    "date",
    *NAME_COLUMNS,
    *COUNT_COLUMNS,
)


def is_empty() -> Column:
    """Check whether all four counts of a raw fact are 0 after cleaning."""
    return all_of(clean_count(name) == 0 for name in COUNT_COLUMNS)


def has_positive_count() -> Column:
    """Check whether a raw fact reports cases, deaths or tests. Parses the raw string, so '+5' is positive."""
    return any_of(signed_count(name) > 0 for name in SUMMED_COUNT_COLUMNS)


def drop_empty_facts(facts: DataFrame) -> DataFrame:
    """Drop raw facts whose counts are all 0 after cleaning."""
    return delete_where(facts, is_empty())


def filter_valid_dates(facts: DataFrame) -> DataFrame:
    """Return the facts with a valid `report_date`, adding the parsed `date` and cleaning the counts."""
    # Catalyst would inline a plain expression into the filter and push it below any join. The generator
    # blocks predicate pushdown, so each date is parsed once, and only for rows that reach this step.
    with_date = facts.withColumn("date", F.explode(F.array(parse_date("report_date"))))
    return clean_counts(with_date.filter("date IS NOT NULL"), COUNT_COLUMNS)


def filter_reportable(facts: DataFrame) -> DataFrame:
    """Return the raw facts used in reports: non-empty rows with a positive case, death or test count."""
    return drop_empty_facts(facts).filter(has_positive_count())


def filter_reportable_after_join(joined_facts: DataFrame) -> DataFrame:
    """Filter like `filter_reportable`, using a generator to block pushdown so only joined rows are parsed."""
    flagged_facts = joined_facts.withColumn(
        "_reportable", F.explode(F.array(~is_empty() & has_positive_count()))
    )
    return flagged_facts.filter("_reportable").drop("_reportable")


def join_locations(facts: DataFrame, locations: DataFrame) -> DataFrame:
    """Cast the reportable facts and inner join them to `locations`. `facts` may be a streaming DataFrame."""
    counts = _cast_fact_columns(filter_reportable(facts)).select(
        "location_key", "date", *COUNT_COLUMNS
    )
    return lookup(counts, locations, ["location_key"], "inner").select(*_DAILY_COLUMNS)


def _cast_fact_columns(facts: DataFrame) -> DataFrame:
    return clean_counts(facts, COUNT_COLUMNS).withColumn(
        "date", parse_date("report_date")
    )


def daily_facts(facts: DataFrame, index: DataFrame) -> DataFrame:
    """Build typed daily counts with level and names. Unmatched keys are dropped; duplicate index keys fan out."""
    return join_locations(facts, classify_locations(index))


def state_daily_extract(
    facts: DataFrame, index: DataFrame, country_name: str
) -> DataFrame:
    """Build the state-level daily facts for one country."""
    states = broadcast_if_small(
        filter_by_level(classify_locations(index), "state", country_name=country_name)
    )
    state_facts = lookup(
        facts.select("location_key", "report_date", *COUNT_COLUMNS),
        states,
        ["location_key"],
        "inner",
    )
    return _cast_fact_columns(filter_reportable_after_join(state_facts)).select(
        *_DAILY_COLUMNS
    )
