"""Data quality audits for rows and values that cleaning and joins silently drop, change or duplicate."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyfold.functions.dates import month_start, parse_date
from tallyfold.functions.numbers import clean_count, integer_value, signed_count
from tallyfold.functions.text import is_blank, name_key
from tallyfold.operators.joins import anti_join, broadcast_if_small, flag_matches
from tallyfold.operators.relational import any_of, union_with_label
from tallyfold.plans.regional.facts import (
    filter_valid_dates,
    has_positive_count,
    is_empty,
    filter_reportable,
)
from tallyfold.plans.regional.locations import (
    LEVELS,
    clean_demographics,
    classify_locations,
)
from tallyfold.plans.regional.summaries import (
    count_index_duplicates,
    sum_counts_by_key_and_month,
)
from tallyfold.session import materialize
from tallyfold.sources.schemas import COUNT_COLUMNS
from tallyfold.sources.tables import Tables

QUALITY_FLAGS = ("bad_date", "bad_count", "unknown_location")


def with_unknown_location(facts: DataFrame, index: DataFrame) -> DataFrame:
    """Flag facts whose location key is missing from the index."""
    # Unmatched keys are usually few, regardless of index size. Finding them first, using only the key
    # column, avoids shuffling the fact table.
    unmatched_keys = materialize(
        anti_join(facts.select("location_key").distinct(), index.select("location_key"))
    )
    return flag_matches(facts, broadcast_if_small(unmatched_keys), "unknown_location")


def flag_invalid_facts(
    facts: DataFrame, index: DataFrame, strict: bool = False
) -> DataFrame:
    """Add the `QUALITY_FLAGS` columns to the raw facts. If `strict`, an unparseable date fails the job instead."""
    invalid_count_conditions = [
        ~is_blank(name) & integer_value(name).isNull() for name in COUNT_COLUMNS
    ]
    flags = {
        "bad_date": parse_date("report_date", strict).isNull(),
        "bad_count": any_of(invalid_count_conditions),
    }
    return with_unknown_location(facts.withColumns(flags), index)


def count_fact_outcomes(facts: DataFrame, index: DataFrame) -> DataFrame:
    """Count the facts that `daily_facts` keeps or drops, by load date and drop reason."""
    classified_facts = facts.select(
        "location_key",
        F.to_date("loaded_at").alias("load_date"),
        F.when(is_empty(), "purged")
        .when(~has_positive_count(), "not_positive")
        .alias("dropped"),
        clean_count("new_confirmed").alias("confirmed"),
        clean_count("new_recovered").alias("recovered"),
    )
    outcome = F.expr(
        "coalesce(dropped, if(unknown_location, 'unknown_location', 'kept'))"
    )
    return (
        with_unknown_location(classified_facts, index)
        .groupBy("load_date", outcome.alias("fate"))
        .agg(
            F.count("*").alias("row_count"),
            *[F.sum(name).alias(name) for name in ("confirmed", "recovered")],
        )
    )


def compare_net_and_cleaned_totals(facts: DataFrame) -> DataFrame:
    """Compare cleaned totals with net totals, which include negative corrections, per location key."""
    measures = {
        "cleaned_confirmed": clean_count("new_confirmed"),
        "net_confirmed": signed_count("new_confirmed"),
        "cleaned_deceased": clean_count("new_deceased"),
        "net_deceased": signed_count("new_deceased"),
    }
    return (
        facts.withColumns(measures)
        .groupBy("location_key")
        .agg(
            *[F.sum(name).alias(name) for name in measures],
            F.expr("count_if(net_confirmed < 0 OR net_deceased < 0)").alias(
                "correction_rows"
            ),
        )
    )


def audit_location_keys(tables: Tables) -> DataFrame:
    """Return the keys that do not have exactly one profile row, with their row count in each table."""
    tables_to_count = {
        "index_rows": tables["location_index"],
        "geography_rows": tables["location_geography"],
        "demographics_rows": tables["location_demographics"],
        "fact_rows": tables["epidemiology"],
        "usable_rows": clean_demographics(tables["location_demographics"]),
    }
    return (
        union_with_label(
            {
                name: table.select("location_key")
                for name, table in tables_to_count.items()
            },
            "origin",
        )
        .groupBy("location_key")
        .agg(
            *[
                F.expr(f"count_if(origin = '{name}')").alias(name)
                for name in tables_to_count
            ]
        )
        .withColumn("profile_rows", F.expr("index_rows * geography_rows * usable_rows"))
        .filter("profile_rows <> 1")
        .drop("usable_rows")
    )


def reconcile_levels(facts: DataFrame, index: DataFrame) -> DataFrame:
    """Sum cases at each level per country and month, with the state and county gaps to the country total."""
    locations = (
        classify_locations(index)
        .filter("country_name IS NOT NULL")
        .withColumn("country", name_key("country_name"))
    )
    level_sums = [
        F.expr(
            f"sum(new_confirmed * copies) FILTER (WHERE aggregate_level = '{level}') AS {level}_confirmed"
        )
        for level in LEVELS
    ]
    gaps = {
        f"{level}_gap": F.expr(f"country_confirmed - {level}_confirmed")
        for level in ("state", "county")
    }
    return (
        sum_counts_by_key_and_month(
            filter_reportable(facts),
            count_index_duplicates(
                locations, ["location_key", "aggregate_level", "country"]
            ),
        )
        .groupBy("country", "month_start")
        .agg(*level_sums)
        .withColumns(gaps)
    )


def find_restatements(facts: DataFrame, grace_days: int = 2) -> DataFrame:
    """Return the location-months with late-arriving rows, loaded more than `grace_days` after month end."""
    cutoff_date = F.date_add(F.last_day("date"), grace_days)
    return (
        filter_valid_dates(facts)
        .withColumns(
            {
                "month_start": month_start("date"),
                "late": F.to_date("loaded_at") > cutoff_date,
            }
        )
        .groupBy("location_key", "month_start")
        .agg(
            F.count_if("late").alias("late_rows"),
            F.expr("sum(if(late, 0, new_confirmed))").alias("first_confirmed"),
            F.sum("new_confirmed").alias("final_confirmed"),
            F.max("loaded_at").alias("last_loaded_at"),
        )
        .filter("late_rows > 0")
    )
