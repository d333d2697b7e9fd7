"""The location dimension: levels, names, coordinates and demographics."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyfold.functions.numbers import exact_ratio
from tallyfold.functions.text import name_key
from tallyfold.operators.joins import KeyJoin, lookup
from tallyfold.operators.ranking import add_rank
from tallyfold.operators.relational import (
    clean_counts,
    filter_all_positive,
    filter_optional,
)
from tallyfold.sources.schemas import EXTRACT_COLUMNS, POPULATION_COLUMNS, SENIOR_BANDS
from tallyfold.sources.tables import Tables

NAME_COLUMNS = ("country_name", "state", "county")
LEVEL_NAME_COLUMNS = {
    "country": NAME_COLUMNS[:1],
    "state": NAME_COLUMNS[:2],
    "county": NAME_COLUMNS,
}
LEVELS = tuple(LEVEL_NAME_COLUMNS)
LOCATION_COLUMNS = ("aggregate_level", "location_key", *NAME_COLUMNS)
SENIOR_COLUMNS = ("population_senior", "population_senior_percentage")


def get_level_name_columns(level: str) -> tuple[str, ...]:
    """Return the name columns for `level`. Raise `ValueError` if the level is unknown."""
    if level not in LEVEL_NAME_COLUMNS:
        raise ValueError(
            f"The level must be one of {', '.join(LEVELS)}, not {level!r}."
        )
    return LEVEL_NAME_COLUMNS[level]


def classify_level(state_column: str, county_column: str) -> Column:
    """Derive a location's level from which of its region columns are populated.

    The county is ignored if the state is blank. Otherwise, a null in either column yields a null level.
    """
    has_state, has_county = (
        (F.rtrim(name) != "").cast("int") for name in (state_column, county_column)
    )
    depth = F.when(has_state == 0, 0).otherwise(has_state + has_county)
    return F.get(F.lit(list(LEVELS)), depth)


def classify_locations(index: DataFrame) -> DataFrame:
    """Return the level, key and names of each index row. `state` is a code and `county` is a name."""
    return index.select(
        classify_level("subregion1_code", "subregion2_name").alias("aggregate_level"),
        "location_key",
        "country_name",
        F.col("subregion1_code").alias("state"),
        F.col("subregion2_name").alias("county"),
    )


def mask_names_below_level() -> dict[str, Column]:
    """Return name column expressions that set names more granular than the row's level to null."""
    return {
        "country_name": F.col("country_name"),
        "state": F.expr("if(aggregate_level <> 'country', state, NULL)"),
        "county": F.expr("if(aggregate_level = 'county', county, NULL)"),
    }


def filter_by_level(df: DataFrame, level: str, **names: str | None) -> DataFrame:
    """Filter to rows at `level` that match `names`. Blank names and names below that level are ignored."""
    filters = {column: names.get(column) for column in get_level_name_columns(level)}
    return filter_optional(df.filter(F.col("aggregate_level") == level), **filters)


def clean_demographics(demographics: DataFrame) -> DataFrame:
    """Clean the counts, keep rows with a positive population and senior bands, and add the senior total and share."""
    cleaned = clean_counts(
        demographics.select("location_key", *POPULATION_COLUMNS), POPULATION_COLUMNS
    )
    return (
        filter_all_positive(cleaned, ("population", *SENIOR_BANDS))
        .withColumn("population_senior", F.expr(" + ".join(SENIOR_BANDS)))
        .withColumn(
            "population_senior_percentage",
            exact_ratio("population_senior", "population"),
        )
    )


def join_dimensions(
    index: DataFrame,
    geography: DataFrame,
    demographics: DataFrame,
    join_fn: KeyJoin = lookup,
) -> DataFrame:
    """Inner join the three tables on location key. Keys missing from any table are dropped; duplicates fan out."""
    # Two joins with the same strategy would share a shuffle, which would prevent splitting a heavily skewed key.
    return join_fn(index, geography, ["location_key"], "inner").join(
        demographics, "location_key"
    )


def build_location_profile(tables: Tables, join_fn: KeyJoin = lookup) -> DataFrame:
    """Return the level, names, coordinates and demographics of each location with rows in all three tables."""
    joined = join_dimensions(
        classify_locations(tables["location_index"]),
        tables["location_geography"].select(*EXTRACT_COLUMNS["location_geography"]),
        clean_demographics(tables["location_demographics"]),
        join_fn,
    )
    return joined.select(
        *LOCATION_COLUMNS, "latitude", "longitude", *POPULATION_COLUMNS, *SENIOR_COLUMNS
    )


def aggregate_profile_by_key(tables: Tables, *aggregates: Column) -> DataFrame:
    """Apply `aggregates` to the `clean_demographics` rows of each key in `build_location_profile`.

    Returns one row per key. Duplicate keys do not fan out, so this is suitable for maxima and ratios.
    """
    aggregated = (
        clean_demographics(tables["location_demographics"])
        .groupBy("location_key")
        .agg(*aggregates)
    )
    for name in ("location_index", "location_geography"):
        aggregated = aggregated.join(
            tables[name].select("location_key").distinct(), "location_key", "left_semi"
        )
    return aggregated


def sort_by_list_position(ranked_df: DataFrame) -> DataFrame:
    """Sort by level (country, state, county), then by `list_position` and location key."""
    level_order = F.array_position(F.lit(list(LEVELS)), F.col("aggregate_level"))
    return ranked_df.orderBy(level_order, "list_position", "location_key")


def build_profile_lists(profile: DataFrame) -> DataFrame:
    """Rank locations by name within each level. Locations with the same names share a `list_position`."""
    sort_keys = [name_key(name) for name in mask_names_below_level().values()]
    valid_profile = profile.filter("aggregate_level IS NOT NULL")
    return sort_by_list_position(
        add_rank(valid_profile, ["aggregate_level"], sort_keys, "list_position")
    )
