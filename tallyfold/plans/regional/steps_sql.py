"""Reference DuckDB SQL for each intermediate result of regional reporting, used by the tests."""

from collections.abc import Callable, Sequence

from tallyfold.plans.regional.queries import STATE
from tallyfold.plans.regional.queries_sql import (
    ALL_REPORTS,
    ALL_SUMMARIES,
    DATED_FACTS,
    IN_STATE,
    IS_POSITIVE,
    PLACES,
    REPORT_DATE,
    blank,
    cleaned,
    parse_integer_sql,
    name_matches_sql,
    ratio_sql,
    total,
)
from tallyfold.sources.schemas import COUNT_COLUMNS, POPULATION_COLUMNS, SENIOR_BANDS


def _map_columns_sql(columns: Sequence[str], rule: Callable[[str], str]) -> str:
    return ", ".join(f"{rule(name)} AS {name}" for name in columns)


_SENIORS = " + ".join(SENIOR_BANDS)
_DATE_PARTS = """CAST(year(date) AS INTEGER) AS year, CAST(month(date) AS INTEGER) AS month_number,
                 monthname(date) AS month_name"""

INDEX_ROWS = "SELECT * FROM location_index"

PLACE_NAMES = """
SELECT location_key, country_name, subregion1_code AS state, subregion2_name AS county FROM location_index"""

PLACE_LEVELS = PLACES_BY_NAME = PLACES

PLACES_OF_STATE = f"SELECT * FROM ({PLACES}) WHERE {IN_STATE}"

PLACES_MATCHING = f"SELECT * FROM ({PLACES}) WHERE {name_matches_sql('state', STATE)}"

BLANK_HEAD_COUNTS = f"SELECT location_key, {_map_columns_sql(POPULATION_COLUMNS, blank)} FROM location_demographics"

GARBLED_HEAD_COUNTS = f"""
SELECT location_key, {_map_columns_sql(POPULATION_COLUMNS, "NOT regexp_full_match(coalesce({}, ''), '[0-9]*')".format)}
FROM location_demographics"""

CLEANED_HEAD_COUNTS = f"SELECT location_key, {_map_columns_sql(POPULATION_COLUMNS, cleaned)} FROM location_demographics"

USABLE_HEAD_COUNTS = f"""
SELECT * FROM ({CLEANED_HEAD_COUNTS}) WHERE least(population, {", ".join(SENIOR_BANDS)}) > 0"""

SENIOR_TOTALS = f"""
SELECT location_key, {", ".join(SENIOR_BANDS)}, {_SENIORS} AS population_senior FROM ({USABLE_HEAD_COUNTS})"""

SENIOR_SHARES = f"""
SELECT location_key, population, {_SENIORS} AS population_senior,
       {ratio_sql(_SENIORS, "population")} AS population_senior_percentage
FROM ({USABLE_HEAD_COUNTS})"""

RAW_LOCATIONS = """
SELECT * FROM location_index JOIN location_geography USING (location_key)
              JOIN location_demographics USING (location_key)"""

FACT_COUNT = "SELECT count(*) AS row_count FROM epidemiology"

FACT_DATES = (
    f"SELECT location_key, report_date, {REPORT_DATE} AS date FROM epidemiology"
)

FACT_CALENDAR = f"SELECT DISTINCT date, {_DATE_PARTS} FROM ({FACT_DATES})"

SIGNED_COUNTS = f"""
SELECT location_key, report_date, {_map_columns_sql(COUNT_COLUMNS, lambda name: f"if({blank(name)}, 0, {parse_integer_sql(name)})")}
FROM epidemiology"""

POSITIVE_FACTS = f"SELECT * FROM epidemiology e WHERE {IS_POSITIVE}"

INDEXED_FACTS = "SELECT * FROM epidemiology JOIN location_index USING (location_key)"

TOTALS_PER_KEY = f"""
SELECT location_key, {_map_columns_sql(("new_confirmed", "new_deceased", "new_tested"), lambda name: total(cleaned(name)))}
FROM epidemiology GROUP BY location_key"""

TOTALS_PER_MONTH = f"""
SELECT location_key, {_map_columns_sql(("new_confirmed", "new_deceased"), total)}, {_DATE_PARTS}
FROM ({DATED_FACTS}) GROUP BY ALL"""

PLACES_WITH_CASES = (
    f"SELECT * EXCLUDE (deceased_percentage_over_confirmed) FROM ({ALL_SUMMARIES})"
)

PLACES_BY_CASES = PLACES_BY_REGION_AND_CASES = PLACES_WITH_CASES

FATALITY_RATIOS = f"SELECT * EXCLUDE (new_tested_sum) FROM ({ALL_SUMMARIES})"

REPORT_ROWS = ALL_REPORTS
