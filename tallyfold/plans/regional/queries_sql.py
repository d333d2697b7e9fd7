"""Reference DuckDB SQL for each regional query, written against views of the input tables.

The tests compare the Spark jobs with these queries, which use none of the jobs' optimizations.
"""

from tallyfold.plans.regional.queries import COUNTRY, COUNTY, STATE
from tallyfold.sources.schemas import COUNT_COLUMNS, POPULATION_COLUMNS, SENIOR_BANDS


def cleaned(text: str) -> str:
    return f"coalesce(CASE WHEN regexp_full_match({text}, '[0-9]+') THEN TRY_CAST({text} AS BIGINT) END, 0)"


def parse_integer_sql(text: str) -> str:
    return f"CASE WHEN regexp_full_match({text}, ' *[+-]?[0-9]+ *') THEN TRY_CAST({text} AS BIGINT) END"


def blank(text: str) -> str:
    return f"coalesce(regexp_full_match({text}, ' *'), true)"


def ratio_sql(numerator: str, denominator: str, precision: int = 18) -> str:
    """Return SQL for a ratio rounded half up to four decimal places.

    Uses integer arithmetic because DuckDB divides decimals as doubles.
    """
    scaled_ratio = f"(CAST({numerator} AS HUGEINT) * 20000 + {denominator}) // (CAST({denominator} AS HUGEINT) * 2)"
    return f"CAST(CAST({scaled_ratio} AS DECIMAL(33, 0)) * 0.0001 AS DECIMAL({precision}, 4))"


def total(value: str) -> str:
    return f"CAST(sum({value}) AS BIGINT)"


def normalize_name_sql(name: str) -> str:
    return f"lower(rtrim({name}, ' '))"


def name_matches_sql(column: str, name: str) -> str:
    return f"{normalize_name_sql(column)} = '{name.lower()}'"


REPORT_DATE = """CASE WHEN regexp_full_match(report_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND report_date >= '0001'
                      THEN TRY_CAST(report_date AS DATE) END"""
MONTH_START = "CAST(date_trunc('month', date) AS DATE)"
CLEANED_COUNTS = ", ".join(
    f"{cleaned('e.' + name)} AS {name}" for name in COUNT_COLUMNS
)
IS_EMPTY = " AND ".join(f"{cleaned('e.' + name)} = 0" for name in COUNT_COLUMNS)
IS_POSITIVE = " OR ".join(
    f"coalesce({parse_integer_sql('e.' + name)}, 0) > 0"
    for name in ("new_confirmed", "new_deceased", "new_tested")
)
IN_COUNTRY = name_matches_sql("country_name", COUNTRY)
IN_STATE = f"{IN_COUNTRY} AND {name_matches_sql('state', STATE)}"
NUMERIC_CELLS = " UNION ALL ".join(
    f"SELECT '{table}' AS table_name, '{column}' AS column_name, {column} AS raw_text FROM {table}"
    for table, columns in (
        ("epidemiology", COUNT_COLUMNS),
        ("location_demographics", POPULATION_COLUMNS),
    )
    for column in columns
)

PLACES = f"""
SELECT CASE WHEN subregion1_code IS NULL THEN NULL
            WHEN {blank("subregion1_code")} THEN 'country'
            WHEN subregion2_name IS NULL THEN NULL
            WHEN {blank("subregion2_name")} THEN 'state'
            ELSE 'county' END AS aggregate_level,
       location_key, country_name, subregion1_code AS state, subregion2_name AS county
FROM location_index"""

DATED_FACTS = f"""
SELECT location_key, {REPORT_DATE} AS date, reporter, {CLEANED_COUNTS}, loaded_at
FROM epidemiology e WHERE {REPORT_DATE} IS NOT NULL"""

EMPTY_FACT_ROWS = f"SELECT * FROM epidemiology e WHERE {IS_EMPTY}"

PURGE_EMPTY_FACTS = f"SELECT * FROM epidemiology e WHERE NOT ({IS_EMPTY})"

FACT_QUARANTINE = f"""
SELECT * FROM (
    SELECT *, {REPORT_DATE} IS NULL AS bad_date,
           {" OR ".join(f"(NOT {blank(name)} AND {parse_integer_sql(name)} IS NULL)" for name in COUNT_COLUMNS)} AS bad_count,
           location_key NOT IN (SELECT location_key FROM location_index) AS unknown_location
    FROM epidemiology)
WHERE bad_date OR bad_count OR unknown_location"""

KEYED_STORE_JOIN = """
SELECT location_key, count(*) AS joined_rows, min(loaded_at) AS first_loaded_at, max(loaded_at) AS last_loaded_at
FROM epidemiology JOIN location_index USING (location_key) JOIN location_geography USING (location_key)
     JOIN location_demographics USING (location_key)
GROUP BY location_key"""

LATEST_FACT_UPSERT = f"""
SELECT * FROM ({DATED_FACTS})
QUALIFY row_number() OVER (
    PARTITION BY location_key, date, reporter
    ORDER BY loaded_at DESC, new_confirmed DESC, new_deceased DESC, new_recovered DESC, new_tested DESC) = 1"""

LOCATION_PROFILE = f"""
SELECT *, {" + ".join(SENIOR_BANDS)} AS population_senior,
       {ratio_sql(" + ".join(SENIOR_BANDS), "population")} AS population_senior_percentage
FROM (SELECT p.*, latitude, longitude,
             {", ".join(f"{cleaned('d.' + name)} AS {name}" for name in POPULATION_COLUMNS)}
      FROM ({PLACES}) p JOIN location_geography USING (location_key)
           JOIN location_demographics d USING (location_key))
WHERE least(population, {", ".join(SENIOR_BANDS)}) > 0"""

PROFILE_BY_LEVEL = f"""
WITH profile AS ({LOCATION_PROFILE})
SELECT *, rank() OVER (ORDER BY {normalize_name_sql("country_name")} NULLS FIRST) AS list_position
FROM profile WHERE aggregate_level = 'country'
UNION ALL
SELECT *, rank() OVER (ORDER BY {normalize_name_sql("country_name")} NULLS FIRST, {normalize_name_sql("state")})
FROM profile WHERE aggregate_level = 'state'
UNION ALL
SELECT *, rank() OVER (ORDER BY {normalize_name_sql("country_name")} NULLS FIRST, {normalize_name_sql("state")}, {normalize_name_sql("county")})
FROM profile WHERE aggregate_level = 'county'"""

DAILY_FACTS = f"""
SELECT aggregate_level, location_key, {REPORT_DATE} AS date, country_name, state, county, {CLEANED_COUNTS}
FROM epidemiology e JOIN ({PLACES}) USING (location_key)
WHERE NOT ({IS_EMPTY}) AND ({IS_POSITIVE})"""


def _summary_sql(level: str, name_columns: str) -> str:
    return f"""
SELECT location_key, {name_columns}, {total("new_confirmed")} AS new_confirmed_sum,
       {total("new_deceased")} AS new_deceased_sum, {total("new_tested")} AS new_tested_sum,
       {ratio_sql("sum(new_deceased)", "sum(new_confirmed)")} AS deceased_percentage_over_confirmed
FROM ({DAILY_FACTS}) WHERE aggregate_level = '{level}'
GROUP BY location_key, {name_columns} HAVING sum(new_confirmed) > 0"""


def _report_sql(summary_query: str) -> str:
    return f"""
SELECT s.* EXCLUDE (new_tested_sum), latitude, longitude, population, population_senior,
       population_senior_percentage
FROM ({summary_query}) s JOIN ({LOCATION_PROFILE}) USING (location_key)"""


def _union_levels_sql(country: str, state: str, county: str) -> str:
    return f"""
SELECT 'county' AS aggregate_level, * FROM ({county})
UNION ALL BY NAME SELECT 'state' AS aggregate_level, * FROM ({state})
UNION ALL BY NAME SELECT 'country' AS aggregate_level, * FROM ({country})"""


SUMMARY_COUNTRY = _summary_sql("country", "country_name")
SUMMARY_STATE = _summary_sql("state", "country_name, state")
SUMMARY_COUNTY = _summary_sql("county", "country_name, state, county")
ALL_SUMMARIES = _union_levels_sql(SUMMARY_COUNTRY, SUMMARY_STATE, SUMMARY_COUNTY)
INCREMENTAL_SUMMARY_REFRESH = ALL_SUMMARIES

REPORT_COUNTRY = _report_sql(SUMMARY_COUNTRY)
REPORT_STATE = _report_sql(SUMMARY_STATE)
REPORT_COUNTY = _report_sql(SUMMARY_COUNTY)
ALL_REPORTS = _union_levels_sql(REPORT_COUNTRY, REPORT_STATE, REPORT_COUNTY)


def _rank_sql(measure: str) -> str:
    return f"""
SELECT aggregate_level, rank() OVER (PARTITION BY aggregate_level ORDER BY {measure} DESC) AS list_position,
       * EXCLUDE (aggregate_level)
FROM ({ALL_SUMMARIES})
WHERE CASE aggregate_level WHEN 'country' THEN true WHEN 'state' THEN {IN_COUNTRY} ELSE {IN_STATE} END"""


RANK_BY_CONFIRMED = _rank_sql("new_confirmed_sum")
RANK_BY_FATALITY = _rank_sql("deceased_percentage_over_confirmed")

TOP_COUNTIES_PER_STATE = f"""
SELECT location_key, country_name, state, county, new_confirmed_sum, county_rank,
       {ratio_sql("new_confirmed_sum", "state_total")} AS share_of_state
FROM (SELECT *, CAST(rank() OVER (one_state ORDER BY new_confirmed_sum DESC) AS INTEGER) AS county_rank,
             sum(new_confirmed_sum) OVER one_state AS state_total
      FROM ({SUMMARY_COUNTY})
      WINDOW one_state AS (PARTITION BY {normalize_name_sql("country_name")}, {normalize_name_sql("state")}))
WHERE county_rank <= 3"""

REGIONAL_REPORT_CALLS = f"""
WITH reports AS ({ALL_REPORTS})
SELECT * EXCLUDE (aggregate_level) FROM (
    SELECT 1 AS call_number, * FROM reports WHERE aggregate_level = 'country'
    UNION ALL SELECT 2, * FROM reports WHERE aggregate_level = 'country' AND {IN_COUNTRY}
    UNION ALL SELECT 3, * FROM reports WHERE aggregate_level = 'state' AND {IN_COUNTRY}
    UNION ALL SELECT 4, * FROM reports WHERE aggregate_level = 'state' AND {IN_STATE}
    UNION ALL SELECT 5, * FROM reports WHERE aggregate_level = 'county' AND {IN_STATE}
    UNION ALL SELECT 6, * FROM reports
              WHERE aggregate_level = 'county' AND {IN_STATE} AND {name_matches_sql("county", COUNTY)})"""

REGIONAL_REPORT_STORE = f"""
SELECT call_number,
       rank() OVER (PARTITION BY call_number
                    ORDER BY if(call_number > 2, lower(rtrim(country_name, ' ')), NULL) NULLS FIRST,
                             if(call_number IN (5, 6, 8), lower(rtrim(state, ' ')), NULL) NULLS FIRST,
                             new_confirmed_sum DESC, location_key) AS list_position,
       * EXCLUDE (call_number)
FROM (SELECT * FROM ({REGIONAL_REPORT_CALLS})
      UNION ALL SELECT if(aggregate_level = 'state', 7, 8), * EXCLUDE (aggregate_level)
                FROM ({ALL_REPORTS}) WHERE aggregate_level <> 'country')"""

STATE_DAILY_EXTRACT = (
    f"SELECT * FROM ({DAILY_FACTS}) WHERE aggregate_level = 'state' AND {IN_COUNTRY}"
)

MONTHLY_TOTALS = f"""
SELECT country_name, CAST(year(date) AS INTEGER) AS year, CAST(month(date) AS INTEGER) AS month_number,
       monthname(date) AS month_name,
       {total("new_confirmed")} AS sum_new_confirmed, {total("new_deceased")} AS sum_new_deceased
FROM ({DAILY_FACTS}) WHERE aggregate_level = 'country' AND {IN_COUNTRY} AND date IS NOT NULL
GROUP BY ALL"""

STATE_FATALITY = f"SELECT * FROM ({SUMMARY_STATE}) WHERE {IN_COUNTRY}"

REPORT_EXPORT = f"""
WITH reports AS ({ALL_REPORTS})
SELECT 'parquet' AS file_format, * FROM reports
UNION ALL
SELECT 'csv', * REPLACE (coalesce(country_name, '') AS country_name, coalesce(latitude, '') AS latitude,
                         coalesce(longitude, '') AS longitude)
FROM reports"""

FATALITY_BY_SENIOR_SHARE = f"""
SELECT aggregate_level, CAST(floor(population_senior_percentage * 20) * 0.05 AS DECIMAL(18, 4)) AS band_start,
       count(*) AS report_rows, {total("r.population")} AS population,
       {total("r.new_confirmed_sum")} AS new_confirmed_sum, {total("r.new_deceased_sum")} AS new_deceased_sum,
       {ratio_sql("sum(r.new_deceased_sum)", "sum(r.new_confirmed_sum)")} AS deceased_percentage_over_confirmed
FROM ({ALL_REPORTS}) r GROUP BY 1, 2"""

SQL_NAMED_VIEWS = " UNION ALL ".join(
    f"""
SELECT '{name}' AS view_name, count(*) AS row_count, count(DISTINCT location_key) AS location_count FROM ({query})"""
    for name, query in {
        "location_profile": LOCATION_PROFILE,
        "daily_facts": DAILY_FACTS,
        "summary_country": SUMMARY_COUNTRY,
        "summary_state": SUMMARY_STATE,
        "summary_county": SUMMARY_COUNTY,
    }.items()
)

SQL_CLEAN_COUNT = f"""
SELECT raw_text, count(*) AS cells, {cleaned("raw_text")} AS cleaned FROM ({NUMERIC_CELLS}) GROUP BY raw_text"""

SQL_REPORT_CALLS = f"""
SELECT * FROM ({ALL_REPORTS})
WHERE CASE aggregate_level WHEN 'country' THEN true WHEN 'state' THEN {name_matches_sql("state", STATE)}
                           ELSE {name_matches_sql("county", COUNTY)} END"""

COUNT_CELL_AUDIT = f"""
SELECT table_name, column_name,
       count(*) FILTER (kind = 'blank') AS blank_cells, count(*) FILTER (kind = 'digit') AS digit_cells,
       count(*) FILTER (kind = 'oversized') AS oversized_cells,
       count(*) FILTER (kind = 'signed') AS signed_or_padded_cells, count(*) FILTER (kind IS NULL) AS other_cells
FROM (SELECT *, CASE WHEN {blank("raw_text")} THEN 'blank'
                     WHEN regexp_full_match(raw_text, '[0-9]+')
                     THEN if(TRY_CAST(raw_text AS BIGINT) IS NULL, 'oversized', 'digit')
                     WHEN {parse_integer_sql("raw_text")} IS NOT NULL THEN 'signed' END AS kind
      FROM ({NUMERIC_CELLS}))
GROUP BY ALL"""

NET_VERSUS_CLEANED_TOTALS = f"""
SELECT location_key,
       {total(cleaned("new_confirmed"))} AS cleaned_confirmed,
       coalesce({total(parse_integer_sql("new_confirmed"))}, 0) AS net_confirmed,
       {total(cleaned("new_deceased"))} AS cleaned_deceased,
       coalesce({total(parse_integer_sql("new_deceased"))}, 0) AS net_deceased,
       count(*) FILTER ({parse_integer_sql("new_confirmed")} < 0 OR {parse_integer_sql("new_deceased")} < 0) AS correction_rows
FROM epidemiology GROUP BY location_key"""

FACT_ROW_FATES = f"""
SELECT CAST(loaded_at AS DATE) AS load_date,
       CASE WHEN {IS_EMPTY} THEN 'purged'
            WHEN NOT ({IS_POSITIVE}) THEN 'not_positive'
            WHEN location_key NOT IN (SELECT location_key FROM location_index) THEN 'unknown_location'
            ELSE 'kept' END AS fate,
       count(*) AS row_count, {total(cleaned("new_confirmed"))} AS confirmed,
       {total(cleaned("new_recovered"))} AS recovered
FROM epidemiology e GROUP BY 1, 2"""

LOCATION_KEY_AUDIT = f"""
SELECT location_key, count(*) FILTER (origin = 1) AS index_rows, count(*) FILTER (origin = 2) AS geography_rows,
       count(*) FILTER (origin = 3) AS demographics_rows, count(*) FILTER (origin = 4) AS fact_rows,
       count(*) FILTER (origin = 5) AS profile_rows
FROM (SELECT 1 AS origin, location_key FROM location_index
      UNION ALL SELECT 2, location_key FROM location_geography
      UNION ALL SELECT 3, location_key FROM location_demographics
      UNION ALL SELECT 4, location_key FROM epidemiology
      UNION ALL SELECT 5, location_key FROM ({LOCATION_PROFILE}))
GROUP BY location_key HAVING profile_rows <> 1"""

LEVEL_RECONCILIATION = f"""
SELECT *, country_confirmed - state_confirmed AS state_gap, country_confirmed - county_confirmed AS county_gap
FROM (SELECT {normalize_name_sql("country_name")} AS country, {MONTH_START} AS month_start,
             {total("if(aggregate_level = 'country', new_confirmed, NULL)")} AS country_confirmed,
             {total("if(aggregate_level = 'state', new_confirmed, NULL)")} AS state_confirmed,
             {total("if(aggregate_level = 'county', new_confirmed, NULL)")} AS county_confirmed
      FROM ({DAILY_FACTS})
      WHERE aggregate_level IS NOT NULL AND country_name IS NOT NULL AND date IS NOT NULL
      GROUP BY 1, 2)"""

REPORT_RESTATEMENT = f"""
SELECT location_key, {MONTH_START} AS month_start, count(*) FILTER (late) AS late_rows,
       {total("if(late, 0, new_confirmed)")} AS first_confirmed, {total("new_confirmed")} AS final_confirmed,
       max(loaded_at) AS last_loaded_at
FROM (SELECT *, loaded_at >= {MONTH_START} + INTERVAL 1 MONTH + INTERVAL 2 DAY AS late FROM ({DATED_FACTS}))
GROUP BY 1, 2 HAVING late_rows > 0"""

LEVELLED_MONTHS = f"""
SELECT *, {MONTH_START} AS month_start FROM ({DAILY_FACTS}) WHERE aggregate_level IS NOT NULL AND date IS NOT NULL"""

MONTHLY_AVERAGE_CASES = f"""
SELECT aggregate_level, location_key, month_start, CAST(count(DISTINCT date) AS INTEGER) AS days_reported,
       {total("new_confirmed")} AS sum_new_confirmed,
       {ratio_sql("sum(new_confirmed)", "count(DISTINCT date)")} AS average_new_confirmed
FROM ({LEVELLED_MONTHS}) GROUP BY 1, 2, 3"""

MONTHLY_INCIDENCE = f"""
SELECT location_key, {MONTH_START} AS month_start, population,
       {total("new_confirmed")} AS confirmed, {total("new_deceased")} AS deceased,
       {ratio_sql("sum(new_confirmed) * 100000", "population", 29)} AS confirmed_per_100k,
       {ratio_sql("sum(new_deceased) * 100000", "population", 29)} AS deceased_per_100k
FROM ({DATED_FACTS})
     JOIN (SELECT location_key, max(population) AS population FROM ({LOCATION_PROFILE}) GROUP BY 1)
     USING (location_key)
GROUP BY 1, 2, 3"""

ROLLING_CASE_TREND = f"""
SELECT *, CAST(sum(confirmed) OVER (days RANGE INTERVAL 6 DAY PRECEDING) AS BIGINT) AS confirmed_7_days,
       CAST(sum(confirmed) OVER days AS BIGINT) AS confirmed_to_date
FROM (SELECT location_key, date, {total("new_confirmed")} AS confirmed FROM ({DATED_FACTS}) GROUP BY 1, 2)
WINDOW days AS (PARTITION BY location_key ORDER BY date)"""

REPORTING_GAPS = f"""
SELECT location_key, date + 1 AS gap_start, next_date - 1 AS gap_end,
       CAST(next_date - date - 1 AS INTEGER) AS missing_days
FROM (SELECT *, lead(date) OVER (PARTITION BY location_key ORDER BY date) AS next_date FROM ({DATED_FACTS}))
WHERE next_date - date > 7"""

APPROX_HEAVY_LOCATIONS = f"""
SELECT aggregate_level, month_start, location_key, cases / level_cases AS estimated_share
FROM (SELECT aggregate_level, month_start, location_key, sum(new_confirmed) AS cases,
             sum(sum(new_confirmed)) OVER (PARTITION BY aggregate_level, month_start) AS level_cases
      FROM ({LEVELLED_MONTHS}) GROUP BY 1, 2, 3)
WHERE level_cases > 0 AND cases * 100 >= level_cases"""
