"""Time series metrics per location.

Facts are aggregated to at most one row per location and day before any window function runs, so window
partitions are bounded by the date range, regardless of how many rows a location reports.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyfold.functions.dates import month_start
from tallyfold.functions.numbers import exact_ratio, fail_on_overflow
from tallyfold.plans.regional.facts import filter_valid_dates, filter_reportable
from tallyfold.plans.regional.locations import (
    classify_locations,
    aggregate_profile_by_key,
)
from tallyfold.plans.regional.summaries import (
    count_index_duplicates,
    sum_counts_by_key_and_month,
)
from tallyfold.sources.tables import Tables


def compute_monthly_averages(facts: DataFrame, index: DataFrame) -> DataFrame:
    """Compute the average new cases per reporting day for each location and month."""
    # A bitmask with one bit per day of the month counts distinct days without a second shuffle.
    monthly_totals = (
        filter_valid_dates(filter_reportable(facts))
        .groupBy("location_key", month_start("date").alias("month_start"))
        .agg(
            F.expr("bit_count(bit_or(shiftleft(1L, day(date))))").alias(
                "days_reported"
            ),
            F.try_sum("new_confirmed").alias("confirmed"),
        )
    )
    return (
        monthly_totals.join(
            count_index_duplicates(
                classify_locations(index), ["aggregate_level", "location_key"]
            ),
            "location_key",
        )
        .withColumn(
            "sum_new_confirmed",
            fail_on_overflow(
                F.try_multiply("confirmed", "copies"), "sum_new_confirmed"
            ),
        )
        .select(
            "aggregate_level",
            "location_key",
            "month_start",
            "days_reported",
            "sum_new_confirmed",
        )
        .withColumn(
            "average_new_confirmed", exact_ratio("sum_new_confirmed", "days_reported")
        )
    )


def compute_monthly_incidence(tables: Tables) -> DataFrame:
    """Compute monthly cases and deaths per 100,000 inhabitants for every location with a profile."""
    populations = aggregate_profile_by_key(
        tables, F.max("population").alias("population")
    )
    rates = {
        f"{name}_per_100k": exact_ratio(name, "population", per=100_000, precision=29)
        for name in ("confirmed", "deceased")
    }
    return (
        sum_counts_by_key_and_month(tables["epidemiology"], populations)
        .withColumnsRenamed({"new_confirmed": "confirmed", "new_deceased": "deceased"})
        .select("location_key", "month_start", "population", "confirmed", "deceased")
        .withColumns(rates)
    )


def compute_rolling_trend(facts: DataFrame) -> DataFrame:
    """Compute each location's daily cases, rolling sum over seven calendar days, and cumulative total."""
    daily_totals = (
        filter_valid_dates(facts)
        .groupBy("location_key", "date")
        .agg(F.sum("new_confirmed").alias("confirmed"))
    )
    window = Window.partitionBy("location_key").orderBy("_day")
    return (
        daily_totals.withColumn("_day", F.unix_date("date"))
        .withColumns(
            {
                "confirmed_7_days": F.sum("confirmed").over(window.rangeBetween(-6, 0)),
                "confirmed_to_date": F.sum("confirmed").over(window),
            }
        )
        .drop("_day")
    )


def find_reporting_gaps(facts: DataFrame, min_days: int = 7) -> DataFrame:
    """Find gaps of at least `min_days` missing days between a location's consecutive reports."""
    # No such gap fits inside a bucket of min_days + 1 days, so only each bucket's first and last report matter.
    date_bucket = F.floor(F.unix_date("date") / (min_days + 1))
    previous_date = F.lag("last_day").over(
        Window.partitionBy("location_key").orderBy("first_day")
    )
    return (
        filter_valid_dates(facts)
        .groupBy("location_key", date_bucket)
        .agg(F.min("date").alias("first_day"), F.max("date").alias("last_day"))
        .withColumn("previous", previous_date)
        .selectExpr(
            "location_key",
            "date_add(previous, 1) AS gap_start",
            "date_sub(first_day, 1) AS gap_end",
            "datediff(first_day, previous) - 1 AS missing_days",
        )
        .filter(F.col("missing_days") >= min_days)
    )
