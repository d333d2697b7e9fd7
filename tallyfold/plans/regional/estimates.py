"""Approximate aggregations per level and month.

The groups are few and very large, so tasks shuffle fixed-size sketches or partial sums instead of raw rows.
"""

from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F

from tallyfold.functions.dates import month_start
from tallyfold.operators.relational import group_sum
from tallyfold.plans.regional.facts import filter_reportable
from tallyfold.plans.regional.locations import classify_locations
from tallyfold.plans.regional.summaries import (
    count_index_duplicates,
    sum_counts_by_key_and_month,
)

GROUP_KEYS = ("aggregate_level", "month_start")
QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}

# 2^15 HyperLogLog registers give distinct counts a standard error of 0.6%.
DISTINCT_SKETCH_BITS = 15
# A KLL sketch of this size has a normalized rank error below 0.1%.
QUANTILE_SKETCH_SIZE = 4096
# Prevents floating-point error from excluding a location that is exactly at the threshold.
SHARE_TOLERANCE = 1e-12


def _group_by_level_and_month(daily_facts: DataFrame) -> GroupedData:
    valid_facts = daily_facts.filter("aggregate_level IS NOT NULL AND date IS NOT NULL")
    return valid_facts.groupBy(
        "aggregate_level", month_start("date").alias("month_start")
    )


def _estimate_distinct_count(*columns: str) -> Column:
    return F.hll_sketch_estimate(
        F.hll_sketch_agg(F.xxhash64(*columns), DISTINCT_SKETCH_BITS)
    )


def estimate_reporting_locations(daily_facts: DataFrame) -> DataFrame:
    """Estimate the number of distinct locations and location-days per level and month."""
    return _group_by_level_and_month(daily_facts).agg(
        F.count("*").alias("fact_rows"),
        _estimate_distinct_count("location_key").alias("locations"),
        _estimate_distinct_count("location_key", "date").alias("location_days"),
    )


def estimate_case_quantiles(daily_facts: DataFrame) -> DataFrame:
    """Return approximate `QUANTILES` and the exact maximum of daily cases. Every estimate is an observed value."""
    sketches = _group_by_level_and_month(daily_facts).agg(
        F.count("*").alias("fact_rows"),
        F.kll_sketch_agg_bigint("new_confirmed", QUANTILE_SKETCH_SIZE).alias("sketch"),
        F.max("new_confirmed").alias("max_confirmed"),
    )
    quantiles = [
        F.kll_sketch_get_quantile_bigint("sketch", F.lit(q)).alias(name)
        for name, q in QUANTILES.items()
    ]
    return sketches.select(*GROUP_KEYS, "fact_rows", *quantiles, "max_confirmed")


def find_heavy_hitters(
    facts: DataFrame, index: DataFrame, min_share: float = 0.01
) -> DataFrame:
    """Return the locations with at least `min_share` of their level's cases in a month.

    The per-location monthly aggregate is small enough to compute the shares without a sketch.
    """
    monthly_counts = sum_counts_by_key_and_month(
        filter_reportable(facts),
        count_index_duplicates(
            classify_locations(index), ["aggregate_level", "location_key"]
        ),
    )
    location_cases = monthly_counts.selectExpr(
        *GROUP_KEYS, "location_key", "double(new_confirmed) * copies AS cases"
    )
    # Safe to broadcast: there are at most three rows per month, one for each level.
    totals = F.broadcast(
        group_sum(location_cases, GROUP_KEYS, ["cases"]).withColumnRenamed(
            "cases", "total"
        )
    )
    return (
        location_cases.join(totals, list(GROUP_KEYS))
        .selectExpr(
            *GROUP_KEYS, "location_key", "try_divide(cases, total) AS estimated_share"
        )
        .filter(F.col("estimated_share") >= min_share - SHARE_TOLERANCE)
    )
