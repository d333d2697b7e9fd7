"""Models of each location's age structure and its relationship to the case fatality rate."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyfold.functions.text import name_key
from tallyfold.operators.clustering import refine_clusters
from tallyfold.operators.joins import lookup
from tallyfold.operators.ranking import add_row_numbers
from tallyfold.operators.regression import fit_linear
from tallyfold.operators.relational import first_per_key
from tallyfold.plans.regional.locations import (
    classify_locations,
    aggregate_profile_by_key,
)
from tallyfold.plans.regional.summaries import FATALITY_COLUMN, sum_counts_by_key
from tallyfold.session import materialize
from tallyfold.sources.schemas import AGE_BANDS, SENIOR_BANDS
from tallyfold.sources.tables import Tables

# A region's mean share is smoothed toward its parent's mean, which counts as this many locations.
PARENT_WEIGHT = 2
# Death count at which a location's own fatality rate gets half of its maximum weight.
SHRINKAGE_PRIOR_DEATHS = 20
TRAINING_FOLDS = 10


def fit_fatality_regression(reports: DataFrame) -> DataFrame:
    """Regress fatality rate on senior share per level of `build_all_reports`, weighted by confirmed cases."""
    points = materialize(
        reports.selectExpr(
            "aggregate_level",
            "double(population_senior_percentage) AS x",
            f"double({FATALITY_COLUMN}) AS y",
            "double(new_confirmed_sum) AS weight",
        )
    )
    # Weights span many orders of magnitude, so centre the values first to avoid catastrophic cancellation.
    # A constant column uses its value as the exact mean, so that its variance is exactly 0.
    means = points.groupBy("aggregate_level").agg(
        *[
            F.expr(
                f"if(min({v}) = max({v}), min({v}), sum(weight * {v}) / sum(weight)) AS mean_{v}"
            )
            for v in "xy"
        ]
    )
    cross_products = [
        F.expr(f"sum(weight * ({u} - mean_{u}) * ({v} - mean_{v})) AS {u}{v}")
        for u, v in ("xx", "xy", "yy")
    ]
    return (
        # Broadcast the means, which have only one row per level.
        points.join(F.broadcast(means), "aggregate_level")
        .groupBy(*means.columns)
        .agg(F.count("*").alias("report_rows"), *cross_products)
        .selectExpr(
            "aggregate_level",
            "report_rows",
            "try_divide(xy, xx) AS slope",
            "mean_y - try_divide(xy, xx) * mean_x AS intercept",
            "try_divide(xy * xy, xx * yy) AS r_squared",
        )
    )


def cluster_by_age_structure(
    tables: Tables, num_clusters: int = 4, tolerance: float = 0.004
) -> DataFrame:
    """Cluster locations by their nine age band shares, initializing with equal-sized groups by senior share."""
    band_totals = aggregate_profile_by_key(
        tables, *[F.expr(f"sum(double({band})) AS {band}") for band in AGE_BANDS]
    )
    shares = band_totals.selectExpr(
        "location_key",
        *[f"{band} / ({' + '.join(AGE_BANDS)}) AS {band}" for band in AGE_BANDS],
    )
    ranked = add_row_numbers(
        shares, [F.expr(" + ".join(SENIOR_BANDS)), "location_key"], "place"
    )
    initial_clusters = ranked.withColumn(
        "cluster", F.expr(f"int(place * {num_clusters} DIV {ranked.count() or 1})")
    )
    return refine_clusters(initial_clusters, AGE_BANDS, num_clusters, tolerance).select(
        "location_key", "cluster", "distance"
    )


def impute_senior_share(tables: Tables) -> DataFrame:
    """Estimate every indexed location's senior share without using its age bands.

    The model combines the known shares in the same country and state with the location's own fatality rate.
    It is fitted on the 'train' rows only, so the 'test' rows estimate its accuracy on the 'missing' rows.
    """
    locations = materialize(_build_location_features(tables))
    global_mean = locations.agg(F.avg("label")).first()[0] or 0.0
    locations = _with_regional_mean(
        locations, ["country"], F.lit(global_mean), "country_mean"
    )
    locations = materialize(
        _with_regional_mean(
            locations, ["country", "state"], F.col("country_mean"), "state_mean"
        )
    )
    fatality_weight = F.col("deaths") / (F.col("deaths") + SHRINKAGE_PRIOR_DEATHS)
    # Smooth small locations with a pseudocount of one death in fifty cases, and clip implausible rates.
    log_fatality = F.expr(
        "ln(least(greatest((deaths + 1) / (cases + 50), 0.001), 0.5))"
    )
    features = [
        F.col("country_mean"),
        F.col("state_mean"),
        fatality_weight,
        fatality_weight * log_fatality,
    ]
    prediction = fit_linear(
        locations.filter("role = 'train'"), features, F.col("label")
    )
    clipped_prediction = F.least(F.greatest(prediction, F.lit(0.0)), F.lit(1.0))
    return locations.select(
        "location_key",
        "role",
        "actual_share",
        clipped_prediction.alias("predicted_share"),
    )


def _build_location_features(tables: Tables) -> DataFrame:
    regions = classify_locations(tables["location_index"]).select(
        "location_key",
        name_key("country_name").alias("country"),
        name_key("state").alias("state"),
    )
    shares = aggregate_profile_by_key(
        tables, F.max("population_senior_percentage").alias("actual_share")
    )
    role_sql = "CASE WHEN actual_share IS NULL THEN 'missing' WHEN crc32(location_key) % 5 = 0 THEN 'test' ELSE 'train' END"
    return (
        first_per_key(regions, ["location_key"], ["country", "state"])
        .join(shares, "location_key", "left")
        .join(sum_counts_by_key(tables["epidemiology"]), "location_key", "left")
        .withColumn("role", F.expr(role_sql))
        .selectExpr(
            *regions.columns,
            "role",
            "actual_share",
            "if(role = 'train', least(double(actual_share), 1), NULL) AS label",
            f"if(role = 'train', pmod(xxhash64(location_key), {TRAINING_FOLDS}), NULL) AS fold",
            "double(coalesce(new_confirmed, 0)) AS cases",
            "double(coalesce(new_deceased, 0)) AS deaths",
        )
    )


def _with_regional_mean(
    locations: DataFrame,
    region_columns: Sequence[str],
    parent_mean: Column,
    output_column: str,
) -> DataFrame:
    """Add the smoothed mean label of the row's region, excluding the row's own fold to prevent target leakage."""
    region_window = Window.partitionBy(*region_columns)
    fold_stats = locations.groupBy(*region_columns, "fold").agg(
        F.zeroifnull(F.sum("label")).alias("sum"), F.count("label").alias("count")
    )
    out_of_fold_stats = fold_stats.withColumns(
        {
            name: F.sum(name).over(region_window) - F.col(name)
            for name in ("sum", "count")
        }
    )
    smoothed_mean = (F.col("sum") + PARENT_WEIGHT * parent_mean) / (
        F.col("count") + PARENT_WEIGHT
    )
    return lookup(locations, out_of_fold_stats, [*region_columns, "fold"]).select(
        *locations.columns, smoothed_mean.alias(output_column)
    )
