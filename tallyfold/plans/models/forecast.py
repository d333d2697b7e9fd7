"""Forecast each location's cases one week ahead."""

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyfold.operators.regression import fit_linear
from tallyfold.plans.regional.facts import filter_valid_dates
from tallyfold.session import materialize

LAG_WEEKS = (1, 2, 3)
# Cap on log-scale growth. Larger jumps are outages or data entry errors and must not dominate the fit.
MAX_GROWTH = 3


def forecast_week(facts: DataFrame, first_day: date) -> DataFrame:
    """Forecast the seven days from `first_day` for each location that reported in the previous seven days.

    A single model for all locations predicts the growth of ln(1 + cases) from the level and trend of
    the last four weeks. It is trained on all earlier weeks. Rows from `first_day` onward are used only
    for `actual`, to measure the forecast error.
    """
    weekly_history = materialize(_build_weekly_history(facts, first_day))
    log_cases = F.log1p("cases")
    # At low case counts a change is mostly noise and will revert; at high counts it indicates a trend.
    noise_scale = 1 / F.sqrt(F.col("cases") + 1.0)
    lag_diffs = [
        F.zeroifnull(F.log1p(f"cases_{lag}_before") - log_cases) for lag in LAG_WEEKS
    ]
    features = [
        log_cases,
        noise_scale,
        *lag_diffs,
        *[diff * noise_scale for diff in lag_diffs],
    ]
    growth = F.least(
        F.greatest(F.log1p("next_cases") - log_cases, F.lit(-MAX_GROWTH)),
        F.lit(MAX_GROWTH),
    )
    predicted_growth = fit_linear(weekly_history.filter("week <= -2"), features, growth)
    return weekly_history.filter("week = -1").select(
        "location_key",
        F.col("cases").alias("last_week"),
        F.col("next_cases").alias("actual"),
        F.greatest(
            F.expm1(log_cases + F.least(predicted_growth, F.lit(MAX_GROWTH))),
            F.lit(0.0),
        ).alias("forecast"),
    )


def _build_weekly_history(facts: DataFrame, first_day: date) -> DataFrame:
    """Aggregate cases by location and week, with lag and lead columns. Week 0 is the forecast week."""
    location_window = Window.partitionBy("location_key").orderBy("week")

    def cases_at_offset(offset: int) -> Column:
        return F.sum("cases").over(location_window.rangeBetween(offset, offset))

    return (
        filter_valid_dates(facts)
        .withColumn("week", F.floor(F.datediff("date", F.lit(first_day)) / 7))
        .filter("week <= 0")
        .groupBy("location_key", "week")
        .agg(F.sum("new_confirmed").alias("cases"))
        .withColumns(
            {
                "next_cases": F.zeroifnull(cases_at_offset(1)),
                **{f"cases_{lag}_before": cases_at_offset(-lag) for lag in LAG_WEEKS},
            }
        )
    )
