"""Query entry points that run the models on a directory of Parquet tables."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tallyfold.plans.models import age_structure, forecast, record_linkage
from tallyfold.plans.regional.reports import build_all_reports
from tallyfold.sources.schemas import LOCATION_TABLES, REGIONAL_TABLES
from tallyfold.sources.tables import read_table, read_tables

# Default start date of the holdout week to forecast.
FORECAST_WEEK = date(2021, 10, 4)


def fatality_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Regress fatality rate on senior share for each aggregation level."""
    return age_structure.fit_fatality_regression(
        build_all_reports(read_tables(spark, data_dir, REGIONAL_TABLES))
    )


def age_structure_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group locations into four clusters with similar age structures."""
    return age_structure.cluster_by_age_structure(
        read_tables(spark, data_dir, LOCATION_TABLES)
    )


def senior_share_imputation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate every location's senior share, holding out a fifth of the known values for testing."""
    return age_structure.impute_senior_share(
        read_tables(spark, data_dir, REGIONAL_TABLES)
    )


def weekly_case_forecast(
    spark: SparkSession, data_dir: str, first_day: date = FORECAST_WEEK
) -> DataFrame:
    """Return each active location's one-week forecast, with the previous week's cases and the actual cases."""
    return forecast.forecast_week(
        read_table(spark, data_dir, "epidemiology"), first_day
    )


def duplicate_salesperson_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Propose scored merge requests for likely duplicate salespeople."""
    tables = read_tables(
        spark, data_dir, ("merge_requests", "salespeople", "business_entities")
    )
    return record_linkage.propose_merges(*tables.values())
