"""Reports for downstream reporting tools: totals enriched with coordinates and population."""

from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyfold.operators.joins import lookup
from tallyfold.operators.relational import sort_within_parents, union_with_label
from tallyfold.plans.regional.facts import state_daily_extract
from tallyfold.plans.regional.locations import (
    LEVELS,
    LOCATION_COLUMNS,
    SENIOR_COLUMNS,
    filter_by_level,
    get_level_name_columns,
    build_location_profile,
)
from tallyfold.plans.regional.summaries import (
    FATALITY_COLUMN,
    build_all_summaries,
    monthly_totals,
    build_level_summary,
    with_fatality,
)
from tallyfold.session import materialize
from tallyfold.sources.store import Snapshot
from tallyfold.sources.tables import Tables

PROFILE_MEASURES = ("latitude", "longitude", "population", *SENIOR_COLUMNS)
REPORT_MEASURES = (
    "new_confirmed_sum",
    "new_deceased_sum",
    FATALITY_COLUMN,
    *PROFILE_MEASURES,
)


def join_profile(summaries: DataFrame, profile: DataFrame) -> DataFrame:
    """Inner join summaries to the location profile to produce report rows.

    Locations without a profile are dropped, and duplicate profile keys fan out into multiple rows.
    """
    joined = lookup(
        profile.select("location_key", *PROFILE_MEASURES),
        summaries,
        ["location_key"],
        "inner",
    )
    return joined.select(
        *[name for name in LOCATION_COLUMNS if name in summaries.columns],
        *REPORT_MEASURES,
    )


def build_all_reports(tables: Tables) -> DataFrame:
    """Build the unsorted union of all three level reports in a single pass over the facts."""
    return join_profile(
        build_all_summaries(tables["epidemiology"], tables["location_index"]),
        build_location_profile(tables),
    )


def build_regional_report(
    tables: Tables,
    level: str,
    country_name: str = "",
    state: str = "",
    county: str = "",
) -> DataFrame:
    """Build the report for one level, sorted by parent regions and then by confirmed cases.

    A blank name filter matches all locations. Filters more granular than `level` are ignored.
    """
    name_filters = {"country_name": country_name, "state": state, "county": county}
    summary = build_level_summary(
        tables["epidemiology"], tables["location_index"], level, **name_filters
    )
    return _format_report(join_profile(summary, build_location_profile(tables)), level)


def serve_report(
    reports: DataFrame,
    level: str,
    country_name: str = "",
    state: str = "",
    county: str = "",
) -> DataFrame:
    """Return the same result as `build_regional_report` from materialized `build_all_reports` output.

    This lets multiple calls share a single pass over the facts.
    """
    return _format_report(
        filter_by_level(
            reports, level, country_name=country_name, state=state, county=county
        ),
        level,
    )


def _format_report(report: DataFrame, level: str) -> DataFrame:
    name_columns = get_level_name_columns(level)
    projected = report.select("location_key", *name_columns, *REPORT_MEASURES)
    return sort_within_parents(
        projected, name_columns[:-1], "new_confirmed_sum", "location_key"
    )


def split_reports_by_level(reports: DataFrame) -> dict[str, DataFrame]:
    """Materialize `build_all_reports` output and split it into `report_country`, `report_state` and `report_county`."""
    materialized = materialize(reports)
    return {f"report_{level}": serve_report(materialized, level) for level in LEVELS}


def build_dashboard_reports(tables: Tables, country_name: str) -> dict[str, DataFrame]:
    """Build the three level reports and the three reports for `country_name`, keyed by report name."""
    facts = tables["epidemiology"]
    index = tables["location_index"]
    return {
        **split_reports_by_level(build_all_reports(tables)),
        "state_daily_extract": state_daily_extract(facts, index, country_name),
        "monthly_totals": monthly_totals(facts, index, country_name),
        "state_fatality": build_level_summary(
            facts, index, "state", country_name=country_name
        ),
    }


def union_levels(reports_by_level: Tables) -> DataFrame:
    """Union the per-level reports into the output schema of `build_all_reports`."""
    return union_with_label(reports_by_level, "aggregate_level").select(
        *LOCATION_COLUMNS, *REPORT_MEASURES
    )


def read_published_reports(snapshot: Snapshot) -> DataFrame:
    """Read and union the three level reports from a snapshot."""
    return union_levels({level: snapshot.table(f"report_{level}") for level in LEVELS})


def aggregate_fatality_by_senior_share(
    reports: DataFrame, band_width: Decimal = Decimal("0.05")
) -> DataFrame:
    """Compute cases, deaths and fatality ratio per level and senior-share band from `build_all_reports` output."""
    band_start = F.expr(
        f"population_senior_percentage - population_senior_percentage % {band_width}BD"
    )
    band_totals = reports.groupBy(
        "aggregate_level", band_start.cast("decimal(18,4)").alias("band_start")
    ).agg(
        F.count("*").alias("report_rows"),
        *[
            F.sum(name).alias(name)
            for name in ("population", "new_confirmed_sum", "new_deceased_sum")
        ],
    )
    return with_fatality(band_totals)
