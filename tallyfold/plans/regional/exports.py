"""Export reports for external tools to paths that are stable across runs."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from tallyfold.plans.regional.reports import (
    build_all_reports,
    build_dashboard_reports,
    split_reports_by_level,
)
from tallyfold.sources.csv_files import FORMAT_OPTIONS
from tallyfold.sources.feeds import Feed
from tallyfold.sources.files import without_wildcards
from tallyfold.sources.tables import Tables

EXPORT_FORMATS = tuple(FORMAT_OPTIONS)


def export_reports(
    tables: Tables, feed: Feed, formats: Sequence[str] = EXPORT_FORMATS
) -> dict[str, DataFrame]:
    """Write one directory per level report and format, such as `report_state_csv`, and read each one back.

    CSV does not distinguish null from empty strings, so both are read back as empty strings.
    """
    reports = split_reports_by_level(build_all_reports(tables))
    exports = {
        f"{name}_{file_format}": reports[name]
        for name in reports
        for file_format in formats
    }
    format_by_name = {name: name.rpartition("_")[2] for name in exports}
    feed.refresh(exports, format_by_name)

    def read_export(name: str) -> DataFrame:
        reader = feed.spark.read.schema(exports[name].schema).options(
            **FORMAT_OPTIONS[format_by_name[name]]
        )
        df = reader.load(without_wildcards(feed.path(name)), format_by_name[name])
        return df.fillna("") if format_by_name[name] == "csv" else df

    return {name: read_export(name) for name in exports}


def refresh_dashboard_feed(
    tables: Tables, feed: Feed, country_name: str
) -> dict[str, str]:
    """Write the six dashboard reports as Parquet and return their paths by report name."""
    reports = build_dashboard_reports(tables, country_name)
    feed.refresh(reports)
    return {name: feed.path(name) for name in reports}
