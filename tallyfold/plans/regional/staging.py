"""Jobs that load, validate and purge the staging tables."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyfold.operators.profiling import text_column_counts
from tallyfold.operators.relational import union_with_label
from tallyfold.plans.regional.audits import QUALITY_FLAGS, flag_invalid_facts
from tallyfold.plans.regional.facts import drop_empty_facts
from tallyfold.session import run_concurrently
from tallyfold.sources.csv_files import csv_ingest
from tallyfold.sources.schemas import EXTRACT_COLUMNS, REGIONAL_TABLES
from tallyfold.sources.store import Draft, Snapshot


def get_extract_path(input_dir: str, table_name: str) -> str:
    """Return the path of a table's extract. `<table>.csv` may be a single file or a directory of files."""
    return f"{input_dir}/{table_name}.csv"


def load_extracts(draft: Draft, input_dir: str) -> None:
    """Overwrite the four staging tables with the CSV extracts in `input_dir`."""
    spark = draft.store.spark

    def ingest_extract(table_name: str) -> DataFrame:
        return csv_ingest(
            spark, get_extract_path(input_dir, table_name), EXTRACT_COLUMNS[table_name]
        )

    draft.write_all(run_concurrently(spark, ingest_extract, REGIONAL_TABLES))


def profile_staging_tables(snapshot: Snapshot) -> DataFrame:
    """Count rows, empty values, distinct values and characters for each column of each staging table."""
    tables = snapshot.tables(REGIONAL_TABLES)
    return union_with_label(
        {name: text_column_counts(table) for name, table in tables.items()},
        "table_name",
    )


def purge_empty_facts(draft: Draft) -> int:
    """Delete stored facts that have no valid nonzero count, and return the number of rows removed."""
    facts = draft.table("epidemiology")
    draft.write("epidemiology", drop_empty_facts(facts))
    draft.notes["purged_rows"] = facts.count() - draft.table("epidemiology").count()
    return draft.notes["purged_rows"]


def quarantine_facts(
    draft: Draft, facts: DataFrame, index: DataFrame, strict: bool = False
) -> None:
    """Split raw facts into the `passed_facts` and `quarantined_facts` tables, keeping quality flags on the latter.

    If `strict` is set, an unparseable date fails the job.
    """
    flagged = flag_invalid_facts(facts, index, strict)
    is_invalid = F.expr(" OR ".join(QUALITY_FLAGS))
    draft.write_all(
        {
            "passed_facts": flagged.filter(~is_invalid).drop(*QUALITY_FLAGS),
            "quarantined_facts": flagged.filter(is_invalid),
        }
    )
