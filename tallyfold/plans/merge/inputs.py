"""Load merge inputs from a directory of Parquet tables."""

from datetime import datetime

from pyspark.sql import SparkSession

from tallyfold.plans.merge.effects import SALES_TABLES, Merge
from tallyfold.plans.merge.validation import VALIDATION_TABLES, get_accepted_requests
from tallyfold.session import new_scratch_path
from tallyfold.sources.store import TableStore
from tallyfold.sources.tables import Tables, read_tables

# Audit timestamp that queries write to reassigned and inserted rows, fixed to keep results deterministic.
MERGE_TIMESTAMP = datetime(2024, 1, 1)


def load_request_tables(
    spark: SparkSession, data_dir: str, *extra_tables: str
) -> Tables:
    """Load the merge requests, the tables needed to validate them, and any `extra_tables`."""
    return read_tables(
        spark, data_dir, ("merge_requests", *VALIDATION_TABLES, *extra_tables)
    )


def build_merge_plan(
    spark: SparkSession, data_dir: str, *affected_tables: str
) -> Merge:
    """Build the merge plan for all accepted requests, over the validation tables and `affected_tables`."""
    tables = load_request_tables(spark, data_dir, *affected_tables)
    return Merge.of_batch(
        tables, get_accepted_requests(tables["merge_requests"], tables), MERGE_TIMESTAMP
    )


def create_sales_store(spark: SparkSession, data_dir: str) -> TableStore:
    """Create a scratch table store with the sales tables in `data_dir` as its initial version."""
    store = TableStore(spark, new_scratch_path(spark, "sales"))
    store.start_from(data_dir, SALES_TABLES)
    return store
