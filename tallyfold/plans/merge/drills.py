"""Simulate a failing merge on real tables and storage to verify that readers are unaffected."""

from datetime import datetime

import pyarrow as pa
from pyspark.sql import DataFrame

from tallyfold.operators.integrity import IntegrityError, count_violations
from tallyfold.operators.relational import union_with_label
from tallyfold.plans.merge.effects import SALES_CONSTRAINTS, SALES_TABLES
from tallyfold.plans.merge.run import merge_batch
from tallyfold.sources.store import TableStore


def simulate_rollback(
    store: TableStore, requests: DataFrame, merged_at: datetime
) -> DataFrame:
    """Force requests that would violate a primary or foreign key, and report the final integrity check's results."""
    initial_snapshot = store.current()
    try:
        merged_snapshot = merge_batch(
            store, requests, merged_at, forced=("shared_address", "territory_clash")
        )
        attempted_tables = merged_snapshot.tables(SALES_TABLES)
    except IntegrityError as error:
        attempted_tables = error.attempted
    counts_before, counts_after = (
        count_violations(tables, SALES_CONSTRAINTS)
        for tables in (initial_snapshot.tables(SALES_TABLES), attempted_tables)
    )
    current_snapshot = store.current()
    report_rows = [
        {
            "table_name": table,
            "rule": rule,
            "violations_before": counts_before[table, rule],
            "violations_after": violations,
            "published": current_snapshot.version > initial_snapshot.version,
        }
        for (table, rule), violations in counts_after.items()
    ]
    row_counts = {
        name: table.selectExpr("count(*) AS visible_rows")
        for name, table in current_snapshot.tables(SALES_TABLES).items()
    }
    report = store.spark.createDataFrame(pa.Table.from_pylist(report_rows))
    return report.join(union_with_label(row_counts, "table_name"), "table_name")
