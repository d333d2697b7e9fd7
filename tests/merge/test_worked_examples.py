"""Compare the audit queries with hand-computed results for merging salesperson 1 into 2."""

from datetime import date

import pytest

from tallyfold.plans.merge import queries
from tests.made_up import make_small_sales_tables
from tests.support import assert_same_rows, write_tables

EXPECTED_ROWS = {
    queries.merge_dry_run: [(1, 1, 2, 1, 1, 1, 1, 1, 1, 1, True)],
    queries.merge_change_log: [
        ("order_headers", "0", "update", 1),
        ("addresses", "12", "delete", 1),
        ("entity_addresses", "1|12|2", "delete", 1),
        ("territory_history", "1|4|2019-01-01", "update", 1),
        ("quota_history", "1|2020-01-01", "update", 1),
        ("quota_history", "1|2020-04-01", "delete", 1),
        ("salespeople", "1", "delete", 1),
        ("salespeople", "2", "update", 1),
        ("business_entities", "1", "update", 1),
        ("business_entities", "51", "update", 1),
    ],
    queries.quota_collisions: [(1, date(2020, 4, 1), 2, 20, 2, 99)],
    queries.quota_attainment_after_merge: [
        (2, date(2020, 1, 1), 10, 2, 2, 0.2),
        (2, date(2020, 4, 1), 99, 0, 0, 0.0),
    ],
    queries.territory_overlaps_after_merge: [
        (2, 4, date(2019, 1, 1), None, 1, 1),
        (2, 8, date(2019, 6, 1), None, 1, 1),
    ],
}


@pytest.mark.parametrize("query", EXPECTED_ROWS)
def test_matches_expected_rows_on_small_tables(spark, tmp_path, query):
    assert_same_rows(
        query(spark, write_tables(tmp_path, make_small_sales_tables())),
        EXPECTED_ROWS[query],
    )


def test_chained_merge_keeps_target_quota_and_deletes_intermediate_address(
    spark, tmp_path
):
    tables = make_small_sales_tables()
    tables["merge_requests"].append(
        (2, 2, 3, "7 Made-up Lane", None, "Town", 20, "01411", None, 5)
    )
    result_df = queries.merge_backlog_tables(spark, write_tables(tmp_path, tables))
    filtered_df = result_df.filter(
        "table_name IN ('addresses', 'entity_addresses', 'quota_history', 'salespeople')"
    )
    assert_same_rows(
        filtered_df.select("table_name", "row_key", "address_line1", "sales_quota"),
        [
            ("addresses", "10", "1 Made-up Way", None),
            ("addresses", "new|3|5", "7 Made-up Lane", None),
            ("entity_addresses", "3|10|2", None, None),
            ("entity_addresses", "new|3|5", None, None),
            ("quota_history", "3|2020-01-01", None, 10),
            ("quota_history", "3|2020-04-01", None, 99),
            ("salespeople", "3", None, 300),
        ],
    )
