"""Compare sketch estimates with exact aggregates, using groups large enough to force approximation."""

from bisect import bisect_left, bisect_right
from datetime import date

from tallyfold.plans.regional import estimates, queries
from tallyfold.plans.regional.queries_sql import LEVELLED_MONTHS
from tests.support import connect_duckdb, create_df


def compute_exact_aggregates(data_dir, aggregates):
    sql = f"SELECT aggregate_level, month_start, {aggregates} FROM ({LEVELLED_MONTHS}) GROUP BY 1, 2"
    return {
        row[:2]: row[2:] for row in connect_duckdb(data_dir).execute(sql).fetchall()
    }


def test_distinct_counts_are_within_five_percent(spark, large_sample_dir):
    exact = compute_exact_aggregates(
        large_sample_dir,
        "count(*), count(DISTINCT location_key), count(DISTINCT (location_key, date))",
    )
    rows = queries.approx_reporting_locations(spark, large_sample_dir).collect()
    assert sorted(row[:3] for row in rows) == sorted(
        (*group, counts[0]) for group, counts in exact.items()
    )
    for row in rows:
        for estimate, exact_count in zip(row[3:], exact[row[:2]][1:], strict=True):
            assert abs(estimate - exact_count) <= max(2, 0.05 * exact_count)


def test_quantiles_are_input_values_within_half_percent_rank_error(
    spark, large_sample_dir
):
    exact = compute_exact_aggregates(
        large_sample_dir, "list(new_confirmed ORDER BY new_confirmed)"
    )
    rows = queries.approx_case_quantiles(spark, large_sample_dir).collect()
    assert sorted(row[:2] for row in rows) == sorted(exact)
    for row in rows:
        (values,) = exact[row[:2]]
        assert (row.fact_rows, row.max_confirmed) == (len(values), values[-1])
        for name, quantile in estimates.QUANTILES.items():
            lower_rank = bisect_left(values, row[name])
            upper_rank = bisect_right(values, row[name])
            assert lower_rank < upper_rank
            assert lower_rank <= (quantile + 0.005) * len(values) and upper_rank >= (
                quantile - 0.005
            ) * len(values)


def test_empty_key_is_counted_and_large_values_keep_precision(spark):
    schema = (
        "aggregate_level string, location_key string, date date, new_confirmed bigint"
    )
    daily_df = create_df(
        spark, schema, [("state", "", date(2021, 3, 4), 2**60 + 1)] * 2
    )
    assert estimates.estimate_reporting_locations(daily_df).first()[2:] == (2, 1, 1)
    assert estimates.estimate_case_quantiles(daily_df).first()[3:] == (2**60 + 1,) * 4
