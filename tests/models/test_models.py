"""Test the models for exact fits, held-out accuracy and data leakage."""

import random
import zlib
from datetime import date, timedelta

import numpy as np
import pytest
from pyspark.sql import functions as F

from tallyfold.plans.models import (
    age_structure,
    forecast,
    queries,
    queries_sql,
    record_linkage,
)
from tallyfold.plans.regional.queries_sql import DATED_FACTS, LOCATION_PROFILE
from tallyfold.plans.regional.summaries import FATALITY_COLUMN
from tallyfold.sources.schemas import AGE_BANDS, REGIONAL_TABLES
from tallyfold.sources.tables import read_table, read_tables
from tests.made_up import DEFAULT_TIMESTAMP
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    to_multiset,
    connect_duckdb,
    create_df,
    write_tables,
)


def test_regression_matches_weighted_least_squares(spark, odd_dir):
    assert_matches_sql(
        queries.fatality_regression(spark, odd_dir),
        queries_sql.FATALITY_REGRESSION,
        odd_dir,
    )


def test_regression_handles_constant_feature_and_constant_target(spark):
    schema = f"aggregate_level string, population_senior_percentage double, {FATALITY_COLUMN} double, new_confirmed_sum bigint"
    points = [
        ("state", 0.1, 0.2, 3),
        ("state", 0.1, 0.7, 7),
        ("county", 0.1, 0.3, 3),
        ("county", 0.7, 0.3, 10**12),
    ]
    fits = age_structure.fit_fatality_regression(create_df(spark, schema, points))
    assert_same_rows(
        fits, [("state", 2, None, None, None), ("county", 2, 0.0, 0.3, None)]
    )


@pytest.mark.parametrize("tables", ["large_sample_dir", "odd_dir"])
def test_clusters_converge_and_beat_quartile_baseline(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    band_sums = ", ".join(f"sum({band})" for band in AGE_BANDS)
    populations = (
        connect_duckdb(data_dir)
        .execute(
            f"SELECT location_key, {band_sums} FROM ({LOCATION_PROFILE}) GROUP BY 1"
        )
        .fetchall()
    )
    rows = sorted(queries.age_structure_clusters(spark, data_dir).collect())
    assert [row.location_key for row in rows] == sorted(key for key, *_ in populations)

    points = np.array([bands for _, *bands in sorted(populations)], dtype=float)
    points /= points.sum(axis=1, keepdims=True)

    def compute_distances(labels):
        centroids = np.array(
            [points[labels == label].mean(axis=0) for label in range(4)]
        )
        distances = np.linalg.norm(points[:, None] - centroids, axis=2)
        return distances[np.arange(len(points)), labels], distances.min(axis=1)

    assigned_distances, nearest_distances = compute_distances(
        np.array([row.cluster for row in rows])
    )
    quartiles = (
        points[:, -3:].sum(axis=1).argsort(kind="stable").argsort() * 4 // len(points)
    )
    assert [row.distance for row in rows] == pytest.approx(assigned_distances, abs=1e-9)
    assert (assigned_distances - nearest_distances).max() <= 0.005
    assert (assigned_distances**2).sum() <= (compute_distances(quartiles)[0] ** 2).sum()


def test_imputation_beats_mean_baseline_on_held_out_locations(spark, large_sample_dir):
    shares = queries.senior_share_imputation(spark, large_sample_dir).toPandas()
    actual_shares_sql = f"""SELECT location_key, max(population_senior_percentage)
                FROM location_index LEFT JOIN ({LOCATION_PROFILE}) USING (location_key) GROUP BY 1"""
    expected_splits = [
        (
            key,
            (
                "missing"
                if share is None
                else "train" if zlib.crc32(key.encode()) % 5 else "test"
            ),
            share,
        )
        for key, share in connect_duckdb(large_sample_dir)
        .execute(actual_shares_sql)
        .fetchall()
    ]
    assert_same_rows(shares.iloc[:, :3].values, expected_splits)
    assert shares.predicted_share.between(0, 1).all()
    actual = shares.actual_share.astype(float)
    held_out = shares.role == "test"
    mae = (shares.predicted_share - actual)[held_out].abs().mean()
    assert (
        mae
        <= 0.8 * (actual[shares.role == "train"].mean() - actual)[held_out].abs().mean()
    )


def test_held_out_ages_do_not_leak_into_predictions(spark, odd_dir):
    tables = read_tables(spark, odd_dir, REGIONAL_TABLES)
    altered_oldest_band = F.when(F.crc32("location_key") % 5 == 0, "1").otherwise(
        F.col(AGE_BANDS[-1])
    )
    altered_tables = tables | {
        "location_demographics": tables["location_demographics"].withColumn(
            AGE_BANDS[-1], altered_oldest_band
        )
    }
    assert_same_rows(
        *[
            age_structure.impute_senior_share(inputs).drop("actual_share")
            for inputs in (tables, altered_tables)
        ]
    )


def test_forecast_beats_last_week_baseline(spark, large_sample_dir):
    forecasts = queries.weekly_case_forecast(spark, large_sample_dir).toPandas()
    weekly_totals_sql = f"""SELECT location_key, sum(new_confirmed) FILTER (date BETWEEN '2021-09-27' AND '2021-10-03') AS last_week,
                      coalesce(sum(new_confirmed) FILTER (date BETWEEN '2021-10-04' AND '2021-10-10'), 0)
               FROM ({DATED_FACTS}) GROUP BY 1 HAVING last_week IS NOT NULL"""
    assert_same_rows(
        forecasts.iloc[:, :3].values,
        connect_duckdb(large_sample_dir).execute(weekly_totals_sql).fetchall(),
    )
    assert np.isfinite(forecasts.forecast).all() and (forecasts.forecast >= 0).all()

    def rmsle(predicted):
        return np.sqrt(((np.log1p(predicted) - np.log1p(forecasts.actual)) ** 2).mean())

    assert rmsle(forecasts.forecast) < 0.98 * rmsle(forecasts.last_week)


def test_future_rows_do_not_leak_into_forecast(spark, odd_dir):
    facts = read_table(spark, odd_dir, "epidemiology")
    past_facts = facts.where(F.col("report_date") < queries.FORECAST_WEEK.isoformat())
    assert_same_rows(
        *[
            forecast.forecast_week(df, queries.FORECAST_WEEK).drop("actual")
            for df in (facts, past_facts)
        ]
    )


def test_forecast_uses_history_older_than_one_year(spark, sample_dir):
    facts = read_table(spark, sample_dir, "epidemiology")
    altered_facts = facts.withColumn(
        "new_confirmed",
        F.expr("if(report_date LIKE '2020-07-%', '500', new_confirmed)"),
    )
    original_forecast, altered_forecast = (
        to_multiset(forecast.forecast_week(df, queries.FORECAST_WEEK))
        for df in (facts, altered_facts)
    )
    assert original_forecast != altered_forecast


def test_record_linkage_recalls_held_out_duplicates(spark, large_sample_dir):
    requests, salespeople, entities = read_tables(
        spark, large_sample_dir, ("merge_requests", "salespeople", "business_entities")
    ).values()
    proposals = record_linkage.propose_merges(
        requests.where("request_id % 4 > 0"), salespeople, entities
    ).collect()
    # Many requests only transfer an account to a colleague. Pairs with the same birth date are the true duplicates.
    held_out = connect_duckdb(large_sample_dir).execute(
        """
        SELECT from_id, to_id FROM merge_requests
        JOIN business_entities a ON a.business_entity_id = from_id
        JOIN business_entities b ON b.business_entity_id = to_id
        WHERE a.birth_date = b.birth_date AND from_id <> to_id GROUP BY 1, 2 HAVING bool_and(request_id % 4 = 0)"""
    )
    held_out_pairs = {frozenset(pair) for pair in held_out.fetchall()}
    assert (
        len(held_out_pairs & {frozenset(proposal[:2]) for proposal in proposals})
        >= 0.75 * len(held_out_pairs)
        > 200
    )
    assert len({proposal.from_id for proposal in proposals}) == len(proposals)


def test_record_linkage_distinguishes_duplicates_from_people_with_same_name(
    spark, tmp_path
):
    # Synthetic data: a third of the records share one name and email address; the rest are duplicate pairs.
    rng = random.Random(6)
    name_formats = ("{0} {1}", "{1}, {0}", "{0:.1}. {1}", "{0} {1:.5}", "{0}  {1}é ")

    def make_employee(entity_id, name, birth_offset_days, *emails):
        return (
            entity_id,
            "employee",
            name,
            date(1960, 1, 1) + timedelta(birth_offset_days),
            1,
            list(emails),
            None,
            "",
            DEFAULT_TIMESTAMP,
        )

    entities = [
        make_employee(
            1000 + n, "Jo Smith", n, "desk@corp.example", f"jsmith{n}@corp.example"
        )
        for n in range(150)
    ]
    # Add one true duplicate among the records that share a name.
    entities.append(make_employee(2000, "Jo Smith", 77, "desk@corp.example"))
    entities.append(
        (999, "employee", None, None, None, None, None, "", DEFAULT_TIMESTAMP)
    )
    for n in range(150):
        first_name, last_name = (
            "".join(rng.choices("abdeiklmnorstu", k=6)) for _ in range(2)
        )
        email = f"{first_name[0]}{last_name}{n}@corp.example"
        entities.append(make_employee(n, f"{first_name} {last_name}", 40 * n, email))
        entities.append(
            make_employee(
                500 + n,
                name_formats[n % 5].format(first_name, last_name).upper(),
                40 * n,
                *[email] * (n % 2),
            )
        )
        # For an abbreviated name with no email, this non-match has the lowest id in the only block the pair shares.
        if n % 3 == 0:
            entities.append(make_employee(-1 - n, f"Wyxz {last_name}", 40 * n))
    tables = {
        "business_entities": entities,
        "salespeople": [entity[:1] for entity in entities],
        "merge_requests": [
            dict(request_id=n, from_id=500 + n, to_id=n, address_type_id=1)
            for n in range(100)
        ],
    }
    proposals = queries.duplicate_salesperson_model(
        spark, write_tables(tmp_path, tables)
    )
    expected = [(2000, 1077), *((500 + n, n) for n in range(100, 150))]
    assert_same_rows(proposals.select("from_id", "to_id"), expected)


@pytest.mark.parametrize(
    "model",
    [
        queries.fatality_regression,
        queries.age_structure_clusters,
        queries.senior_share_imputation,
        queries.weekly_case_forecast,
        queries.duplicate_salesperson_model,
    ],
)
def test_empty_input_returns_no_rows(spark, empty_dir, model):
    assert model(spark, empty_dir).collect() == []
