"""DuckDB reference query for the fatality regression. The other models are tested with quality metrics."""

from tallyfold.plans.regional.queries_sql import ALL_REPORTS

FATALITY_REGRESSION = f"""
WITH points AS (
    SELECT aggregate_level, CAST(population_senior_percentage AS DOUBLE) AS x,
           CAST(deceased_percentage_over_confirmed AS DOUBLE) AS y, CAST(new_confirmed_sum AS DOUBLE) AS w
    FROM ({ALL_REPORTS})),
means AS (SELECT aggregate_level, sum(w * x) / sum(w) AS mx, sum(w * y) / sum(w) AS my FROM points GROUP BY 1),
lines AS (
    SELECT aggregate_level, mx, my,
           CASE WHEN count(DISTINCT x) = 1 THEN NULL WHEN count(DISTINCT y) = 1 THEN 0
                ELSE sum(w * (x - mx) * (y - my)) / sum(w * (x - mx) ^ 2) END AS slope
    FROM points JOIN means USING (aggregate_level) GROUP BY 1, 2, 3)
SELECT aggregate_level, count(*) AS report_rows, slope, my - slope * mx AS intercept,
       -- Explained over total variation. It equals 1 - errors / total, which loses its digits near 0.
       CASE WHEN count(DISTINCT y) > 1
            THEN sum(w * (slope * (x - mx)) ^ 2) / sum(w * (y - my) ^ 2) END AS r_squared
FROM points JOIN lines USING (aggregate_level) GROUP BY aggregate_level, slope, mx, my"""
