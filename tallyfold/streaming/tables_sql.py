"""DuckDB reference queries that give tests the expected contents of each streaming table after all input."""

from tallyfold.plans.merge.queries_sql import with_merge_ctes
from tallyfold.plans.regional.queries_sql import DATED_FACTS, total

WEEKLY_TOTALS = f"""
SELECT location_key, week_start, count(*) FILTER (NOT late) AS on_time_rows, count(*) FILTER (late) AS late_rows,
       {total("if(late, 0, new_confirmed)")} AS confirmed, {total("if(late, 0, new_deceased)")} AS deceased
FROM (SELECT *, date - CAST(isodow(date) - 1 AS INTEGER) AS week_start,
             CAST(loaded_at AS DATE) - (week_start + 6) > 14 AS late
      FROM ({DATED_FACTS}))
GROUP BY 1, 2"""

FIRST_ARRIVALS = "SELECT * EXCLUDE (loaded_at), min(loaded_at) AS loaded_at FROM epidemiology GROUP BY ALL"

ORDER_TOTALS = with_merge_ctes("""
SELECT coalesce(to_id, sales_person_id) AS sales_person_id, CAST(year(order_date) AS INTEGER) AS order_year,
       count(*) AS order_count, count(to_id) AS repointed_orders,
       CAST(sum(total_due) AS DECIMAL(29, 4)) AS order_total
FROM order_headers LEFT JOIN pairs ON sales_person_id = from_id GROUP BY 1, 2""")
