"""DuckDB reference queries that tests use to verify the output of the table jobs."""

from curbline.trips.sql import CLEAN, LABELLED

CLEAN_TRIPS_TIME_ORDERED = f"""
WITH {CLEAN}
SELECT *, rank() OVER (ORDER BY tpep_pickup_datetime) AS pickup_rank FROM clean"""

MONTHLY_TRIP_MERGE = f"""
WITH {LABELLED}
SELECT strftime(tpep_pickup_datetime, '%Y-%m') AS pickup_month, source_month,
       count(*) AS trips, sum(total_amount) AS total_sum
FROM labelled GROUP BY ALL"""
