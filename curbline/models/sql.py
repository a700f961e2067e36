"""DuckDB reference queries that the tests compare with the encoders and the drift report."""

from curbline.trips.sql import FEATURES


def _category_index_ctes(condition: str) -> str:
    return f"""{FEATURES},
known AS (SELECT * FROM features WHERE tip_amount IS NOT NULL),
uses AS (
    SELECT 'pulocation' AS column_name, pulocation AS label FROM known WHERE {condition}
    UNION ALL SELECT 'dolocation', dolocation FROM known WHERE {condition}),
numbered AS (
    SELECT column_name, label, count(*) AS row_count,
           CAST(row_number() OVER (PARTITION BY column_name ORDER BY count(*) DESC, label) - 1
                AS INTEGER) AS label_index
    FROM uses GROUP BY column_name, label)"""


ZONE_CATEGORY_INDEX = f"WITH {_category_index_ctes('true')} SELECT * FROM numbered"

TIP_FEATURE_VECTORS = f"""
WITH {_category_index_ctes("tpep_pickup_datetime < '2024-09-01'")},
sized AS (SELECT *, max(label_index) OVER (PARTITION BY column_name) AS width FROM numbered),
blocks AS (SELECT *, [CAST(i = label_index AS DOUBLE) FOR i IN range(width)] AS block FROM sized),
dense AS (
    SELECT known.* EXCLUDE (tpep_pickup_datetime),
           origin.block || goal.block
           || [no_tip_amount, starting_time, trip_duration, trip_distance, passenger_count]
           AS vector
    FROM known
    JOIN blocks origin ON origin.column_name = 'pulocation' AND origin.label = pulocation
    JOIN blocks goal ON goal.column_name = 'dolocation' AND goal.label = dolocation)
SELECT * EXCLUDE (vector), CAST(len(vector) AS INTEGER) AS vector_size,
       CAST(list_where(range(len(vector)), [entry <> 0 FOR entry IN vector]) AS INTEGER[])
           AS vector_indices,
       [entry FOR entry IN vector IF entry <> 0] AS vector_values
FROM dense"""

TIP_FEATURE_DRIFT = f"""
WITH {FEATURES},
known AS (
    SELECT *, strftime(tpep_pickup_datetime, '%Y-%m') AS month FROM features
    WHERE tip_amount IS NOT NULL),
cells AS (
    SELECT month, NULL AS label,
           unnest(['tip_amount', 'no_tip_amount', 'starting_time', 'trip_duration',
                   'trip_distance', 'passenger_count']) AS column_name,
           unnest([tip_amount, no_tip_amount, starting_time, trip_duration,
                   trip_distance, passenger_count]) AS number
    FROM known
    UNION ALL SELECT month, pulocation, 'pulocation', NULL FROM known
    UNION ALL SELECT month, dolocation, 'dolocation', NULL FROM known),
tallies AS (
    SELECT pickup_month, column_name, number, label,
           count(*) FILTER (month = pickup_month) AS own,
           count(*) FILTER (month < pickup_month) AS earlier
    FROM cells JOIN (SELECT DISTINCT month AS pickup_month FROM known) ON month <= pickup_month
    GROUP BY ALL),
shares AS (
    SELECT *, CAST(sum(own) OVER whole AS BIGINT) AS month_rows,
           CAST(sum(earlier) OVER whole AS BIGINT) AS baseline_rows,
           sum(own) OVER rising AS own_up_to, sum(earlier) OVER rising AS earlier_up_to,
           min(number) FILTER (earlier > 0) OVER whole AS low,
           max(number) FILTER (earlier > 0) OVER whole AS high
    FROM tallies
    WINDOW whole AS (PARTITION BY pickup_month, column_name),
           rising AS (PARTITION BY pickup_month, column_name ORDER BY number))
SELECT pickup_month, column_name, month_rows, baseline_rows,
       CASE WHEN count(label) > 0 THEN sum(abs(own / month_rows - earlier / baseline_rows)) / 2
            ELSE max(abs(own_up_to / month_rows - earlier_up_to / baseline_rows)) END AS distance,
       CAST(sum(if(coalesce(number NOT BETWEEN low AND high, earlier = 0), own, 0)) AS BIGINT)
           AS unseen_rows
FROM shares WHERE baseline_rows > 0 GROUP BY 1, 2, 3, 4"""
