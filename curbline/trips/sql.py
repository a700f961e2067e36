"""DuckDB common table expressions (CTEs) for trip cleaning, zone enrichment and features.

The ``sql`` module next to each ``queries`` module uses these CTEs to define reference queries
that are independent of the Spark code. The tests compare the two implementations.
"""

ZONES = """
zones AS (
    SELECT TRY_CAST(trim(locationid) AS INTEGER) AS location_id,
           concat_ws(',', zone_name, borough) AS location, borough
    FROM taxi_zones
    WHERE regexp_full_match(trim(locationid), '[+-]?[0-9]+')
      AND TRY_CAST(trim(locationid) AS INTEGER) IS NOT NULL)"""

CLEAN = """
clean AS (
    SELECT * FROM taxi_trips
    WHERE CAST(tpep_pickup_datetime AS DATE) BETWEEN '2024-01-01' AND '2024-09-30'
      AND CAST(tpep_dropoff_datetime AS DATE) BETWEEN '2024-01-01' AND '2024-09-30'
      AND store_and_fwd_flag IS NOT NULL AND passenger_count >= 1 AND total_amount > 0
      AND fare_amount > 3 AND trip_distance > 0 AND pulocationid <> 264 AND dolocationid <> 264)"""

LABELLED = f"""{ZONES}, {CLEAN},
labelled AS (
    SELECT clean.*, origin.location AS pulocation, goal.location AS dolocation
    FROM clean
    JOIN zones origin ON origin.location_id = pulocationid
    JOIN zones goal ON goal.location_id = dolocationid)"""

DURATION = "date_diff('second', tpep_pickup_datetime, tpep_dropoff_datetime)"

FEATURES = f"""{LABELLED},
features AS (
    SELECT tip_amount, total_amount - tip_amount AS no_tip_amount,
           CAST(date_diff('second', date_trunc('day', tpep_pickup_datetime), tpep_pickup_datetime)
                AS INTEGER) AS starting_time,
           {DURATION} AS trip_duration,
           trip_distance, pulocation, dolocation, passenger_count, tpep_pickup_datetime
    FROM labelled
    WHERE payment_type = 1 AND total_amount < 250
      AND pulocationid <> 265 AND dolocationid <> 265)"""
