"""DuckDB reference queries that tests use to verify the data quality checks."""

from curbline.rides.sql import DECODED
from curbline.trips.sql import CLEAN, ZONES

_RULE_NAMES = """['date_range', 'flag', 'passengers', 'total', 'fare', 'distance', 'pickup_zone',
                  'dropoff_zone', 'lookup']"""

# `failed` lists the numbers of the rules that a trip fails.
_RULE_RESULTS = f"""{ZONES},
tested AS (
    SELECT *, [CAST(tpep_pickup_datetime AS DATE) BETWEEN '2024-01-01' AND '2024-09-30'
                   AND CAST(tpep_dropoff_datetime AS DATE) BETWEEN '2024-01-01' AND '2024-09-30',
               store_and_fwd_flag IS NOT NULL, passenger_count >= 1, total_amount > 0,
               fare_amount > 3, trip_distance > 0, pulocationid <> 264, dolocationid <> 264,
               pulocationid IN (SELECT location_id FROM zones)
                   AND dolocationid IN (SELECT location_id FROM zones)] AS passes
    FROM taxi_trips),
judged AS (
    SELECT * EXCLUDE (passes), [n FOR n IN range(1, 10) IF passes[n] IS NOT TRUE] AS failed
    FROM tested)"""

CLEANING_RULE_AUDIT = f"""
WITH {_RULE_RESULTS},
per_rule AS (SELECT *, CAST(unnest(range(1, 10)) AS INTEGER) AS rule_no FROM judged)
SELECT source_month, rule_no, {_RULE_NAMES}[rule_no] AS rule_name,
       count(*) FILTER (list_contains(failed, rule_no)) AS failing,
       count(*) FILTER (failed = [rule_no]) AS failing_only,
       count(*) FILTER (coalesce(list_min(failed), 10) > rule_no) AS remaining
FROM per_rule GROUP BY source_month, rule_no"""

REJECTED_TRIPS_QUARANTINE = f"""
WITH {_RULE_RESULTS}
SELECT * EXCLUDE (failed), array_to_string(list_select({_RULE_NAMES}, failed), ',') AS reasons
FROM judged WHERE len(failed) > 0"""

VOIDED_TRIP_AUDIT = f"""
WITH {CLEAN},
voided AS (
    SELECT * EXCLUDE (source_month) FROM clean
    INTERSECT ALL
    SELECT * EXCLUDE (source_month)
           REPLACE (-fare_amount AS fare_amount, -tip_amount AS tip_amount,
                    -total_amount AS total_amount)
    FROM taxi_trips),
marked AS (
    SELECT tpep_pickup_datetime, total_amount, false AS is_void FROM clean
    UNION ALL SELECT tpep_pickup_datetime, total_amount, true FROM voided)
SELECT strftime(tpep_pickup_datetime, '%Y-%m') AS pickup_month,
       count(*) FILTER (NOT is_void) AS trips, count(*) FILTER (is_void) AS voided_trips,
       sum(total_amount) FILTER (NOT is_void) AS total_sum,
       coalesce(sum(total_amount) FILTER (is_void), 0) AS voided_sum
FROM marked GROUP BY 1"""

MONTHLY_FILE_PROFILE = """
WITH different AS (
    SELECT source_month, count(*) AS n FROM (SELECT DISTINCT * FROM taxi_trips) GROUP BY 1),
complete AS (SELECT source_month, count(*) AS n FROM taxi_trips WHERE COLUMNS(*) IS NOT NULL
             GROUP BY 1)
SELECT source_month, count(*) AS row_count, count(*) - min(different.n) AS repeated_rows,
       count(*) - coalesce(min(complete.n), 0) AS rows_with_null,
       count(*) FILTER (strftime(tpep_pickup_datetime, '%Y-%m') <> source_month)
           AS other_month_rows,
       count(*) FILTER (tpep_dropoff_datetime <= tpep_pickup_datetime) AS bad_duration_rows,
       min(tpep_pickup_datetime) AS first_pickup, max(tpep_pickup_datetime) AS last_pickup
FROM taxi_trips JOIN different USING (source_month) LEFT JOIN complete USING (source_month)
GROUP BY source_month"""

UNMATCHED_ZONE_IDS = f"""
WITH {ZONES}, {DECODED},
ids AS (
    SELECT 'taxi_pickup' AS source_name, pulocationid AS location_id FROM taxi_trips
    UNION ALL SELECT 'taxi_dropoff', dolocationid FROM taxi_trips
    UNION ALL SELECT 'ride_pickup', pulocationid FROM ride_trips
    UNION ALL SELECT 'ride_dropoff', dolocationid FROM ride_trips
    UNION ALL SELECT 'message', location_id FROM decoded),
shares AS (
    SELECT source_name, location_id, count(*) AS row_count,
           count(*) / sum(count(*)) OVER (PARTITION BY source_name) AS row_share
    FROM ids GROUP BY source_name, location_id)
SELECT * FROM shares ANTI JOIN zones USING (location_id)"""

EVENT_LATENESS_AUDIT = f"""
WITH {DECODED},
lags AS (
    SELECT epoch_us(max(event_time) OVER (
               ORDER BY msg_offset ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING))
           - epoch_us(event_time) AS lag_us
    FROM decoded WHERE event_time IS NOT NULL),
tallies AS (
    SELECT allowed_minutes, (SELECT count(*) FROM lags) AS event_count,
           (SELECT count(*) FROM lags WHERE lag_us > allowed_minutes * 60000000::BIGINT)
               AS late_events
    FROM (VALUES (0), (1), (5), (15), (60)) AS allowances(allowed_minutes))
SELECT *, late_events / nullif(event_count, 0) AS late_fraction FROM tallies"""

REUSED_EVENT_IDS = f"""
WITH {DECODED}
SELECT uuid, count(*) AS message_count,
       count(DISTINCT (event_type, event_time, location_id)) AS versions,
       min(event_time) AS first_event_time, max(event_time) AS last_event_time
FROM decoded WHERE uuid IS NOT NULL GROUP BY uuid HAVING versions >= 3"""

BOROUGH_FEED_SILENCES = f"""
WITH {ZONES}, {DECODED},
located AS (
    SELECT borough, date_trunc('minute', broker_time) AS minute_start
    FROM decoded JOIN zones USING (location_id)),
minutes AS (
    SELECT borough, minute_start, count(*) AS own,
           sum(count(*)) OVER (PARTITION BY minute_start) - count(*) AS others,
           sum(count(*)) OVER (PARTITION BY borough) AS own_total, sum(count(*)) OVER () AS total
    FROM located GROUP BY borough, minute_start),
ratios AS (SELECT *, own_total / nullif(total - own_total, 0) AS ratio FROM minutes),
heard AS (
    SELECT borough, ratio, minute_start FROM ratios WHERE own >= others * ratio / 4
    UNION SELECT borough, ratio, NULL FROM ratios),
gaps AS (
    SELECT borough, ratio, minute_start AS silent_until,
           coalesce(lag(minute_start) OVER (PARTITION BY borough ORDER BY minute_start NULLS LAST)
                    + INTERVAL 1 MINUTE, (SELECT min(minute_start) FROM minutes)) AS silent_from,
           coalesce(minute_start, (SELECT max(minute_start) + INTERVAL 1 MINUTE FROM minutes))
               AS known_until
    FROM heard)
SELECT gaps.borough, silent_from, silent_until, sum(own) * ratio AS expected_messages
FROM gaps JOIN minutes ON minute_start >= silent_from AND minute_start < known_until
WHERE minutes.borough IS DISTINCT FROM gaps.borough
  AND known_until >= silent_from + INTERVAL 5 MINUTE
GROUP BY gaps.borough, silent_from, silent_until, ratio HAVING expected_messages >= 20"""
