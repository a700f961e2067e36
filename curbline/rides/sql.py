"""DuckDB reference queries that the tests compare with the output of the ride-hail jobs.

Timestamps are timezone-naive and expressed in UTC.
"""

from curbline.trips.sql import ZONES

DECODED = r"""
texts AS (SELECT *, try(decode(msg_value)) AS content FROM ride_messages),
objects AS (
    SELECT *, CASE WHEN json_valid(content) AND regexp_matches(content, '^\s*\{')
                   THEN content END AS body
    FROM texts),
fields AS (
    SELECT *, json_extract_string(body, '$.event_time') AS time_text,
           CAST(json_extract(body, '$.location_id') AS VARCHAR) AS zone_text
    FROM objects),
decoded AS (
    SELECT msg_offset, try(decode(msg_key)) AS msg_key, msg_value, body,
           make_timestamp(epoch_us(broker_time)) AS broker_time,
           json_extract_string(body, '$.uuid') AS uuid,
           json_extract_string(body, '$.event_type') AS event_type,
           CASE WHEN regexp_matches(time_text, 'T.*(Z|[+-][0-9:]+)$')
                THEN make_timestamp(epoch_us(TRY_CAST(time_text AS TIMESTAMPTZ)))
                WHEN regexp_matches(time_text, '[0-9]T[0-9]')
                THEN TRY_CAST(time_text AS TIMESTAMP) END AS event_time,
           CASE WHEN regexp_full_match(zone_text, '-?[0-9]+')
                THEN TRY_CAST(zone_text AS INTEGER) END AS location_id
    FROM fields)"""

COUNTS_BY_TYPE = """
    count(*) FILTER (event_type = 'pickup') AS pickups,
    count(*) FILTER (event_type = 'dropoff') AS dropoffs"""

# Expand each row of `events` with a non-null timestamp into its five sliding windows.
WINDOWED = """
windowed AS (
    SELECT *, window_start + INTERVAL 5 MINUTE AS window_end
    FROM (SELECT *, date_trunc('minute', event_time) - to_minutes(unnest(range(5))) AS window_start
          FROM events WHERE event_time IS NOT NULL))"""

SELECT_BUSIEST_ZONES = """
SELECT window_start, window_end, event_type, location_id, location, event_count FROM counts
QUALIFY row_number() OVER (
    PARTITION BY window_start, event_type ORDER BY event_count DESC, location_id) = 1"""

ON_SERVICE_DAY = """
    CAST(pickup_datetime AS DATE) = '2024-09-03'
    AND CAST(dropoff_datetime AS DATE) = '2024-09-03'"""


def build_events_cte(condition: str = "true") -> str:
    """Build the ``events`` CTE from the rides that match ``condition``."""
    return f"""
events AS (
    SELECT 'pickup' AS event_type, pickup_datetime AS event_time, pulocationid AS location_id
    FROM ride_trips WHERE {condition}
    UNION ALL SELECT 'dropoff', dropoff_datetime, dolocationid FROM ride_trips WHERE {condition})"""


def build_counts_cte(condition: str = "true") -> str:
    """Build the ``counts`` CTE from the windowed events that match ``condition``."""
    return f"""{ZONES}, {WINDOWED},
counts AS (
    SELECT window_start, window_end, location_id, event_type, location, count(*) AS event_count
    FROM windowed JOIN zones USING (location_id) WHERE {condition} GROUP BY ALL)"""


_ALL_COUNTS = f"{build_events_cte()}, {build_counts_cte()}"

RIDE_WINDOW_COUNTS = f"WITH {_ALL_COUNTS} SELECT * FROM counts"

RIDE_BUSIEST_PER_WINDOW = f"WITH {_ALL_COUNTS} {SELECT_BUSIEST_ZONES}"

RIDE_BUSIEST_ZONE_LEAGUE = f"""
WITH {_ALL_COUNTS},
placed AS (
    SELECT *, row_number() OVER (
        PARTITION BY window_start, event_type ORDER BY event_count DESC, location_id) AS place
    FROM counts)
SELECT event_type, location_id, location, count(*) FILTER (place = 1) AS windows_won,
       max(event_count) AS peak_count,
       first(window_start ORDER BY event_count DESC, window_start) AS peak_window_start
FROM placed GROUP BY ALL"""

REPLAY_SLICE_MANIFEST = f"""
WITH {build_events_cte(ON_SERVICE_DAY)},
sliced AS (
    SELECT event_type,
           CASE WHEN hour(event_time) < 20 THEN 0
                ELSE 1 + date_diff('second', TIMESTAMP '2024-09-03 20:00:00', event_time) // 30
           END AS slice
    FROM events),
slices AS (
    SELECT CAST(slice AS INTEGER) AS slice, {COUNTS_BY_TYPE}
    FROM range(481) AS numbers(slice) LEFT JOIN sliced USING (slice) GROUP BY 1)
SELECT *, CAST(sum(pickups - dropoffs) OVER (ORDER BY slice) AS BIGINT) AS ongoing_trips
FROM slices"""

ONGOING_TRIPS_TIMELINE = f"""
WITH {build_events_cte("pickup_datetime IS NOT NULL AND dropoff_datetime IS NOT NULL")},
balances AS (
    SELECT *, CAST(sum(if(event_type = 'pickup', 1, -1)) OVER (ORDER BY event_time) AS BIGINT)
              AS balance
    FROM events)
SELECT date_trunc('minute', event_time) AS minute_start, {COUNTS_BY_TYPE},
       arg_max(balance, event_time) AS ongoing_trips, max(balance) AS peak_ongoing
FROM balances GROUP BY 1"""

ZONE_NET_FLOW = f"""
WITH {build_events_cte()},
hourly AS (
    SELECT location_id, date_trunc('hour', event_time) AS hour_start, {COUNTS_BY_TYPE}
    FROM events WHERE event_time IS NOT NULL AND location_id IS NOT NULL GROUP BY 1, 2)
SELECT *, dropoffs - pickups AS net_inflow,
       CAST(sum(dropoffs - pickups) OVER (
           PARTITION BY location_id, CAST(hour_start AS DATE) ORDER BY hour_start) AS BIGINT)
       AS day_balance
FROM hourly"""
