"""DuckDB reference queries that give the expected results of the streaming jobs in tests."""

from curbline.reports.sql import TIP_MEASURES
from curbline.rides.sql import (
    SELECT_BUSIEST_ZONES,
    COUNTS_BY_TYPE,
    DECODED,
    ON_SERVICE_DAY,
    WINDOWED,
    build_counts_cte,
    build_events_cte,
)
from curbline.trips.sql import LABELLED, ZONES

IS_COUNTED = """
    event_type IN ('pickup', 'dropoff') AND event_time IS NOT NULL AND location_id IS NOT NULL"""

_IS_CLOSED = """
    window_end + INTERVAL 5 MINUTE
    <= (SELECT max(event_time) FROM events WHERE events.location_id IS NOT NULL)"""

CLOSED_COUNTS = f"""
events AS (SELECT * FROM decoded WHERE {IS_COUNTED}), {build_counts_cte(_IS_CLOSED)}"""

LATEST = """
latest AS (
    SELECT uuid, event_type, event_time, location_id, msg_key, broker_time, msg_offset
    FROM decoded WHERE uuid IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY uuid ORDER BY broker_time DESC, msg_offset DESC) = 1)"""

STREAM_DECODE_EVENTS = f"""
WITH {DECODED}
SELECT msg_offset, msg_key, broker_time, uuid, event_type, event_time, location_id FROM decoded"""

STREAM_MESSAGE_QUARANTINE = f"""
WITH {DECODED}
SELECT msg_offset,
       CASE WHEN msg_value IS NULL OR octet_length(msg_value) = 0 THEN 'no_value'
            WHEN body IS NULL THEN 'not_json_object'
            WHEN uuid IS NULL THEN 'no_uuid'
            WHEN event_type IS NULL THEN 'no_event_type' END AS reason,
       broker_time, CAST(octet_length(msg_value) AS INTEGER) AS value_bytes
FROM decoded WHERE reason IS NOT NULL"""

STREAM_DEDUP_EVENTS = f"""
WITH {DECODED}
SELECT DISTINCT uuid, event_type, event_time, location_id FROM decoded WHERE uuid IS NOT NULL"""

STREAM_UPSERT_EVENTS = f"WITH {DECODED}, {LATEST} SELECT * FROM latest"

EVENT_TABLE_HOURLY_COUNTS = f"""
WITH {DECODED}, {LATEST}
SELECT date_trunc('hour', event_time) AS hour_start, location_id, event_type,
       count(*) AS event_count
FROM latest WHERE event_time IS NOT NULL GROUP BY ALL"""

STREAM_ONGOING_TRIPS = f"""
WITH {DECODED} SELECT {COUNTS_BY_TYPE}, pickups - dropoffs AS ongoing_trips FROM decoded"""

STREAM_ZONE_BALANCE = f"""
WITH {ZONES}, {DECODED}
SELECT location_id, location, {COUNTS_BY_TYPE}, dropoffs - pickups AS net_inflow,
       max(event_time) AS last_event_time
FROM decoded JOIN zones USING (location_id)
WHERE event_type IN ('pickup', 'dropoff') GROUP BY location_id, location"""

STREAM_DEMAND_SURGES = f"""
WITH {DECODED},
live AS (
    SELECT date_trunc('hour', event_time) AS hour_start, location_id, count(*) AS pickups
    FROM decoded WHERE {IS_COUNTED} AND event_type = 'pickup' GROUP BY ALL),
compared AS (
    SELECT *, sum(pickups) OVER (PARTITION BY hour_start) AS live_total,
           (SELECT count(pulocationid) + 1 FROM ride_trips
            WHERE hour(pickup_datetime) = hour(hour_start)) AS past_total,
           (SELECT count(*) + 1 FROM ride_trips
            WHERE hour(pickup_datetime) = hour(hour_start) AND pulocationid = location_id) AS past
    FROM live)
SELECT hour_start, location_id, pickups, live_total * past / past_total AS expected_pickups
FROM compared WHERE pickups >= 5 AND pickups * past_total > 3 * live_total * past"""

STREAM_WINDOW_COUNTS = f"WITH {DECODED}, {CLOSED_COUNTS} SELECT * FROM counts"

STREAM_BUSIEST_PER_WINDOW = f"WITH {DECODED}, {CLOSED_COUNTS} {SELECT_BUSIEST_ZONES}"

STREAM_RECENT_PICKUPS = f"""
WITH {DECODED},
events AS (SELECT * FROM decoded WHERE event_type IN ('pickup', 'dropoff')), {WINDOWED}
SELECT window_start, window_end, {COUNTS_BY_TYPE} FROM windowed
WHERE window_end + INTERVAL 5 MINUTE <= (SELECT max(event_time) FROM events) GROUP BY 1, 2"""

REPLAY_AND_CONSUME = f"""
WITH {build_events_cte(ON_SERVICE_DAY)}, {build_counts_cte(_IS_CLOSED)} {SELECT_BUSIEST_ZONES}"""

STREAM_TIP_PROFILES = f"""
WITH {LABELLED}
SELECT strftime(tpep_pickup_datetime, '%Y-%m') AS pickup_month, pulocation, {TIP_MEASURES}
FROM labelled WHERE payment_type = 1 GROUP BY 1, 2"""
