"""DuckDB reference queries that tests use to verify the trip reports."""

from curbline.trips.sql import CLEAN, DURATION, LABELLED, ZONES

_CARD_TRIPS = f"""{LABELLED},
card AS (
    SELECT *, CAST(hour(tpep_pickup_datetime) AS INTEGER) AS pickup_hour
    FROM labelled WHERE payment_type = 1)"""

_CARD_TRIPS_BY_DIMENSION = f"""{_CARD_TRIPS},
stacked AS (
    SELECT 'pickup' AS dimension, pulocation AS group_key, 1000 AS min_trips, * FROM card
    UNION ALL SELECT 'dropoff', dolocation, 1000, * FROM card
    UNION ALL SELECT 'hour', CAST(pickup_hour AS VARCHAR), 1, * FROM card
    UNION ALL SELECT 'passengers', CAST(passenger_count AS VARCHAR), 1, * FROM card)"""

TIP_MEASURES = """
    count(*) AS trips,
    count(*) FILTER (tip_amount IS DISTINCT FROM 0) AS tipped,
    count(*) FILTER (tip_amount IS DISTINCT FROM 0) / count(*) AS tipped_fraction,
    median(tip_amount) AS median_tip,
    avg(tip_amount) AS avg_tip"""


def _build_popularity_sql(keys: str) -> str:
    return f"""
WITH {LABELLED}
SELECT {keys}, count(*) AS trips, CAST(rank() OVER (ORDER BY count(*) DESC) AS INTEGER) AS trip_rank
FROM labelled GROUP BY {keys}"""


def _build_ranked_tips_sql(key: str, min_trips: int, rank_by: str) -> str:
    return f"""
WITH {_CARD_TRIPS},
profile AS (SELECT {key}, {TIP_MEASURES} FROM card GROUP BY {key} HAVING count(*) >= {min_trips})
SELECT *, CAST(row_number() OVER (ORDER BY round({rank_by}, 9) DESC NULLS LAST, {key}) AS INTEGER)
          AS place
FROM profile"""


POPULAR_PICKUP = _build_popularity_sql("pulocation")
POPULAR_DROPOFF = _build_popularity_sql("dolocation")
POPULAR_ROUTE = _build_popularity_sql("pulocation, dolocation")

TIP_BY_PICKUP = _build_ranked_tips_sql("pulocation", 1000, "median_tip")
TIP_BY_DROPOFF = _build_ranked_tips_sql("dolocation", 1000, "median_tip")
TIP_BY_HOUR = _build_ranked_tips_sql("pickup_hour", 1, "median_tip")
TIP_BY_PASSENGERS = _build_ranked_tips_sql("passenger_count", 1, "avg_tip")

TIP_BY_ROUTE = f"""
WITH {_CARD_TRIPS}
SELECT pulocation, dolocation, {TIP_MEASURES} FROM card GROUP BY pulocation, dolocation"""

TIP_RATE_PROFILES = f"""
WITH {_CARD_TRIPS_BY_DIMENSION},
rated AS (SELECT *, tip_amount / nullif(total_amount - tip_amount, 0) AS rate FROM stacked)
SELECT dimension, group_key, count(*) AS trips, count(rate) AS rated_trips,
       median(rate) AS median_rate, avg(rate) AS avg_rate
FROM rated GROUP BY dimension, group_key HAVING count(*) >= min(min_trips)"""

TRIP_ANALYTICS_REPORT = f"""
WITH {_CARD_TRIPS_BY_DIMENSION}
SELECT 'tip_by_' || dimension AS report, group_key, '' AS second_key, {TIP_MEASURES}
FROM stacked GROUP BY dimension, group_key HAVING count(*) >= min(min_trips)
UNION ALL SELECT 'popular_pickup', pulocation, '', count(*), NULL, NULL, NULL, NULL
FROM labelled GROUP BY pulocation
UNION ALL SELECT 'popular_dropoff', dolocation, '', count(*), NULL, NULL, NULL, NULL
FROM labelled GROUP BY dolocation
UNION ALL SELECT 'popular_route', pulocation, dolocation, count(*), NULL, NULL, NULL, NULL
FROM labelled GROUP BY pulocation, dolocation"""

TOP_DESTINATIONS_PER_PICKUP = f"""
WITH {LABELLED},
routes AS (SELECT pulocation, dolocation, count(*) AS trips FROM labelled GROUP BY ALL)
SELECT pulocation,
       CAST(row_number() OVER (PARTITION BY pulocation ORDER BY trips DESC, dolocation)
            AS INTEGER) AS place,
       dolocation, trips, trips / sum(trips) OVER (PARTITION BY pulocation) AS trip_share
FROM routes QUALIFY place <= 5"""

MONTHLY_ZONE_RANK_MOVES = f"""
WITH {LABELLED},
monthly AS (
    SELECT date_trunc('month', tpep_pickup_datetime) AS first_day, pulocation, count(*) AS trips
    FROM labelled GROUP BY ALL),
ranked AS (
    SELECT *, CAST(rank() OVER (PARTITION BY first_day ORDER BY trips DESC) AS INTEGER) AS trip_rank
    FROM monthly)
SELECT strftime(this.first_day, '%Y-%m') AS pickup_month, this.pulocation, this.trips,
       this.trip_rank, earlier.trips AS previous_trips, earlier.trip_rank AS previous_rank
FROM ranked this
LEFT JOIN ranked earlier
  ON earlier.pulocation = this.pulocation
 AND earlier.first_day = this.first_day - INTERVAL 1 MONTH"""

BOROUGH_FLOWS = f"""
WITH {ZONES}, {CLEAN}
SELECT CASE grouping(origin.borough, goal.borough)
           WHEN 0 THEN 'pair' WHEN 1 THEN 'pickup' ELSE 'all' END AS grain,
       origin.borough AS pickup_borough, goal.borough AS dropoff_borough, count(*) AS trips,
       sum(total_amount) AS total_sum, avg(tip_amount) FILTER (payment_type = 1) AS avg_card_tip
FROM clean
JOIN zones origin ON origin.location_id = pulocationid
JOIN zones goal ON goal.location_id = dolocationid
GROUP BY ROLLUP (origin.borough, goal.borough) HAVING count(*) > 0"""

ZONE_WEEKDAY_HOUR_PROFILE = f"""
WITH {LABELLED},
cells AS (
    SELECT pulocation, CAST(isodow(tpep_pickup_datetime) AS INTEGER) AS pickup_weekday,
           CAST(hour(tpep_pickup_datetime) AS INTEGER) AS pickup_hour, count(*) AS trips,
           median(tip_amount) FILTER (payment_type = 1) AS median_card_tip
    FROM labelled GROUP BY ALL)
SELECT pulocation, pickup_weekday, pickup_hour, trips,
       CAST(rank() OVER (PARTITION BY pickup_weekday, pickup_hour ORDER BY trips DESC)
            AS INTEGER) AS zone_rank,
       median_card_tip
FROM cells"""

DAILY_TRIP_TREND = f"""
WITH {CLEAN},
days AS (
    SELECT CAST(day_start AS DATE) AS pickup_date, count(total_amount) AS trips,
           coalesce(sum(total_amount), 0) AS total_sum,
           median(tip_amount) FILTER (payment_type = 1) AS median_card_tip
    FROM generate_series(TIMESTAMP '2024-01-01', TIMESTAMP '2024-09-30', INTERVAL 1 DAY)
         AS calendar(day_start)
    LEFT JOIN clean ON date_trunc('day', tpep_pickup_datetime) = day_start
    GROUP BY day_start)
SELECT *, avg(trips) OVER (ORDER BY pickup_date ROWS 6 PRECEDING) AS trips_avg_7d FROM days"""

ROUTE_TRAVEL_TIMES = f"""
WITH {LABELLED},
timed AS (SELECT *, {DURATION} AS duration FROM labelled)
SELECT pulocation, dolocation, count(*) AS trips,
       quantile_cont(duration, 0.5) AS median_seconds, quantile_cont(duration, 0.9) AS p90_seconds,
       quantile_cont(trip_distance * 3600 / duration, 0.5) AS median_mph
FROM timed WHERE duration > 0 GROUP BY ALL"""

TAXI_RIDE_SHARE_BY_ZONE = f"""
WITH {ZONES},
pickups AS (
    SELECT tpep_pickup_datetime AS pickup_time, pulocationid, true AS is_taxi FROM taxi_trips
    UNION ALL SELECT pickup_datetime, pulocationid, false FROM ride_trips)
SELECT strftime(pickup_time, '%Y-%m') AS pickup_month, pulocationid AS location_id, location,
       count(*) FILTER (is_taxi) AS taxi_pickups, count(*) FILTER (NOT is_taxi) AS ride_pickups,
       count(*) FILTER (is_taxi) / count(*) AS taxi_share
FROM pickups LEFT JOIN zones ON zones.location_id = pulocationid
WHERE pickup_time IS NOT NULL AND pulocationid IS NOT NULL
GROUP BY 1, 2, 3"""
