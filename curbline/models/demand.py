"""Ride-hail demand per zone: week-ahead forecasts and clustering by hourly profile."""

from datetime import date

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    bool_or,
    coalesce,
    col,
    explode,
    floor,
    least,
    lit,
    pmod,
    sequence,
    sqrt,
    timestamp_seconds,
    try_divide,
    unix_seconds,
    unix_timestamp,
    when,
    zip_with,
)

from curbline.functions.clock import HOUR, as_instant, start_of_day
from curbline.sources.tables import materialize

DEFAULT_FORECAST_START = date(2024, 9, 24)

_WEEK_HOURS = 168
# Prior strength: pickups at an hour of the week for a zone to weigh as much as the city profile.
_PRIOR_PICKUPS = 4.0
_CLUSTERING_ATTEMPTS = 20


def forecast_week(
    rides: DataFrame,
    start_date: date = DEFAULT_FORECAST_START,
    weekly_decay: float = 0.9,
) -> DataFrame:
    """Return forecast and actual pickups for 168 hours from ``start_date``, for zones with history.

    The forecast is the zone's exponentially weighted mean for that hour of the week, with weights
    decaying by a factor of ``weekly_decay`` per week. It is shrunk toward the citywide weekly
    profile, scaled to the zone's volume. This barely affects busy zones, but keeps a one-off
    pickup in a low-volume zone from being forecast every week.
    """
    start = unix_timestamp(start_of_day(start_date))
    hour = floor((unix_timestamp("pickup_datetime") - start) / HOUR)
    hourly = _select_pickups(rides).groupBy("location_id", hour.alias("hour")).count()
    hourly = materialize(hourly, "hourly-pickups")
    is_past = col("hour") < 0
    weeks_back = floor((-1 - col("hour")) / _WEEK_HOURS)
    hourly = hourly.withColumn("weight", when(is_past, F.pow(weekly_decay, weeks_back)))
    hour_of_week = pmod("hour", lit(_WEEK_HOURS)).alias("hour_of_week")
    observed = hourly.groupBy("location_id", hour_of_week).agg(
        bool_or(is_past).alias("known"),
        F.sum(col("count") * col("weight")).alias("past"),
        F.sum(when(weeks_back == -1, col("count"))).alias("actual_pickups"),
    )
    all_hours = explode(sequence(lit(0), lit(_WEEK_HOURS - 1))).alias("hour_of_week")
    grid = (
        observed.filter("known").select("location_id").distinct().select("*", all_hours)
    )
    counts = grid.join(observed, ["location_id", "hour_of_week"], "left").fillna(0)

    by_zone = Window.partitionBy("location_id")
    by_hour = Window.partitionBy("hour_of_week")
    counts = counts.withColumn("in_city", F.sum("past").over(by_hour))
    city_share = coalesce(
        try_divide("in_city", F.sum("in_city").over(by_zone)), lit(0.0)
    )
    expected = F.sum("past").over(by_zone) * city_share
    smoothed = expected * (col("past") + _PRIOR_PICKUPS) / (expected + _PRIOR_PICKUPS)
    start_seconds = unix_seconds(as_instant(start_of_day(start_date)))
    weeks = _count_observed_weeks(hourly.filter(is_past))
    same_day = floor(col("hour_of_week") / 24) == col("day_of_week")
    return counts.join(weeks, same_day, "left").select(
        "location_id",
        timestamp_seconds(start_seconds + col("hour_of_week") * HOUR).alias(
            "hour_start"
        ),
        "actual_pickups",
        coalesce(try_divide(smoothed, col("weeks")), lit(0.0)).alias(
            "forecast_pickups"
        ),
    )


def hourly_profiles(rides: DataFrame) -> DataFrame:
    """Return each zone's total ``pickups`` and their distribution by hour as ``hour_shares``."""
    counts = (
        _select_pickups(rides)
        .groupBy("location_id", F.hour("pickup_datetime").alias("hour"))
        .count()
    )
    total = F.sum("count")
    hourly = [
        F.sum(when(col("hour") == h, col("count")).otherwise(0)) for h in range(24)
    ]
    return counts.groupBy("location_id").agg(
        total.alias("pickups"),
        array(*[count / total for count in hourly]).alias("hour_shares"),
    )


def cluster_zones(rides: DataFrame, k: int = 4) -> DataFrame:
    """Cluster zones by hourly profile using k-means, weighted by pickup count."""
    profiles = materialize(
        hourly_profiles(rides).orderBy("location_id"), "zone-profiles"
    )
    k = min(k, profiles.select("hour_shares").distinct().count())
    if k < 2:
        return profiles.withColumns({"cluster_id": lit(0), "centre_distance": lit(0.0)})
    points = profiles.withColumn("features", array_to_vector(col("hour_shares")))
    model = _fit_without_empty_cluster(points, k)
    centroids = array(*[lit(centroid) for centroid in model.clusterCenters()])
    diffs = zip_with("hour_shares", centroids[col("cluster_id")], lambda x, y: x - y)
    distance = sqrt(aggregate(diffs, lit(0.0), lambda acc, x: acc + x * x))
    return (
        model.transform(points).drop("features").withColumn("centre_distance", distance)
    )


def _count_observed_weeks(history: DataFrame) -> DataFrame:
    """Return the weighted number of ``weeks`` observed for each day of the week.

    A day counts as fully observed if it has pickups in at least half as many zone-hours as the
    best-covered day. Sparser days count proportionally, so an isolated record adds little exposure.
    """
    days = history.groupBy(floor(col("hour") / 24).alias("day"), "weight").count()
    coverage = least(2 * col("count") / days.agg(F.max("count")).scalar(), lit(1.0))
    day_of_week = pmod("day", lit(7)).alias("day_of_week")
    weighted = days.select(day_of_week, (coverage * col("weight")).alias("weeks"))
    return weighted.groupBy("day_of_week").agg(F.sum("weeks").alias("weeks"))


def _fit_without_empty_cluster(points: DataFrame, k: int) -> KMeansModel:
    """Run k-means to convergence, retrying with the next seed if any cluster is empty."""
    kmeans = KMeans(
        k=k, weightCol="pickups", predictionCol="cluster_id", tol=1e-12, maxIter=500
    )
    for seed in range(_CLUSTERING_ATTEMPTS):
        model = kmeans.setSeed(seed).fit(points)
        if sum(size > 0 for size in model.summary.clusterSizes) == k:
            return model
    raise RuntimeError(f"Found no grouping into {k} kinds of zone.")


def _select_pickups(rides: DataFrame) -> DataFrame:
    valid_rides = rides.filter(
        "pickup_datetime IS NOT NULL AND pulocationid IS NOT NULL"
    )
    return valid_rides.select(
        "pickup_datetime", col("pulocationid").alias("location_id")
    )
