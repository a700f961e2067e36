"""Zone and route popularity rankings.

Trip counts are partially aggregated before the shuffle. Ranking runs on the counts, with at most
one row per zone pair, so window sizes stay bounded as trip volume grows.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import add_months, col, count, desc, lag, rank, when

from curbline.functions.clock import format_year_month, month_start
from curbline.operators.ranking import top_n_per_group
from curbline.schemas import PICKUP_TIME

ROUTE = ("pulocation", "dolocation")


def count_trips(trips: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the trip count for each group in a ``trips`` column."""
    return trips.groupBy(*keys).agg(count("*").alias("trips"))


def rank_counts(counts: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Sort by trip count descending and add ``trip_rank``; ties share the same rank."""
    ranked_df = counts.withColumn(
        "trip_rank", rank().over(Window.orderBy(desc("trips")))
    )
    return ranked_df.orderBy(desc("trips"), *keys)


def rank_by_popularity(trips: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Rank the zones or routes of enriched trips by trip count."""
    return rank_counts(count_trips(trips, keys), keys)


def top_destinations(trips: DataFrame, top_n: int = 5) -> DataFrame:
    """Return the top destinations per pickup zone, with their share of that zone's trips."""
    zone_total = F.sum("trips").over(Window.partitionBy("pulocation"))
    route_counts = count_trips(trips, ROUTE).withColumn(
        "trip_share", col("trips") / zone_total
    )
    top_routes = top_n_per_group(
        route_counts, ["pulocation"], [desc("trips"), "dolocation"], top_n
    )
    return top_routes.select("pulocation", "place", "dolocation", "trips", "trip_share")


def compute_monthly_rank_changes(trips: DataFrame) -> DataFrame:
    """Compute each pickup zone's monthly trip count and rank, with the previous month's values."""
    monthly_counts = count_trips(
        trips.withColumn("month", month_start(PICKUP_TIME)), ["month", "pulocation"]
    )
    month_window = Window.partitionBy("month").orderBy(desc("trips"))
    zone_window = Window.partitionBy("pulocation").orderBy("month")
    is_consecutive_month = lag("month").over(zone_window) == add_months("month", -1)
    return monthly_counts.withColumn("trip_rank", rank().over(month_window)).select(
        format_year_month("month").alias("pickup_month"),
        "pulocation",
        "trips",
        "trip_rank",
        when(is_consecutive_month, lag("trips").over(zone_window)).alias(
            "previous_trips"
        ),
        when(is_consecutive_month, lag("trip_rank").over(zone_window)).alias(
            "previous_rank"
        ),
    )
