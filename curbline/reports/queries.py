"""Entry points that run each trip report against a data directory."""

from pyspark.sql import DataFrame, SparkSession

from curbline.reports import popularity, publishing, route_sketches, tips, traffic
from curbline.session import new_scratch_path
from curbline.sources.dataset import Dataset
from curbline.sources.tables import materialize
from curbline.trips.cleaning import clean_trips
from curbline.trips.enrichment import enrich_trips


def popular_pickup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank pickup zones by clean trip count."""
    return popularity.rank_by_popularity(
        _load_enriched_trips(spark, data_dir), ["pulocation"]
    )


def popular_dropoff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank dropoff zones by clean trip count."""
    return popularity.rank_by_popularity(
        _load_enriched_trips(spark, data_dir), ["dolocation"]
    )


def popular_route(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank zone-to-zone routes by clean trip count."""
    return popularity.rank_by_popularity(
        _load_enriched_trips(spark, data_dir), popularity.ROUTE
    )


def top_destinations_per_pickup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five most frequent destinations for each pickup zone."""
    return popularity.top_destinations(_load_enriched_trips(spark, data_dir))


def monthly_zone_rank_moves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report month-over-month changes in pickup zone popularity."""
    return popularity.compute_monthly_rank_changes(
        _load_enriched_trips(spark, data_dir)
    )


def tip_by_pickup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile card tips in pickup zones that meet the minimum trip count, highest median first."""
    return tips.build_ranked_tip_profile(
        _load_enriched_trips(spark, data_dir), tips.BY_PICKUP
    )


def tip_by_dropoff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile card tips in dropoff zones that meet the minimum trip count, highest median first."""
    return tips.build_ranked_tip_profile(
        _load_enriched_trips(spark, data_dir), tips.BY_DROPOFF
    )


def tip_by_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile card tips by pickup hour, highest median first."""
    return tips.build_ranked_tip_profile(
        _load_enriched_trips(spark, data_dir), tips.BY_HOUR
    )


def tip_by_passengers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile card tips by passenger count, highest mean first."""
    return tips.build_ranked_tip_profile(
        _load_enriched_trips(spark, data_dir), tips.BY_PASSENGERS
    )


def tip_by_route(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile card tips by route, with no minimum trip count."""
    return tips.build_tip_profile(
        _load_enriched_trips(spark, data_dir), popularity.ROUTE
    )


def tip_rate_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile card tips as a fraction of the pre-tip total to avoid bias toward long trips."""
    return tips.profile_tip_rates(_load_enriched_trips(spark, data_dir))


def tip_quantiles_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate p50, p90 and p99 card tips per pickup zone in bounded memory."""
    return tips.approximate_tip_quantiles(
        _load_enriched_trips(spark, data_dir), ["pulocation"]
    )


def trip_analytics_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Materialize the enriched table, publish the seven standard reports and return their union."""
    enriched_df = materialize(_load_enriched_trips(spark, data_dir), "enriched")
    reports = publishing.publish_reports(
        enriched_df, new_scratch_path(spark, "reports")
    )
    return publishing.union_reports(reports)


def borough_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate trips, revenue and card tips by borough pair, with subtotals and a grand total."""
    zones = Dataset(spark, data_dir).zones()
    return traffic.aggregate_borough_flows(_load_clean_trips(spark, data_dir), zones)


def zone_weekday_hour_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile demand and card tips by pickup zone, weekday and hour."""
    return traffic.build_weekday_hour_profile(_load_enriched_trips(spark, data_dir))


def daily_trip_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily trips, revenue and median card tip, with a 7-day moving average of trips."""
    return traffic.compute_daily_trend(_load_clean_trips(spark, data_dir))


def route_travel_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the median duration, p90 duration and median speed per route."""
    return traffic.compute_travel_times(_load_enriched_trips(spark, data_dir))


def taxi_ride_share_by_zone(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the taxi share of combined taxi and ride-hail pickups per zone and month."""
    dataset = Dataset(spark, data_dir)
    return traffic.taxi_share(
        dataset.taxi_trips(), dataset.ride_trips(), dataset.zones()
    )


def distinct_routes_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Materialize daily route sketches and merge them to estimate distinct routes per period."""
    sketches = materialize(
        route_sketches.build_daily_sketches(_load_clean_trips(spark, data_dir)),
        "route-sketches",
    )
    return route_sketches.estimate_routes_per_period(sketches)


def _load_clean_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    return clean_trips(Dataset(spark, data_dir).taxi_trips())


def _load_enriched_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    dataset = Dataset(spark, data_dir)
    return enrich_trips(dataset.taxi_trips(), dataset.zones())
