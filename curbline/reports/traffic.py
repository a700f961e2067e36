"""Traffic reports: borough flows, weekday and hour profiles, daily trends and travel times."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_if,
    date_add,
    desc,
    grouping_id,
    hour,
    lit,
    rank,
    try_divide,
    when,
)

from curbline.functions.clock import HOUR, iso_weekday, format_year_month, month_start
from curbline.operators import quantiles
from curbline.operators.quantiles import FREQUENCY, VALUE
from curbline.reports.popularity import ROUTE
from curbline.reports.tips import card_tip
from curbline.schemas import PICKUP_TIME
from curbline.trips.cleaning import DEFAULT_RULES, CleaningRules
from curbline.trips.enrichment import attach_zone
from curbline.trips.features import trip_duration

# Routes have high cardinality, so the quantile search uses fairly coarse bins, each 4% wide.
_ROUTE_BINS_PER_DOUBLING = 16


def aggregate_borough_flows(clean_df: DataFrame, zones: DataFrame) -> DataFrame:
    """Aggregate trips, revenue and mean card tip per borough pair, per pickup borough and overall.

    ``grain`` distinguishes subtotals from rows whose borough is null in the lookup.
    """
    trips = attach_zone(
        clean_df, zones, "pulocationid", "pickup_borough", attribute="borough"
    )
    trips = attach_zone(
        trips, zones, "dolocationid", "dropoff_borough", attribute="borough"
    )
    borough_keys = ("pickup_borough", "dropoff_borough")
    # Pre-aggregate by borough pair because the rollup triples its input rows.
    pair_totals = trips.groupBy(*borough_keys).agg(
        count("*").alias("trips"),
        F.sum("total_amount").alias("total_sum"),
        F.sum(card_tip()).alias("tip_sum"),
        count(card_tip()).alias("tip_count"),
    )
    grain = when(grouping_id() == 0, "pair").when(grouping_id() == 1, "pickup")
    flows = pair_totals.rollup(*borough_keys).agg(
        grain.otherwise("all").alias("grain"),
        F.sum("trips").alias("trips"),
        F.sum("total_sum").alias("total_sum"),
        try_divide(F.sum("tip_sum"), F.sum("tip_count")).alias("avg_card_tip"),
    )
    return flows.select("grain", *borough_keys, "trips", "total_sum", "avg_card_tip")


def build_weekday_hour_profile(trips: DataFrame) -> DataFrame:
    """Compute each pickup zone's trip count, rank and median card tip per weekday and hour."""
    time_columns = {
        "pickup_weekday": iso_weekday(PICKUP_TIME),
        "pickup_hour": hour(PICKUP_TIME),
    }
    keys = ["pulocation", *time_columns]
    hourly_stats = (
        quantiles.build_histogram(trips.withColumns(time_columns), keys, card_tip())
        .groupBy(*keys)
        .agg(
            quantiles.row_count().alias("trips"),
            quantiles.quantile(0.5).alias("median_card_tip"),
        )
    )
    zone_rank = rank().over(Window.partitionBy(*time_columns).orderBy(desc("trips")))
    return hourly_stats.select(
        *keys, "trips", zone_rank.alias("zone_rank"), "median_card_tip"
    )


def compute_daily_trend(
    clean_df: DataFrame, rules: CleaningRules = DEFAULT_RULES
) -> DataFrame:
    """Compute daily trips, revenue and median card tip, with a 7-day moving average of trips.

    Every date in the range set by ``rules`` is included, even if it has no trips.
    """
    pickup_date = col(PICKUP_TIME).cast("date").alias("pickup_date")
    daily_stats = (
        clean_df.groupBy(pickup_date, card_tip().alias(VALUE))
        .agg(count("*").alias(FREQUENCY), F.sum("total_amount").alias("total_sum"))
        .groupBy("pickup_date")
        .agg(
            quantiles.row_count().alias("trips"),
            F.sum("total_sum").alias("total_sum"),
            quantiles.quantile(0.5).alias("median_card_tip"),
        )
    )
    day_count = (rules.last_day - rules.first_day).days + 1
    date_spine = clean_df.sparkSession.range(day_count, numPartitions=1).select(
        date_add(lit(rules.first_day), col("id").cast("int")).alias("pickup_date")
    )
    rolling_window = Window.orderBy("pickup_date").rowsBetween(-6, Window.currentRow)
    return (
        date_spine.join(daily_stats, "pickup_date", "left")
        .fillna(0, ["trips", "total_sum"])
        .withColumn("trips_avg_7d", avg("trips").over(rolling_window))
    )


def compute_travel_times(trips: DataFrame) -> DataFrame:
    """Compute the exact median duration, p90 duration and median speed per route."""
    trip_metrics = trips.withColumn("seconds", trip_duration().cast("double")).filter(
        "seconds > 0"
    )
    trip_metrics = trip_metrics.withColumn(
        "mph", col("trip_distance") * HOUR / col("seconds")
    )
    keys = [*ROUTE, "measure"]
    probabilities = [0.5, 0.9]
    long_df = trip_metrics.unpivot(list(ROUTE), ["seconds", "mph"], "measure", VALUE)
    measure_stats = (
        quantiles.build_condensed_histogram(
            long_df, keys, col(VALUE), probabilities, _ROUTE_BINS_PER_DOUBLING
        )
        .groupBy(*keys)
        .agg(
            quantiles.row_count().alias("trips"),
            quantiles.quantile(probabilities).alias("at"),
        )
    )
    is_duration = col("measure") == "seconds"
    return measure_stats.groupBy(*ROUTE).agg(
        F.max("trips").alias("trips"),
        F.max(when(is_duration, col("at")[0])).alias("median_seconds"),
        F.max(when(is_duration, col("at")[1])).alias("p90_seconds"),
        F.max(when(~is_duration, col("at")[0])).alias("median_mph"),
    )


def taxi_share(
    taxi_trips: DataFrame, ride_trips: DataFrame, zones: DataFrame
) -> DataFrame:
    """Compare street-hail and ride-hail pickup counts per month and zone, using raw trips."""

    def select_pickups(trips: DataFrame, time_column: str, is_taxi: bool) -> DataFrame:
        return trips.filter(
            col(time_column).isNotNull() & col("pulocationid").isNotNull()
        ).select(
            month_start(time_column).alias("month"),
            col("pulocationid").alias("location_id"),
            lit(is_taxi).alias("is_taxi"),
        )

    pickup_counts = (
        select_pickups(taxi_trips, PICKUP_TIME, True)
        .unionByName(select_pickups(ride_trips, "pickup_datetime", False))
        .groupBy("month", "location_id")
        .agg(count_if("is_taxi").alias("taxi_pickups"), count("*").alias("pickups"))
    )
    return attach_zone(pickup_counts, zones, keep_unlisted=True).select(
        format_year_month("month").alias("pickup_month"),
        "location_id",
        "location",
        "taxi_pickups",
        (col("pickups") - col("taxi_pickups")).alias("ride_pickups"),
        (col("taxi_pickups") / col("pickups")).alias("taxi_share"),
    )
