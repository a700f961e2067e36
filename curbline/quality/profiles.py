"""Profile raw data to help validate source files and choose thresholds."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    explode,
    greatest,
    inline,
    lit,
    map_from_arrays,
    percentile_approx,
    struct,
    when,
)

from curbline.functions.clock import format_year_month, month_start
from curbline.operators.copies import repeated_rows
from curbline.operators.quantiles import limit_sketch_tasks
from curbline.rides.events import decode_messages
from curbline.schemas import DROPOFF_TIME, PICKUP_TIME
from curbline.trips.enrichment import attach_zone
from curbline.trips.features import trip_duration

_FILE_COUNTS = (
    "row_count",
    "repeated_rows",
    "rows_with_null",
    "other_month_rows",
    "bad_duration_rows",
)
_MEASURES = (
    "fare_amount",
    "tip_amount",
    "total_amount",
    "trip_distance",
    "trip_duration",
)


def profile_files(raw_trips: DataFrame) -> DataFrame:
    """Count rows, duplicates, nulls, out-of-month pickups and invalid durations per file."""
    has_null = greatest(*[col(name).isNull() for name in raw_trips.columns])
    is_other_month = format_year_month("pickup_month") != col("source_month")
    stats = raw_trips.groupBy(
        "source_month", month_start(PICKUP_TIME).alias("pickup_month")
    ).agg(
        count("*").alias("row_count"),
        count_if(has_null).alias("rows_with_null"),
        count_if(col(DROPOFF_TIME) <= col(PICKUP_TIME)).alias("bad_duration_rows"),
        F.min(PICKUP_TIME).alias("first_pickup"),
        F.max(PICKUP_TIME).alias("last_pickup"),
    )
    stats = stats.withColumn("other_month_rows", when(is_other_month, col("row_count")))
    duplicate_count = (col("copies") - 1).alias("repeated_rows")
    duplicates = repeated_rows(raw_trips, "copies").select(
        "source_month", duplicate_count
    )
    return (
        stats.unionByName(duplicates, allowMissingColumns=True)
        .groupBy("source_month")
        .agg(
            *[coalesce(F.sum(name), lit(0)).alias(name) for name in _FILE_COUNTS],
            F.min("first_pickup").alias("first_pickup"),
            F.max("last_pickup").alias("last_pickup"),
        )
    )


def estimate_outlier_cutoffs(
    raw_trips: DataFrame,
    per_milles: Sequence[int] = (1, 10, 500, 990, 999),
    accuracy: int = 25_000,
) -> DataFrame:
    """Estimate amount, distance and duration quantiles with relative rank error ``1/accuracy``."""
    fractions = [per_mille / 1000 for per_mille in per_milles]
    summaries = [
        struct(
            lit(name).alias("measure_name"),
            count(name).alias("value_count"),
            percentile_approx(col(name).cast("double"), fractions, accuracy).alias(
                "cutoffs"
            ),
        )
        for name in _MEASURES
    ]
    cutoffs = explode(map_from_arrays(lit(list(per_milles)), "cutoffs"))
    return (
        limit_sketch_tasks(raw_trips)
        .withColumn("trip_duration", trip_duration())
        .agg(array(*summaries).alias("summaries"))
        .select(inline("summaries"))
        .select("*", cutoffs.alias("per_mille", "cutoff"))
        .select("measure_name", "per_mille", "value_count", "cutoff")
    )


def find_unmatched_zone_ids(
    taxi_trips: DataFrame, ride_trips: DataFrame, messages: DataFrame, zones: DataFrame
) -> DataFrame:
    """Find zone IDs missing from the lookup, including null, with their share of each source."""

    def unpivot_locations(trips: DataFrame, source: str) -> DataFrame:
        location_cols = [
            col("pulocationid").alias(f"{source}_pickup"),
            col("dolocationid").alias(f"{source}_dropoff"),
        ]
        return trips.select(*location_cols).unpivot(
            [], None, "source_name", "location_id"
        )

    events = decode_messages(messages).select(
        lit("message").alias("source_name"), "location_id"
    )
    counts = (
        unpivot_locations(taxi_trips, "taxi")
        .unionByName(unpivot_locations(ride_trips, "ride"))
        .unionByName(events)
        .groupBy("source_name", "location_id")
        .agg(count("*").alias("row_count"))
    )
    share = col("row_count") / F.sum("row_count").over(
        Window.partitionBy("source_name")
    )
    joined_df = attach_zone(
        counts.withColumn("row_share", share), zones, keep_unlisted=True
    )
    return joined_df.filter(col("location").isNull()).drop("location")
