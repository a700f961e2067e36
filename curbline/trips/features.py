"""Feature engineering for the tip prediction models."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col

from curbline.functions.clock import seconds_between, seconds_since_midnight
from curbline.schemas import PAYMENT_CARD, DROPOFF_TIME, OUTSIDE_CITY, PICKUP_TIME
from curbline.session import scoped_settings
from curbline.sources.tables import write_table
from curbline.trips.cleaning import DEFAULT_RULES, CleaningRules
from curbline.trips.enrichment import enrich_trips

TIP = "tip_amount"

# Feature table columns: the label (tip amount), followed by the features.
FEATURE_COLUMNS = (
    TIP,
    "no_tip_amount",
    "starting_time",
    "trip_duration",
    "trip_distance",
    "pulocation",
    "dolocation",
    "passenger_count",
)

# Totals at or above this amount are outliers that would dominate a least-squares fit.
OUTLIER_TOTAL_THRESHOLD = 250.0

# Pin the settings that control input partitioning and how task output is split into files.
_FIXED_PARTITION_SETTINGS = {
    "spark.sql.files.minPartitionNum": "32",
    "spark.sql.files.maxPartitionNum": "1000000",
    "spark.sql.files.maxPartitionBytes": "128m",
    "spark.sql.files.openCostInBytes": "512k",
    "spark.sql.files.maxRecordsPerFile": "0",
}


def trip_duration() -> Column:
    """Return the trip duration in whole seconds; meter clock errors can make it non-positive."""
    return seconds_between(PICKUP_TIME, DROPOFF_TIME)


def build_dated_tip_features(
    raw_trips: DataFrame,
    zones: DataFrame,
    rules: CleaningRules = DEFAULT_RULES,
    payment_type: int = PAYMENT_CARD,
    outlier_threshold: float = OUTLIER_TOTAL_THRESHOLD,
) -> DataFrame:
    """Return the feature columns and pickup time for cleaned trips within the city.

    Only card payments are included by default, because meters do not record cash tips.
    """
    eligible_trips = raw_trips.filter(
        (col("payment_type") == payment_type)
        & (col("total_amount") < outlier_threshold)
        & (col("pulocationid") != OUTSIDE_CITY)
        & (col("dolocationid") != OUTSIDE_CITY)
    )
    derived_columns = {
        "no_tip_amount": col("total_amount") - col(TIP),
        "starting_time": seconds_since_midnight(PICKUP_TIME),
        "trip_duration": trip_duration(),
    }
    trips = enrich_trips(eligible_trips, zones, rules)
    return trips.withColumns(derived_columns).select(*FEATURE_COLUMNS, PICKUP_TIME)


def build_tip_features(
    raw_trips: DataFrame, zones: DataFrame, rules: CleaningRules = DEFAULT_RULES
) -> DataFrame:
    """Build the feature table. Rows with a missing tip are kept; the models skip them."""
    return build_dated_tip_features(raw_trips, zones, rules).drop(PICKUP_TIME)


def write_feature_table(
    raw_trips: DataFrame,
    zones: DataFrame,
    path: str,
    rules: CleaningRules = DEFAULT_RULES,
) -> DataFrame:
    """Write the feature table, overwriting any existing one, and read it back.

    The file layout is deterministic for the same input, so the train/test split is reproducible.
    """
    with scoped_settings(raw_trips.sparkSession, _FIXED_PARTITION_SETTINGS):
        return write_table(build_tip_features(raw_trips, zones, rules), path)
