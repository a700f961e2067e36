"""Zone lookup joins for both batch and streaming DataFrames."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from curbline.operators.joins import broadcast_if_small
from curbline.trips.cleaning import DEFAULT_RULES, CleaningRules, clean_trips


def attach_zone(
    df: DataFrame,
    zones: DataFrame,
    join_key: str = "location_id",
    output: str = "location",
    *,
    attribute: str = "location",
    keep_unlisted: bool = False,
) -> DataFrame:
    """Join the zone lookup on ``join_key`` and add ``attribute`` (default: label) as ``output``.

    Unmatched rows are dropped, or kept with a null value if ``keep_unlisted`` is set.
    """
    lookup = zones.select(
        col("location_id").alias(join_key), col(attribute).alias(output)
    )
    joined = df.join(
        broadcast_if_small(lookup), join_key, "left" if keep_unlisted else "inner"
    )
    return joined.select(*df.columns, output)


def attach_route_labels(
    trips: DataFrame, zones: DataFrame, keep_unlisted: bool = False
) -> DataFrame:
    """Add the pickup and dropoff zone labels as ``pulocation`` and ``dolocation``."""
    for label_column in ("pulocation", "dolocation"):
        trips = attach_zone(
            trips, zones, f"{label_column}id", label_column, keep_unlisted=keep_unlisted
        )
    return trips


def enrich_trips(
    raw_trips: DataFrame, zones: DataFrame, rules: CleaningRules = DEFAULT_RULES
) -> DataFrame:
    """Clean trips and replace their zone IDs with labels, dropping trips with an unmatched zone."""
    labelled_trips = attach_route_labels(clean_trips(raw_trips, rules), zones)
    return labelled_trips.drop("pulocationid", "dolocationid")
