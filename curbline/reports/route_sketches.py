"""Approximate distinct route counts using mergeable daily theta sketches.

Daily distinct counts cannot be summed into a monthly count, but their sketches can be merged. A
sketch retains the smallest hashes, so its estimate is unaffected by row order or duplicates.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    explode,
    lit,
    shiftleft,
    theta_sketch_agg,
    theta_sketch_estimate,
    theta_union_agg,
)

from curbline.functions.clock import format_year_month
from curbline.schemas import PICKUP_TIME

# Sketches are exact up to 2**14 routes. Above that, the standard error is 0.8%.
_SKETCH_BITS = 14


def build_daily_sketches(clean_df: DataFrame) -> DataFrame:
    """Build one bounded-size row per pickup date with its trip count and route sketch."""
    route_key = shiftleft(col("pulocationid").cast("long"), 32).bitwiseOR(
        col("dolocationid").bitwiseAND(0xFFFFFFFF)
    )
    return clean_df.groupBy(col(PICKUP_TIME).cast("date").alias("pickup_date")).agg(
        count("*").alias("trips"),
        theta_sketch_agg(route_key, _SKETCH_BITS).alias("routes"),
    )


def estimate_routes_per_period(sketches: DataFrame) -> DataFrame:
    """Count trips and estimate distinct routes per day, per month and overall (``all``)."""
    periods = array(
        col("pickup_date").cast("string"), format_year_month("pickup_date"), lit("all")
    )
    route_count = theta_sketch_estimate(theta_union_agg("routes", _SKETCH_BITS))
    return (
        sketches.withColumn("period_name", explode(periods))
        .groupBy("period_name")
        .agg(F.sum("trips").alias("trips"), route_count.alias("route_count"))
    )
