"""Audit voided trips that remain in the cleaned data.

A meter voids a trip by sending a reversal record with negated amounts. Cleaning drops the reversal
because its total is negative but keeps the original, so the reports overstate trips and revenue.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, least, when

from curbline.functions.clock import format_year_month, month_start
from curbline.schemas import PICKUP_TIME
from curbline.trips.cleaning import DEFAULT_RULES, CleaningRules, clean_trips

_AMOUNTS = ("fare_amount", "tip_amount", "total_amount")


def audit_voids(
    raw_trips: DataFrame, rules: CleaningRules = DEFAULT_RULES
) -> DataFrame:
    """Compute clean trip counts and revenue per pickup month, with the voided portion of each.

    Each void cancels one matching trip from any monthly file. Identical records are grouped and
    counted instead of joined pairwise, so duplicates cause no join fan-out.
    """
    is_void = col("total_amount") < 0
    original_amounts = {
        name: when(is_void, -col(name)).otherwise(col(name)) for name in _AMOUNTS
    }
    clean_df = clean_trips(
        raw_trips.withColumns({"is_void": is_void, **original_amounts}), rules
    )
    voided_count = least("charges", "voids")
    return (
        clean_df.groupBy(*raw_trips.drop("source_month").columns)
        .agg(
            count_if(~col("is_void")).alias("charges"),
            count_if("is_void").alias("voids"),
        )
        .filter(col("charges") > 0)
        .groupBy(month_start(PICKUP_TIME).alias("pickup_month"))
        .agg(
            F.sum("charges").alias("trips"),
            F.sum(voided_count).alias("voided_trips"),
            F.sum(col("charges") * col("total_amount")).alias("total_sum"),
            F.sum(voided_count * col("total_amount")).alias("voided_sum"),
        )
        .withColumn("pickup_month", format_year_month("pickup_month"))
    )
