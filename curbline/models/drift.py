"""Measure monthly feature drift against a baseline of all previous months."""

from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, least, lit, stack, when

from curbline.functions.clock import format_year_month, month_start
from curbline.models.spec import ModelSpec
from curbline.operators.joins import broadcast_if_small
from curbline.schemas import PICKUP_TIME
from curbline.sources.tables import materialize, create_local_dataframe


def monthly_drift(dated_features: DataFrame, spec: ModelSpec) -> DataFrame:
    """Return each column's ``distance`` from its baseline for every month after the first.

    Numeric columns use the Kolmogorov-Smirnov distance and categorical columns use total variation.
    ``unseen_rows`` counts rows with a value outside the baseline range or a new category. The input
    is scanned once; later steps use value counts, which stay small because cents, seconds and
    categories have bounded cardinality.
    """
    counts = materialize(_counts_per_value(dated_features, spec), "value-counts")
    target_counts = counts.filter(col("column_name") == spec.target)
    sizes = dict(sorted(target_counts.groupBy("month").sum("count").collect()))
    months = list(
        zip(list(sizes)[1:], list(sizes.values())[1:], accumulate(sizes.values()))
    )
    schema = "at date, month_rows long, baseline_rows long"
    totals = create_local_dataframe(counts.sparkSession, months, schema)

    # Each month's counts contribute to its own distribution and to every later month's baseline.
    comparison_month = explode(lit(list(sizes)[1:]).cast("array<date>"))
    current_count = F.sum(when(col("month") == col("at"), col("count")).otherwise(0))
    paired = (
        counts.withColumn("at", comparison_month)
        .filter(col("month") <= col("at"))
        .groupBy("at", "column_name", "number", "label")
        .agg(
            current_count.alias("own"),
            (F.sum("count") - current_count).alias("baseline"),
        )
    )
    window = Window.partitionBy("at", "column_name").orderBy("number")
    running_totals = {
        f"{side}_so_far": F.sum(side).over(window) for side in ("own", "baseline")
    }

    def abs_share_diff(current_col: str, baseline_col: str) -> Column:
        current_share = col(current_col) / col("month_rows")
        return F.abs(current_share - col(baseline_col) / col("baseline_rows"))

    is_categorical = col("column_name").isin(*spec.categories)
    cum_baseline = col("baseline_so_far")
    total_variation = least(F.sum(abs_share_diff("own", "baseline")) / 2, lit(1.0))
    ks_distance = F.max(abs_share_diff("own_so_far", "baseline_so_far"))
    is_out_of_range = (cum_baseline == 0) | (cum_baseline == col("baseline_rows"))
    is_unseen = (col("baseline") == 0) & (is_categorical | is_out_of_range)
    return (
        paired.withColumns(running_totals)
        .join(broadcast_if_small(totals), "at")
        .withColumn("pickup_month", format_year_month("at"))
        .groupBy("pickup_month", "column_name", "month_rows", "baseline_rows")
        .agg(
            when(is_categorical, total_variation)
            .otherwise(ks_distance)
            .alias("distance"),
            F.sum(when(is_unseen, col("own")).otherwise(0)).alias("unseen_rows"),
        )
    )


def _counts_per_value(dated_features: DataFrame, spec: ModelSpec) -> DataFrame:
    null = lit(None)
    entries = [
        (lit(c), col(c).cast("double"), null) for c in (spec.target, *spec.numbers)
    ]
    entries += [(lit(category), null, col(category)) for category in spec.categories]
    values = stack(lit(len(entries)), *[expr for entry in entries for expr in entry])
    month = month_start(PICKUP_TIME).alias("month")
    stacked = dated_features.select(
        month, values.alias("column_name", "number", "label")
    )
    return stacked.groupBy(*stacked.columns).count()
