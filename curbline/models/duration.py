"""Predict taxi trip duration from the zones, distance and pickup time.

Congestion has a multiplicative effect on duration, so the model is additive in log pace. Effects
are fitted sequentially, each as the median of the remaining residuals. This uses every trip while
staying robust to outliers such as a meter left running or a broken odometer.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    exp,
    floor,
    greatest,
    hour,
    least,
    lit,
    log,
    log2,
)

from curbline.functions.clock import HOUR, iso_weekday
from curbline.models.metrics import write_metrics
from curbline.operators import quantiles
from curbline.operators.joins import broadcast_if_small
from curbline.schemas import PICKUP_TIME
from curbline.sources.tables import materialize, temporary_table, write_table
from curbline.trips.features import trip_duration

# Fallback speed when there is no training data.
_DEFAULT_MPH = 12.0
# Pseudo-count of zero-effect trips, used to shrink each effect toward zero.
_PRIOR_TRIPS = 10
# Histogram bins per log unit. Keeps the histogram bounded and medians accurate to 0.25%.
_STEPS_PER_UNIT = 400
# Clamp exponents to this magnitude to avoid double overflow and underflow.
_MAX_EXPONENT = 700.0


def build_duration_features(clean_trips: DataFrame) -> DataFrame:
    """Select the model inputs and ``trip_duration`` for trips with a positive duration."""
    cols = (PICKUP_TIME, "pulocationid", "dolocationid", "trip_distance")
    return clean_trips.select(*cols, trip_duration().alias("trip_duration")).filter(
        "trip_duration > 0"
    )


def predict_durations(
    train: DataFrame, holdout: DataFrame, output_dir: str
) -> DataFrame:
    """Fit the model, then write the holdout trips with ``predicted_seconds`` and their ``metrics``.

    Zones not seen in training are treated as average and get a zero effect.
    """
    features = _feature_expressions()
    log_baseline = log("trip_distance") + log(lit(HOUR / _DEFAULT_MPH))
    residual = (log("trip_duration") - log_baseline).alias("unexplained")
    scored = holdout.withColumns(features | {"_log_seconds": log_baseline})
    with temporary_table(
        train.withColumns(features).select(*features, residual), "paces"
    ) as residuals:
        for feature in features:
            effects = _median_effects(
                residuals, feature, 0 if feature == "_all" else _PRIOR_TRIPS
            )
            residuals = _apply_effect(residuals, effects, feature, "unexplained", -1)
            scored = _apply_effect(scored, effects, feature, "_log_seconds", 1)
    limit = lit(_MAX_EXPONENT)
    seconds = exp(least(greatest("_log_seconds", -limit), limit)).alias(
        "predicted_seconds"
    )
    predictions = write_table(
        scored.select(*holdout.columns, seconds), f"{output_dir}/predictions"
    )

    abs_error = F.abs(col("predicted_seconds") - col("trip_duration"))
    histogram = quantiles.build_condensed_histogram(predictions, [], abs_error, [0.5])
    write_metrics(
        histogram.agg(quantiles.quantile(0.5).alias("median_absolute_error")),
        output_dir,
    )
    return predictions


def _feature_expressions() -> dict[str, Column]:
    """Return the feature expressions in the order their effects are fitted."""
    is_weekend = (iso_weekday(PICKUP_TIME) > 5).cast("int")
    return {
        "_all": lit(0),
        "_distance_band": floor(4 * log2("trip_distance")),
        "_hour": hour(PICKUP_TIME) + 24 * is_weekend,
        "_origin": col("pulocationid"),
        "_goal": col("dolocationid"),
    }


def _median_effects(residuals: DataFrame, feature: str, prior_trips: int) -> DataFrame:
    histogram = residuals.groupBy(
        feature, floor(col("unexplained") * _STEPS_PER_UNIT)
    ).agg(
        F.min("unexplained").alias(quantiles.VALUE),
        count("*").alias(quantiles.FREQUENCY),
    )
    trip_count = quantiles.row_count()
    effect = (quantiles.quantile(0.5) * trip_count / (trip_count + prior_trips)).alias(
        "_effect"
    )
    return broadcast_if_small(
        materialize(histogram.groupBy(feature).agg(effect), "pace-effects")
    )


def _apply_effect(
    df: DataFrame, effects: DataFrame, feature: str, column: str, sign: int
) -> DataFrame:
    adjusted = col(column) + sign * coalesce("_effect", lit(0.0))
    return (
        df.join(effects, feature, "left").withColumn(column, adjusted).drop("_effect")
    )
