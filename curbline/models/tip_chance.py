"""Logistic regression for the probability that a card-paying rider leaves a tip."""

from pyspark.ml import Pipeline
from pyspark.ml.feature import CountVectorizer
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_repeat,
    col,
    concat,
    concat_ws,
    count,
    count_if,
    floor,
    greatest,
    least,
    lit,
    log2,
    to_json,
    when,
)

from curbline.functions.clock import HOUR
from curbline.models.metrics import log_loss, write_metrics
from curbline.sources.tables import materialize, write_table
from curbline.trips.features import FEATURE_COLUMNS, TIP

# Each coefficient is shrunk as if this many additional trips had shown no effect.
_PRIOR_TRIPS = 20
# A feature combination that reaches both this fraction of all trips and this trip count gets its
# own interaction term. A heavily duplicated record then skews that term, not the main effects.
_COMMON_SHARE = 0.002
_COMMON_TRIPS = 200
# Interaction features are scaled by this factor so that they are barely regularized.
_COMBINATION_SCALE = 10
_MIN_PROBABILITY = 1e-6


def predict_tip_probability(
    train_df: DataFrame, holdout_df: DataFrame, output_dir: str
) -> DataFrame:
    """Write the holdout rows with ``tipped`` and ``tip_probability``, plus a ``metrics`` table.

    Zones not seen in training are treated as average zones.
    """
    feature_exprs = _feature_expressions()
    derived_cols = {"tipped": col(TIP) != 0, **feature_exprs}
    # Aggregate trips with identical features into one weighted row, so the fit doesn't rescan them.
    counts = (
        train_df.withColumns(derived_cols)
        .groupBy(*feature_exprs)
        .agg(count("*").alias("trips"), count_if("tipped").alias("tips"))
    )
    scored = _add_tip_probability(
        holdout_df.withColumns(derived_cols), materialize(counts, "tip-counts")
    )
    clipped_prob = least(
        greatest("chance", lit(_MIN_PROBABILITY)), lit(1 - _MIN_PROBABILITY)
    )
    output_df = scored.select(
        *FEATURE_COLUMNS, "tipped", clipped_prob.alias("tip_probability")
    )
    predictions = write_table(output_df, f"{output_dir}/predictions")
    write_metrics(
        predictions.agg(log_loss("tipped", "tip_probability").alias("log_loss")),
        output_dir,
    )
    return predictions


def _feature_expressions() -> dict[str, Column]:
    """Return the features: zones, plus bucketed time of day, passenger count and pre-tip amount."""
    return {
        "_from": col("pulocation"),
        "_to": col("dolocation"),
        "_quarter_of_day": floor(col("starting_time") / (6 * HOUR)),
        "_large_party": col("passenger_count") > 3,
        "_bill_doublings": floor(log2(greatest("no_tip_amount", lit(1.0)))),
    }


def _add_tip_probability(df: DataFrame, counts: DataFrame) -> DataFrame:
    trip_count, tip_count = counts.agg(F.sum("trips"), F.sum("tips")).fillna(0).first()
    if tip_count in (0, trip_count):
        return df.withColumn("chance", lit((tip_count + 1) / (trip_count + 2)))
    tokens = array(
        *[concat_ws("=", lit(name), name) for name in _feature_expressions()]
    )
    interaction_tokens = array_repeat(to_json(tokens), _COMBINATION_SCALE)
    all_tokens = concat(tokens, interaction_tokens)
    is_common = col("trips") >= max(trip_count * _COMMON_SHARE, _COMMON_TRIPS)
    regression = GeneralizedLinearRegression(
        family="binomial",
        labelCol="share",
        weightCol="trips",
        predictionCol="chance",
        regParam=_PRIOR_TRIPS / trip_count,
        tol=1e-3,
    )
    stages = [CountVectorizer(inputCol="words", outputCol="features"), regression]
    train_df = counts.select(
        when(is_common, all_tokens).otherwise(tokens).alias("words"),
        (col("tips") / col("trips")).alias("share"),
        "trips",
    )
    return (
        Pipeline(stages=stages)
        .fit(train_df)
        .transform(df.withColumn("words", all_tokens))
    )
