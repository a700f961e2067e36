"""A tip model that captures nonlinearities and interactions by boosting on linear residuals."""

from pyspark.ml import Pipeline
from pyspark.ml.feature import Bucketizer, VectorAssembler
from pyspark.ml.regression import GBTRegressor
from pyspark.sql import DataFrame
from pyspark.sql.functions import avg, col, count, lit

from curbline.models.metrics import r_squared, rmse, write_metrics
from curbline.models.splits import SPLIT_SEED
from curbline.models.tip_model import fit_tip_model
from curbline.sources.tables import materialize, write_table
from curbline.trips.features import FEATURE_COLUMNS, TIP

_LINEAR_PREDICTION_COLUMN = "linear_prediction"

# Bin edges for the tree features. Zones are only included through the linear prediction.
_BIN_EDGES = {
    _LINEAR_PREDICTION_COLUMN: [0, 1, 1.5, 2, 2.5, 3, 4, 5, 6, 8, 10, 12, 16, 24],
    "no_tip_amount": [1, 8, 11, 16, 22, 32, 45, 64, 90, 130],
    "starting_time": [hour * 3600 for hour in (3, 6, 10, 16, 20)],
    "trip_duration": [300, 900, 1800],
    "trip_distance": [0.5, 2, 4, 8, 16],
    "passenger_count": [2, 4],
}
_MIN_SHARE_PER_LEAF = 0.005


def compare_with_linear(
    train: DataFrame, holdout: DataFrame, output_dir: str
) -> DataFrame:
    """Write ``linear_prediction`` and ``prediction`` for holdout rows with no unseen categories.

    The RMSE and R squared of both models are written to ``metrics`` in the same directory.
    """
    linear = fit_tip_model(train)
    scored = linear.predict(holdout, _LINEAR_PREDICTION_COLUMN).filter(
        col(_LINEAR_PREDICTION_COLUMN).isNotNull()
    )
    corrected = _add_residual_correction(
        scored, linear.predict(train, _LINEAR_PREDICTION_COLUMN)
    )
    prediction = (col(_LINEAR_PREDICTION_COLUMN) + col("correction")).alias(
        "prediction"
    )
    output = corrected.select(*FEATURE_COLUMNS, _LINEAR_PREDICTION_COLUMN, prediction)
    predictions = write_table(output, f"{output_dir}/predictions")
    metrics = [
        metric(TIP, column).alias(f"{model}_{name}")
        for model, column in (
            ("linear", _LINEAR_PREDICTION_COLUMN),
            ("boosted", "prediction"),
        )
        for name, metric in (("rmse", rmse), ("r2", r_squared))
    ]
    write_metrics(predictions.agg(*metrics), output_dir)
    return predictions


def _add_residual_correction(df: DataFrame, train: DataFrame) -> DataFrame:
    """Fit boosted trees to the training residuals and add their prediction as ``correction``.

    Rows in the same bins have identical features, so the trees train on one weighted row per
    bin combination. The trips are scanned once, regardless of the number of trees.
    """
    bin_cols = [f"_{name}_band" for name in _BIN_EDGES]
    splits = [[-float("inf"), *edges, float("inf")] for edges in _BIN_EDGES.values()]
    bucketizer = Bucketizer(
        inputCols=list(_BIN_EDGES), outputCols=bin_cols, splitsArray=splits
    )
    residuals = (
        bucketizer.transform(train)
        .groupBy(*bin_cols)
        .agg(
            count("*").alias("trips"),
            avg(col(TIP) - col(_LINEAR_PREDICTION_COLUMN)).alias("residual"),
        )
    )
    # Split candidates are sampled, so a fixed row order is needed for reproducible results.
    sorted_residuals = materialize(residuals.orderBy(*bin_cols), "tip-residuals")
    if sorted_residuals.isEmpty():
        return df.withColumn("correction", lit(0.0))
    gbt = GBTRegressor(
        labelCol="residual",
        weightCol="trips",
        predictionCol="correction",
        maxIter=8,
        maxDepth=4,
        stepSize=0.25,
        minWeightFractionPerNode=_MIN_SHARE_PER_LEAF,
        seed=SPLIT_SEED,
    )
    pipeline = Pipeline(
        stages=[VectorAssembler(inputCols=bin_cols, outputCol="features"), gbt]
    )
    return pipeline.fit(sorted_residuals).transform(bucketizer.transform(df))
