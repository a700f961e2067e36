"""Query entry points that train each model on a data directory."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from curbline.models import (
    boosted,
    demand,
    drift,
    duration,
    encoding,
    flow_rank,
    mllib,
    robust,
    splits,
    tip_chance,
    tip_model,
)
from curbline.schemas import PAYMENT_CARD, PAYMENT_CASH, PICKUP_TIME
from curbline.session import new_scratch_path
from curbline.sources.dataset import Dataset
from curbline.sources.tables import materialize
from curbline.trips.cleaning import clean_trips
from curbline.trips.features import build_dated_tip_features, write_feature_table


def tip_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each feature row with its 80/20 split label and the linear model's predicted tip."""
    features = _build_feature_table(spark, data_dir)
    output_dir = new_scratch_path(spark, "tip-model")
    return tip_model.train_and_evaluate(features, folder=output_dir).predictions


def tip_model_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the linear tip model's RMSE and R squared on the 20% test set."""
    return tip_model.train_and_evaluate(_build_feature_table(spark, data_dir)).metrics


def tip_vector_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the 20% test set with ``pyspark.ml``, adding feature vectors and predicted tips."""
    df = splits.stored_split(
        splits.filter_known_tips(_build_feature_table(spark, data_dir))
    )
    is_train = col("split") == splits.TRAIN
    spec = tip_model.tip_spec(df)
    return mllib.vector_predictions(
        df.filter(is_train), df.filter(~is_train).drop("split"), spec
    )


def stable_train_test_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return an 80/20 split whose assignments are stable when data is added or repartitioned."""
    return splits.stable_split(
        _load_labelled_features(spark, data_dir).drop(PICKUP_TIME)
    )


def zone_category_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the model's pickup and dropoff labels, indexed by frequency."""
    features = _load_labelled_features(spark, data_dir)
    return encoding.category_index(features, tip_model.tip_spec(features).categories)


def tip_feature_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """One-hot encode the features using a category index fitted on pre-holdout data."""
    features = _load_labelled_features(spark, data_dir)
    spec, (train_df, _) = tip_model.tip_spec(features), splits.split_by_date(features)
    index_df = materialize(
        encoding.category_index(train_df, spec.categories), "category-index"
    )
    return encoding.one_hot_vectors(features.drop(PICKUP_TIME), index_df, spec)


def tip_model_coefficients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the tip model's coefficient for each zone and numeric feature."""
    return tip_model.build_coefficient_table(
        spark, tip_model.fit_tip_model(_load_labelled_features(spark, data_dir))
    )


def tip_model_error_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the linear tip model's prediction error by hour of the week."""
    features = _load_labelled_features(spark, data_dir)
    return tip_model.errors_by_hour_of_week(features, tip_model.fit_tip_model(features))


def tip_model_monthly_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest the tip model on each month, retraining on all earlier months."""
    return tip_model.run_monthly_backtest(_load_labelled_features(spark, data_dir))


def tip_feature_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure each month's drift in tips and features against all earlier months."""
    features = _load_labelled_features(spark, data_dir)
    return drift.monthly_drift(features, tip_model.tip_spec(features))


def tip_ridge_selection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the holdout month's error for four ridge penalties, and save the best model."""
    train_df, holdout_df = splits.split_by_date(
        _load_labelled_features(spark, data_dir)
    )
    return tip_model.tune_ridge_penalty(
        train_df, holdout_df, new_scratch_path(spark, "ridge-model")
    )


def tip_robust_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit numeric feature weights with Huber loss, which is robust to very large and zero tips."""
    features = _load_labelled_features(spark, data_dir)
    return robust.fit_huber(features, tip_model.tip_spec(features))


def tip_nonlinear_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the holdout month's tips with both the linear model and boosted trees."""
    train_df, holdout_df = splits.split_by_date(
        _load_labelled_features(spark, data_dir)
    )
    return boosted.compare_with_linear(
        train_df, holdout_df, new_scratch_path(spark, "boosted-tips")
    )


def tipped_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the probability of a tip for each card trip in the holdout month."""
    train_df, holdout_df = splits.split_by_date(
        _load_labelled_features(spark, data_dir)
    )
    return tip_chance.predict_tip_probability(
        train_df, holdout_df, new_scratch_path(spark, "tip-chances")
    )


def cash_tip_estimates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate unrecorded cash tips per pickup zone, using a model trained on card trips."""
    model = tip_model.fit_tip_model(_load_labelled_features(spark, data_dir))
    return tip_model.estimate_unrecorded_tips(
        _load_labelled_features(spark, data_dir, PAYMENT_CASH), model
    )


def trip_duration_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the predicted and actual duration of each trip in the holdout month."""
    trips = duration.build_duration_features(
        clean_trips(Dataset(spark, data_dir).taxi_trips())
    )
    train_df, holdout_df = splits.split_by_date(trips)
    return duration.predict_durations(
        train_df, holdout_df, new_scratch_path(spark, "durations")
    )


def zone_demand_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return forecast and actual ride-hail pickups per zone and hour for a holdout week."""
    return demand.forecast_week(Dataset(spark, data_dir).ride_trips())


def zone_demand_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group zones into four clusters by the time-of-day profile of their ride-hail pickups."""
    return demand.cluster_zones(Dataset(spark, data_dir).ride_trips())


def zone_flow_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each zone's PageRank over the combined taxi and ride-hail trips."""
    dataset = Dataset(spark, data_dir)
    zone_cols = ("pulocationid", "dolocationid")
    trips = (
        dataset.taxi_trips()
        .select(*zone_cols)
        .unionByName(dataset.ride_trips().select(*zone_cols))
    )
    return flow_rank.rank_zones(trips)


def _load_labelled_features(
    spark: SparkSession, data_dir: str, payment_type: int = PAYMENT_CARD
) -> DataFrame:
    dataset = Dataset(spark, data_dir)
    features = build_dated_tip_features(
        dataset.taxi_trips(), dataset.zones(), payment_type=payment_type
    )
    return splits.filter_known_tips(features)


def _build_feature_table(spark: SparkSession, data_dir: str) -> DataFrame:
    dataset = Dataset(spark, data_dir)
    return write_feature_table(
        dataset.taxi_trips(), dataset.zones(), new_scratch_path(spark, "features")
    )
