"""Training, evaluation and analysis of the linear tip model."""

from collections.abc import Callable, Sequence
from itertools import accumulate
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count_if, explode, greatest, hour, lit, when

from curbline.functions.clock import iso_weekday, format_year_month, month_start
from curbline.models.least_squares import measure, compute_moments_by
from curbline.models.linear import INTERCEPT, LinearModel, predict_by_key
from curbline.models.metrics import r_squared, rmse, write_metrics
from curbline.models.spec import ModelSpec
from curbline.models.splits import TEST, TRAIN, stored_split, filter_known_tips
from curbline.schemas import PICKUP_TIME
from curbline.sources.tables import create_local_dataframe, write_table
from curbline.trips.features import FEATURE_COLUMNS, TIP


class Evaluation(NamedTuple):
    """A fitted model, all feature rows with their split and prediction, and the test metrics."""

    model: LinearModel
    predictions: DataFrame
    metrics: DataFrame


def tip_spec(features: DataFrame) -> ModelSpec:
    """Build a spec with the tip as target. String features are categorical, the rest numeric."""
    return ModelSpec.from_schema(features.select(*FEATURE_COLUMNS).schema, TIP)


def fit_tip_model(features: DataFrame) -> LinearModel:
    """Fit ordinary least squares with an intercept, covering only the categories in the input."""
    return measure(features, tip_spec(features)).solve()


def train_and_evaluate(
    feature_table: DataFrame,
    split_fn: Callable[[DataFrame], DataFrame] = stored_split,
    folder: str | None = None,
) -> Evaluation:
    """Train on 80% of the stored rows with a known tip and test on the rest, in one scan each.

    If ``folder`` is set, write the ``coefficients``, ``predictions`` and ``metrics`` tables to it.
    """
    split_df = split_fn(filter_known_tips(feature_table))
    model = fit_tip_model(split_df.filter(col("split") == TRAIN))
    predictions = model.predict(split_df)
    if folder:
        model.save(split_df.sparkSession, f"{folder}/coefficients")
        predictions = write_table(predictions, f"{folder}/predictions")
        write_metrics(held_out_metrics(predictions), folder)
    return Evaluation(model, predictions, held_out_metrics(predictions))


def held_out_metrics(predictions: DataFrame) -> DataFrame:
    """Return one row with the split sizes and the error metrics for the scored test rows."""
    is_test = col("split") == TEST
    return predictions.withColumn("prediction", when(is_test, col("prediction"))).agg(
        F.count("*").alias("feature_rows"),
        count_if(~is_test).alias("train_rows"),
        F.count("prediction").alias("scored_rows"),
        count_if(is_test & col("prediction").isNull()).alias("skipped_rows"),
        rmse(TIP).alias("rmse"),
        r_squared(TIP).alias("r2"),
    )


def build_coefficient_table(spark: SparkSession, model: LinearModel) -> DataFrame:
    """Return the model's terms, with each categorical feature's rarest label as its baseline.

    Ties go to the last label in code point order.
    """
    categorical_terms = [term for term in model.terms if term.label is not None]
    rarest_last = sorted(
        categorical_terms, key=lambda term: (-term.row_count, term.label)
    )
    shifts = {term.feature: -term.coefficient for term in rarest_last}
    shifts[INTERCEPT] = -sum(shifts.values())
    terms = [
        t._replace(coefficient=t.coefficient + shifts.get(t.feature, 0))
        for t in model.terms
    ]
    return LinearModel(tuple(terms)).as_table(spark).fillna("", ["label"])


def errors_by_hour_of_week(dated_features: DataFrame, model: LinearModel) -> DataFrame:
    """Compute the mean tip, mean prediction and RMSE for each hour of the week."""
    weekday = iso_weekday(PICKUP_TIME).alias("pickup_weekday")
    return (
        model.predict(dated_features)
        .groupBy(weekday, hour(PICKUP_TIME).alias("pickup_hour"))
        .agg(
            F.count("*").alias("trips"),
            avg(TIP).alias("avg_tip"),
            avg("prediction").alias("avg_prediction"),
            rmse(TIP).alias("rmse"),
        )
    )


def estimate_unrecorded_tips(cash_features: DataFrame, model: LinearModel) -> DataFrame:
    """Estimate total cash tips per pickup zone, clipping negative predictions to 0."""
    return (
        model.predict(cash_features)
        .groupBy("pulocation")
        .agg(
            F.count("*").alias("cash_trips"),
            F.count("prediction").alias("scored_trips"),
            F.sum(greatest("prediction", lit(0.0))).alias("estimated_tips"),
        )
    )


def run_monthly_backtest(dated_features: DataFrame) -> DataFrame:
    """Evaluate each month after the first with a model trained on all preceding months.

    This takes two scans regardless of the number of months: one to fit all models, one to score.
    """
    month = month_start(PICKUP_TIME)
    moments = compute_moments_by(dated_features, tip_spec(dated_features), month)
    train_moments = dict(zip(list(moments)[1:], accumulate(moments.values())))
    models = {test_month: stats.solve() for test_month, stats in train_moments.items()}
    metrics = (
        predict_by_key(dated_features.withColumn("month", month), "month", models)
        .groupBy("month")
        .agg(
            F.count("prediction").alias("scored_rows"),
            count_if(col("prediction").isNull()).alias("skipped_rows"),
            rmse(TIP).alias("rmse"),
            r_squared(TIP).alias("r2"),
        )
    )
    sizes = [
        (test_month, stats.row_count) for test_month, stats in train_moments.items()
    ]
    sizes_df = create_local_dataframe(
        dated_features.sparkSession, sizes, "month date, train_rows bigint"
    )
    report = sizes_df.join(metrics, "month")
    return report.select(format_year_month("month").alias("test_month"), "*").drop(
        "month"
    )


def tune_ridge_penalty(
    train_df: DataFrame,
    validation_df: DataFrame,
    model_path: str,
    per_milles: Sequence[int] = (1, 10, 100, 1000),
) -> DataFrame:
    """Fit a ridge model per penalty, compare them on the validation set, and save the best one."""
    spark = train_df.sparkSession
    key = "penalty_per_mille"
    moments = measure(train_df, tip_spec(train_df))
    models = {
        per_mille: moments.solve(penalty=per_mille / 1000) for per_mille in per_milles
    }
    candidates = validation_df.withColumn(key, explode(lit(list(per_milles))))
    scored = predict_by_key(candidates, key, models)
    errors = scored.groupBy(key).agg(F.count("prediction"), rmse(TIP))
    results = dict.fromkeys(per_milles, (0, None))
    results.update(
        {per_mille: (count, error) for per_mille, count, error in errors.collect()}
    )
    best = min(per_milles, key=lambda per_mille: results[per_mille][1] or 0.0)
    models[best].save(spark, model_path)
    return create_local_dataframe(
        spark,
        [
            (per_mille, *result, per_mille == best)
            for per_mille, result in results.items()
        ],
        f"{key} int, scored_rows bigint, rmse double, is_best boolean",
    )
