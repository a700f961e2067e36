"""Validate models against NumPy reference fits, or against a baseline on holdout data."""

from pathlib import Path

import numpy as np
import pandas as pd
import pytest
from pyspark.ml.evaluation import RegressionEvaluator
from pyspark.sql.functions import col, explode, lit, sequence

from curbline.models import (
    boosted,
    demand,
    drift,
    duration,
    flow_rank,
    least_squares,
    metrics,
    mllib,
    queries,
    robust,
    splits,
    tip_chance,
    tip_model,
)
from curbline.models.linear import LinearModel
from curbline.models.spec import ModelSpec
from curbline.schemas import PICKUP_TIME, RIDE_TRIP_SCHEMA, TAXI_TRIP_SCHEMA
from curbline.session import scoped_setting, scoped_settings
from curbline.sources.dataset import Dataset
from curbline.sources.tables import materialize, read_tree, create_local_dataframe
from curbline.streaming.queries import stream_tip_scoring
from curbline.trips.cleaning import clean_trips
from curbline.trips.features import (
    FEATURE_COLUMNS,
    TIP,
    build_dated_tip_features,
    build_tip_features,
    write_feature_table,
)
from curbline.trips.sql import CLEAN, DURATION, FEATURES
from tests.comparing import assert_same_rows, to_sorted_rows, run_sql
from tests.samples import frame, parse_timestamp, ride, make_trip, wall

CATEGORICAL_COLUMNS = ["pulocation", "dolocation"]
NUMERIC_COLUMNS = [
    "no_tip_amount",
    "starting_time",
    "trip_duration",
    "trip_distance",
    "passenger_count",
]
LABELED_FEATURES_SQL = (
    f"WITH {FEATURES} SELECT * FROM features WHERE tip_amount IS NOT NULL"
)


@pytest.fixture(params=["odd_dir", "medium_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def fetch(df):
    return df.toArrow().to_pandas()


def load_features(data_dir):
    return run_sql(data_dir, LABELED_FEATURES_SQL).to_pandas()


def split_at_september(pdf):
    is_train = pdf[PICKUP_TIME] < "2024-09-01"
    return pdf[is_train], pdf[~is_train]


def has_known_categories(pdf, train):
    return np.all(
        [pdf[column].isin(train[column]) for column in CATEGORICAL_COLUMNS], axis=0
    )


def build_design_matrix(pdf, train):
    """Stack the intercept, numeric features and a one-hot column per training category."""
    one_hot = [
        pdf[c].to_numpy()[:, None] == train[c].unique()[None, :]
        for c in CATEGORICAL_COLUMNS
    ]
    return np.column_stack([np.ones(len(pdf)), pdf[NUMERIC_COLUMNS], *one_hot]).astype(
        float
    )


def predict_least_squares(train, pdf):
    """Fit dense least squares on ``train`` and return predictions for ``pdf``."""
    design_matrix = build_design_matrix(train, train)
    scale = np.linalg.norm(design_matrix, axis=0)
    weights = np.linalg.lstsq(design_matrix / scale, train[TIP], rcond=1e-9)[0] / scale
    return build_design_matrix(pdf, train) @ weights


def rmse(actual, predicted):
    return np.sqrt(np.mean((np.asarray(actual) - np.asarray(predicted)) ** 2))


def has_same_features(actual, expected):
    columns = list(FEATURE_COLUMNS)
    return sorted(map(tuple, actual[columns].values)) == sorted(
        map(tuple, expected[columns].values)
    )


def test_spec_treats_string_columns_as_categorical(spark):
    df = create_local_dataframe(spark, [], "a string, y double, b int, c string")
    assert ModelSpec.from_schema(df.schema, "y") == ModelSpec("y", ("a", "c"), ("b",))


def test_least_squares_handles_rank_deficient_features(spark):
    # The categorical columns are collinear, "twice" is a multiple of "x", and "flat" is constant.
    rows = [
        ("ab"[x % 2], "cd"[x % 2], x, 2 * x, 0.1, 3.0 * x + x % 2) for x in range(9)
    ]
    df = create_local_dataframe(
        spark, rows, "p string, q string, x int, twice int, flat double, y double"
    )
    model = least_squares.measure(df, ModelSpec.from_schema(df.schema, "y")).solve()
    actual, predicted = zip(*to_sorted_rows(model.predict(df), "y", "prediction"))
    assert predicted == pytest.approx(actual, abs=1e-9)
    assert model.weights["flat"] == 0


def test_least_squares_rejects_too_many_categories(spark):
    df = spark.range(least_squares.MAX_TERMS + 1).withColumn(
        "c", col("id").cast("string")
    )
    with pytest.raises(ValueError, match="mllib"):
        least_squares.measure(df, ModelSpec("id", ("c",), ()))


@pytest.mark.parametrize("folder", ["odd_dir", "small_dir"])
def test_regression_minimizes_training_rmse(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    predictions = fetch(queries.tip_regression(spark, data_dir))
    train = predictions[predictions.split == "train"]
    test = predictions[predictions.split == "test"]
    assert has_same_features(predictions, load_features(data_dir))
    assert abs(len(test) - len(predictions) / 5) <= 2 * np.sqrt(len(predictions))
    assert list(test.prediction.notna()) == list(has_known_categories(test, train))
    min_rmse = rmse(train[TIP], predict_least_squares(train, train))
    assert rmse(train[TIP], train.prediction) == pytest.approx(min_rmse, rel=1e-7)

    scored = test.dropna()
    test_rmse = rmse(scored[TIP], scored.prediction)
    row_counts = (len(predictions), len(train), len(scored), len(test) - len(scored))
    (reported,) = to_sorted_rows(queries.tip_model_metrics(spark, data_dir))
    assert reported == pytest.approx(
        (*row_counts, test_rmse, 1 - test_rmse**2 / scored[TIP].var(ddof=0))
    )


def test_vector_model_matches_direct_fit(spark, medium_dir):
    scored_df = queries.tip_vector_predictions(spark, medium_dir)
    direct_metrics = queries.tip_model_metrics(spark, medium_dir).first()
    for metric_name in ("rmse", "r2"):
        actual = RegressionEvaluator(labelCol=TIP, metricName=metric_name).evaluate(
            scored_df
        )
        assert actual == pytest.approx(direct_metrics[metric_name], rel=1e-4)
    predictions = fetch(scored_df)
    assert len(predictions) == direct_metrics.scored_rows
    assert list(predictions.vector_values.str[-1]) == list(predictions.passenger_count)
    assert list(predictions.vector_indices.str[-1]) == list(predictions.vector_size - 1)


def test_random_split_assigns_duplicates_independently(spark):
    duplicates_df = spark.range(10_000).select(lit(1).alias("x"))
    test_count = splits.random_split(duplicates_df).where("split = 'test'").count()
    assert abs(test_count - 2000) <= 200
    assert (
        splits.random_split(duplicates_df.repartition(3))
        .where("split = 'test'")
        .count()
        == test_count
    )


def test_stored_split_distributes_duplicates_regardless_of_scan_partitioning(spark):
    duplicates_df = spark.range(10_000, numPartitions=5).select(lit(1).alias("x"))

    def count_test_rows_per_file():
        test_df = splits.stored_split(materialize(duplicates_df, "copies")).where(
            "split = 'test'"
        )
        return [
            count
            for _, count in to_sorted_rows(
                test_df.groupBy("_metadata.file_name").count()
            )
        ]

    counts = count_test_rows_per_file()
    assert abs(sum(counts) - 2000) <= 200
    assert len(set(counts)) > 1
    with scoped_setting(spark, "spark.sql.files.maxPartitionBytes", "100"):
        assert count_test_rows_per_file() == counts


def test_feature_table_split_is_independent_of_cluster_size(
    spark, medium_dir, tmp_path
):
    dataset = Dataset(spark, medium_dir)

    def split_with_settings(cores, **file_settings):
        settings = {
            f"spark.sql.files.{key}": value for key, value in file_settings.items()
        }
        with scoped_settings(
            spark, settings | {"spark.sql.leafNodeDefaultParallelism": cores}
        ):
            trips_df = read_tree(spark, str(tmp_path / "raw"), TAXI_TRIP_SCHEMA)
            path = str(tmp_path / cores)
            return splits.stored_split(
                write_feature_table(trips_df, dataset.zones(), path)
            )

    dataset.taxi_trips().repartition(6).write.parquet(str(tmp_path / "raw"))
    baseline_df = split_with_settings("2")
    assert_same_rows(
        baseline_df,
        split_with_settings("7", openCostInBytes="1k", maxPartitionBytes="20k"),
    )
    assert_same_rows(
        baseline_df,
        split_with_settings("64", maxPartitionNum="1", maxRecordsPerFile="1000"),
    )


def test_evaluation_with_random_split_is_independent_of_partitioning(spark, small_dir):
    dataset = Dataset(spark, small_dir)
    features_df = build_tip_features(dataset.taxi_trips(), dataset.zones())
    first_df, second_df = (
        tip_model.train_and_evaluate(
            features_df.repartition(num_partitions), splits.random_split
        ).metrics
        for num_partitions in (2, 3)
    )
    assert to_sorted_rows(first_df)[0] == pytest.approx(to_sorted_rows(second_df)[0])


def test_stable_split_is_uniform_and_independent_of_other_rows(spark, medium_dir):
    result_df = queries.stable_train_test_split(spark, medium_dir)
    result = fetch(result_df)
    assert has_same_features(result, load_features(medium_dir))
    distinct = result.drop_duplicates()
    assert not distinct.duplicated(list(FEATURE_COLUMNS)).any()
    for group_keys in (
        np.zeros(len(distinct)),
        distinct.pulocation,
        distinct.starting_time // 3600,
    ):
        counts = (distinct.split == "test").groupby(group_keys).agg(["sum", "size"])
        assert (
            abs(counts["sum"] - counts["size"] / 5) <= 2 * np.sqrt(counts["size"]) + 1
        ).all()

    subset_df = result_df.where("passenger_count > 1")
    assert_same_rows(
        splits.stable_split(subset_df.drop("split").repartition(3)), subset_df
    )


def test_coefficients_use_rarest_category_as_reference(spark, data_dir):
    features = load_features(data_dir)
    terms = fetch(queries.tip_model_coefficients(spark, data_dir))
    weights = terms.set_index(["feature", "label"]).coefficient
    predicted = weights["intercept", ""] + sum(
        features[name] * weights[name, ""] for name in NUMERIC_COLUMNS
    )
    for column in CATEGORICAL_COLUMNS:
        counts = features[column].value_counts()
        assert dict(
            terms[terms.feature == column][["label", "row_count"]].values
        ) == dict(counts)
        assert weights[column, max(counts[counts == counts.min()].index)] == 0
        predicted += features[column].map(weights[column])
    assert rmse(features[TIP], predicted) == pytest.approx(
        rmse(features[TIP], predict_least_squares(features, features))
    )


def test_error_breakdown_matches_dense_fit(spark, data_dir):
    features = load_features(data_dir)
    features["fitted"], pickup_time = (
        predict_least_squares(features, features),
        features[PICKUP_TIME].dt,
    )
    expected = [
        (
            *group_key,
            len(group),
            group[TIP].mean(),
            group.fitted.mean(),
            rmse(group[TIP], group.fitted),
        )
        for group_key, group in features.groupby(
            [pickup_time.weekday + 1, pickup_time.hour]
        )
    ]
    actual = to_sorted_rows(queries.tip_model_error_breakdown(spark, data_dir))
    np.testing.assert_allclose(actual, expected, atol=1e-7)


def test_cash_tip_estimates_sum_only_known_categories(spark, medium_dir):
    card = load_features(medium_dir)
    cash_features_sql = LABELED_FEATURES_SQL.replace(
        "payment_type = 1", "payment_type = 2"
    )
    cash = run_sql(medium_dir, cash_features_sql).to_pandas()
    cash["estimate"] = np.where(
        has_known_categories(cash, card),
        predict_least_squares(card, cash).clip(0),
        np.nan,
    )
    expected = cash.groupby("pulocation").estimate.agg(["size", "count", "sum"])
    actual = fetch(queries.cash_tip_estimates(spark, medium_dir)).set_index(
        "pulocation"
    )
    np.testing.assert_allclose(actual.sort_index(), expected, atol=1e-6)


def test_backtest_trains_on_earlier_months_only(spark, medium_dir):
    features = load_features(medium_dir)
    pickup_months = features[PICKUP_TIME].dt.strftime("%Y-%m")
    backtest_df = queries.tip_model_monthly_backtest(spark, medium_dir)
    metrics_by_month = {month: values for month, *values in to_sorted_rows(backtest_df)}
    assert list(metrics_by_month) == sorted(pickup_months.unique())[1:]
    for month in ("2024-02", "2024-04"):
        train = features[pickup_months < month]
        test = features[pickup_months == month]
        scored = test[has_known_categories(test, train)]
        test_rmse = rmse(scored[TIP], predict_least_squares(train, scored))
        row_counts = [len(train), len(scored), len(test) - len(scored)]
        r2 = 1 - test_rmse**2 / scored[TIP].var(ddof=0)
        assert metrics_by_month[month] == pytest.approx(
            [*row_counts, test_rmse, r2], abs=1e-3
        )


def test_ridge_tuning_matches_dense_ridge_and_saves_best_model(
    spark, medium_dir, tmp_path
):
    dataset = Dataset(spark, medium_dir)
    features_df = splits.filter_known_tips(
        build_dated_tip_features(dataset.taxi_trips(), dataset.zones())
    )
    train_df, test_df = splits.split_by_date(features_df)
    results = to_sorted_rows(
        tip_model.tune_ridge_penalty(train_df, test_df, str(tmp_path))
    )

    train, test = split_at_september(load_features(medium_dir))
    test = test[has_known_categories(test, train)]
    design_matrix = build_design_matrix(train, train)[:, 1:]
    mean = design_matrix.mean(axis=0)
    std = design_matrix.std(axis=0)
    standardized = (design_matrix - mean) / std
    correlation = standardized.T @ standardized / len(train)
    for penalty_per_mille, scored_count, test_rmse, _ in results:
        penalized = correlation + penalty_per_mille / 1000 * np.eye(len(mean))
        weights = np.linalg.solve(penalized, standardized.T @ train[TIP] / len(train))
        predicted = (
            build_design_matrix(test, train)[:, 1:] - mean
        ) / std @ weights + train[TIP].mean()
        assert (scored_count, test_rmse) == pytest.approx(
            (len(test), rmse(test[TIP], predicted)), rel=1e-9
        )

    (best_rmse,) = [test_rmse for _, _, test_rmse, is_best in results if is_best]
    assert best_rmse == min(row[2] for row in results)
    predictions = fetch(
        LinearModel.load(spark, str(tmp_path)).predict(test_df)
    ).dropna()
    assert rmse(predictions[TIP], predictions.prediction) == pytest.approx(best_rmse)


def test_robust_fit_minimizes_huber_loss(spark, data_dir):
    features = load_features(data_dir)
    design_matrix = np.column_stack([np.ones(len(features)), features[NUMERIC_COLUMNS]])
    tips = features[TIP].to_numpy()

    def huber_loss(weights):
        abs_residuals = np.abs(tips - design_matrix @ weights)
        return np.where(
            abs_residuals <= 1, abs_residuals**2 / 2, abs_residuals - 0.5
        ).mean()

    reference_weights = np.zeros(6)
    for _ in range(300):
        row_scale = (
            np.maximum(np.abs(tips - design_matrix @ reference_weights), 1) ** -0.5
        )
        reference_weights = np.linalg.lstsq(
            design_matrix * row_scale[:, None], tips * row_scale
        )[0]
    ((count, mean_loss, *weights),) = to_sorted_rows(
        queries.tip_robust_regression(spark, data_dir)
    )
    assert (count, mean_loss) == pytest.approx((len(features), huber_loss(weights)))
    assert mean_loss <= huber_loss(reference_weights) * 1.0001


def test_stream_scoring_matches_dense_fit_on_earlier_trips(spark, medium_dir):
    train, test = split_at_september(load_features(medium_dir))
    predictions = fetch(stream_tip_scoring(spark, medium_dir))
    assert has_same_features(predictions, test)
    expected = np.where(
        has_known_categories(predictions, train),
        predict_least_squares(train, predictions),
        np.nan,
    )
    np.testing.assert_allclose(predictions.prediction, expected, atol=1e-6)


def test_boosted_model_is_no_worse_than_linear_model(spark, medium_dir):
    train, test = split_at_september(load_features(medium_dir))
    predictions = fetch(queries.tip_nonlinear_model(spark, medium_dir))
    assert has_same_features(predictions, test[has_known_categories(test, train)])
    np.testing.assert_allclose(
        predictions.linear_prediction,
        predict_least_squares(train, predictions),
        atol=1e-6,
    )
    assert rmse(predictions.prediction, predictions.linear_prediction) > 0.01
    assert rmse(predictions[TIP], predictions.prediction) <= 1.02 * rmse(
        predictions[TIP], predictions.linear_prediction
    )


def test_tip_classifier_beats_pickup_zone_baseline(spark, medium_dir):
    train, test = split_at_september(load_features(medium_dir))
    predictions = fetch(queries.tipped_classifier(spark, medium_dir))
    assert has_same_features(predictions, test)
    assert list(predictions.tipped) == list(predictions[TIP] != 0)
    tipped = train[TIP] != 0
    zone_counts = tipped.groupby(train.pulocation).agg(["sum", "size"])
    smoothed_rates = (zone_counts["sum"] + 20 * tipped.mean()) / (
        zone_counts["size"] + 20
    )

    def log_loss(probability):
        return -np.log(
            np.where(predictions.tipped, probability, 1 - probability)
        ).mean()

    baseline = predictions.pulocation.map(smoothed_rates).fillna(tipped.mean())
    assert log_loss(predictions.tip_probability) < log_loss(baseline)


def test_tip_classifier_is_robust_to_heavily_duplicated_row(
    spark, medium_dir, tmp_path
):
    dataset = Dataset(spark, medium_dir)
    features_df = splits.filter_known_tips(
        build_dated_tip_features(dataset.taxi_trips(), dataset.zones())
    )
    train_df, test_df = splits.split_by_date(features_df)
    untipped_df = train_df.where(col(TIP) == 0).orderBy(*train_df.columns).limit(1)
    duplicates_df = untipped_df.withColumn(
        "copy", explode(sequence(lit(1), lit(15_000)))
    ).drop("copy")

    def compute_test_loss(df, name):
        predictions_df = tip_chance.predict_tip_probability(
            df, test_df, str(tmp_path / name)
        )
        return predictions_df.agg(
            metrics.log_loss("tipped", "tip_probability")
        ).first()[0]

    assert compute_test_loss(
        train_df.union(duplicates_df), "flooded"
    ) < 1.02 * compute_test_loss(train_df, "plain")


def test_duration_model_handles_many_invalid_zone_ids(spark, tmp_path):
    invalid_trips = [
        make_trip(pulocationid=-zone) for zone in range(1, least_squares.MAX_TERMS + 2)
    ]
    features_df = duration.build_duration_features(
        frame(spark, invalid_trips, TAXI_TRIP_SCHEMA)
    )
    predictions_df = duration.predict_durations(features_df, features_df, str(tmp_path))
    np.testing.assert_allclose(fetch(predictions_df).predicted_seconds, 600)


def test_duration_model_beats_median_pace_baseline(spark, medium_dir):
    durations_sql = (
        f"WITH {CLEAN} SELECT *, {DURATION} AS duration FROM clean WHERE duration > 0"
    )
    train, test = split_at_september(run_sql(medium_dir, durations_sql).to_pandas())
    predictions = fetch(queries.trip_duration_model(spark, medium_dir))
    assert sorted(predictions.trip_duration) == sorted(test.duration)
    baseline = (
        predictions.trip_distance * (train.duration / train.trip_distance).median()
    )
    median_abs_error = (
        (predictions.predicted_seconds - predictions.trip_duration).abs().median()
    )
    assert (
        median_abs_error < 0.7 * (baseline - predictions.trip_duration).abs().median()
    )


@pytest.mark.parametrize(
    "query, column, low, high",
    [
        (queries.tip_nonlinear_model, "prediction", -np.inf, np.inf),
        (queries.tipped_classifier, "tip_probability", 0, 1),
        (queries.trip_duration_model, "predicted_seconds", 0, np.inf),
    ],
)
def test_edge_case_predictions_are_in_range_and_deterministic(
    spark, odd_dir, query, column, low, high
):
    first_run_df = query(spark, odd_dir)
    values = fetch(first_run_df)[column]
    assert len(values) and values.between(low, high, inclusive="neither").all()
    assert_same_rows(query(spark, odd_dir), first_run_df)


def test_forecast_beats_three_week_average_baseline(spark, medium_dir):
    rides = run_sql(medium_dir, "FROM ride_trips").to_pandas()
    counts = rides.groupby(["pulocationid", rides.pickup_datetime.dt.floor("h")]).size()
    forecast = fetch(queries.zone_demand_forecast(spark, medium_dir))
    hours = forecast.hour_start.dt.tz_convert(None)

    def get_lagged_counts(lag_days):
        lagged_hours = hours - pd.Timedelta(days=lag_days)
        zone_hours = pd.MultiIndex.from_arrays([forecast.location_id, lagged_hours])
        return counts.reindex(zone_hours, fill_value=0).to_numpy()

    known_zone_count = rides[
        rides.pickup_datetime < "2024-09-24"
    ].pulocationid.nunique()
    assert hours.value_counts().to_dict() == dict.fromkeys(
        pd.date_range("2024-09-24", periods=168, freq="h"), known_zone_count
    )
    assert list(forecast.actual_pickups) == list(get_lagged_counts(0))
    assert forecast.forecast_pickups.min() >= 0
    baseline = (
        get_lagged_counts(7) + get_lagged_counts(14) + get_lagged_counts(21)
    ) / 3
    assert rmse(get_lagged_counts(0), forecast.forecast_pickups) < rmse(
        get_lagged_counts(0), baseline
    )


def test_forecast_does_not_leak_future_data(spark):
    past = [ride("2024-09-17 08:30", None), ride("2024-08-01 09:00", None, origin=2)]
    future = [ride("2024-09-24 00:00", None), ride("2024-09-24 08:30", None, origin=3)]
    forecasts = [
        demand.forecast_week(frame(spark, rides, RIDE_TRIP_SCHEMA)).drop(
            "actual_pickups"
        )
        for rides in (past, past + future)
    ]
    assert_same_rows(*forecasts)


def test_zones_are_assigned_to_nearest_centroid(spark, data_dir):
    result_df = queries.zone_demand_clusters(spark, data_dir)
    result = fetch(result_df).sort_values("location_id")
    rides = run_sql(data_dir, "FROM ride_trips").to_pandas()
    counts = pd.crosstab(rides.pulocationid, rides.pickup_datetime.dt.hour)
    counts = counts.reindex(columns=range(24), fill_value=0).to_numpy()
    hour_shares = np.stack(result.hour_shares)
    cluster_ids = result.cluster_id.to_numpy()
    np.testing.assert_allclose(hour_shares * result.pickups.to_numpy()[:, None], counts)

    assert set(cluster_ids) == {0, 1, 2, 3}
    centroids = np.array(
        [
            counts[cluster_ids == k].sum(0) / counts[cluster_ids == k].sum()
            for k in range(4)
        ]
    )
    distances = np.linalg.norm(hour_shares[:, None] - centroids[None], axis=2)
    assigned_distances = distances[range(len(result)), cluster_ids]
    np.testing.assert_allclose(result.centre_distance, assigned_distances, atol=1e-9)
    np.testing.assert_allclose(result.centre_distance, distances.min(axis=1), atol=1e-6)
    assert_same_rows(queries.zone_demand_clusters(spark, data_dir), result_df)


def test_zones_with_identical_profiles_form_one_cluster(spark):
    rides_df = frame(
        spark,
        [ride("2024-09-03 08:00", None, zone) for zone in (1, 2, 2)],
        RIDE_TRIP_SCHEMA,
    )
    assert to_sorted_rows(demand.cluster_zones(rides_df).drop("hour_shares")) == [
        (1, 1, 0, 0),
        (2, 2, 0, 0),
    ]


def test_flow_rank_is_pagerank_stationary_distribution(spark, data_dir):
    all_trips_sql = """
        FROM (SELECT pulocationid AS origin, dolocationid AS goal FROM taxi_trips
              UNION ALL SELECT pulocationid, dolocationid FROM ride_trips)
        WHERE origin <> 264 AND goal <> 264"""
    trips = run_sql(data_dir, all_trips_sql).to_pandas()
    zones = fetch(queries.zone_flow_rank(spark, data_dir)).set_index("location_id")
    assert set(zones.index) == {*trips.origin, *trips.goal}
    for column, zone_ids in (("trips_out", trips.origin), ("trips_in", trips.goal)):
        assert list(zones[column]) == list(
            zone_ids.value_counts().reindex(zones.index, fill_value=0)
        )
    contributions = trips.origin.map(0.85 * zones.score / zones.trips_out)
    incoming_rank = (
        contributions.groupby(trips.goal).sum().reindex(zones.index, fill_value=0)
    )
    np.testing.assert_allclose(
        incoming_rank + (1 - contributions.sum()) / len(zones), zones.score, atol=1e-12
    )


def test_flow_rank_handles_many_dangling_nodes_and_retains_one_checkpoint(spark):
    def list_checkpoints():
        return set(Path(spark.conf.get("spark.checkpoint.dir")).glob("zone-shares-*"))

    routes = [(0, destination) for destination in range(1000, 4000)]
    initial_checkpoints = list_checkpoints()
    trips_df = create_local_dataframe(
        spark, routes, "pulocationid int, dolocationid int"
    )
    scores = [
        score
        for _, score in to_sorted_rows(
            flow_rank.rank_zones(trips_df), "location_id", "score"
        )
    ]
    np.testing.assert_allclose(
        scores, np.array([1, *[1 + 0.85 / 3000] * 3000]) / 3001.85, 1e-9
    )
    assert len(list_checkpoints() - initial_checkpoints) == 1


def test_tip_classifier_gives_every_trip_full_weight(spark, zones, tmp_path):
    common_trips = [make_trip()] * 900 + [
        make_trip(tip_amount=0.0, total_amount=12.0)
    ] * 2100
    rare_trips = [
        make_trip(pulocationid=origin, dolocationid=3) for origin in (2, 3, 5)
    ] * 10
    features_df = build_tip_features(
        frame(spark, common_trips + rare_trips, TAXI_TRIP_SCHEMA), zones
    )
    predictions = fetch(
        tip_chance.predict_tip_probability(features_df, features_df, str(tmp_path))
    )
    assert predictions.tip_probability.mean() == pytest.approx(
        predictions.tipped.mean(), abs=1e-4
    )
    assert predictions.tip_probability.median() == pytest.approx(0.3, abs=0.005)


def test_duration_model_fits_very_slow_trips_and_arbitrary_zone_ids(spark, tmp_path):
    slow_trips = [make_trip(dropoff="2024-05-08 10:00", pulocationid=5000)] * 3000
    trips_df = frame(
        spark, slow_trips + [make_trip(pulocationid=6000)] * 3001, TAXI_TRIP_SCHEMA
    )
    features_df = duration.build_duration_features(trips_df)
    predictions = fetch(
        duration.predict_durations(features_df, features_df, str(tmp_path))
    )
    np.testing.assert_allclose(
        predictions.predicted_seconds, predictions.trip_duration, rtol=0.03
    )


def test_forecast_uses_all_observed_weeks(spark):
    tuesdays = pd.date_range("2024-06-04 08:30", periods=4, freq="7D")
    rides_df = frame(
        spark, [ride(str(time), None) for time in tuesdays] * 5, RIDE_TRIP_SCHEMA
    )
    nonzero_forecast_df = demand.forecast_week(rides_df).where("forecast_pickups > 0")
    assert to_sorted_rows(nonzero_forecast_df) == [
        (1, parse_timestamp("2024-09-24 08:00"), 0, pytest.approx(5))
    ]


def test_robust_fit_raises_if_not_converged(spark):
    df = create_local_dataframe(
        spark, [(x, float(x**3)) for x in range(50)], "x int, y double"
    )
    with pytest.raises(RuntimeError, match="still improving"):
        robust.fit_huber(df, ModelSpec("y", (), ("x",)), max_scans=1)


def test_vector_model_handles_single_category_feature(spark):
    train_df = create_local_dataframe(
        spark, [("a", x, 2.0 * x) for x in range(5)], "c string, x int, y double"
    )
    test_df = create_local_dataframe(
        spark, [("a", 7, 0.0), ("unseen", 7, 0.0)], train_df.schema
    )
    scored_df = mllib.vector_predictions(
        train_df, test_df, ModelSpec("y", ("c",), ("x",))
    )
    assert to_sorted_rows(scored_df, "c", "vector_size", "prediction") == [
        ("a", 1, pytest.approx(14))
    ]
    assert (
        mllib.vector_predictions(train_df.limit(0), test_df, None).dtypes
        == scored_df.dtypes
    )


def test_models_write_metrics_alongside_predictions(spark, small_dir, tmp_path):
    def read_outputs(model_name):
        tables = (
            spark.read.parquet(f"{tmp_path}/{model_name}/{t}")
            for t in ("predictions", "metrics")
        )
        model_predictions, model_metrics = map(fetch, tables)
        return model_predictions, list(model_metrics.iloc[0])

    def compute_rmse_and_r2(pdf, column):
        model_rmse = rmse(pdf[TIP], pdf[column])
        return [model_rmse, 1 - model_rmse**2 / pdf[TIP].var(ddof=0)]

    trips_df = Dataset(spark, small_dir).taxi_trips()
    zones_df = Dataset(spark, small_dir).zones()
    features_df = splits.filter_known_tips(build_dated_tip_features(trips_df, zones_df))
    tip_model.train_and_evaluate(features_df, splits.stable_split, f"{tmp_path}/linear")
    boosted.compare_with_linear(
        *splits.split_by_date(features_df), f"{tmp_path}/boosted"
    )
    tip_chance.predict_tip_probability(
        *splits.split_by_date(features_df), f"{tmp_path}/chance"
    )
    duration_features_df = duration.build_duration_features(clean_trips(trips_df))
    duration.predict_durations(
        *splits.split_by_date(duration_features_df), f"{tmp_path}/duration"
    )

    predictions, metric_values = read_outputs("linear")
    scored = predictions[predictions.split == "test"].dropna()
    assert metric_values[-2:] == pytest.approx(
        compute_rmse_and_r2(scored, "prediction")
    )
    predictions, metric_values = read_outputs("boosted")
    assert metric_values == pytest.approx(
        compute_rmse_and_r2(predictions, "linear_prediction")
        + compute_rmse_and_r2(predictions, "prediction")
    )
    predictions, metric_values = read_outputs("chance")
    likelihoods = np.where(
        predictions.tipped, predictions.tip_probability, 1 - predictions.tip_probability
    )
    assert metric_values == pytest.approx([-np.log(likelihoods).mean()])
    predictions, metric_values = read_outputs("duration")
    assert metric_values == pytest.approx(
        [np.median(abs(predictions.predicted_seconds - predictions.trip_duration))]
    )


def test_monthly_drift_matches_hand_computed_values(spark):
    rows_by_month = {
        1: [(1.0, "a"), (3.0, "a")],
        2: [(2.0, "b"), (4.0, "a")],
        4: [(2.5, "c"), (9.0, "a")],
    }
    rows = [
        (wall(f"2024-0{m}-15 10:00"), *row)
        for m, month_rows in rows_by_month.items()
        for row in month_rows
    ]
    df = create_local_dataframe(
        spark, rows, f"{PICKUP_TIME} timestamp_ntz, y double, c string"
    )
    assert to_sorted_rows(drift.monthly_drift(df, ModelSpec("y", ("c",), ()))) == [
        ("2024-02", "c", 2, 2, 0.5, 1),
        ("2024-02", "y", 2, 2, 0.5, 1),
        ("2024-04", "c", 2, 4, 0.5, 1),
        ("2024-04", "y", 2, 4, 0.5, 1),
    ]


@pytest.mark.parametrize(
    "query, rows",
    [
        (queries.tip_model_metrics, 1),
        (queries.tip_ridge_selection, 4),
        (queries.tip_regression, 0),
        (queries.tip_vector_predictions, 0),
        (queries.tip_model_coefficients, 0),
        (queries.tip_model_error_breakdown, 0),
        (queries.tip_model_monthly_backtest, 0),
        (queries.tip_robust_regression, 0),
        (queries.tip_nonlinear_model, 0),
        (queries.tipped_classifier, 0),
        (queries.cash_tip_estimates, 0),
        (queries.trip_duration_model, 0),
        (queries.zone_demand_forecast, 0),
        (queries.zone_demand_clusters, 0),
        (queries.zone_flow_rank, 0),
        (stream_tip_scoring, 0),
    ],
)
def test_models_handle_empty_input(spark, empty_dir, query, rows):
    assert len(query(spark, empty_dir).collect()) == rows
