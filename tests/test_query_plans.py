"""Check the physical plan properties that keep jobs fast on large inputs."""

import re

import pytest
from pyspark.sql.functions import col

from curbline.models import queries as models
from curbline.models import splits
from curbline.operators.ordering import sort_and_rank
from curbline.operators.ranking import first_per_group
from curbline.quality import queries as quality
from curbline.quality.profiles import profile_files
from curbline.reports import queries as reports
from curbline.rides import queries as rides
from curbline.rides.events import decode_messages
from curbline.rides.windows import filter_countable_events
from curbline.schemas import TAXI_TRIP_SCHEMA
from curbline.sources.dataset import Dataset
from tests.samples import frame, make_trip


@pytest.fixture
def plan_of(capsys):
    def explain(df):
        df.explain("formatted")
        return capsys.readouterr().out

    return explain


def steps(plan, operator_name):
    return len(re.findall(rf"^\(\d+\) {operator_name}\b", plan, re.MULTILINE))


def test_cleaning_filters_are_pushed_down_and_unused_columns_are_pruned(
    spark, small_dir, plan_of
):
    plan = plan_of(reports.popular_route(spark, small_dir))
    assert "GreaterThanOrEqual(tpep_pickup_datetime,2024-01-01T00:00)" in plan
    assert "LessThan(tpep_dropoff_datetime,2024-10-01T00:00)" in plan
    assert "GreaterThan(fare_amount,3.0)" in plan
    assert "tip_amount" not in plan
    assert steps(plan, "BroadcastHashJoin") == 2
    assert "partial_count" in plan


def test_replay_pushes_down_date_filter_and_scans_once(spark, small_dir, plan_of):
    plan = plan_of(rides.replay_slice_manifest(spark, small_dir))
    assert "GreaterThanOrEqual(pickup_datetime,2024-09-03T00:00)" in plan
    assert steps(plan, "Scan parquet") == 1


def test_message_is_parsed_once_when_filtering_on_multiple_fields(
    spark, small_dir, plan_of
):
    events_df = decode_messages(Dataset(spark, small_dir).ride_messages().read())
    assert plan_of(filter_countable_events(events_df)).count("from_json") == 1


def test_first_per_group_applies_partial_group_limit_before_shuffle(spark, plan_of):
    df = spark.range(100).withColumn("key", col("id") % 2)
    assert re.search(
        r"row_number\(\), 1, Partial", plan_of(first_per_group(df, ["key"], ["id"]))
    )


def test_profile_shuffles_full_rows_only_for_duplicate_trips(spark, plan_of):
    trips = [make_trip(trip_distance=float(miles)) for miles in (*range(500), 7, 7)]
    profile_df = profile_files(frame(spark, trips, TAXI_TRIP_SCHEMA))
    (month_profile,) = profile_df.collect()
    assert (month_profile.row_count, month_profile.repeated_rows) == (502, 2)
    shuffle_row_counts = re.findall(
        r"ShuffleQueryStage .*rowCount=([\d.E+]+)", plan_of(profile_df)
    )
    assert max(map(float, shuffle_row_counts)) < 10


def test_busiest_zone_per_window_adds_no_extra_shuffle(spark, small_dir, plan_of):
    counts_plan = plan_of(rides.ride_window_counts(spark, small_dir))
    busiest_plan = plan_of(rides.ride_busiest_per_window(spark, small_dir))
    assert steps(busiest_plan, "Exchange") == steps(counts_plan, "Exchange") == 2


def test_sorting_and_ranking_share_one_shuffle_and_one_sort(spark, plan_of):
    plan = plan_of(sort_and_rank(spark.range(100), col("id"), "rank"))
    assert (steps(plan, "Exchange"), steps(plan, "Sort")) == (1, 1)
    assert "SinglePartition" not in plan


def test_stored_split_requires_no_shuffle(spark, small_dir, plan_of):
    plan = plan_of(splits.stored_split(Dataset(spark, small_dir).taxi_trips()))
    assert (steps(plan, "Exchange"), steps(plan, "Sort")) == (0, 0)


@pytest.mark.parametrize(
    "query",
    [
        reports.tip_by_pickup,
        reports.tip_rate_profiles,
        reports.daily_trip_trend,
        reports.route_travel_times,
        quality.cleaning_rule_audit,
        quality.event_lateness_audit,
        quality.borough_feed_silences,
        rides.ongoing_trips_timeline,
        models.tip_feature_vectors,
        models.tip_model_monthly_backtest,
        models.zone_demand_forecast,
    ],
)
def test_plans_avoid_cartesian_joins_and_python_udfs(spark, small_dir, plan_of, query):
    plan = plan_of(query(spark, small_dir))
    assert not re.search("Cartesian|NestedLoop|EvalPython|InPandas|InArrow", plan)
