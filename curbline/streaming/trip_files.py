"""Streaming jobs that process raw taxi trip files as they arrive."""

from datetime import date
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, replace

from curbline.functions.clock import start_of_day, format_year_month, month_start
from curbline.models.linear import LinearModel
from curbline.models.splits import filter_known_tips
from curbline.operators.quantiles import VALUE
from curbline.reports import tips
from curbline.schemas import PICKUP_TIME
from curbline.streaming.sinks import StreamingTable, Sink
from curbline.trips.cleaning import DEFAULT_RULES, CleaningRules
from curbline.trips.enrichment import enrich_trips
from curbline.trips.features import build_tip_features


def maintain_tip_profiles(
    raw_trips: DataFrame,
    zones: DataFrame,
    sink: Sink,
    rules: CleaningRules = DEFAULT_RULES,
) -> StreamingTable:
    """Maintain card tip profiles per pickup month and zone. Late-arriving trips update their month.

    The state is a histogram of tip amounts, which gives exact medians without storing individual
    trips. Each batch recomputes only the months it contains trips for.
    """
    keys = ["pickup_month", "pulocation"]
    trips = enrich_trips(raw_trips, zones, rules)
    trips_with_month = trips.withColumn("pickup_month", month_start(PICKUP_TIME))
    histogram = tips.build_tip_histogram(trips_with_month, keys).withColumn(
        "pickup_month", format_year_month("pickup_month")
    )
    period = replace("pickup_month", lit("-")).cast("int")
    build_profiles = partial(tips.summarize_tips, keys=keys)
    return sink.keep_by_period(histogram, [*keys, VALUE], period, build_profiles)


def maintain_tip_predictions(
    raw_trips: DataFrame,
    zones: DataFrame,
    model_path: str,
    start_date: date,
    sink: Sink,
    rules: CleaningRules = DEFAULT_RULES,
) -> StreamingTable:
    """Score card trips on or after ``start_date`` with a saved model and append the predictions."""
    model = LinearModel.load(raw_trips.sparkSession, model_path)
    recent_trips = raw_trips.filter(col(PICKUP_TIME) >= start_of_day(start_date))
    return sink.append(
        model.predict(filter_known_tips(build_tip_features(recent_trips, zones, rules)))
    )
