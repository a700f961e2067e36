"""Entry points that run each data quality check against a data directory."""

from pyspark.sql import DataFrame, SparkSession

from curbline.quality import feed, lateness, profiles, rules, voids
from curbline.session import new_scratch_path
from curbline.sources.dataset import Dataset


def cleaning_rule_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the individual and cumulative impact of each cleaning rule per monthly file."""
    dataset = Dataset(spark, data_dir)
    return rules.audit_rules(dataset.taxi_trips(), dataset.zones())


def rejected_trips_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write accepted and rejected trips separately; return rejected trips with their reasons."""
    dataset = Dataset(spark, data_dir)
    output_dir = new_scratch_path(spark, "trip-quarantine")
    _, rejected_df = rules.quarantine_trips(
        dataset.taxi_trips(), dataset.zones(), output_dir
    )
    return rejected_df


def voided_trip_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the clean trips and revenue that were later voided, per month."""
    return voids.audit_voids(Dataset(spark, data_dir).taxi_trips())


def monthly_file_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each monthly file for nulls, duplicates, out-of-month dates and invalid durations."""
    return profiles.profile_files(Dataset(spark, data_dir).taxi_trips())


def outlier_cutoffs_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate tail quantiles of raw amounts, distances and durations for cleaning thresholds."""
    return profiles.estimate_outlier_cutoffs(Dataset(spark, data_dir).taxi_trips())


def unmatched_zone_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find trip and message zone IDs that an inner join with the lookup would silently drop."""
    dataset = Dataset(spark, data_dir)
    return profiles.find_unmatched_zone_ids(
        dataset.taxi_trips(),
        dataset.ride_trips(),
        dataset.ride_messages().read(),
        dataset.zones(),
    )


def event_lateness_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the fraction of events that each allowed-lateness threshold would drop."""
    return lateness.compute_late_event_rates(
        Dataset(spark, data_dir).ride_messages().read()
    )


def reused_event_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find UUIDs shared by unrelated events; the event table can keep only one event per UUID."""
    return feed.find_reused_ids(Dataset(spark, data_dir).ride_messages().read())


def borough_feed_silences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find gaps in a borough's message feed while the other boroughs remained active."""
    dataset = Dataset(spark, data_dir)
    return feed.find_feed_gaps(dataset.ride_messages().read(), dataset.zones())
