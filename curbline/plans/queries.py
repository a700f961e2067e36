"""Entry points that run the trip table maintenance jobs on a data directory."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count

from curbline.plans import archive, monthly_loads
from curbline.session import new_scratch_path
from curbline.sources.dataset import Dataset
from curbline.trips.cleaning import clean_trips


def clean_trips_time_ordered(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive the clean trips sorted by pickup time, and return the stored table."""
    clean_df = clean_trips(Dataset(spark, data_dir).taxi_trips())
    return archive.write_archive(clean_df, new_scratch_path(spark, "trip-archive"))


def monthly_trip_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load each monthly file, reload the latest, and aggregate by pickup and source month."""
    dataset = Dataset(spark, data_dir)
    trips = dataset.taxi_trips()
    zones = dataset.zones()
    table = monthly_loads.MonthlyTable(spark, new_scratch_path(spark, "monthly-trips"))
    months = monthly_loads.list_source_months(trips)
    monthly_loads.load_deliveries(table, trips, zones, months + months[-1:])
    return (
        table.read()
        .groupBy("pickup_month", "source_month")
        .agg(count("*").alias("trips"), F.sum("total_amount").alias("total_sum"))
    )
