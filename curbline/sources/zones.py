"""The zone lookup table, which maps each zone ID to a borough and a display label."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, concat_ws


def read_zone_csv(spark: SparkSession, path: str) -> DataFrame:
    """Load the zone lookup from CSV. See ``parse_zones`` for the output schema.

    Columns are read as strings and matched by header, ignoring case and order: ``LocationID``,
    ``Borough``, and ``Zone`` or ``zone_name``. Extra columns are ignored.
    """
    raw_df = spark.read.csv(path, header=True, multiLine=True, escape='"')
    raw_df = raw_df.toDF(*[name.lower() for name in raw_df.columns])
    return parse_zones(raw_df.withColumnRenamed("zone", "zone_name"))


def parse_zones(raw_df: DataFrame) -> DataFrame:
    """Parse the raw string columns into ``location_id``, ``location`` and ``borough``.

    ``location`` is the display label: zone name and borough joined by a comma, skipping nulls.
    Multiple IDs may share a label. Rows with a non-integer ID, such as planned zones, are dropped.
    """
    return raw_df.select(
        col("locationid").try_cast("int").alias("location_id"),
        concat_ws(",", "zone_name", "borough").alias("location"),
        "borough",
    ).filter(col("location_id").isNotNull())
