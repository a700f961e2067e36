"""Readers for the four input tables, in the directory layout that the named queries expect."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from curbline.schemas import RIDE_TRIP_SCHEMA, TAXI_TRIP_SCHEMA
from curbline.sources import files
from curbline.sources.tables import read_tree, stream_tree
from curbline.sources.topics import FolderTopic
from curbline.sources.zones import parse_zones, read_zone_csv


@dataclass(frozen=True)
class Dataset:
    """Input tables under ``folder``. Each ``NAME.parquet`` may be a file or a directory tree."""

    spark: SparkSession
    folder: str

    def taxi_trips(self) -> DataFrame:
        """Read raw street-hail trips."""
        return read_tree(self.spark, self._path("taxi_trips"), TAXI_TRIP_SCHEMA)

    def arriving_taxi_trips(self) -> DataFrame:
        """Read raw street-hail trips as a file stream."""
        return stream_tree(self.spark, self._path("taxi_trips"), TAXI_TRIP_SCHEMA)

    def ride_trips(self) -> DataFrame:
        """Read raw ride-hail trips."""
        return read_tree(self.spark, self._path("ride_trips"), RIDE_TRIP_SCHEMA)

    def ride_messages(self) -> FolderTopic:
        """Return the topic of live pickup and dropoff messages."""
        return FolderTopic(self.spark, self._path("ride_messages"))

    def zones(self) -> DataFrame:
        """The zone lookup, from ``taxi_zones.csv`` or else from a Parquet copy of its text."""
        csv_path = self._path("taxi_zones", "csv")
        if files.exists(self.spark, csv_path):
            return read_zone_csv(self.spark, csv_path)
        reader = self.spark.read.schema(
            "locationid string, borough string, zone_name string"
        )
        return parse_zones(reader.parquet(self._path("taxi_zones")))

    def _path(self, table: str, suffix: str = "parquet") -> str:
        return f"{self.folder}/{table}.{suffix}"
