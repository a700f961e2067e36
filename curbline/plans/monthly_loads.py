"""Incrementally load monthly files into the enriched table.

A file can contain late-arriving trips from earlier months and may be reissued with corrections.
The table is therefore partitioned by pickup month and then by delivery (source month). A load
overwrites only its own partitions, and never reads or rewrites data from other deliveries.
"""

import json
from collections.abc import Iterable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit
from pyspark.sql.types import StringType, StructField, StructType

from curbline.functions.clock import format_year_month, month_start
from curbline.schemas import PICKUP_TIME, TAXI_TRIP_SCHEMA
from curbline.session import new_scratch_path
from curbline.sources import files
from curbline.sources.tables import (
    PartitionedTable,
    append_rows,
    encode_partition_value,
    read_table,
)
from curbline.sources.trip_files import group_files_by_month, read_trip_files
from curbline.trips.cleaning import DEFAULT_RULES, CleaningRules
from curbline.trips.enrichment import enrich_trips

_PARTITION_BY = ("pickup_month", "delivery")
_KNOWN_COLUMNS = [
    *[
        field
        for field in TAXI_TRIP_SCHEMA
        if field.name not in ("pulocationid", "dolocationid")
    ],
    *[
        StructField(name, StringType())
        for name in ("pulocation", "dolocation", *_PARTITION_BY)
    ],
]


@dataclass(frozen=True)
class MonthlyTable:
    """The enriched table at ``path``, partitioned by month. Concurrent writes are not supported.

    The schema evolves when a delivery adds a column, which is null for deliveries that lack it.
    """

    spark: SparkSession
    path: str

    def read(self) -> DataFrame:
        """Read all rows, with ``pickup_month``, ``delivery`` and extra columns sorted by name."""
        return self._partitions().read()

    def load(self, month: str, enriched: DataFrame) -> None:
        """Overwrite a source month's partitions with the given trips, which are scanned once.

        An interrupted load can safely be rerun.
        """
        delivery = encode_partition_value(lit(month))
        partition_cols = {
            "pickup_month": format_year_month(month_start(PICKUP_TIME)),
            "delivery": delivery,
        }
        trips = enriched.withColumns({"source_month": lit(month), **partition_cols})
        self._widen(trips.schema)
        table = self._partitions()
        existing_partitions = table.partitions_of(
            table.read().filter(col("delivery") == delivery)
        )
        table.replace(trips.to(table.schema), outdated=existing_partitions)

    def _partitions(self) -> PartitionedTable:
        extra_fields = sorted(self._further_columns(), key=lambda field: field.name)
        schema = StructType([*_KNOWN_COLUMNS, *extra_fields])
        return PartitionedTable(self.spark, self.path, schema, _PARTITION_BY)

    def _widen(self, schema: StructType) -> None:
        extra_fields = self._further_columns()
        types = {
            field.name: field.dataType for field in [*_KNOWN_COLUMNS, *extra_fields]
        }
        for field in schema:
            if types.get(field.name, field.dataType) != field.dataType:
                raise ValueError(
                    f"The table holds {field.name} as {types[field.name]}."
                )
        new_fields = [
            StructField(f.name, f.dataType) for f in schema if f.name not in types
        ]
        for index, field in enumerate(new_fields, start=len(extra_fields)):
            files.write_text_file(self.spark, self._note(index), field.json() + "\n")

    def _further_columns(self) -> list[StructField]:
        """Read the extra columns from their numbered metadata files.

        A file without a trailing newline is a partial write and is ignored.
        """
        fields = []
        while (
            field_json := files.read_text_file(self.spark, self._note(len(fields)))
            or ""
        ).endswith("\n"):
            fields.append(StructField.fromJson(json.loads(field_json)))
        return fields

    def _note(self, index: int) -> str:
        return f"{self.path}/_columns/{index}"


def load_month_files(
    table: MonthlyTable,
    root: str,
    zones: DataFrame,
    months: Iterable[str] | None = None,
    rules: CleaningRules = DEFAULT_RULES,
) -> None:
    """Load the given months, or all months, from ``root``, matching files to months by path.

    Each load reads only its own month's files, regardless of schema, and keeps all their columns.
    """
    files_by_month = group_files_by_month(table.spark, root)
    for month in months or files_by_month:
        if month not in files_by_month:
            raise FileNotFoundError(f"No path under {root} names the month {month}.")
        trips = read_trip_files(table.spark, root, files_by_month[month])
        table.load(month, enrich_trips(trips, zones, rules))


def list_source_months(raw_trips: DataFrame) -> list[str]:
    """Return the distinct source months in ascending order."""
    return sorted(
        month for (month,) in raw_trips.select("source_month").distinct().collect()
    )


def load_deliveries(
    table: MonthlyTable,
    raw_trips: DataFrame,
    zones: DataFrame,
    months: list[str],
    rules: CleaningRules = DEFAULT_RULES,
) -> None:
    """Load the given months sequentially from trips with mixed ``source_month`` values.

    One scan cleans the trips and stages them by delivery, so each load reads only its partition.
    """
    enriched = enrich_trips(
        raw_trips.filter(col("source_month").isin(months)), zones, rules
    )
    trips = enriched.withColumn("delivery", encode_partition_value(col("source_month")))
    with files.scratch_folder(
        table.spark, new_scratch_path(table.spark, "deliveries")
    ) as staging_dir:
        append_rows(trips, staging_dir, ["delivery"])
        staged_df = read_table(table.spark, staging_dir, trips.schema)
        for month in months:
            table.load(
                month,
                staged_df.filter(col("delivery") == encode_partition_value(lit(month))),
            )
