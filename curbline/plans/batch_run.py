"""Batch pipeline from raw files to the tip model. Stages exchange data through stored tables."""

import hashlib
import json
import logging
from dataclasses import asdict, dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import bit_xor, count, lit, xxhash64
from pyspark.sql.types import StructType

from curbline.models.tip_model import train_and_evaluate
from curbline.reports.publishing import REPORT_KEYS, publish_reports
from curbline.sources import files
from curbline.sources.tables import read_tree, write_table
from curbline.sources.trip_files import read_trip_files
from curbline.sources.zones import read_zone_csv
from curbline.trips.cleaning import DEFAULT_RULES, CleaningRules
from curbline.trips.enrichment import enrich_trips
from curbline.trips.features import write_feature_table

log = logging.getLogger(__name__)

STAGES = ("enriched", "features", "reports", "model")


@dataclass(frozen=True)
class BatchRun:
    """A pipeline run over a directory tree of trip files and a zone CSV.

    Each stage writes to a directory named after it under ``output``: ``enriched`` and ``features``
    are tables, ``reports`` holds one table per report, and ``model`` holds the ``coefficients``,
    ``predictions`` and ``metrics`` tables.

    Input files may have differing schemas, and all their columns propagate to ``enriched``. If the
    files are known to share a schema, pass it as ``schema`` to avoid reading every Parquet footer.
    """

    spark: SparkSession
    trips_root: str
    zones_csv: str
    output: str
    rules: CleaningRules = DEFAULT_RULES
    schema: StructType | None = None

    def run(self, last_stage: str = STAGES[-1]) -> list[str]:
        """Run the incomplete stages up to and including ``last_stage``, and return their names.

        A stage is complete if its marker file matches the fingerprint of the input files and rules.
        The marker is cleared before the stage starts and set after its last write, so a partially
        written table is never treated as complete.
        """
        steps = (
            self.write_enriched,
            self.write_features,
            self.write_reports,
            self.write_model,
        )
        fingerprint = self._fingerprint()
        executed = []
        for stage, step in zip(STAGES[: STAGES.index(last_stage) + 1], steps):
            marker_path = f"{self._path(stage)}/_FINISHED"
            if files.read_text_file(self.spark, marker_path) == fingerprint:
                log.info("Stage %s is already finished.", stage)
                continue
            files.write_text_file(self.spark, marker_path, "")
            step()
            files.write_text_file(self.spark, marker_path, fingerprint)
            executed.append(stage)
        return executed

    def write_enriched(self) -> DataFrame:
        """Write the clean trips with their zone labels, and return the stored table."""
        enriched = enrich_trips(self._raw_trips(), self._zones(), self.rules)
        return write_table(enriched, self._path("enriched"))

    def write_features(self) -> DataFrame:
        """Write the tip model's features, and return the stored table."""
        path = self._path("features")
        return write_feature_table(self._raw_trips(), self._zones(), path, self.rules)

    def write_reports(self) -> None:
        """Write the seven standard reports from the stored enriched table."""
        publish_reports(self.stored("enriched"), self._path("reports"))

    def write_model(self) -> None:
        """Train the tip model on the stored feature table, and write it with its results."""
        train_and_evaluate(self.stored("features"), folder=self._path("model"))

    def stored(self, table: str) -> DataFrame:
        """Read an output table, e.g. ``enriched``, ``reports/tip_by_hour`` or ``model/metrics``."""
        return self.spark.read.parquet(self._path(table))

    def row_counts(self) -> DataFrame:
        """Return the row counts of a completed run's input and of each stage's output."""
        reports = self.spark.read.schema("trips bigint").parquet(
            *[self._path(f"reports/{name}") for name in REPORT_KEYS]
        )
        outputs = (
            self.stored("enriched"),
            self.stored("features"),
            reports,
            self.stored("model/predictions"),
        )
        counts = _count_stage_rows("raw", self._raw_trips())
        for stage, stage_df in zip(STAGES, outputs, strict=True):
            counts = counts.unionByName(_count_stage_rows(stage, stage_df))
        return counts

    def _raw_trips(self) -> DataFrame:
        if self.schema:
            return read_tree(self.spark, self.trips_root, self.schema)
        return read_trip_files(self.spark, self.trips_root)

    def _zones(self) -> DataFrame:
        return read_zone_csv(self.spark, self.zones_csv)

    def _path(self, name: str) -> str:
        return f"{self.output}/{name}"

    def _fingerprint(self) -> str:
        """Hash the rules, the schema, and the input files' paths, sizes and modification times."""
        reader = self.spark.read.format("binaryFile").option(
            "recursiveFileLookup", True
        )
        inputs = reader.load([self.trips_root, self.zones_csv])
        digest = inputs.agg(
            bit_xor(xxhash64("path", "length", "modificationTime"))
        ).first()[0]
        payload = json.dumps([digest, asdict(self.rules), self.schema], default=str)
        return hashlib.sha256(payload.encode()).hexdigest()


def _count_stage_rows(stage: str, rows: DataFrame) -> DataFrame:
    return rows.agg(lit(stage).alias("stage"), count("*").alias("row_count"))
