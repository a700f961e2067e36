"""Read monthly taxi trip files in any layout, inferring the month from the file path."""

import re
from collections import defaultdict
from urllib.parse import urlsplit

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, lit, nullif, regexp_extract

from curbline.schemas import TAXI_TRIP_SCHEMA
from curbline.sources import files
from curbline.sources.drift import list_data_files, read_files_with_schema_drift

# Placeholder for files with no month in their path.
UNDATED = "undated"


def group_files_by_month(spark: SparkSession, root: str) -> dict[str, list[str]]:
    """Group files by the last ``yyyy-MM`` in their path under ``root``, in ascending order."""
    pattern = re.compile(_month_pattern(spark, root))
    files_by_month = defaultdict(list)
    for uri in list_data_files(spark, root):
        match = pattern.search(uri)
        files_by_month[match[1] if match else UNDATED].append(uri)
    return dict(sorted(files_by_month.items()))


def read_trip_files(
    spark: SparkSession, root: str, uris: list[str] | None = None
) -> DataFrame:
    """Read taxi trips from ``uris``, or from all files under ``root``, keeping extra columns.

    If a file has no ``source_month`` column, the month is inferred from its path.
    """
    path_month = regexp_extract("_metadata.file_path", _month_pattern(spark, root), 1)
    defaults = {"source_month": coalesce(nullif(path_month, lit("")), lit(UNDATED))}
    uris = list_data_files(spark, root) if uris is None else uris
    return read_files_with_schema_drift(
        spark, uris, TAXI_TRIP_SCHEMA, defaults, keep_further=True
    )


def _month_pattern(spark: SparkSession, root: str) -> str:
    """Build a regex that captures the last month in a URI, ignoring directories above ``root``."""
    parent_depth = urlsplit(files.qualify_path(spark, root)).path.count("/") - 1
    return rf"^[^/]*+(?://[^/]*+)?+(?:/[^/]*+){{{parent_depth}}}.*(?<!\d)(\d{{4}}-\d\d)(?![\dA-Za-z-])"
