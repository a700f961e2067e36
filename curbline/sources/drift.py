"""Read Parquet files with schema drift in column types, name casing and column order.

Spark applies one schema to all files in a scan and fails if, for example, some store a count as a
double. To avoid this, the executors read the Parquet footers first, and files are then scanned in
one group per schema. Only the file listing is collected to the driver, as for any file scan.
"""

import json
from collections import defaultdict
from collections.abc import Iterator, Mapping
from functools import reduce

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyarrow.parquet import read_metadata
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.types import (
    DoubleType,
    NumericType,
    StructField,
    StructType,
    TimestampNTZType,
    TimestampType,
)

from curbline.session import run_concurrently
from curbline.sources.files import literal_path
from curbline.sources.tables import read_tree, create_local_dataframe

# Starting a task's Python worker takes longer than reading this many footers.
_FOOTERS_PER_TASK = 32


class MissingColumnError(ValueError):
    """A file lacks a declared column, which a plain scan would silently fill with nulls."""


def list_data_files(spark: SparkSession, root: str) -> list[str]:
    """Recursively list the URIs of all data files under ``root`` without opening them."""
    return sorted(read_tree(spark, root, StructType.fromDDL("unused int")).inputFiles())


def read_tree_with_schema_drift(
    spark: SparkSession, root: str, schema: StructType
) -> DataFrame:
    """Recursively read all Parquet files under ``root`` and cast them to ``schema``."""
    return read_files_with_schema_drift(spark, list_data_files(spark, root), schema)


def read_files_with_schema_drift(
    spark: SparkSession,
    uris: list[str],
    schema: StructType,
    defaults: Mapping[str, Column] | None = None,
    keep_further: bool = False,
) -> DataFrame:
    """Read Parquet files, matching column names case-insensitively and casting to ``schema``.

    Each file must contain every declared column that has no default. Extra columns are dropped,
    or, with ``keep_further``, appended with lowercase names and set to null where missing.
    Extra numeric columns are cast to double, as they often drift between integer and float types.
    """
    defaults, dfs = defaults or {}, []
    for schema_json, paths in sorted(_group_files_by_schema(spark, uris).items()):
        available_columns = {
            name.lower() for name in (*json.loads(schema_json), *defaults)
        }
        missing_columns = [
            name for name in schema.names if name.lower() not in available_columns
        ]
        if missing_columns:
            raise MissingColumnError(
                f"{min(paths)} lacks {', '.join(missing_columns)} ({len(paths)} file(s) of this layout)"
            )
        df = _read_and_cast(
            spark, [literal_path(uri) for uri in paths], schema, defaults
        )
        dfs.append(df if keep_further else df.select(*schema.names))
    if not dfs:
        return create_local_dataframe(spark, [], schema)
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def _read_and_cast(
    spark: SparkSession,
    paths: list[str],
    schema: StructType,
    defaults: Mapping[str, Column],
) -> DataFrame:
    """Read files that share a source schema, and cast their columns to the target types."""
    reader = spark.read.option("recursiveFileLookup", True)
    target_fields = {field.name.lower(): field for field in schema}
    read_fields = []
    columns = dict.fromkeys(schema.names) | dict(defaults)
    for field in sorted(
        reader.parquet(paths[0]).schema, key=lambda field: field.name.lower()
    ):
        fallback_type = (
            DoubleType() if isinstance(field.dataType, NumericType) else field.dataType
        )
        target = target_fields.get(
            field.name.lower(), StructField(field.name.lower(), fallback_type)
        )
        # Read directly as TIMESTAMP_NTZ to get UTC values. A cast would use the session time zone.
        if (field.dataType, target.dataType) == (TimestampType(), TimestampNTZType()):
            field = StructField(field.name, target.dataType)
        read_fields.append(field)
        columns[target.name] = col(f"`{field.name.replace('`', '``')}`").cast(
            target.dataType
        )
    df = reader.schema(StructType(read_fields)).parquet(*paths)
    return df.select(*[column.alias(name) for name, column in columns.items()])


def _group_files_by_schema(
    spark: SparkSession, uris: list[str]
) -> dict[str, list[str]]:
    """Group files by their stored column names and types, serialized as JSON.

    pyarrow has no access to Spark's credentials and does not support all of its file systems.
    Footers that pyarrow cannot open are read with Spark instead, at one small job per file.
    """

    # Nested functions are pickled by value, so the executors do not need this package installed.
    def read_schema_with_arrow(uri: str) -> str | None:
        try:
            fs, path = FileSystem.from_uri(uri.replace("s3a://", "s3://", 1))
            columns = read_metadata(path, filesystem=fs).schema
        except (OSError, pa.ArrowException):
            return None
        types = {
            column.path: f"{column.physical_type} {column.logical_type}"
            for column in columns
        }
        return json.dumps(types, sort_keys=True)

    def read_footers(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            schemas = [read_schema_with_arrow(uri) for uri in batch["uri"].to_pylist()]
            yield batch.append_column("layout", pa.array(schemas, pa.string()))

    def read_schema_with_spark(uri: str) -> str:
        return json.dumps(
            dict(spark.read.parquet(literal_path(uri)).dtypes), sort_keys=True
        )

    num_tasks = len(uris) // _FOOTERS_PER_TASK + 1
    uris_df = create_local_dataframe(
        spark, [(uri,) for uri in uris], "uri string"
    ).coalesce(num_tasks)
    uris_by_schema = defaultdict(list)
    for uri, schema_json in uris_df.mapInArrow(
        read_footers, "uri string, layout string"
    ).collect():
        uris_by_schema[schema_json].append(uri)
    failed_uris = uris_by_schema.pop(None, [])
    for uri, schema_json in zip(
        failed_uris,
        run_concurrently(spark, read_schema_with_spark, failed_uris),
        strict=True,
    ):
        uris_by_schema[schema_json].append(uri)
    return uris_by_schema
