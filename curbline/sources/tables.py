"""Parquet read and write helpers for unpartitioned and partitioned tables."""

import dataclasses
import json
import secrets
from collections import Counter
from collections.abc import Callable, Collection, Iterable, Iterator, Sequence
from contextlib import AbstractContextManager, contextmanager

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, concat, concat_ws, lit, sha1, when
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from curbline.session import scoped_setting, scoped_settings, new_scratch_path
from curbline.sources import files

_LISTING_TASKS = "spark.sql.sources.parallelPartitionDiscovery.parallelism"
_ADAPT_CACHED_PARTITIONS = "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning"
_COMPRESS_CACHE = "spark.sql.inMemoryColumnarStorage.compressed"
_ADAPTIVE = "spark.sql.adaptive.enabled"
# Minimum size that gets its own task when rebalancing and justifies a separate output file.
_BYTES_PER_WRITER = 1024 * 1024


def read_tree(spark: SparkSession, root: str, schema: StructType) -> DataFrame:
    """Read a single Parquet file, or a directory of them recursively, as one DataFrame."""
    return spark.read.schema(schema).option("recursiveFileLookup", True).parquet(root)


def stream_tree(
    spark: SparkSession,
    root: str,
    schema: StructType,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Stream Parquet files from a directory tree, oldest file first."""
    # By default, Spark silently skips new files that are over a week older than the latest file.
    reader = spark.readStream.schema(schema).options(
        recursiveFileLookup=True, maxFileAge="36500d"
    )
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(root)


def write_table(df: DataFrame, path: str) -> DataFrame:
    """Overwrite the table at ``path`` and return a DataFrame backed by the written files."""
    writer = df.write.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", True)
    writer.mode("overwrite").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def append_rows(df: DataFrame, path: str, partition_by: Sequence[str] = ()) -> None:
    """Append rows to the table at ``path``."""
    # With the default attempt ID, this write would also commit files staged by a killed job.
    writer = df.write.option(
        "mapreduce.job.application.attempt.id", secrets.randbits(31)
    )
    writer.mode("append").partitionBy(*partition_by).parquet(path)


def is_write_complete(spark: SparkSession, path: str) -> bool:
    """Return whether ``write_table`` completed at ``path``, based on the ``_SUCCESS`` marker."""
    return files.exists(spark, f"{path}/_SUCCESS")


def read_table(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read a table, or return an empty DataFrame if it has not been written yet."""
    if not files.exists(spark, path):
        return create_local_dataframe(spark, [], schema)
    with _limit_listing_tasks(spark):
        return spark.read.schema(schema).parquet(path).select(*schema.names)


def materialize(df: DataFrame, purpose: str) -> DataFrame:
    """Materialize a DataFrame in the shared scratch directory so it survives executor loss."""
    return write_table(df, new_scratch_path(df.sparkSession, purpose))


@contextmanager
def temporary_table(df: DataFrame, purpose: str) -> Iterator[DataFrame]:
    """Like ``materialize``, but delete the files when the ``with`` block exits."""
    spark = df.sparkSession
    with files.scratch_folder(spark, new_scratch_path(spark, purpose)) as temp_dir:
        yield write_table(df, temp_dir)


@contextmanager
def cached(df: DataFrame, compress: bool = True) -> Iterator[DataFrame]:
    """Persist a DataFrame for the duration of a ``with`` block. Lost partitions are recomputed.

    Disable ``compress`` for high-cardinality data, which gains little from compression.
    """
    # Otherwise, every use of a small cached result would launch one task per shuffle partition.
    settings = {_ADAPT_CACHED_PARTITIONS: "true"}
    if not compress:
        settings[_COMPRESS_CACHE] = "false"
    with scoped_settings(df.sparkSession, settings):
        df.persist()
    try:
        yield df
    finally:
        df.unpersist()


def estimate_size_bytes(df: DataFrame) -> int:
    """Estimate a DataFrame's size from its plan statistics, without running a job.

    Returns the file size for stored data, the measured size for cached data, and a very large
    value if the size is unknown.
    """
    return int(str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))


def create_local_dataframe(
    spark: SparkSession, rows: Iterable[Sequence], schema: StructType | str
) -> DataFrame:
    """Create a small DataFrame that has a known size and can be read without a Python worker."""
    spark_schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    records = [dict(zip(spark_schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(spark_schema)), spark_schema
    )


def encode_partition_value(value: Column) -> Column:
    """Encode a string as a safe partition value, keeping simple strings and hashing the rest.

    Without encoding, an empty string would be read back as null and a long string would exceed
    the file system's name length limit.
    """
    digest = concat(lit("_"), coalesce(sha1(value), lit("null")))
    return when(value.rlike(r"^[0-9a-z-]{1,40}\z"), value).otherwise(digest)


@dataclasses.dataclass(frozen=True)
class PartitionedTable:
    """A Parquet table with partition-level overwrites. Concurrent writers are not supported.

    Partitions are named by relative path, such as ``day=2024-09-03/zone=77``. Partition values
    must be dates, numbers or the output of ``encode_partition_value``, and must not be null.

    Rows are rebalanced before each write, so small partitions get a single file and skewed ones
    are split across tasks. Set ``arrange`` to use custom repartitioning instead.
    """

    spark: SparkSession
    path: str
    schema: StructType
    partition_by: Sequence[str]
    arrange: Callable[[DataFrame], DataFrame] | None = None

    def read(self) -> DataFrame:
        """Read the full table, including partition columns."""
        return read_table(self.spark, self.path, self.schema)

    def read_only(self, partitions: Collection[str]) -> DataFrame:
        """Read the given partitions or parent directories without listing any others."""
        top_level_dirs = (
            name for name in partitions if name.rpartition("/")[0] not in partitions
        )
        existing_paths = files.filter_existing_paths(
            self.spark, [f"{self.path}/{name}" for name in top_level_dirs]
        )
        if not existing_paths:
            return create_local_dataframe(self.spark, [], self.schema)
        reader = self.spark.read.schema(self.schema).option("basePath", self.path)
        with _limit_listing_tasks(self.spark):
            return reader.parquet(*existing_paths).select(*self.schema.names)

    def partition_name(self) -> Column:
        """Return each row's partition name as a column. Filtering on it prunes partitions."""
        segments = [
            concat(lit(f"{c}="), col(c).cast("string")) for c in self.partition_by
        ]
        return concat_ws("/", *segments)

    def partitions_of(self, df: DataFrame) -> set[str]:
        """Return the distinct partition names for the rows in ``df``."""
        names_df = (
            df.select(*self.partition_by).distinct().select(self.partition_name())
        )
        return {name for (name,) in names_df.collect()}

    def append(self, df: DataFrame) -> None:
        """Append rows to their partitions."""
        append_rows(self._arranged(df), self.path, self.partition_by)

    def replace(self, df: DataFrame, outdated: Collection[str] = ()) -> None:
        """Overwrite the partitions present in ``df``.

        Any ``outdated`` partitions that receive no rows are truncated, and all other partitions
        are left unchanged. This operation is idempotent.
        """
        outdated_paths = files.filter_existing_paths(
            self.spark, [f"{self.path}/{name}" for name in outdated]
        )
        files_before = {
            path: set(files.list_names(self.spark, path)) for path in outdated_paths
        }
        writer = self._arranged(df).write.option("partitionOverwriteMode", "dynamic")
        writer.mode("overwrite").partitionBy(*self.partition_by).parquet(self.path)
        # Each write uses new file names, so an unchanged listing means the partition got no rows.
        for path, file_names in files_before.items():
            if file_names == set(files.list_names(self.spark, path)):
                empty_df = create_local_dataframe(self.spark, [], self.schema).drop(
                    *self.partition_by
                )
                write_table(empty_df, path)

    def rewrite(
        self, df: DataFrame, partitions: Collection[str], arrange_first: bool = False
    ) -> None:
        """Overwrite partitions with data that may be read from those same partitions.

        The overwrite is not atomic. The data is staged first, followed by a manifest of partition
        names, so ``recover`` can complete an interrupted overwrite without data loss. With
        ``arrange_first``, the data is repartitioned before staging, which balances both writes
        across tasks. This helps when ``df`` comes directly from a scan of skewed partitions.
        """
        if partitions:
            if arrange_first:
                df = self.sized_for(df, partitions)._arranged(df)
            write_table(df.select(*self.schema.names), f"{self.path}/_pending/rows")
            manifest = json.dumps(sorted(partitions))
            files.write_text_file(
                self.spark, f"{self.path}/_pending/partitions", manifest
            )
            self.recover(is_arranged=arrange_first)

    def recover(self, is_arranged: bool = False) -> None:
        """Complete a pending ``rewrite``. Writers must call this before reading the table."""
        manifest_path = f"{self.path}/_pending/partitions"
        manifest = files.read_text_file(self.spark, manifest_path) or ""
        # A manifest with no closing bracket was only partly written, so no overwrite had started.
        if manifest.endswith("]"):
            staged_df = read_table(
                self.spark, f"{self.path}/_pending/rows", self.schema
            )
            partitions = json.loads(manifest)
            passthrough_writer = dataclasses.replace(self, arrange=lambda df: df)
            writer = (
                passthrough_writer
                if is_arranged
                else self.sized_for(staged_df, partitions)
            )
            writer.replace(staged_df, outdated=partitions)
            files.write_text_file(self.spark, manifest_path, "")

    def compact(self, partitions: Collection[str]) -> None:
        """Compact small files in the given partitions."""
        self.recover()
        if partitions:
            self.rewrite(self.read_only(partitions), partitions)

    def sized_for(
        self, df: DataFrame, partitions: Collection[str]
    ) -> "PartitionedTable":
        """Return this table tuned for a write about the size of ``df``, which is stored or cached.

        Rebalancing is size-based, so a single task would open every file of a small write. Without
        adaptive execution, as in stateful streaming micro-batches, Spark skips rebalancing and
        every task opens a file in every partition. Writes too small for either case are
        range-partitioned instead, at the cost of an extra sampling pass.
        """
        num_cores = self.spark.sparkContext.defaultParallelism
        num_tasks = min(len(partitions), num_cores)
        is_adaptive = df.sparkSession.conf.get(_ADAPTIVE).lower() == "true"
        num_writers = num_tasks if is_adaptive else num_cores * len(partitions)
        if estimate_size_bytes(df) >= num_writers * _BYTES_PER_WRITER:
            return self
        range_columns = (*self.partition_by, self.schema.names[0])
        return dataclasses.replace(
            self,
            arrange=lambda output_df: output_df.repartitionByRange(
                num_tasks, *range_columns
            ),
        )

    def register(self, name: str) -> None:
        """Register the table and its existing partitions in the session catalog."""
        files.make_folder(self.spark, self.path)
        # The catalog would resolve a relative path against its warehouse directory.
        path = files.qualify_path(self.spark, self.path)
        location = path.replace("\\", "\\\\").replace("'", "\\'")
        self.spark.sql(
            f"CREATE TABLE IF NOT EXISTS {name} ({self.schema.toDDL()}) USING parquet "
            f"PARTITIONED BY ({', '.join(self.partition_by)}) LOCATION '{location}'"
        )
        details = self.spark.sql(f"DESCRIBE TABLE EXTENDED {name}").collect()
        registered_path = {row.col_name: row.data_type for row in details}.get(
            "Location"
        )
        if (
            not registered_path
            or files.qualify_path(self.spark, registered_path) != path
        ):
            raise ValueError(
                f"The catalog name {name} is taken by the table at {registered_path}."
            )
        self.spark.catalog.recoverPartitions(name)

    def announce(self, name: str, partitions: Collection[str]) -> None:
        """Add the given partitions to the catalog table ``name`` if missing, then refresh it."""
        specs = [
            "PARTITION ({}')".format(partition.replace("=", "='").replace("/", "', "))
            for partition in partitions
        ]
        if specs:
            self.spark.sql(f"ALTER TABLE {name} ADD IF NOT EXISTS {' '.join(specs)}")
        self.spark.catalog.refreshTable(name)

    def _arranged(self, df: DataFrame) -> DataFrame:
        df = df.select(*self.schema.names)
        return (
            self.arrange(df)
            if self.arrange
            else df.hint("rebalance", *self.partition_by)
        )


class AppendTally:
    """Counts appends per partition to decide when small files should be compacted."""

    def __init__(self, max_appends: int = 60) -> None:
        self._max_appends = max_appends
        self._appends = Counter[str]()

    def due_after(self, partitions: set[str]) -> set[str]:
        """Record the partitions a batch appended to, and return any that are due for compaction.

        A partition is due when it reaches ``max_appends`` or goes idle after multiple appends.
        """
        self._appends.update(partitions)
        at_limit = {
            name for name in partitions if self._appends[name] >= self._max_appends
        }
        candidates = at_limit | (self._appends.keys() - partitions)
        return {name for name in candidates if self._appends.pop(name) > 1}


def _limit_listing_tasks(spark: SparkSession) -> AbstractContextManager[None]:
    """Cap partition discovery parallelism so Spark does not launch one task per directory."""
    return scoped_setting(
        spark, _LISTING_TASKS, str(spark.sparkContext.defaultParallelism)
    )
