"""Temporary tables on shared storage that survive executor loss and are deleted after the job."""

import itertools
from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from curbline.session import new_scratch_path
from curbline.sources import files
from curbline.sources.tables import write_table

Store = Callable[[DataFrame], DataFrame]


@contextmanager
def scratch_tables(spark: SparkSession, purpose: str) -> Iterator[Store]:
    """Yield a function that writes a DataFrame and reads it back; delete its tables on exit.

    Materializing truncates lineage and provides size statistics. A join can then broadcast a small
    table, or otherwise split skewed partitions, which Spark does not do directly after an aggregate.
    """
    table_ids = itertools.count()
    with files.scratch_folder(spark, new_scratch_path(spark, purpose)) as scratch_dir:
        yield lambda df: write_table(df, f"{scratch_dir}/{next(table_ids)}")
