"""Deterministic train/test splits for feature rows.

Unlike ``randomSplit``, these do not depend on how a scan is partitioned. The rows need not be
sorted or cached, and a rescan or task retry never changes a row's assignment.
"""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit, pmod, substring_index, when, xxhash64

from curbline.functions.clock import start_of_day
from curbline.operators.copies import add_duplicate_index
from curbline.schemas import PICKUP_TIME
from curbline.trips.features import TIP

TRAIN, TEST = "train", "test"

# By default, hold out 20% of the rows using this seed.
TEST_SHARE = 0.2
SPLIT_SEED = 64

# Models evaluated on a time-based holdout are trained on trips picked up before this date.
HOLDOUT_START = date(2024, 9, 1)

_HASH_BUCKETS = 1_000_000


def filter_known_tips(features: DataFrame) -> DataFrame:
    """Keep the rows with a non-null tip, which can be used for training or evaluation."""
    return features.filter(col(TIP).isNotNull())


def stable_split(
    rows: DataFrame, test_fraction: float = TEST_SHARE, seed: int = SPLIT_SEED
) -> DataFrame:
    """Add ``split`` by hashing only the row's values, so duplicates get the same assignment."""
    return rows.withColumn("split", _assign_split(rows.columns, test_fraction, seed))


def stored_split(
    table: DataFrame, test_fraction: float = TEST_SHARE, seed: int = SPLIT_SEED
) -> DataFrame:
    """Add ``split`` to rows read from Parquet by hashing each row's file position and values.

    Duplicate rows are assigned independently, without a shuffle. A table rewritten with the same
    file layout gets the same split.
    """
    # Spark file names are "part-NUMBER-" followed by a suffix that changes with every write.
    file_prefix = substring_index("_metadata.file_name", "-", 2)
    row_id = (file_prefix, "_metadata.row_index")
    return table.withColumn(
        "split", _assign_split([*row_id, *table.columns], test_fraction, seed)
    )


def random_split(
    rows: DataFrame, test_fraction: float = TEST_SHARE, seed: int = SPLIT_SEED
) -> DataFrame:
    """Like ``stored_split``, but for any DataFrame and layout-independent. Requires a shuffle."""
    indexed = add_duplicate_index(rows, "_copy")
    return stable_split(indexed, test_fraction, seed).drop("_copy")


def split_by_date(
    rows: DataFrame, cutoff: date = HOLDOUT_START
) -> tuple[DataFrame, DataFrame]:
    """Split the rows into pickups before ``cutoff`` and pickups on or after it."""
    is_before_cutoff = col(PICKUP_TIME) < start_of_day(cutoff)
    return rows.filter(is_before_cutoff), rows.filter(~is_before_cutoff)


def _assign_split(
    columns: Sequence[Column | str], test_fraction: float, seed: int
) -> Column:
    bucket = pmod(xxhash64(lit(seed), *columns), lit(_HASH_BUCKETS))
    return when(bucket < test_fraction * _HASH_BUCKETS, TEST).otherwise(TRAIN)
