"""Size-aware broadcast join hints."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast

from curbline.sources.tables import estimate_size_bytes

BROADCAST_LIMIT_BYTES = 32 * 1024 * 1024


def broadcast_if_small(
    df: DataFrame, limit_bytes: int = BROADCAST_LIMIT_BYTES
) -> DataFrame:
    """Add a broadcast hint if the DataFrame's estimated size is within the limit.

    A DataFrame that is larger, or of unknown size, is returned unchanged and falls back to a
    shuffle join, where adaptive query execution splits skewed partitions.
    """
    return broadcast(df) if estimate_size_bytes(df) <= limit_bytes else df
