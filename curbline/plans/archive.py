"""Archive clean trips, sorted by pickup time so that time range queries read few files."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from curbline.functions.clock import epoch_micros
from curbline.operators.ordering import sort_and_rank
from curbline.schemas import PICKUP_TIME
from curbline.sources.tables import write_table


def write_archive(clean_df: DataFrame, path: str) -> DataFrame:
    """Write the trips sorted by pickup time, both within and across files.

    Adds ``pickup_rank``: 1 plus the number of trips with a strictly earlier pickup time.
    """
    return write_table(
        sort_and_rank(clean_df, epoch_micros(col(PICKUP_TIME)), "pickup_rank"), path
    )
