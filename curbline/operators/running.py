"""Compute running aggregates over a whole table without sorting it in one task.

An unpartitioned window would send every row through a single task. Instead, rows are partitioned
into blocks by the high bits of the ordering column. Each block is scanned independently, and the
carry-over from preceding blocks is computed recursively from one row per block.
"""

from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, greatest, shiftright


class RunningAggregate(NamedTuple):
    """An aggregate function and a null-safe function that combines two partial results."""

    aggregate: Callable[[str], Column]
    combine: Callable[[Column, Column], Column]


SUM = RunningAggregate(F.sum, lambda left, right: coalesce(left + right, left, right))
MAX = RunningAggregate(F.max, greatest)

# For ordering by minute: blocks span nearly six days, giving under a million in 10,000 years.
MINUTE_BLOCK_BITS = (13,)


def aggregate_preceding(
    df: DataFrame,
    order_col: str,
    value_col: str,
    agg: RunningAggregate,
    output_col: str,
    block_bits: Sequence[int],
) -> DataFrame:
    """Add ``output_col``, the aggregate of ``value_col`` over rows with a smaller ``order_col``.

    The result is null where no rows precede. ``order_col`` must hold non-null integers with few
    ties. Each entry ``b`` of ``block_bits`` adds a level whose blocks span ``2**b`` positions. The
    last level's blocks are processed in one task, so together the entries should cover all but
    about 20 bits of the range of ``order_col``.
    """
    preceding = Window.orderBy(order_col).rangeBetween(Window.unboundedPreceding, -1)
    if not block_bits:
        return df.withColumn(output_col, agg.aggregate(value_col).over(preceding))

    block_col = f"_block{len(block_bits)}"
    carry_col = f"_carried{len(block_bits)}"
    blocks_df = df.withColumn(block_col, shiftright(order_col, block_bits[0]))
    totals = blocks_df.groupBy(block_col).agg(agg.aggregate(value_col).alias(value_col))
    carry_df = aggregate_preceding(
        totals, block_col, value_col, agg, carry_col, block_bits[1:]
    )
    return (
        blocks_df.withColumn(
            output_col, agg.aggregate(value_col).over(preceding.partitionBy(block_col))
        )
        .join(carry_df.select(block_col, carry_col), block_col)
        .select(
            *df.columns, agg.combine(col(carry_col), col(output_col)).alias(output_col)
        )
    )
