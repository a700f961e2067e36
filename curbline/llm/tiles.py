"""Tiled all-pairs comparison within groups that may be too large for a single task.

Each group is hash-partitioned into blocks, and each pair of blocks, including self-pairs, forms a
tile. Every pair of members belongs to exactly one tile. A task compares a tile in memory and emits
per-member results, so pairs are never materialized as rows. A typical group is a single tile.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    explode,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    xxhash64,
)

from curbline.llm.joins import broadcast_if_within_limits
from curbline.llm.scratch import Store

TILE_KEYS = ("group", "low_block", "high_block")


def assign_blocks(
    members: DataFrame, block_fraction: Column, store: Store
) -> DataFrame:
    """Add ``blocks``, the block count of each ``group``, and hash each ``id`` to a ``block``.

    ``block_fraction`` is the fraction of a block's capacity that a member occupies.
    """
    block_counts = members.groupBy("group").agg(
        ceil(F.sum(block_fraction)).alias("blocks")
    )
    large_groups = broadcast_if_within_limits(
        store(block_counts.filter(col("blocks") > 1))
    )
    with_block_counts = members.join(large_groups, "group", "left").fillna(
        1, ["blocks"]
    )
    return with_block_counts.withColumn(
        "block", pmod(xxhash64("group", "id"), "blocks")
    )


def replicate_to_tiles(
    members: DataFrame, block_fraction: Column, store: Store
) -> DataFrame:
    """Replicate each member to every tile that includes its block, keyed by ``TILE_KEYS``."""
    with_blocks = assign_blocks(members, block_fraction, store)
    replicated = with_blocks.withColumn(
        "other", explode(sequence(lit(0), col("blocks") - 1))
    )
    tile_cols = {
        "low_block": least("block", "other"),
        "high_block": greatest("block", "other"),
    }
    return replicated.withColumns(tile_cols).drop("blocks", "other")


def tile_pair_mask(tile: pa.Table) -> np.ndarray:
    """Return a square mask that selects each row pair belonging to this tile exactly once."""
    is_diagonal = tile["low_block"][0] == tile["high_block"][0]
    order = np.arange(len(tile)) if is_diagonal else tile["block"].to_numpy()
    return order[:, None] < order
