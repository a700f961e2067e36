"""Join helpers for materialized tables that are often small but grow with the corpus."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_get,
    bitmap_construct_agg,
    broadcast,
    conv,
    floor,
    lit,
    pmod,
    shiftright,
    substring,
    xxhash64,
)

from curbline.sources.tables import estimate_size_bytes, materialize

_BROADCAST_BYTES = 16 * 1024 * 1024
_BROADCAST_ROWS = 500_000
# The Bloom filter is a 32 MB bitmap, split into pages the size of Spark's bitmap aggregate output.
_SIEVE_PAGES = 8192
_PAGE_BITS = 32_768


def broadcast_if_within_limits(df: DataFrame) -> DataFrame:
    """Add a broadcast hint to a materialized table if its file size and row count are within limits.

    Ids compress so well that file size alone would not bound memory usage. Larger tables fall back
    to a shuffle join, where adaptive query execution handles skewed keys.
    """
    return broadcast(df) if _is_broadcastable(df) else df


def semi_join_ids(
    documents: DataFrame, ids: DataFrame, key: str = "doc_id"
) -> DataFrame:
    """Return the documents whose id is in the materialized ``ids`` table, with columns unchanged."""
    if _is_broadcastable(ids):
        return documents.join(broadcast(ids), documents[key] == ids[key], "semi")
    candidates_df, _ = _split_by_bloom_filter(documents, ids, key)
    return candidates_df.join(ids, candidates_df[key] == ids[key], "semi")


def anti_join_ids(
    documents: DataFrame, ids: DataFrame, key: str = "doc_id"
) -> DataFrame:
    """Return the documents whose id is neither null nor in the materialized ``ids`` table."""
    non_null_df = documents.dropna(subset=key)
    if _is_broadcastable(ids):
        return non_null_df.join(broadcast(ids), non_null_df[key] == ids[key], "anti")
    candidates_df, unmatched_df = _split_by_bloom_filter(non_null_df, ids, key)
    return unmatched_df.union(
        candidates_df.join(ids, candidates_df[key] == ids[key], "anti")
    )


def _is_broadcastable(df: DataFrame) -> bool:
    return estimate_size_bytes(df) <= _BROADCAST_BYTES and df.count() <= _BROADCAST_ROWS


def _split_by_bloom_filter(
    documents: DataFrame, ids: DataFrame, key: str
) -> tuple[DataFrame, DataFrame]:
    """Split the documents into possible matches for ``ids`` and definite non-matches.

    Uses a single-hash Bloom filter so that only possible matches need to be shuffled. Its size is
    fixed, so the false positive rate is about 1/6 at 50 million ids and close to 1 at a billion.
    """

    def get_bit_position(df: DataFrame) -> tuple[Column, Column]:
        bit = pmod(xxhash64(df[key].cast("long")), lit(_SIEVE_PAGES * _PAGE_BITS))
        return floor(bit / _PAGE_BITS), (bit % _PAGE_BITS).cast("int")

    # Repartition by page first to avoid building a full bitmap in every task.
    pages = (
        ids.select(*get_bit_position(ids))
        .toDF("page", "bit")
        .repartition("page")
        .groupBy("page")
    )
    bloom_df = materialize(
        pages.agg(bitmap_construct_agg("bit").alias("bits")), "id-sieve"
    )
    page, bit = get_bit_position(documents)
    byte = conv(
        F.hex(substring(bloom_df["bits"], shiftright(bit, 3) + 1, lit(1))), 16, 10
    )
    is_set = (bloom_df["page"] == page) & (bit_get(byte.cast("int"), bit % 8) == 1)
    return tuple(
        documents.join(broadcast(bloom_df), is_set, how) for how in ("semi", "anti")
    )
