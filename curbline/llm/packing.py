"""Pack tokenized documents into training sequences using Sum-of-Squares bin packing.

The algorithm (Csirik et al., 2006) counts open sequences by remaining capacity and places each
piece so as to minimize the sum of the squared counts. This maintains a spread of gap sizes, so
later pieces can find an exact fit.
"""

import math
from collections import defaultdict
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    lit,
    monotonically_increasing_id,
    pmod,
    sort_array,
    struct,
    xxhash64,
)

from curbline.llm.batches import (
    Batches,
    sizes_to_offsets,
    from_bytes,
    map_batches,
    map_groups,
    text_or_empty,
    split_text_batches,
)
from curbline.llm.binary import concat_bytes
from curbline.llm.joins import broadcast_if_within_limits
from curbline.llm.tokenizing import Tokenizer
from curbline.sources.tables import materialize

SEQUENCE_TOKENS = 2048
# Groups of this many pieces are packed independently, wasting about one sequence per group.
PIECES_PER_GROUP = 32_768


def tokenize_into_pieces(
    documents: DataFrame,
    tokenizer: Tokenizer,
    capacity: int = SEQUENCE_TOKENS,
    eos_id: int = 0,
) -> DataFrame:
    """Tokenize each ``text``, append ``eos_id``, and split documents longer than ``capacity``.

    Returns ``doc_id``, the ``piece`` index, its ``start`` token offset in the document, its
    ``length``, and its token ``ids`` as little-endian uint32. Only a document's first piece can be
    shorter than ``capacity``. Null or empty text yields just the EOS token. Duplicate rows and null
    ids are processed normally, extra columns are ignored, and empty input yields empty output.
    """

    def tokenize_batches(batches: Batches) -> Batches:
        encode = tokenizer.encoder()
        for batch in split_text_batches(batches):
            tokens = encode(batch["text"])
            offsets = tokens.offsets.to_numpy()
            ids = np.insert(tokens.values.to_numpy(), offsets[1:], eos_id).astype("<u4")
            full_pieces, remainders = np.divmod(np.diff(offsets), capacity)
            doc_idx = np.repeat(np.arange(len(batch)), full_pieces + 1)
            piece_idx = (
                np.arange(len(doc_idx)) - sizes_to_offsets(full_pieces + 1)[doc_idx]
            )
            stop = remainders[doc_idx] + 1 + piece_idx * capacity
            start = np.maximum(stop - capacity, 0)
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"].take(doc_idx),
                    "piece": piece_idx.astype(np.int32),
                    "start": start,
                    "length": stop - start,
                    "ids": from_bytes(ids, sizes_to_offsets(stop - start)),
                }
            )

    texts = documents.select(col("doc_id").cast("long"), text_or_empty("text"))
    return map_batches(
        texts,
        tokenize_batches,
        "doc_id long, piece int, start long, length long, ids binary",
    )


def pack_pieces(
    pieces: DataFrame,
    capacity: int = SEQUENCE_TOKENS,
    pieces_per_group: int = PIECES_PER_GROUP,
) -> DataFrame:
    """Assign each piece a ``sequence_id`` and an ``offset``, packing contiguously from 0.

    A full piece forms its own sequence. The rest are hashed by ``doc_id`` into groups of bounded
    size and shuffled to the packing tasks without their token ids. Pieces are placed longest first,
    with ties broken by ``doc_id``. Every row, including duplicates, is placed exactly once. Other
    columns are preserved; ``sequence_id`` and ``offset`` are overwritten.
    """
    # A row's id becomes the id of any sequence it starts. Materialize to keep the ids stable.
    indexed = pieces.drop("offset").withColumn(
        "sequence_id", monotonically_increasing_id()
    )
    indexed = materialize(indexed, "pieces")
    short_pieces = indexed.filter(col("length") != capacity).select(
        "doc_id", "length", "sequence_id"
    )
    num_groups = max(math.ceil(short_pieces.count() / pieces_per_group), 1)
    group_id = pmod(xxhash64(coalesce("doc_id", "sequence_id")), lit(num_groups))
    assignments = map_groups(
        short_pieces.withColumn("group", group_id),
        ["group"],
        partial(_pack_group, capacity),
        "piece long, opener long, offset long",
    )
    assignments = broadcast_if_within_limits(materialize(assignments, "places"))
    return indexed.join(
        assignments, indexed["sequence_id"] == assignments["piece"], "left"
    ).select(
        *[indexed[name] for name in indexed.columns if name != "sequence_id"],
        coalesce(assignments["opener"], indexed["sequence_id"]).alias("sequence_id"),
        coalesce(assignments["offset"], lit(0)).alias("offset"),
    )


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Return one row per sequence with its ``ids`` and its pieces' ``doc_ids`` and ``offsets``."""
    sorted_pieces = sort_array(collect_list(struct("offset", "doc_id", "ids"))).alias(
        "pieces"
    )
    return (
        packed.groupBy("sequence_id")
        .agg(sorted_pieces)
        .select(
            "sequence_id",
            concat_bytes(col("pieces.ids")).alias("ids"),
            col("pieces.doc_id").alias("doc_ids"),
            col("pieces.offset").alias("offsets"),
        )
    )


def sum_of_squares_fit(
    lengths: list[int], capacity: int
) -> tuple[list[int], list[int]]:
    """Pack items in order and return each item's bin id and offset within that bin.

    A bin's id is the index of its first item. Ties go to the smallest gap. Unlike the online
    algorithm, this opens a bin only when an item fits in no existing one, because with finite input
    speculatively opened bins would be left underfilled.
    """
    gap_counts = np.zeros(capacity, np.int64)
    bins_by_gap: dict[int, list[int]] = defaultdict(list)
    bin_ids, offsets = [], []
    for item_idx, length in enumerate(lengths):
        if not 0 < length <= capacity:
            raise ValueError(
                f"A piece of {length} tokens fits no sequence of {capacity}."
            )
        gap, bin_id = capacity, item_idx
        residuals = np.flatnonzero(gap_counts[length:] > 0)
        if len(residuals):
            # The old gap's count drops by 1. The new gap's rises by 1, unless the bin is now full.
            cost_deltas = (
                2 * (gap_counts[residuals] - gap_counts[residuals + length])
                + 1
                + (residuals > 0)
            )
            gap = int(residuals[cost_deltas.argmin()]) + length
            bin_id = bins_by_gap[gap].pop()
            gap_counts[gap] -= 1
        if gap > length:
            bins_by_gap[gap - length].append(bin_id)
            gap_counts[gap - length] += 1
        bin_ids.append(bin_id)
        offsets.append(capacity - gap)
    return bin_ids, offsets


def _pack_group(capacity: int, group: pa.Table) -> pa.Table:
    longest_first = group.sort_by([("length", "descending"), ("doc_id", "ascending")])
    bin_ids, offsets = sum_of_squares_fit(longest_first["length"].to_pylist(), capacity)
    row_ids = longest_first["sequence_id"]
    return pa.table(
        {"piece": row_ids, "opener": row_ids.take(bin_ids), "offset": offsets}
    )
