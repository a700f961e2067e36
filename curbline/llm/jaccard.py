"""Self-join documents on the Jaccard similarity of their word shingles.

The algorithm follows BayesLSH-Lite (Satuluri and Parthasarathy, 2012):

1. Compute a MinHash signature for each text and collapse exact duplicates into one row.
2. Generate candidates from texts whose signatures match on a whole band.
3. Compare each candidate pair's signatures a few values at a time. Prune the pair as soon as the
   posterior probability that it reaches the threshold falls below a tolerance.
4. Recompute shingles only for texts in the remaining pairs, and verify those pairs exactly.

Pairs are only materialized within tiles of bounded size. Each tile outputs one row per text.
"""

from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_set,
    count,
    explode,
    greatest,
    least,
    lit,
    substring,
    xxhash64,
)

from curbline.llm import classes, minhash
from curbline.llm.batches import (
    Batches,
    from_bytes,
    map_batches,
    map_groups,
    text_or_empty,
    split_text_batches,
    to_bytes,
    to_list,
)
from curbline.llm.joins import broadcast_if_within_limits, semi_join_ids, anti_join_ids
from curbline.llm.scratch import Store, scratch_tables
from curbline.llm.tiles import TILE_KEYS, replicate_to_tiles, tile_pair_mask
from curbline.sources.tables import materialize

_SHINGLES_PER_BLOCK = 1_000_000
_PAIRS_PER_BATCH = 65_536
_COLUMNS_PER_BATCH = 2048
# Above this many pairs per set, one matrix product is cheaper than intersecting each pair.
_DENSE_PAIRS_PER_SET = 8


@dataclass(frozen=True)
class JoinSettings:
    """Similarity threshold and LSH parameters for the join.

    With the defaults, a pair exactly at the threshold shares no band with a probability of 3 in a
    million, and is pruned with about the same probability. The false negative rate is far lower
    for more similar pairs.
    """

    threshold: float = 0.8
    shingle_words: int = 5
    bands: int = 32
    values_per_band: int = 5
    values_per_step: int = 32
    tolerance: float = 1e-6
    texts_per_block: int = 512
    seed: int = 0

    @property
    def values(self) -> int:
        """The length of a MinHash signature."""
        return self.bands * self.values_per_band

    def steps(self) -> list[tuple[slice, int]]:
        """Return the signature slice and minimum cumulative matches for each pruning step."""
        starts = range(0, self.values, self.values_per_step)
        return [
            (
                slice(start, stop),
                minhash.min_required_matches(self.threshold, stop, self.tolerance),
            )
            for start, stop in zip(starts, [*starts[1:], self.values], strict=True)
        ]


DEFAULT_SETTINGS = JoinSettings()


def jaccard_classes(
    documents: DataFrame, settings: JoinSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Cluster near-duplicates, returning ``doc_id``, ``n_links`` and ``class_id`` for each row.

    Two rows are linked if their similarity is at or above the threshold. ``n_links`` counts a
    row's links to other rows, and ``class_id`` is the smallest id in its connected component.

    Words are split on ASCII whitespace and lowercased. Texts are never truncated, and a text
    shorter than a shingle forms a single shingle. Null texts and texts without words have no links.
    Repeated rows are treated like any other duplicates, and different texts with the same id share
    their links. Rows with a null id are dropped, extra columns are ignored, and empty input returns
    an empty DataFrame.
    """
    texts_df = documents.select(col("doc_id").cast("long").alias("id"), "text").dropna(
        subset="id"
    )
    with scratch_tables(documents.sparkSession, "jaccard") as store:
        signatures_df = store(_compute_minhash_signatures(texts_df, settings))
        distinct_df = store(classes.deduplicate_by_fingerprint(signatures_df))
        candidates_df = store(
            _prune_candidates(
                _build_candidate_tiles(distinct_df, settings, store), settings
            )
        )
        links_df = store(_verify_candidates(candidates_df, texts_df, settings))
        roots_df = classes.connected_components(links_df, store)
        result_df = classes.propagate_to_duplicates(
            signatures_df, distinct_df, links_df, roots_df, store
        )
        return materialize(
            result_df.withColumnRenamed("id", "doc_id"), "jaccard-classes"
        )


def drop_near_duplicates(
    documents: DataFrame, settings: JoinSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Keep the document with the smallest id in each ``jaccard_classes`` cluster, with all columns.

    If that row is duplicated, one copy is kept. Rows with a null id are dropped, and all texts
    without words are kept.
    """
    linked_df = jaccard_classes(documents, settings).filter(col("n_links") > 0)
    is_kept = F.max(col("doc_id") == col("class_id")).alias("is_kept")
    per_id_df = linked_df.groupBy("doc_id").agg(is_kept, count("*").alias("rows"))
    duplicate_ids_df = materialize(
        per_id_df.filter(~col("is_kept") | (col("rows") > 1)), "surplus-ids"
    )
    deduplicated_df = anti_join_ids(documents, duplicate_ids_df)
    repeated_ids_df = duplicate_ids_df.filter("is_kept")
    if repeated_ids_df.isEmpty():
        return deduplicated_df
    return deduplicated_df.union(
        semi_join_ids(documents, repeated_ids_df).dropDuplicates(["doc_id"])
    )


def _compute_minhash_signatures(
    texts_df: DataFrame, settings: JoinSettings
) -> DataFrame:
    def compute_batch_signatures(batches: Batches) -> Batches:
        for batch in split_text_batches(batches):
            hashes, offsets = minhash.shingle_hashes(
                batch["text"], settings.shingle_words
            )
            values = minhash.compute_signatures(
                hashes, offsets, settings.values, settings.seed
            )
            signature = from_bytes(
                values.ravel(), np.arange(len(offsets)) * settings.values
            )
            columns = [
                batch["id"],
                _compute_fingerprints(hashes, offsets),
                np.diff(offsets),
                signature,
            ]
            yield pa.record_batch(
                columns, ["id", "fingerprint", "n_shingles", "signature"]
            )

    schema = "id long, fingerprint binary, n_shingles long, signature binary"
    return map_batches(
        texts_df.select("id", text_or_empty("text")), compute_batch_signatures, schema
    )


def _compute_fingerprints(hashes: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Return a 128-bit fingerprint of each text's words, or null for a text without words."""
    hashes_by_text = np.split(hashes, offsets[1:-1])
    return pa.array(
        [xxhash.xxh3_128_digest(h) if len(h) else None for h in hashes_by_text],
        pa.binary(),
    )


def _build_candidate_tiles(
    distinct_df: DataFrame, settings: JoinSettings, store: Store
) -> DataFrame:
    """Assign texts to tiles so that any two texts that match on a band share a tile.

    LSH buckets with the same minimum id are merged into one group. Near-duplicates match on most
    bands, so they are shuffled to a few groups instead of dozens of buckets.
    """
    band_bytes = 2 * settings.values_per_band
    bucket_keys = [
        xxhash64(lit(band), substring("signature", band * band_bytes + 1, band_bytes))
        for band in range(settings.bands)
    ]
    entries_df = distinct_df.select("id", explode(array(*bucket_keys)).alias("bucket"))
    buckets_df = entries_df.groupBy("bucket").agg(
        F.min("id").alias("group"), count("*").alias("size")
    )
    shared_buckets_df = store(buckets_df.filter(col("size") > 1).drop("size"))
    groups_df = (
        entries_df.join(broadcast_if_within_limits(shared_buckets_df), "bucket")
        .groupBy("id")
        .agg(collect_set("group").alias("groups"))
    )
    members_df = store(distinct_df.join(groups_df, "id")).withColumn(
        "group", explode("groups")
    )
    shingle_fraction = least(col("n_shingles") / _SHINGLES_PER_BLOCK, lit(1.0))
    block_fraction = greatest(shingle_fraction, lit(1 / settings.texts_per_block))
    earlier_groups = F.filter("groups", lambda group_id: group_id < col("group"))
    return replicate_to_tiles(members_df, block_fraction, store).withColumn(
        "groups", earlier_groups
    )


def _prune_candidates(tiles_df: DataFrame, settings: JoinSettings) -> DataFrame:
    """Prune the pairs in each tile and return the texts that are still in a candidate pair.

    ``place`` is a text's index in the tile, and ``partners`` is a bitmap of the paired indices.
    """
    schema = (
        "group long, low_block long, high_block long, id long, fingerprint binary, copies long,"
        " place long, partners binary"
    )
    return map_groups(
        tiles_df, TILE_KEYS, partial(_prune_tile, settings.steps()), schema
    )


def _prune_tile(steps: list[tuple[slice, int]], tile: pa.Table) -> pa.Table:
    signatures = (
        to_bytes(tile["signature"].combine_chunks())[0]
        .view("<u2")
        .reshape(len(tile), -1)
    )
    left, right = np.nonzero(tile_pair_mask(tile))
    if len(pc.list_flatten(tile["groups"])):
        # Skip pairs that also share a group with a smaller id, since that group processes them.
        is_new = _intersection_sizes(to_list(tile["groups"]), left, right) == 0
        left, right = left[is_new], right[is_new]
    candidate_mask = np.zeros((len(tile), len(tile)), bool)
    for start in range(0, len(left), _PAIRS_PER_BATCH):
        batch = slice(start, start + _PAIRS_PER_BATCH)
        candidate_mask[
            filter_candidate_pairs(signatures, left[batch], right[batch], steps)
        ] = True
    indices = np.flatnonzero(candidate_mask.any(axis=0) | candidate_mask.any(axis=1))
    bitmaps = pa.array(
        map(bytes, np.packbits(candidate_mask[indices], axis=1)), pa.binary()
    )
    candidates = tile.select([*TILE_KEYS, "id", "fingerprint", "copies"]).take(indices)
    return candidates.append_column("place", pa.array(indices)).append_column(
        "partners", bitmaps
    )


def filter_candidate_pairs(
    signatures: np.ndarray,
    left: np.ndarray,
    right: np.ndarray,
    steps: list[tuple[slice, int]],
) -> tuple[np.ndarray, np.ndarray]:
    """Return the row index pairs that reach the minimum match count at every step."""
    matches = np.zeros(len(left), np.int64)
    for columns, min_matches in steps:
        matches += (signatures[left, columns] == signatures[right, columns]).sum(axis=1)
        is_candidate = matches >= min_matches
        left = left[is_candidate]
        right = right[is_candidate]
        matches = matches[is_candidate]
    return left, right


def _verify_candidates(
    candidates_df: DataFrame, texts_df: DataFrame, settings: JoinSettings
) -> DataFrame:
    """Verify pairs exactly, returning each text's link count and smallest reachable id per tile."""

    def compute_batch_shingles(batches: Batches) -> Batches:
        for batch in split_text_batches(batches):
            hashes, offsets = minhash.shingle_hashes(
                batch["text"], settings.shingle_words
            )
            columns = [
                batch["id"],
                _compute_fingerprints(hashes, offsets),
                from_bytes(hashes, offsets),
            ]
            yield pa.record_batch(columns, ["id", "fingerprint", "shingles"])

    candidate_texts_df = semi_join_ids(texts_df, candidates_df, "id")
    shingles_df = map_batches(
        candidate_texts_df.select("id", text_or_empty("text")),
        compute_batch_shingles,
        "id long, fingerprint binary, shingles binary",
    )
    tiles_df = shingles_df.join(
        broadcast_if_within_limits(candidates_df), ["id", "fingerprint"]
    )
    verify = partial(_verify_tile, settings.threshold)
    return map_groups(tiles_df, TILE_KEYS, verify, "id long, links long, root long")


def _verify_tile(threshold: float, tile: pa.Table) -> pa.Table:
    indices, first_rows = np.unique(tile["place"].to_numpy(), return_index=True)
    tile = tile.take(first_rows)
    bitmaps = to_bytes(tile["partners"].combine_chunks())[0].reshape(len(tile), -1)
    left, right = np.nonzero(np.unpackbits(bitmaps, axis=1)[:, indices])
    shingle_sets = [
        _distinct(np.frombuffer(buffer, np.uint64))
        for buffer in to_list(tile["shingles"])
    ]
    sizes = np.array([len(s) for s in shingle_sets])
    n_common = _intersection_sizes(shingle_sets, left, right)
    is_link = n_common / (sizes[left] + sizes[right] - n_common) >= threshold
    left = left[is_link]
    right = right[is_link]
    ids = tile["id"].to_numpy()
    link_counts = classes.count_local_links(tile["copies"].to_numpy(), left, right)
    result = pa.table(
        {
            "id": ids,
            "links": link_counts,
            "root": classes.local_component_roots(ids, left, right),
        }
    )
    return result.filter(link_counts > 0)


def _distinct(values: np.ndarray) -> np.ndarray:
    sorted_values = np.sort(values)
    return sorted_values[np.append(True, sorted_values[1:] != sorted_values[:-1])]


def _intersection_sizes(
    sets: list[np.ndarray], left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Return the exact intersection size for each pair of sets."""
    if len(left) <= _DENSE_PAIRS_PER_SET * len(sets):
        intersections = (
            np.intersect1d(sets[a], sets[b], assume_unique=True)
            for a, b in zip(left, right)
        )
        return np.fromiter(map(len, intersections), np.int64)
    set_ids = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    _, element_ids, frequencies = np.unique(
        np.concatenate(sets), return_inverse=True, return_counts=True
    )
    is_shared = frequencies[element_ids] > 1
    set_ids = set_ids[is_shared]
    columns = (np.cumsum(frequencies > 1) - 1)[element_ids[is_shared]]
    counts = np.zeros((len(sets), len(sets)))
    n_columns = np.count_nonzero(frequencies > 1)
    for start in range(0, n_columns, _COLUMNS_PER_BATCH):
        incidence = np.zeros(
            (len(sets), min(_COLUMNS_PER_BATCH, n_columns - start)), np.float32
        )
        in_batch = (columns >= start) & (columns < start + _COLUMNS_PER_BATCH)
        incidence[set_ids[in_batch], columns[in_batch] - start] = 1
        counts += incidence @ incidence.T
    return counts[left, right].astype(np.int64)
