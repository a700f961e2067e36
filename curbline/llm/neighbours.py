"""Find near-duplicate embeddings with NN-descent (Dong, Charikar and Li, 2011).

1. Deduplicate identical vectors into nodes, each with a bounded list of nearest known neighbours.
2. Initialize the lists from the leaves of random projection trees.
3. In each iteration, compare a node's forward and reverse neighbours pairwise and keep the nearest.
   A list containing only links (pairs that meet the cosine threshold) is saturated and is enlarged.
4. Permanently flag a node as ``crowded`` once its list is saturated or cannot fit all of its links
   within a cell. Other nodes retain every link found. Compare the flagged nodes of each component
   exhaustively, in tiles, so that list capacity does not cause missed links.
5. Estimate recall against brute-force link counts for a sample of nodes. If it is too low, build
   more trees and continue the descent.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    broadcast,
    coalesce,
    col,
    count,
    count_if,
    desc,
    exists,
    explode,
    forall,
    greatest,
    least,
    lit,
    posexplode,
    row_number,
    when,
    xxhash64,
)

from curbline.llm import classes, vectors
from curbline.llm.batches import Batches, map_batches, map_groups
from curbline.llm.joins import broadcast_if_within_limits
from curbline.llm.scratch import Store, scratch_tables
from curbline.llm.tiles import (
    TILE_KEYS,
    assign_blocks,
    replicate_to_tiles,
    tile_pair_mask,
)
from curbline.sources.tables import materialize, create_local_dataframe

_LEAVES_PER_TASK = 50
_LIST_GROWTH = 4


@dataclass(frozen=True)
class DescentSettings:
    """Cosine similarity threshold and search parameters for NN-descent.

    Enough trees are built for a pair exactly at the threshold to share a leaf with a probability
    of about ``seed_recall``. The descent converges when the fraction of new links in an iteration
    is at most ``settled_share``. Recall is estimated by comparing ``audit_vectors`` nodes, sampled
    by id hash, with all nodes. The job fails if it is below ``min_recall`` after ``max_passes``.
    """

    threshold: float = 0.9
    neighbours: int = 8
    max_neighbours: int = 32
    cell_size: int = 512
    seed_recall: float = 0.99
    settled_share: float = 0.001
    audit_vectors: int = 2000
    min_recall: float = 0.95
    max_passes: int = 8
    seed: int = 0

    @property
    def horizon(self) -> float:
        """Minimum cosine between nodes two links apart. Lists exclude less similar neighbours."""
        return math.cos(min(2 * math.acos(self.threshold), math.pi))

    def trees(self, n_nodes: int) -> int:
        """Return the number of random projection trees to build per pass."""
        if n_nodes <= self.cell_size:
            return 1
        depth = math.log2(2 * n_nodes / self.cell_size)
        collision_prob = min((1 - math.acos(self.threshold) / math.pi) ** depth, 0.5)
        return math.ceil(math.log(1 - self.seed_recall) / math.log(1 - collision_prob))


DEFAULT_SETTINGS = DescentSettings()


class NearDuplicates(NamedTuple):
    """Per-vector results, neighbour-list links between distinct vectors, and estimated recall."""

    vectors: DataFrame
    links: DataFrame
    recall: float


def find_near_duplicates(
    embeddings: DataFrame, settings: DescentSettings = DEFAULT_SETTINGS
) -> NearDuplicates:
    """Link rows only if the cosine similarity of their ``embedding``s meets the threshold.

    Each output row has ``vec_id``, ``n_links`` to other rows, ``component_id`` (the smallest id in
    its connected component) and ``kept`` (whether that id is its own). Vectors that are null, empty
    or zero, contain null or non-finite values, or differ in dimension are never linked.
    Ties between neighbours are broken by the smaller id. Repeated rows count as exact duplicates,
    and different vectors with the same id share their links. Rows with a null id are dropped,
    extra columns are ignored, and the input may be empty.
    """
    with scratch_tables(embeddings.sparkSession, "descent") as store:
        rows = _add_fingerprints(embeddings)
        graph = _NeighbourGraph(
            store(classes.deduplicate_by_fingerprint(rows)), settings, store
        )
        for pass_index in range(settings.max_passes):
            graph.plant_trees(pass_index)
            while graph.descend():
                pass
            links, roots, counts = graph.outcome()
            recall = graph.audit(counts)
            if recall >= settings.min_recall:
                break
        else:
            raise RuntimeError(
                f"The search found only {recall:.1%} of the audited links."
            )
        result = classes.propagate_to_duplicates(
            rows, graph.nodes, counts, roots, store
        ).select(
            col("id").alias("vec_id"),
            "n_links",
            col("class_id").alias("component_id"),
            (col("id") == col("class_id")).alias("kept"),
        )
        return NearDuplicates(
            materialize(result, "vectors"), materialize(links, "links"), recall
        )


def _add_fingerprints(embeddings: DataFrame) -> DataFrame:
    """Select ``id`` and ``vector``, adding a fingerprint for finite, non-zero vectors."""
    vector = col("embedding")
    is_finite = forall(vector, lambda value: F.abs(value) < math.inf)
    is_valid = is_finite & exists(vector, lambda value: value != 0)
    fingerprint = when(
        is_valid, array(xxhash64(vector), xxhash64(F.size(vector), vector))
    )
    return embeddings.filter(col("vec_id").isNotNull()).select(
        col("vec_id").cast("long").alias("id"),
        fingerprint.alias("fingerprint"),
        vector.alias("vector"),
    )


class _NeighbourGraph:
    """Neighbour lists, materialized after each iteration, and edges for connected components.

    A list has one row per ``neighbour``, marked ``fresh`` if added in the last iteration. Every row
    also carries the list's ``capacity``, its ``floor`` (minimum cosine for new candidates), whether
    the node has ever been ``crowded``, and whether the list is ``closed`` (saturated at max size).
    """

    def __init__(
        self, nodes: DataFrame, settings: DescentSettings, store: Store
    ) -> None:
        self.nodes = nodes
        self._settings = settings
        self._store = store
        self._size = nodes.count()
        self._lists = self._bridges = create_local_dataframe(
            nodes.sparkSession, [], vectors.CANDIDATE_SCHEMA
        )
        self._is_link = col("cosine") >= settings.threshold
        self._new_list = {"capacity": settings.neighbours, "floor": settings.horizon}

    def plant_trees(self, pass_index: int) -> None:
        """Build a new set of random projection trees and compare the nodes within each leaf.

        Sorting by a tree's hyperplane hash puts the nodes in leaf order. That order is split into
        fixed-size leaves, so even a large cluster of near-duplicates is spread across tasks.
        """
        settings = self._settings
        n_trees = self._settings.trees(self._size)
        tree_ids = range(pass_index * n_trees, (pass_index + 1) * n_trees)

        def add_hash_codes(batches: Batches) -> Batches:
            for batch in batches:
                codes = vectors.hyperplane_hashes(
                    batch["vector"], tree_ids, settings.seed
                )
                yield batch.append_column(
                    "codes", pa.array(list(codes), pa.list_(pa.int64()))
                )

        def compare_leaves(batches: Batches) -> Batches:
            for leaf in _rebatch(batches, settings.cell_size):
                yield from vectors.propose_neighbours(
                    settings.threshold, leaf
                ).to_batches()

        nodes = self.nodes.select("id", "vector")
        hashed = map_batches(
            nodes, add_hash_codes, f"{nodes.schema.toDDL()}, codes array<long>"
        )
        n_partitions = max(
            math.ceil(self._size * n_trees / (settings.cell_size * _LEAVES_PER_TASK)), 1
        )
        sorted_nodes = (
            hashed.select("id", "vector", posexplode("codes").alias("tree", "code"))
            .repartitionByRange(n_partitions, "tree", "code", "id")
            .sortWithinPartitions("tree", "code", "id")
            .withColumns({name: lit(value) for name, value in self._new_list.items()})
        )
        self._merge(map_batches(sorted_nodes, compare_leaves, vectors.CANDIDATE_SCHEMA))

    def descend(self) -> bool:
        """Run a local join around nodes with new neighbours; return whether to iterate again."""
        new_edges = self._lists.filter(col("fresh") & ~col("closed"))
        if new_edges.isEmpty():
            return False
        pivots = new_edges.select(
            explode(array("id", "neighbour")).alias("group")
        ).distinct()
        adjacency = self._lists.selectExpr(
            "stack(2, id, neighbour, neighbour, id) AS (group, id)"
        )
        members = self._store(adjacency.distinct().join(pivots, "group", "semi"))
        list_limits = self._lists.filter(col("rank") == 1).select(
            "id", "capacity", "floor"
        )
        cells = (
            assign_blocks(members, lit(1 / self._settings.cell_size), self._store)
            .join(self.nodes.select("id", "vector"), "id")
            .join(list_limits, "id", "left")
            .fillna(self._new_list)
        )
        compare = partial(vectors.propose_neighbours, self._settings.threshold)
        self._merge(
            map_groups(cells, ["group", "block"], compare, vectors.CANDIDATE_SCHEMA)
        )
        open_links = self._lists.filter(self._is_link & ~col("closed"))
        n_new, n_total = open_links.agg(count_if("fresh"), count("*")).first()
        return n_new > self._settings.settled_share * n_total

    def outcome(self) -> tuple[DataFrame, DataFrame, DataFrame]:
        """Return neighbour-list links, component roots, and per-node partial link counts."""
        store = self._store
        edge_keys = greatest("id", "neighbour").alias("id"), least(
            "id", "neighbour"
        ).alias("root")
        grouped_links = self._lists.filter(self._is_link).groupBy(*edge_keys)
        links = store(grouped_links.agg(F.max("cosine").alias("cosine")))
        roots = classes.connected_components(self._bridges.select(*edge_keys), store)

        crowded_ids = self._lists.filter(col("crowded") & (col("rank") == 1)).select(
            "id"
        )
        crowded_links = links.join(crowded_ids, "id").join(
            crowded_ids.toDF("root"), "root"
        )
        remaining_counts = (
            links.join(crowded_links, ["id", "root"], "anti")
            .selectExpr("stack(2, id, root, root, id) AS (owner, id)")
            .join(self.nodes, "id")
            .select(col("owner").alias("id"), col("copies").alias("links"))
        )
        counts = store(remaining_counts.union(self._count_exactly(crowded_ids, roots)))
        return links.toDF("vec_id", "neighbour_id", "cosine"), roots, counts

    def audit(self, counts: DataFrame) -> float:
        """Estimate link recall on a sample of nodes, as the lower of micro and macro recall."""
        settings = self._settings
        sample = (
            self.nodes.select("id")
            .orderBy(xxhash64("id"))
            .limit(settings.audit_vectors)
        )
        queries = (
            self.nodes.join(broadcast(sample), "id", "semi")
            .select("id", "vector")
            .toArrow()
        )

        def count_links(batches: Batches) -> Batches:
            ids, inverse = np.unique(queries["id"].to_numpy(), return_inverse=True)
            exact_counts = np.zeros(len(ids), np.int64)
            for cell in _rebatch(batches, settings.cell_size):
                is_link = (
                    vectors.cosine_similarities(queries["vector"], cell["vector"])
                    >= settings.threshold
                )
                query, node = np.nonzero(
                    is_link & (ids[inverse, None] != cell["id"].to_numpy())
                )
                adjacency = np.zeros((len(ids), len(cell)), bool)
                adjacency[inverse[query], node] = True
                exact_counts += adjacency @ cell["copies"].to_numpy()
            yield pa.record_batch({"id": ids, "exact": exact_counts}).filter(
                exact_counts > 0
            )

        nodes = self.nodes.select("id", "vector", "copies")
        sample_counts = (
            map_batches(nodes, count_links, "id long, exact long")
            .unionByName(counts, allowMissingColumns=True)
            .groupBy("id")
            .agg(F.sum("exact").alias("exact"), F.sum("links").alias("links"))
            .filter(col("exact") > 0)
        )
        found = least(coalesce("links", lit(0)), "exact")
        recall = least(
            F.sum(found) / F.sum("exact"), avg(found / col("exact")), lit(1.0)
        )
        return sample_counts.agg(recall).first()[0]

    def _merge(self, candidates: DataFrame) -> None:
        """Merge candidates into each node's top-k neighbours, and enlarge saturated lists."""
        settings = self._settings
        candidates = self._store(candidates)
        self._bridges = self._bridges.union(candidates.filter(col("cosine").isNull()))
        incoming = candidates.dropna(subset="cosine").withColumn("fresh", lit(True))
        existing = self._lists.select(*candidates.columns).withColumn(
            "fresh", lit(False)
        )
        window = Window.partitionBy("id")
        capacity = col("capacity")
        top_k = (
            existing.union(incoming)
            .groupBy("id", "neighbour")
            .agg(F.max("cosine"), F.max("capacity"), F.max("crowded"), F.min("fresh"))
            .toDF(*existing.columns)
            .withColumn(
                "rank", row_number().over(window.orderBy(desc("cosine"), "neighbour"))
            )
            # A constant rank limit lets Spark prune a hub node's candidates before the shuffle.
            .filter(col("rank") <= settings.max_neighbours)
            .withColumn("capacity", F.max("capacity").over(window))
            .filter(col("rank") <= capacity)
        )
        min_cosine = when(
            count("*").over(window) == capacity, F.min("cosine").over(window)
        )
        is_saturated = coalesce(min_cosine >= settings.threshold, lit(False))
        is_closed = is_saturated & (capacity >= settings.max_neighbours)
        next_capacity = least(capacity * _LIST_GROWTH, lit(settings.max_neighbours))
        floor = when(is_closed, math.inf).when(~is_saturated, min_cosine)
        state_columns = {
            "crowded": is_saturated | F.max("crowded").over(window),
            "closed": is_closed,
            "capacity": when(is_saturated, next_capacity).otherwise(capacity),
            "floor": coalesce(floor, lit(settings.horizon)),
        }
        self._lists = self._store(top_k.withColumns(state_columns))

    def _count_exactly(self, crowded_ids: DataFrame, roots: DataFrame) -> DataFrame:
        """Count links between ``crowded`` nodes in the same component by brute force."""
        threshold = self._settings.threshold

        def count_links(tile: pa.Table) -> pa.Table:
            is_link = (
                vectors.cosine_similarities(tile["vector"], tile["vector"]) >= threshold
            )
            left, right = np.nonzero(is_link & tile_pair_mask(tile))
            # As in the neighbour lists, deduplicate links by id pair; an id may have many vectors.
            ids, inverse = np.unique(tile["id"].to_numpy(), return_inverse=True)
            copies = np.bincount(inverse, tile["copies"].to_numpy()).astype(np.int64)
            adjacency = np.zeros((len(ids), len(ids)), bool)
            adjacency[inverse[left], inverse[right]] = True
            counts = classes.count_local_links(
                copies, *np.nonzero(np.triu(adjacency | adjacency.T, 1))
            )
            return pa.table({"id": ids, "links": counts})

        nodes = self.nodes.join(crowded_ids, "id").join(
            broadcast_if_within_limits(roots), "id", "left"
        )
        members = nodes.select(
            coalesce("root", "id").alias("group"), "id", "vector", "copies"
        )
        tiles = replicate_to_tiles(
            self._store(members), lit(1 / self._settings.cell_size), self._store
        )
        return map_groups(tiles, TILE_KEYS, count_links, "id long, links long")


def _rebatch(batches: Batches, size: int) -> Iterator[pa.Table]:
    """Regroup batches into tables of ``size`` rows, preserving order. The last may be smaller."""
    remainder: list[pa.RecordBatch] = []
    for batch in batches:
        table = pa.Table.from_batches([*remainder, batch])
        cutoff = len(table) - len(table) % size
        yield from (table[start : start + size] for start in range(0, cutoff, size))
        remainder = [chunk for chunk in table[cutoff:].to_batches() if len(chunk)]
    if remainder:
        yield pa.Table.from_batches(remainder)
