"""Cluster rows into equivalence classes using exact deduplication and connected components."""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, when

from curbline.llm.joins import broadcast_if_within_limits
from curbline.llm.scratch import Store


def deduplicate_by_fingerprint(df: DataFrame) -> DataFrame:
    """Return one row per non-null ``fingerprint``, with its minimum ``id`` and ``copies`` count.

    The fingerprint must determine all other columns. Counts are pre-aggregated before the shuffle.
    """
    group_cols = [name for name in df.columns if name != "id"]
    fingerprinted = df.filter(col("fingerprint").isNotNull())
    return fingerprinted.groupBy(*group_cols).agg(
        F.min("id").alias("id"), count("*").alias("copies")
    )


def propagate_to_duplicates(
    df: DataFrame,
    distinct_df: DataFrame,
    link_counts: DataFrame,
    roots: DataFrame,
    store: Store,
) -> DataFrame:
    """Propagate ``n_links`` and ``class_id`` from the deduplicated rows to every original ``id``.

    ``link_counts`` holds any number of partial link counts per deduplicated row, which are summed.
    """
    link_totals = link_counts.groupBy("id").agg(F.sum("links").alias("links"))
    assignments = (
        distinct_df.join(link_totals, "id", "left")
        .join(roots, "id", "left")
        .select(
            "fingerprint",
            (col("copies") - 1 + coalesce("links", lit(0))).alias("n_links"),
            coalesce("root", "id").alias("class_id"),
        )
    )
    linked = broadcast_if_within_limits(store(assignments.filter(col("n_links") > 0)))
    return df.join(linked, "fingerprint", "left").select(
        "id",
        coalesce("n_links", lit(0)).alias("n_links"),
        coalesce("class_id", "id").alias("class_id"),
    )


def connected_components(edges: DataFrame, store: Store) -> DataFrame:
    """Map each id to its component's minimum id, given edges from ``id`` to a smaller ``root``.

    The minimum id itself has no output row. Large-star and small-star steps (Kiveris et al., 2014)
    alternate until the graph is a star forest, which takes few iterations even for long chains.
    Each step is a min aggregation and a join, so no task collects all of a hub's neighbours.
    """

    def get_min_roots(edges: DataFrame) -> DataFrame:
        return broadcast_if_within_limits(
            store(edges.groupBy("id").agg(F.min("root").alias("lowest")))
        )

    edges = store(
        edges.filter(col("id") != col("root")).select("id", "root").distinct()
    )
    while not _is_star_forest(edges):
        large_star = edges.join(
            get_min_roots(edges).withColumnRenamed("id", "root"), "root", "left"
        )
        large_star = large_star.select("id", coalesce("lowest", "root").alias("root"))
        joined = large_star.join(get_min_roots(large_star), "id")
        child_id = when(col("root") == col("lowest"), col("id")).otherwise(col("root"))
        edges = store(
            joined.select(child_id.alias("id"), col("lowest").alias("root")).distinct()
        )
    return edges


def local_component_roots(
    ids: np.ndarray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Return the minimum id in each row's component, given edges as task-local row indices."""
    parent = np.arange(len(ids))
    while (unmerged := parent[left] != parent[right]).any():
        left = parent[left[unmerged]]
        right = parent[right[unmerged]]
        np.minimum.at(parent, np.maximum(left, right), np.minimum(left, right))
        while (parent != parent[parent]).any():
            parent = parent[parent]
    min_ids = ids.copy()
    np.minimum.at(min_ids, parent, ids)
    return min_ids[parent]


def count_local_links(
    copy_counts: np.ndarray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Sum the copy counts of each row's neighbours, given edges as task-local row indices."""
    link_counts = np.zeros(len(copy_counts), np.int64)
    np.add.at(link_counts, left, copy_counts[right])
    np.add.at(link_counts, right, copy_counts[left])
    return link_counts


def _is_star_forest(edges: DataFrame) -> bool:
    """Check whether every id that has a root appears in exactly one edge."""
    endpoints = edges.selectExpr("stack(2, id, true, root, false) AS (id, has_root)")
    degrees = endpoints.groupBy("id").agg(
        F.max("has_root").alias("has_root"), count("*").alias("edges")
    )
    return degrees.filter(col("has_root") & (col("edges") > 1)).isEmpty()
