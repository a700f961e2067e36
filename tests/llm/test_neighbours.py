import math
from dataclasses import replace

import numpy as np
import pytest

from curbline.llm.neighbours import DescentSettings, find_near_duplicates
from curbline.llm.queries import embedding_duplicates
from curbline.sources.tables import create_local_dataframe
from tests.comparing import to_sorted_rows
from tests.llm.samples import (
    brute_force_connected_components,
    read_stored_rows,
    with_conflicting_columns,
)

COLUMNS = ("vec_id", "n_links", "component_id")
# A single tree with small leaves, which has low recall on its own.
LOW_RECALL_SETTINGS = DescentSettings(
    cell_size=16, seed_recall=0.01, max_passes=1, min_recall=0
)


def table(spark, vectors, ids=None):
    rows = zip(range(len(vectors)) if ids is None else ids, vectors, strict=True)
    return create_local_dataframe(spark, rows, "vec_id long, embedding array<double>")


def make_clustered_vectors(cluster_sizes, noise, seed=0, dim=32):
    rng = np.random.default_rng(seed)
    centroids = rng.normal(size=(len(cluster_sizes), dim)).repeat(cluster_sizes, axis=0)
    return rng.permutation(centroids + noise * rng.normal(size=centroids.shape))


def make_cluster_pair(cluster_sizes, cosine=0.95, dim=32):
    """Generate two tight clusters whose centroids have the given cosine similarity."""
    centroids = np.zeros((2, dim))
    centroids[0, 0], centroids[1, :2] = 1, (cosine, math.sqrt(1 - cosine**2))
    noise = np.random.default_rng(0).normal(size=(sum(cluster_sizes), dim))
    return centroids.repeat(cluster_sizes, axis=0) + 0.002 * noise


def brute_force_components(matrix):
    unit_vectors = matrix / np.linalg.norm(matrix, axis=1, keepdims=True)
    adjacency = (unit_vectors @ unit_vectors.T >= 0.9).tolist()
    return brute_force_connected_components(
        range(len(matrix)), lambda a, b: adjacency[a][b]
    )


def compute_recall(actual_df, expected_rows):
    pairs = zip(to_sorted_rows(actual_df, *COLUMNS), expected_rows, strict=True)
    degrees = [(actual, expected) for (_, actual, _), (_, expected, _) in pairs]
    assert all(actual <= expected for actual, expected in degrees)
    return sum(actual for actual, _ in degrees) / sum(
        expected for _, expected in degrees
    )


def test_full_recall_for_clusters_larger_than_neighbour_lists_and_cells(spark):
    matrix = make_clustered_vectors([300, 40, 20, 9, *[2] * 30, *[1] * 300], noise=0.1)
    matrix = np.concatenate([matrix, matrix[:50], matrix[[0] * 200]])
    result = find_near_duplicates(
        table(spark, matrix.tolist()), DescentSettings(cell_size=64)
    )
    assert to_sorted_rows(result.vectors, *COLUMNS) == brute_force_components(matrix)
    assert result.recall == 1


def test_counts_all_edges_between_two_tight_clusters(spark):
    # Each vector's own cluster fills its initial neighbour list but fits in the expanded one.
    matrix = make_cluster_pair([12, 12])
    result = find_near_duplicates(table(spark, matrix.tolist()))
    assert to_sorted_rows(result.vectors, *COLUMNS) == brute_force_components(matrix)
    assert result.recall == 1


def test_counts_all_edges_between_small_and_large_clusters(spark):
    # These edges are such a small fraction of the total that the recall audit passes without them.
    matrix = make_cluster_pair([10, 490])
    result = find_near_duplicates(table(spark, matrix.tolist()))
    assert compute_recall(result.vectors, brute_force_components(matrix)) == 1


def test_vectors_with_duplicate_id_count_shared_edge_once(spark):
    vectors_df = table(
        spark, make_clustered_vectors([12], noise=0.05).tolist(), ids=[0, *range(11)]
    )
    result = find_near_duplicates(vectors_df).vectors
    assert to_sorted_rows(result, *COLUMNS) == [
        *[(0, 10, 0)] * 2,
        *[(n, 11, 0) for n in range(1, 11)],
    ]


def test_recall_near_similarity_threshold(spark):
    matrix = make_clustered_vectors(
        [150, *[10] * 10, *[2] * 400, *[1] * 500], noise=0.32
    )
    result = find_near_duplicates(
        table(spark, matrix.tolist()), DescentSettings(cell_size=128)
    )
    assert (
        compute_recall(result.vectors, brute_force_components(matrix))
        >= result.recall
        >= 0.98
    )
    unit_vectors = matrix / np.linalg.norm(matrix, axis=1, keepdims=True)
    for left_id, right_id, cosine in to_sorted_rows(result.links):
        assert cosine >= 0.9 and math.isclose(
            cosine, unit_vectors[left_id] @ unit_vectors[right_id]
        )


def test_nn_descent_finds_neighbours_that_share_no_leaf(spark):
    # The trees find 8 of each vector's 29 neighbours; the rest need a longer list and NN-descent.
    matrix = make_clustered_vectors([30] * 8, noise=0.05)
    two_tree_settings = replace(LOW_RECALL_SETTINGS, seed_recall=0.6)
    assert two_tree_settings.trees(len(matrix)) == 2
    result = find_near_duplicates(table(spark, matrix.tolist()), two_tree_settings)
    assert compute_recall(result.vectors, brute_force_components(matrix)) == 1


def test_recall_audit_retries_with_more_trees_or_raises(spark):
    matrix = make_clustered_vectors([2] * 200, noise=0.25)
    vectors_df = table(spark, matrix.tolist())
    strict_settings = replace(LOW_RECALL_SETTINGS, min_recall=0.9)
    with pytest.raises(RuntimeError, match="audited links"):
        find_near_duplicates(vectors_df, strict_settings)
    result = find_near_duplicates(vectors_df, replace(strict_settings, max_passes=8))
    assert compute_recall(
        result.vectors, brute_force_components(matrix)
    ) == pytest.approx(result.recall)
    assert result.recall >= 0.9


def test_handles_edge_case_vectors(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [1.0, math.nan],
        [math.inf, 1.0],
    ] * 2
    parallel_vectors = [[1.0, 1.0], [1e300, 1e300], [1e-300, 1e-300], [1.0, 1.0]]
    ids = [*range(12), 22, 21, 20, 22, 30, None]
    vectors_df = table(
        spark, [*invalid_vectors, *parallel_vectors, [1.0, 1.0, 0.0], [1.0, 1.0]], ids
    )
    result = find_near_duplicates(
        with_conflicting_columns(vectors_df, "id", "vector", "kept")
    ).vectors
    assert to_sorted_rows(result) == [
        *[(n, 0, n, True) for n in range(12)],
        *[(n, 3, 20, n == 20) for n in (20, 21, 22, 22)],
        (30, 0, 30, True),
    ]


def test_empty_input_returns_no_rows(spark):
    assert to_sorted_rows(find_near_duplicates(table(spark, [])).vectors) == []


def test_embedding_duplicates_match_brute_force_on_sample_data(spark, small_dir):
    rows = sorted(
        read_stored_rows(small_dir, "embeddings"), key=lambda row: row["vec_id"]
    )
    expected = brute_force_components(np.array([row["embedding"] for row in rows]))
    assert to_sorted_rows(embedding_duplicates(spark, small_dir), *COLUMNS) == expected
