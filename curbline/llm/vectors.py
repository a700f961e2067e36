"""In-memory cosine similarity for the few hundred vectors that a task holds at a time."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from curbline.llm.classes import local_component_roots

CANDIDATE_SCHEMA = (
    "id long, neighbour long, cosine double, capacity int, crowded boolean"
)
_CODE_BITS = 62


def unit_vectors(vectors: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Group finite, non-zero vectors by dimension and yield row indices and unit vectors."""
    dims = pc.list_value_length(vectors).to_numpy()
    for dim in np.unique(dims):
        rows = np.flatnonzero(dims == dim)
        matrix = (
            pc.list_flatten(vectors.take(rows))
            .to_numpy()
            .reshape(-1, dim)
            .astype(float)
        )
        # Scale by a power of two first to avoid overflow or underflow when squaring extreme values.
        matrix = np.ldexp(
            matrix, -np.frexp(np.abs(matrix).max(axis=1, keepdims=True))[1]
        )
        yield rows, matrix / np.linalg.norm(matrix, axis=1, keepdims=True)


def cosine_similarities(left: pa.Array, right: pa.Array) -> np.ndarray:
    """Return pairwise cosine similarities as float64, with ``-inf`` for mismatched dimensions."""
    result = np.full((len(left), len(right)), -np.inf)
    right_by_dim = {
        matrix.shape[1]: (columns, matrix) for columns, matrix in unit_vectors(right)
    }
    for rows, matrix in unit_vectors(left):
        if matrix.shape[1] in right_by_dim:
            columns, right_matrix = right_by_dim[matrix.shape[1]]
            result[np.ix_(rows, columns)] = matrix @ right_matrix.T
    return result


def hyperplane_hashes(vectors: pa.Array, trees: range, seed: int) -> np.ndarray:
    """Return an LSH code for each vector and tree, with one sign bit per random hyperplane."""
    codes = np.empty((len(vectors), len(trees)), np.int64)
    for rows, matrix in unit_vectors(vectors):
        for column, tree in enumerate(trees):
            planes = np.random.default_rng([seed, tree]).normal(
                size=(matrix.shape[1], _CODE_BITS)
            )
            codes[rows, column] = (matrix @ planes > 0) @ (1 << np.arange(_CODE_BITS))
    return codes


def propose_neighbours(threshold: float, cell: pa.Table) -> pa.Table:
    """Return up to ``capacity`` nearest neighbours per vector, with similarity at least ``floor``.

    Pairs at or above ``threshold`` are edges. Each non-root vector also gets a row with a null
    cosine pointing to the root (smallest id) of its connected component in this cell. This
    preserves connectivity when an edge is dropped from a full neighbour list.
    Vectors with more edges than ``capacity`` are flagged as ``crowded``.
    """
    ids = cell["id"].to_numpy()
    capacity = cell["capacity"].to_numpy()
    similarity = cosine_similarities(cell["vector"], cell["vector"])
    similarity[ids[:, None] == ids] = -np.inf
    src, dst = np.nonzero(similarity >= cell["floor"].to_numpy()[:, None])
    dst = dst[np.lexsort((ids[dst], -similarity[src, dst], src))]
    within_capacity = np.arange(len(src)) - np.searchsorted(src, src) < capacity[src]
    src = src[within_capacity]
    dst = dst[within_capacity]

    is_edge = similarity >= threshold
    over_capacity = is_edge.sum(axis=1) > capacity
    roots = local_component_roots(ids, *np.nonzero(is_edge))
    non_roots = np.flatnonzero(roots != ids)
    rows = np.concatenate([src, non_roots])
    cosine = pa.concat_arrays(
        [pa.array(similarity[src, dst]), pa.nulls(len(non_roots), "double")]
    )
    neighbour = np.concatenate([ids[dst], roots[non_roots]])
    state = {"capacity": capacity[rows], "crowded": over_capacity[rows]}
    return pa.table(
        {"id": ids[rows], "neighbour": neighbour, "cosine": cosine, **state}
    )
