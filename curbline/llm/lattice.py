"""Subword segmentation lattices, marginalized with the forward algorithm.

A word's lattice has a node at every byte boundary, and an edge wherever a vocabulary piece matches
the bytes between two nodes. As in SentencePiece, words are prefixed with a space and pieces never
cross word boundaries. Lattices are processed in batches, one byte position at a time, in log space.
"""

from dataclasses import dataclass
from itertools import pairwise
from pathlib import Path

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece

from curbline.llm.batches import slice_by_size, to_bytes

# Id of the empty end-of-text piece.
END = 0
# Batch size limit, measured as total word bytes times the number of models.
_SWEEP_SIZE = 64 * 1024


@dataclass(frozen=True, eq=False)
class Vocabulary:
    """Subword pieces as byte strings, with their prior log probabilities.

    Every single byte is a piece, so any word can be segmented.
    """

    pieces: tuple[bytes, ...]
    prior: np.ndarray

    @classmethod
    def load(cls, path: str | Path) -> "Vocabulary":
        """Load the vocabulary from a SentencePiece model.

        Unigram scores are log probabilities. BPE scores only rank the pieces, so they are
        converted to probabilities using Zipf's law.
        """
        model = sentencepiece.SentencePieceProcessor(model_file=str(path))
        special_checks = (
            model.is_control,
            model.is_unknown,
            model.is_byte,
            model.is_unused,
        )
        ids = [
            i
            for i in range(model.vocab_size())
            if not any(fn(i) for fn in special_checks)
        ]
        scores = np.array([model.get_score(i) for i in ids])
        if (scores == scores.round()).all():
            scores = -np.log(pd.Series(-scores).rank(method="first").to_numpy())
        piece_bytes = [model.id_to_piece(i).replace("▁", " ").encode() for i in ids]
        return cls.of(dict(zip(piece_bytes, scores, strict=True)))

    @classmethod
    def of(cls, scores: dict[bytes, float]) -> "Vocabulary":
        """Build a vocabulary from log weights. END and missing bytes get the minimum weight."""
        required_pieces = [b"", *(bytes([byte]) for byte in range(256))]
        all_scores = dict.fromkeys(required_pieces, min(scores.values())) | scores
        weights = np.array(list(all_scores.values()), np.float64)
        return cls(tuple(all_scores), weights - np.logaddexp.reduce(weights))


class LatticeBuilder:
    """Builds and scores lattices within a task. Log weight arrays have one row per piece."""

    def __init__(self, vocabulary: Vocabulary) -> None:
        # Build a trie. Each (node, byte) transition's 1-based index is the id of its child node.
        transitions: dict[int, int] = {}
        terminal_nodes = []
        for piece in vocabulary.pieces:
            node = 0
            for byte in piece:
                node = transitions.setdefault(node * 256 + byte, len(transitions) + 1)
            terminal_nodes.append(node)
        self._steps = pd.Index(list(transitions))
        self._piece_at = np.full(len(transitions) + 1, -1)
        self._piece_at[terminal_nodes] = np.arange(len(terminal_nodes))
        self._longest = max(map(len, vocabulary.pieces))

    def log_likelihoods(self, words: pa.Array, weights: np.ndarray) -> np.ndarray:
        """Return the marginal log-likelihood of each word under each column of weights."""
        data, offsets = _to_space_prefixed_bytes(words)
        size = max(_SWEEP_SIZE // weights.shape[1], self._longest)
        scores = np.empty((len(words), weights.shape[1]))
        for rows in slice_by_size(np.diff(offsets), size):
            bounds = offsets[rows.start : rows.stop + 1]
            if bounds[-1] - bounds[0] > size:
                scores[rows] = self._sweep_in_parts(
                    data[bounds[0] : bounds[-1]], weights, size
                )
            else:
                lattice = self._lattice(data, bounds)
                scores[rows] = lattice.forward(weights)[lattice.last_nodes]
        return scores

    def expected_uses(
        self, words: pa.Array, counts: np.ndarray, weights: np.ndarray
    ) -> np.ndarray:
        """Return each piece's expected count under the posterior over the words' segmentations."""
        data, offsets = _to_space_prefixed_bytes(words)
        expected_counts = np.zeros(len(weights))
        for rows in slice_by_size(np.diff(offsets), _SWEEP_SIZE):
            lattice = self._lattice(data, offsets[rows.start : rows.stop + 1])
            edge_counts = lattice.edge_shares(weights) * counts[rows][lattice.words]
            expected_counts += np.bincount(lattice.pieces, edge_counts, len(weights))
        return expected_counts

    def _sweep_in_parts(
        self, word: np.ndarray, weights: np.ndarray, size: int
    ) -> np.ndarray:
        """Score a very long word in chunks, carrying over the forward sums a piece can reach."""
        carry = np.zeros((1, weights.shape[1]))
        for start in range(0, len(word), size):
            offsets = np.array([start + 1 - len(carry), min(start + size, len(word))])
            carry = self._lattice(word, offsets).forward(weights, carry)[
                -self._longest :
            ]
        return carry[-1]

    def _lattice(self, data: np.ndarray, offsets: np.ndarray) -> "_Lattice":
        """Build lattices for the words at ``offsets`` by traversing the trie from every byte."""
        data = data[offsets[0] : offsets[-1]]
        offsets = offsets - offsets[0]
        byte_to_word = np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))
        remaining_bytes = offsets[byte_to_word + 1] - np.arange(len(data))
        starts = np.arange(len(data))
        nodes = np.zeros(len(data), np.int64)
        edges = []
        while len(starts):
            length = len(edges) + 1
            nodes = self._steps.get_indexer(nodes * 256 + data[starts + length - 1]) + 1
            pieces = self._piece_at[nodes]
            matched = np.flatnonzero(pieces > END)
            edges.append(
                np.stack([starts[matched], starts[matched] + length, pieces[matched]])
            )
            active = np.flatnonzero((nodes > 0) & (remaining_bytes[starts] > length))
            starts, nodes = starts[active], nodes[active]
        starts, stops, pieces = np.concatenate(edges, axis=1)
        words = byte_to_word[starts]
        node_offsets = offsets + np.arange(len(offsets))
        first_nodes = node_offsets[:-1]
        last_nodes = node_offsets[1:] - 1
        return _Lattice(
            starts + words, stops + words, pieces, words, first_nodes, last_nodes
        )


@dataclass(frozen=True, eq=False)
class _Lattice:
    """Batched lattices: source, target, piece and word per edge; first and last node per word."""

    sources: np.ndarray
    targets: np.ndarray
    pieces: np.ndarray
    words: np.ndarray
    first_nodes: np.ndarray
    last_nodes: np.ndarray

    def forward(
        self, weights: np.ndarray, known: np.ndarray | None = None
    ) -> np.ndarray:
        """Return the log total weight of paths to each node; ``known`` seeds the leading nodes."""
        alpha = np.zeros((self.last_nodes[-1] + 1, weights.shape[1]))
        depths = self.targets - self.first_nodes[self.words]
        if known is not None:
            alpha[: len(known)] = known
            depths -= len(known) - 1
        return _accumulate_path_sums(
            alpha, self.sources, self.targets, depths, weights.take(self.pieces, axis=0)
        )

    def edge_shares(self, weights: np.ndarray) -> np.ndarray:
        """Return each edge's posterior probability within its word, using forward-backward."""
        alpha = self.forward(weights[:, None])
        scores = weights[self.pieces, None]
        depths = self.last_nodes[self.words] - self.sources
        beta = _accumulate_path_sums(
            np.zeros_like(alpha), self.targets, self.sources, depths, scores
        )
        log_marginal = alpha[self.last_nodes[self.words]]
        return np.exp(alpha[self.sources] + scores + beta[self.targets] - log_marginal)[
            :, 0
        ]


def _accumulate_path_sums(
    sums: np.ndarray,
    starts: np.ndarray,
    ends: np.ndarray,
    depths: np.ndarray,
    weights: np.ndarray,
) -> np.ndarray:
    """Fill ``sums`` in place at the edges' end nodes, for all words at once, from depth 1 up."""
    # Ends come in a few sorted runs and depths fit a small dtype, so both sorts take linear time.
    order = np.argsort(ends, kind="stable")
    order = order[depths[order] > 0]
    order = order[
        np.argsort(
            depths[order].astype(np.min_scalar_type(depths.max())), kind="stable"
        )
    ]
    starts = starts[order]
    ends = ends[order]
    weights = weights.take(order, axis=0)
    first_edges = np.flatnonzero(np.diff(ends, prepend=-1, append=-1))
    nodes = ends[first_edges[:-1]]
    node_depths = depths[order[first_edges[:-1]]]
    for low, high in pairwise(
        np.flatnonzero(np.diff(node_depths, prepend=-1, append=-1)).tolist()
    ):
        edges = slice(first_edges[low], first_edges[high])
        scores = sums.take(starts[edges], axis=0) + weights[edges]
        sums[nodes[low:high]] = np.logaddexp.reduceat(
            scores, first_edges[low:high] - edges.start
        )
    return sums


def _to_space_prefixed_bytes(words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    return to_bytes(pc.binary_replace_slice(words, 0, 0, " "))
