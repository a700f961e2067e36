"""Word shingling, MinHash signatures, and Bayesian estimation of Jaccard similarity."""

import math

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from curbline.llm.batches import slice_by_size, sizes_to_offsets, to_list
from curbline.llm.words import split_words

# 2**64 divided by the golden ratio, the standard multiplier for bit mixing.
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
# Batch size that keeps the hashes in the CPU cache while all permutations are applied.
_HASHES_PER_PASS = 65_536


def shingle_hashes(texts: pa.Array, shingle_size: int) -> tuple[np.ndarray, np.ndarray]:
    """Return a 64-bit hash of every lowercased word shingle, and the offsets for each text.

    A text with fewer than ``shingle_size`` words yields one shingle, or none if it has no words.
    """
    words = split_words(texts)
    word_bytes = to_list(pc.utf8_lower(words.distinct).view(pa.binary()))
    word_hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, word_bytes), np.uint64)
    # Zero-pad each text so that a short text's only shingle does not extend into the next text.
    padded = np.insert(
        word_hashes[words.codes], np.repeat(words.bounds[1:], shingle_size), 0
    )
    hashes = np.zeros(len(padded) - shingle_size, np.uint64)
    for shift in range(shingle_size):
        hashes += padded[shift : shift + len(hashes)]
        hashes *= _HASH_MULTIPLIER
        hashes ^= hashes >> np.uint64(32)

    n_words = np.diff(words.bounds)
    counts = np.maximum(n_words - shingle_size + 1, np.minimum(n_words, 1))
    offsets = sizes_to_offsets(counts)
    text_starts = words.bounds[:-1] + shingle_size * np.arange(len(texts))
    return (
        hashes[np.arange(offsets[-1]) + np.repeat(text_starts - offsets[:-1], counts)],
        offsets,
    )


def compute_signatures(
    hashes: np.ndarray, offsets: np.ndarray, n_perm: int, seed: int
) -> np.ndarray:
    """Return 16 bits of each text's minimum shingle hash under each of ``n_perm`` permutations.

    Hash collisions only slightly overestimate similarity, so they cause no false negatives.
    """
    # Multiplying by an odd factor permutes the odd 32-bit integers.
    factors = (
        np.random.default_rng(seed).integers(2**32, size=n_perm, dtype=np.uint32) | 1
    )
    odd_hashes = (hashes >> np.uint64(32)).astype(np.uint32) | 1
    counts = np.diff(offsets)
    minima = np.zeros((len(counts), n_perm), np.uint32)
    for rows in slice_by_size(counts, _HASHES_PER_PASS):
        nonempty = rows.start + np.flatnonzero(counts[rows])
        batch = odd_hashes[offsets[rows.start] : offsets[rows.stop]]
        starts = offsets[nonempty] - offsets[rows.start]
        minima[nonempty] = np.stack(
            [np.minimum.reduceat(batch * f, starts) for f in factors], axis=1
        )
    return (minima >> 1).astype("<u2")


def probability_above_threshold(
    threshold: float, n_matches: int, n_compared: int
) -> float:
    """Return the posterior probability that similarity >= ``threshold``, given a uniform prior.

    The posterior is Beta(matches + 1, mismatches + 1), whose upper tail equals this binomial sum.
    """
    n_trials = n_compared + 1
    return sum(
        math.comb(n_trials, k) * threshold**k * (1 - threshold) ** (n_trials - k)
        for k in range(n_matches + 1)
    )


def min_required_matches(threshold: float, n_compared: int, tolerance: float) -> int:
    """Return the fewest matches for which P(similarity >= ``threshold``) reaches ``tolerance``."""
    passing = (
        m
        for m in range(n_compared)
        if probability_above_threshold(threshold, m, n_compared) >= tolerance
    )
    return next(passing, n_compared)
