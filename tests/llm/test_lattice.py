import math
import struct

import numpy as np
import pyarrow as pa
import pytest

from curbline.llm import lattice
from curbline.llm.inputs import load_subword_vocabulary
from curbline.llm.lattice import LatticeBuilder, Vocabulary
from curbline.llm.piece_model import PieceModel
from curbline.sources.tables import create_local_dataframe

PIECES = [" ", " a", " ab", "a", "b", "ab", "ba", "aba", "bab", "aaaa", "é", "éa"]
VOCABULARY = Vocabulary.of(
    {piece.encode(): -1 - n / 3 for n, piece in enumerate(PIECES)}
)
WORDS = ["a", "abab", "aaaaaaa", "béab", "z🙂", "bababa"]


def enumerate_segmentations(data: bytes):
    """Yield every segmentation of a byte string as a list of piece IDs."""
    if not data:
        yield []
    for piece_id, piece in enumerate(VOCABULARY.pieces):
        if piece and data.startswith(piece):
            yield from (
                [piece_id, *suffix_ids]
                for suffix_ids in enumerate_segmentations(data[len(piece) :])
            )


def test_forward_algorithm_matches_sum_over_all_segmentations():
    weights = np.random.default_rng(0).uniform(-9, -1, (len(VOCABULARY.pieces), 3))
    expected = [
        np.log(
            sum(
                np.exp(weights[path].sum(axis=0))
                for path in enumerate_segmentations(f" {word}".encode())
            )
        )
        for word in WORDS
    ]
    actual = LatticeBuilder(VOCABULARY).log_likelihoods(pa.array(WORDS), weights)
    np.testing.assert_allclose(actual, expected)


def test_expected_piece_counts_match_brute_force():
    counts = np.arange(1, len(WORDS) + 1)
    expected = np.zeros(len(VOCABULARY.pieces))
    for word, count in zip(WORDS, counts, strict=True):
        paths = list(enumerate_segmentations(f" {word}".encode()))
        weights = np.exp([VOCABULARY.prior[path].sum() for path in paths])
        for path, weight in zip(paths, weights, strict=True):
            np.add.at(expected, path, count * weight / weights.sum())
    actual = LatticeBuilder(VOCABULARY).expected_uses(
        pa.array(WORDS), counts, VOCABULARY.prior
    )
    np.testing.assert_allclose(actual, expected)


def test_chunking_long_word_preserves_likelihood_without_underflow(monkeypatch):
    words = pa.array(["b", "aaaaaabé" * 400, "a"])
    weights = VOCABULARY.prior[:, None]
    unchunked = LatticeBuilder(VOCABULARY).log_likelihoods(words, weights)
    assert -math.inf < unchunked[1, 0] < -2000
    monkeypatch.setattr(lattice, "_SWEEP_SIZE", 50)
    np.testing.assert_allclose(
        LatticeBuilder(VOCABULARY).log_likelihoods(words, weights), unchunked, 1e-12
    )


def test_public_vocabulary_prior_is_normalized_and_preserves_score_order():
    vocabulary = load_subword_vocabulary()
    prior = dict(zip(vocabulary.pieces, vocabulary.prior, strict=True))
    assert np.exp(vocabulary.prior).sum() == pytest.approx(1)
    assert prior[b" the"] > prior[b" house"] > prior[b"\xff"]
    assert vocabulary.pieces[lattice.END] == b"" and b"<unk>" not in prior


def test_unigram_vocabulary_scores_are_treated_as_log_probabilities(tmp_path):
    def serialize_piece(piece: str, score: float, piece_type: int = 1) -> bytes:
        piece_bytes = piece.encode()
        fields = struct.pack(
            f"<BB{len(piece_bytes)}s", 0x0A, len(piece_bytes), piece_bytes
        )
        fields += struct.pack("<BfBB", 0x15, score, 0x18, piece_type)
        return bytes([0x0A, len(fields)]) + fields

    # Build a synthetic model file in protobuf format. Piece type 2 is the unknown token.
    scores = {"▁": -2.5, "▁a": -1.25, "a": -2.0, "b": -3.5, "ab": -0.75}
    model_path = tmp_path / "unigram.model"
    model_path.write_bytes(
        serialize_piece("<unk>", 0, 2)
        + b"".join(map(serialize_piece, scores, scores.values()))
    )
    vocabulary = Vocabulary.load(model_path)
    probs = dict(zip(vocabulary.pieces, np.exp(vocabulary.prior), strict=True))
    assert probs[b"ab"] / probs[b" a"] == pytest.approx(math.exp(0.5))
    assert probs[b" "] / probs[b"b"] == pytest.approx(math.exp(1))

    paths = [(b" a", b"b"), (b" ", b"ab"), (b" ", b"a", b"b")]
    actual = LatticeBuilder(vocabulary).log_likelihoods(
        pa.array(["ab"]), vocabulary.prior[:, None]
    )
    assert math.exp(actual[0, 0]) == pytest.approx(
        sum(math.prod(map(probs.get, p)) for p in paths)
    )


def test_each_iteration_increases_log_likelihood(spark):
    counts_df = create_local_dataframe(
        spark, [(0, w, 50) for w in WORDS], "label int, word string, count long"
    )
    models = [
        PieceModel.fit(counts_df, VOCABULARY, labels=2, iterations=n) for n in range(3)
    ]
    log_likelihoods = [
        LatticeBuilder(VOCABULARY).log_likelihoods(pa.array(WORDS), m.weights).sum(0)
        for m in models
    ]
    assert log_likelihoods[0][0] < log_likelihoods[1][0] < log_likelihoods[2][0]
    assert log_likelihoods[0][1] == pytest.approx(log_likelihoods[2][1])
    np.testing.assert_allclose(np.exp(models[2].weights).sum(axis=0), 1)
