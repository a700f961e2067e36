"""Fit unigram models over a fixed subword vocabulary on Spark, and use them to score texts."""

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, explode, length, lit, regexp_extract_all, when

from curbline.llm.batches import Batches, map_batches
from curbline.llm.lattice import END, LatticeBuilder, Vocabulary
from curbline.llm.words import WordCache, Words

ITERATIONS = 3
# Interpolation weight of the vocabulary prior, which ensures no piece has zero probability.
SMOOTHING = 0.001
# Fitting holds a word's full lattice in memory, so longer words are split into chunks of this size.
_LETTERS_PER_LATTICE = 4096


@dataclass(frozen=True, eq=False)
class PieceModel:
    """A unigram model whose ``weights`` hold piece log probabilities, one column per label."""

    vocabulary: Vocabulary
    weights: np.ndarray

    @classmethod
    def fit(
        cls,
        word_counts: DataFrame,
        vocabulary: Vocabulary,
        labels: int = 1,
        ends: int = 0,
        iterations: int = ITERATIONS,
    ) -> "PieceModel":
        """Fit by expectation-maximization, initialized from the vocabulary prior.

        ``word_counts`` is a materialized table of zero-based ``label``, ``word`` and ``count``, and
        ``ends`` is the number of end-of-text tokens. Each iteration sums expected piece counts over
        all segmentations of all words in Spark, and collects one value per label and piece.
        """
        prior = np.exp(vocabulary.prior)[:, None]
        model = cls(vocabulary, np.log(prior).repeat(labels, axis=1))
        chunks = regexp_extract_all(
            "word", lit(f"(?s).{{1,{_LETTERS_PER_LATTICE}}}+"), 0
        )
        chunks = when(length("word") > _LETTERS_PER_LATTICE, chunks).otherwise(
            array("word")
        )
        words = word_counts.select("label", explode(chunks).alias("word"), "count")
        for _ in range(iterations):
            # Add the prior as pseudocounts so that a label with no words falls back to the prior.
            piece_counts = model._expected_uses(words) + prior
            piece_counts[END] += ends
            probs = (1 - SMOOTHING) * piece_counts / piece_counts.sum(
                axis=0
            ) + SMOOTHING * prior
            model = cls(vocabulary, np.log(probs))
        return model

    def with_prior(self) -> "PieceModel":
        """Return a copy of the model with the vocabulary prior appended as an extra label."""
        return PieceModel(
            self.vocabulary, np.column_stack([self.weights, self.vocabulary.prior])
        )

    def scorer(
        self,
        adjust: Callable[
            [pa.Array, np.ndarray], np.ndarray
        ] = lambda _, log_probs: log_probs,
    ) -> Callable[[Words], np.ndarray]:
        """Return a per-task function computing each text's natural log-likelihood under each label.

        Pieces never cross word boundaries, so a text's likelihood over all segmentations is the
        product of its words' likelihoods, and each distinct word is scored once. ``adjust`` can
        modify the word scores; it receives the words and a row of log-likelihoods for each.
        """
        lattice_builder = LatticeBuilder(self.vocabulary)
        num_labels = self.weights.shape[1]

        def score_words(words: pa.Array) -> pa.Array:
            log_probs = adjust(
                words, lattice_builder.log_likelihoods(words, self.weights)
            )
            return pa.FixedSizeListArray.from_arrays(log_probs.ravel(), num_labels)

        def score_texts(words: Words) -> np.ndarray:
            log_probs = (
                score_cache(words.distinct).flatten().to_numpy().reshape(-1, num_labels)
            )
            return np.stack(
                [words.sum_per_text(column) for column in log_probs.T], axis=1
            )

        score_cache = WordCache(score_words)
        return score_texts

    def _expected_uses(self, words: DataFrame) -> np.ndarray:
        def sum_expected_counts(batches: Batches) -> Batches:
            lattice_builder = LatticeBuilder(self.vocabulary)
            piece_counts = np.zeros_like(self.weights)
            for batch in batches:
                for label in batch["label"].unique().to_pylist():
                    label_rows = batch.filter(pc.equal(batch["label"], label))
                    counts = label_rows["count"].to_numpy()
                    weights = self.weights[:, label]
                    piece_counts[:, label] += lattice_builder.expected_uses(
                        label_rows["word"], counts, weights
                    )
            flat_indices = np.flatnonzero(piece_counts)
            yield pa.record_batch(
                {"cell": flat_indices, "uses": piece_counts.ravel()[flat_indices]}
            )

        partial_counts = map_batches(
            words, sum_expected_counts, "cell long, uses double"
        )
        totals = (
            partial_counts.groupBy("cell").agg(F.sum("uses").alias("uses")).toArrow()
        )
        piece_counts = np.zeros(self.weights.size)
        piece_counts[totals["cell"].to_numpy()] = totals["uses"].to_numpy()
        return piece_counts.reshape(self.weights.shape)
