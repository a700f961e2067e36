"""Language identification using unigram models that marginalize over all segmentations of a text.

Each language has its own probabilities over one fixed, public subword vocabulary. A text's
likelihood under a language is the sum over all of its subword segmentations, and Bayes' rule
converts these likelihoods into a posterior probability for each language.

The vocabulary's own probabilities serve as a background model for unknown languages. It competes
with the trained languages, so text in an unseen script scores near 0 instead of being confidently
assigned to the closest one.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    arrow_udf,
    col,
    lit,
    shiftrightunsigned,
    struct,
    when,
    xxhash64,
)

from curbline.llm.batches import (
    configure_workers,
    release_memory_after,
    text_or_empty,
    text_ranges,
)
from curbline.llm.joins import broadcast_if_within_limits
from curbline.llm.lattice import Vocabulary
from curbline.llm.piece_model import PieceModel
from curbline.llm.words import LETTERS_ONLY, Words, count_words, split_words
from curbline.sources.tables import create_local_dataframe, temporary_table

UNDETERMINED = "und"
TEXTS_PER_LANGUAGE = 20_000
# The model stores one value per language and subword piece, and is serialized with every task.
MAX_LANGUAGES = 500
MIN_SCORE = 0.5
# Expected fraction of foreign words in a text, such as names, codes and quotations. This caps the
# evidence that any single word can contribute toward an unknown language.
FOREIGN_WORD_RATE = 0.1
# A longer run of letters counts as several words, as some scripts are written without spaces.
_WORD_BYTES = 8
# Prior odds that a text is in none of the trained languages.
UNKNOWN_ODDS = 0.001


@dataclass(frozen=True, eq=False)
class LanguageModel:
    """The trained languages, sorted by name, with their text counts and subword models."""

    languages: tuple[str, ...]
    n_texts: np.ndarray
    pieces: PieceModel

    @classmethod
    def fit(
        cls,
        documents: DataFrame,
        vocabulary: Vocabulary,
        texts_per_language: int = TEXTS_PER_LANGUAGE,
    ) -> "LanguageModel":
        """Train on the rows with a non-null ``lang`` and at least one letter in ``text``.

        A language with more than ``texts_per_language`` rows is downsampled to about that many
        whole texts using a hash of id and text. With no eligible rows, the model has no languages.
        Raises ``ValueError`` if there are more than ``MAX_LANGUAGES`` distinct labels.
        """
        spark = documents.sparkSession
        labelled_df = documents.select("doc_id", "lang", "text").dropna(subset="lang")
        labelled_df = labelled_df.filter(_has_letter())
        text_counts = dict(
            sorted(labelled_df.groupBy("lang").count().take(MAX_LANGUAGES + 1))
        )
        if len(text_counts) > MAX_LANGUAGES:
            raise ValueError(
                f"The column lang has more than {MAX_LANGUAGES} different values."
            )
        sample_rates = [
            (lang, label, texts_per_language / text_counts[lang])
            for label, lang in enumerate(text_counts)
        ]
        sample_rates = broadcast_if_within_limits(
            create_local_dataframe(
                spark, sample_rates, "lang string, label int, rate double"
            )
        )
        uniform_hash = shiftrightunsigned(xxhash64("doc_id", "text"), 11) / 2**53
        sampled_df = labelled_df.join(sample_rates, "lang").filter(
            uniform_hash < col("rate")
        )
        with temporary_table(
            count_words(sampled_df, _split_letter_words), "language-words"
        ) as word_counts_df:
            piece_model = PieceModel.fit(word_counts_df, vocabulary, len(text_counts))
        return cls(
            tuple(text_counts), np.array(list(text_counts.values())), piece_model
        )

    def identify(self, documents: DataFrame) -> DataFrame:
        """Add ``lang_pred``, the most probable trained language, and a ``score`` from 0 to 1.

        The score is the minimum of that language's posterior among the trained languages and the
        probability that the text is in any trained language.

        Only ``text`` is used, without truncation, ignoring case, digits and ASCII punctuation.
        Null texts and texts without letters get ``und`` with score 0, as do all texts if the model
        has no languages. Ties go to the first language by name. Returns one row per input row.
        Existing ``lang_pred`` and ``score`` columns are overwritten; all others are preserved.
        """
        configure_workers(documents.sparkSession)
        prediction = self._prediction()
        return documents.withColumns(
            {"lang_pred": prediction["lang"], "score": prediction["score"]}
        )

    def keep_identified(
        self,
        documents: DataFrame,
        min_score: float = MIN_SCORE,
        allowed_languages: tuple[str, ...] | None = None,
    ) -> DataFrame:
        """Filter to rows identified as an allowed language with a score of at least ``min_score``.

        ``allowed_languages`` defaults to all trained languages, and rows are returned unchanged.
        A model with no languages cannot classify, so it only drops texts without letters.
        """
        if not self.languages:
            return documents.filter(_has_letter())
        configure_workers(documents.sparkSession)
        prediction = self._prediction()
        languages = self.languages if allowed_languages is None else allowed_languages
        is_accepted = prediction["lang"].isin(list(languages)) & (
            prediction["score"] >= min_score
        )
        return documents.filter(_has_letter() & is_accepted)

    def _prediction(self) -> Column:
        undetermined = struct(lit(UNDETERMINED).alias("lang"), lit(0.0).alias("score"))
        if not self.languages:
            return undetermined

        @arrow_udf("lang string, score double")
        def predict_language(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            return release_memory_after(self._most_probable(batches))

        return when(_has_letter(), predict_language(text_or_empty("text"))).otherwise(
            undetermined
        )

    def _most_probable(self, batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        scorer = self.pieces.with_prior().scorer(_with_unknown_language_evidence)
        for texts in batches:
            log_scores = np.empty((len(texts), len(self.languages) + 1))
            for rows in text_ranges(texts):
                log_scores[rows] = scorer(_split_letter_words(texts[rows]))
            log_joint = log_scores[:, :-1] + np.log(self.n_texts)
            predictions = pa.array(self.languages).take(log_joint.argmax(axis=1))
            max_posterior = 1 / np.exp(
                log_joint - log_joint.max(axis=1, keepdims=True)
            ).sum(axis=1)
            known_language_prob = np.exp(
                -np.logaddexp(0, np.log(UNKNOWN_ODDS) - log_scores[:, -1])
            )
            scores = np.minimum(max_posterior, known_language_prob)
            yield pa.StructArray.from_arrays([predictions, scores], ["lang", "score"])


def _with_unknown_language_evidence(
    words: pa.Array, log_likelihoods: np.ndarray
) -> np.ndarray:
    """Replace the last (unknown language) column with each word's known/unknown log-likelihood ratio."""
    log_known = log_likelihoods[:, :-1]
    log_unknown = log_likelihoods[:, -1]
    log_foreign = np.ceil(pc.binary_length(words).to_numpy() / _WORD_BYTES) * np.log(
        FOREIGN_WORD_RATE
    )
    log_native = np.log1p(-np.exp(log_foreign)) + log_known.max(axis=1) - log_unknown
    return np.column_stack([log_known, np.logaddexp(log_native, log_foreign)])


def _has_letter() -> Column:
    return col("text").rlike(r"\p{L}")


def _split_letter_words(texts: pa.Array) -> Words:
    return split_words(pc.utf8_lower(texts), LETTERS_ONLY)
