"""Score documents by their likelihood under a unigram subword model.

The likelihood is marginalized over all segmentations of the text into vocabulary pieces.
A simple word-frequency model serves as a baseline.

The baseline's word counts grow with the corpus, so they are stored in a table. A bounded set of
frequent words is shipped in the task closure. Only the remaining words are joined to the table, and
none of those is frequent enough to be a hot key. The frequency cutoff does not affect the results.
"""

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    explode,
    floor,
    lit,
    log10,
    log2,
    monotonically_increasing_id,
    octet_length,
)

from curbline.llm.batches import (
    Batches,
    sizes_to_offsets,
    map_batches,
    text_or_empty,
    split_text_batches,
)
from curbline.llm.lattice import END, Vocabulary
from curbline.llm.piece_model import ITERATIONS, PieceModel
from curbline.llm.words import count_words, split_words
from curbline.sources.tables import materialize, temporary_table

FREQUENT_WORDS = 300_000
_FREQUENT_WORD_BYTES = 128
# Additive smoothing for the baseline model, applied to both seen and unseen tokens.
_SMOOTHING_PSEUDOCOUNT = 0.5


@dataclass(frozen=True, eq=False)
class DocumentScorer:
    """Subword and baseline models. Tokens are ASCII-lowercased words plus an end-of-text token."""

    pieces: PieceModel
    word_counts: DataFrame
    frequent_words: pa.Table
    n_texts: int
    n_tokens: int
    n_distinct: int

    @classmethod
    def fit(
        cls,
        documents: DataFrame,
        vocabulary: Vocabulary,
        iterations: int = ITERATIONS,
        max_frequent_words: int = FREQUENT_WORDS,
    ) -> "DocumentScorer":
        """Fit on the full ``text`` of every row, treating null as empty. The input may be empty.

        Piece weights are initialized from the vocabulary and are unchanged if ``iterations`` is 0.
        """
        texts = documents.select(lit(0).alias("label"), "text")
        n_texts = documents.count()
        counts = materialize(count_words(texts), "word-counts")
        count_bucket = floor(log2("count"))
        histogram = (
            counts.groupBy(count_bucket).agg(F.count("*"), F.sum("count")).collect()
        )
        n_words = 0
        n_tokens = n_texts
        frequent_buckets = []
        for bucket, bucket_words, bucket_tokens in sorted(histogram, reverse=True):
            n_words = n_words + bucket_words
            n_tokens = n_tokens + bucket_tokens
            if n_words <= max_frequent_words:
                frequent_buckets.append(bucket)
        is_short = octet_length("word") <= _FREQUENT_WORD_BYTES
        frequent = counts.filter(count_bucket.isin(frequent_buckets) & is_short).drop(
            "label"
        )
        model = PieceModel.fit(counts, vocabulary, ends=n_texts, iterations=iterations)
        n_distinct = n_words + (n_texts > 0)
        return cls(
            model,
            counts.drop("label"),
            frequent.toArrow(),
            n_texts,
            n_tokens,
            n_distinct,
        )

    def score(self, documents: DataFrame) -> DataFrame:
        """Return ``doc_id``, ``n_tokens``, ``n_known`` (seen in training) and two scores per row.

        ``score`` is the text's log10 probability under the piece model. ``base_score`` sums
        log10((c + 0.5) / (N + 0.5 (V + 1))) over its tokens, where c is the token's count among
        the N ``train_tokens``, of which V are distinct. Texts are never truncated, and null or
        empty text has only the end-of-text token. Duplicate rows and rows with a null id are scored
        normally, extra columns are ignored, and empty input produces empty output.
        """
        with_row_ids = self._scan(documents).withColumn(
            "row", monotonically_increasing_id()
        )
        with temporary_table(with_row_ids, "scanned-texts") as scanned:
            rare_word_stats = (
                scanned.select("row", explode("rare_words").alias("word"))
                .join(self.word_counts, "word")
                .groupBy("row")
                .agg(
                    F.count("*").alias("rare_known"),
                    F.sum(log10(1 + col("count") / _SMOOTHING_PSEUDOCOUNT)).alias(
                        "rare_gain"
                    ),
                )
            )
            # Score every token as unseen, then add a count-based gain for each seen token.
            unseen_log_prob = -math.log10(
                self.n_tokens / _SMOOTHING_PSEUDOCOUNT + self.n_distinct + 1
            )
            end_gain = math.log10(1 + self.n_texts / _SMOOTHING_PSEUDOCOUNT)
            gain = col("gain") + coalesce("rare_gain", lit(0.0)) + end_gain
            n_known = (
                col("known") + coalesce("rare_known", lit(0)) + int(self.n_texts > 0)
            )
            scores = scanned.join(rare_word_stats, "row", "left").select(
                "doc_id",
                "n_tokens",
                n_known.alias("n_known"),
                lit(self.n_tokens).cast("long").alias("train_tokens"),
                (col("n_tokens") * unseen_log_prob + gain).alias("base_score"),
                "score",
            )
            return materialize(scores, "scores")

    def _scan(self, documents: DataFrame) -> DataFrame:
        """Compute each text's lattice score and frequent-word gain, and list its other words."""
        model, frequent = self.pieces, self.frequent_words

        def score_batches(batches: Batches) -> Batches:
            scorer = model.scorer()
            vocabulary = frequent["word"].combine_chunks()
            counts = np.append(frequent["count"].to_numpy(), 0)
            for batch in split_text_batches(batches):
                words = split_words(batch["text"])
                count = counts[
                    pc.index_in(words.distinct, vocabulary).fill_null(-1).to_numpy()
                ]
                is_rare = (count == 0)[words.codes]
                rare_offsets = sizes_to_offsets(is_rare)[words.bounds]
                rare_words = words.distinct.take(words.codes[is_rare])
                yield pa.record_batch(
                    {
                        "doc_id": batch["doc_id"],
                        "n_tokens": np.diff(words.bounds) + 1,
                        "score": (scorer(words) + model.weights[END])[:, 0]
                        / math.log(10),
                        "known": np.diff(words.bounds - rare_offsets),
                        "gain": words.sum_per_text(
                            np.log10(1 + count / _SMOOTHING_PSEUDOCOUNT)
                        ),
                        "rare_words": pa.ListArray.from_arrays(
                            rare_offsets, rare_words
                        ),
                    }
                )

        texts = documents.select(col("doc_id").cast("long"), text_or_empty("text"))
        schema = (
            "doc_id long, n_tokens long, score double, known long, gain double,"
            " rare_words array<string>"
        )
        return map_batches(texts, score_batches, schema)
