"""A positional inverted index with phrase and proximity search, using only DataFrame operations.

The index is a table of (term, document, position) postings. It is partitioned by document, so
building it requires no shuffle and a frequent term's posting list is spread across all files.
"""

import string
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    explode,
    get,
    inline,
    length,
    lit,
    lower,
    min_by,
    octet_length,
    posexplode,
    regexp_extract_all,
    sequence,
    size,
    sort_array,
    struct,
    transform,
    translate,
    when,
)

from curbline.llm.joins import broadcast_if_within_limits
from curbline.llm.scratch import Store, scratch_tables
from curbline.sources.tables import materialize, write_table

# A word is a run of ASCII letters, digits and non-ASCII characters.
_WORD = r"[a-zA-Z0-9\x{80}-\x{10FFFF}]+"
# Sentinel term that matches no word. It follows the last word, so its position is the word count.
_END = ""


def extract_terms(text_col: str) -> Column:
    """Split a text column into words, lowercasing only A-Z. Null yields an empty array."""
    return transform(_words(text_col), _lower_ascii)


@dataclass(frozen=True)
class PhraseIndex:
    """A persisted postings table of ``term``, ``doc_id`` and word ``position``."""

    postings: DataFrame

    @classmethod
    def build(
        cls, documents: DataFrame, path: str, vocabulary: DataFrame | None = None
    ) -> "PhraseIndex":
        """Index the full ``text`` of every row with a non-null ``doc_id``.

        If the queries are known in advance, pass a materialized table of their distinct ``term``
        values as ``vocabulary`` to avoid writing posting lists that would never be read.
        """
        words_with_sentinel = concat(_words("text"), array(lit(_END)))
        postings = (
            documents.filter(col("doc_id").isNotNull())
            .select(
                col("doc_id").cast("long"),
                posexplode(words_with_sentinel).alias("position", "word"),
            )
            .select(_lower_ascii(col("word")).alias("term"), "doc_id", "position")
        )
        if vocabulary is not None:
            sentinel = documents.sparkSession.range(1).select(lit(_END).alias("term"))
            postings = postings.join(
                broadcast_if_within_limits(vocabulary.unionByName(sentinel)), "term"
            )
        return cls(write_table(postings, path))

    @classmethod
    def open(cls, spark: SparkSession, path: str) -> "PhraseIndex":
        """Load an existing index from ``path``."""
        return cls(spark.read.parquet(path))

    def lengths(self) -> DataFrame:
        """Return ``doc_id`` and ``n_words`` for each indexed row."""
        sentinels = self.postings.filter(col("term") == _END)
        return sentinels.select("doc_id", col("position").cast("long").alias("n_words"))

    def search(self, phrases: DataFrame, slop: int = 0) -> DataFrame:
        """Find all occurrences of ``phrases``, each a unique ``phrase_id`` with its ``terms``.

        A match is anchored on the phrase's rarest term, and every other term must be within
        ``slop`` words of its expected position. Returns ``phrase_id``, ``doc_id``, the matched word
        range from ``start`` (inclusive) to ``stop`` (exclusive), and the maximum displacement as
        ``distance``, which is 0 for an exact match.
        """
        with scratch_tables(phrases.sparkSession, "phrase-search") as store:
            plans = broadcast_if_within_limits(
                store(self._rarest_first(phrases, store))
            )
            candidates = store(self._intersect_rarest(plans, slop, store))
            return materialize(
                self._intersect_all(candidates, plans, slop), "phrase-matches"
            )

    def _rarest_first(self, phrases: DataFrame, store: Store) -> DataFrame:
        """Sort each phrase's terms and offsets by frequency; drop phrases with unindexed terms."""
        terms = phrases.select("phrase_id", posexplode("terms").alias("offset", "term"))
        term_counts = (
            self._lists_of(store(terms.select("term").distinct()))
            .groupBy("term")
            .count()
        )
        terms_with_counts = terms.join(
            broadcast_if_within_limits(store(term_counts)), "term", "left"
        )
        sorted_terms = sort_array(
            collect_list(struct("count", "offset", "term"))
        ).alias("terms")
        plans = terms_with_counts.groupBy("phrase_id").agg(sorted_terms)
        return plans.filter(col("terms")[0]["count"].isNotNull())

    def _intersect_rarest(self, plans: DataFrame, slop: int, store: Store) -> DataFrame:
        """Find candidate start positions (``origin``) from each phrase's two rarest terms.

        Overlapping phrases often share those terms, so each distinct pair is intersected only once.
        """
        first = col("terms")[0]
        second = coalesce(get("terms", 1), first)
        pair_keys = ["first_term", "term", "gap"]
        rarest_pairs = plans.select(
            "phrase_id",
            first["offset"].alias("offset"),
            first["term"].alias("first_term"),
            second["term"].alias("term"),
            (second["offset"] - first["offset"]).alias("gap"),
        )
        distinct_pairs = store(rarest_pairs.select(*pair_keys).distinct())
        anchors = self.postings.withColumnsRenamed(
            {"term": "first_term", "position": "anchor"}
        )
        expected = anchors.join(
            broadcast_if_within_limits(distinct_pairs), "first_term"
        )
        pair_matches = _around(expected, col("anchor") + col("gap"), slop).join(
            self._lists_of(distinct_pairs), ["doc_id", "position", "term"], "semi"
        )
        origin = (col("anchor") - col("offset")).alias("origin")
        candidates = pair_matches.join(rarest_pairs, pair_keys)
        return candidates.select("phrase_id", "doc_id", origin).distinct()

    def _intersect_all(
        self, candidates: DataFrame, plans: DataFrame, slop: int
    ) -> DataFrame:
        """Keep candidates whose terms all occur within ``slop`` of their expected positions."""
        expected = candidates.join(plans, "phrase_id").select(
            *candidates.columns, size("terms").alias("n_terms"), inline("terms")
        )
        candidate_postings = self.postings.join(
            broadcast_if_within_limits(candidates), "doc_id", "semi"
        )
        term_matches = _around(expected, col("origin") + col("offset"), slop).join(
            candidate_postings, ["doc_id", "position", "term"]
        )
        shift = col("position") - col("origin") - col("offset")
        # Use each term's nearest posting, breaking ties in favor of the earlier position.
        nearest = min_by("position", 2 * F.abs(shift) + (shift > 0).cast("int"))
        return (
            term_matches.groupBy(*candidates.columns, "n_terms", "offset")
            .agg(nearest.alias("position"))
            .groupBy(*candidates.columns, "n_terms")
            .agg(
                count("*").alias("n_found"),
                F.min("position").alias("start"),
                (F.max("position") + 1).alias("stop"),
                F.max(F.abs(shift)).alias("distance"),
            )
            .filter(col("n_found") == col("n_terms"))
            .select("phrase_id", "doc_id", "start", "stop", "distance")
        )

    def _lists_of(self, terms: DataFrame) -> DataFrame:
        return self.postings.join(broadcast_if_within_limits(terms), "term", "semi")


def _around(df: DataFrame, position: Column, slop: int) -> DataFrame:
    """Explode each row into one row per position within ``slop`` of ``position``."""
    nearby_position = (
        explode(sequence(position - slop, position + slop)) if slop else position
    )
    return df.withColumn("position", nearby_position)


def _words(text_col: str) -> Column:
    return regexp_extract_all(coalesce(text_col, lit("")), lit(_WORD), 0)


def _lower_ascii(word: Column) -> Column:
    """Lowercase only A-Z, using ``lower`` as a fast path that is valid only for ASCII words."""
    lowered = when(octet_length(word) == length(word), lower(word))
    translated = translate(word, string.ascii_uppercase, string.ascii_lowercase)
    # Keep the result non-nullable, or a join on it would re-evaluate it in an inferred null filter.
    return coalesce(lowered, translated, lit(""))
