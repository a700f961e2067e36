"""Detect benchmark contamination in training documents using a positional index."""

from typing import NamedTuple

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_set,
    explode,
    greatest,
    lit,
    monotonically_increasing_id,
    sequence,
    size,
    sort_array,
    transform,
)

from curbline.llm.joins import broadcast_if_within_limits, anti_join_ids
from curbline.llm.phrase_index import PhraseIndex, extract_terms
from curbline.llm.scratch import scratch_tables
from curbline.session import new_scratch_path
from curbline.sources import files
from curbline.sources.tables import materialize

WINDOW_WORDS = 10


class ContaminationResult(NamedTuple):
    """Per-document contamination statistics and matched spans.

    ``documents`` has each row's ``doc_id``, word count (``n_words``), matched word count
    (``n_hit``) and matching ``item_ids`` as sorted strings. ``spans`` has one row per contiguous
    match: ``doc_id`` and the word positions ``start`` (inclusive) and ``stop`` (exclusive).
    """

    documents: DataFrame
    spans: DataFrame


def find_contamination(
    documents: DataFrame,
    benchmark: DataFrame,
    ngram_size: int = WINDOW_WORDS,
    slop: int = 0,
) -> ContaminationResult:
    """Search all documents for the benchmark items' n-grams of ``ngram_size`` words.

    A shorter item is matched as a single phrase, and an item without words is ignored. ``slop``
    lets words be offset by that many positions, to catch lightly edited passages. Texts are never
    truncated; null or empty texts have no words. Items with a null id produce matches but are
    omitted from ``item_ids``. Rows with the same ``doc_id`` each get an output row and share their
    matches; rows with a null id are dropped. Extra columns are ignored. Either input may be empty.
    """
    spark = documents.sparkSession
    with (
        scratch_tables(spark, "decontamination") as store,
        files.scratch_folder(spark, new_scratch_path(spark, "postings")) as index_dir,
    ):
        phrases = store(_build_benchmark_windows(benchmark, ngram_size))
        vocabulary = store(phrases.select(explode("terms").alias("term")).distinct())
        index = PhraseIndex.build(documents, index_dir, vocabulary)
        matches = index.search(phrases, slop)
        spans = materialize(_merge_spans(matches), "hit-spans")
        hit_counts = spans.groupBy("doc_id").agg(
            F.sum(col("stop") - col("start")).alias("n_hit")
        )
        matched_items = (
            matches.join(broadcast_if_within_limits(phrases), "phrase_id")
            .select("doc_id", explode("item_ids").alias("item_id"))
            .groupBy("doc_id")
            .agg(sort_array(collect_set("item_id")).alias("item_ids"))
        )
        report = (
            index.lengths()
            .join(hit_counts, "doc_id", "left")
            .join(matched_items, "doc_id", "left")
            .fillna(0, ["n_hit"])
            .withColumn("item_ids", coalesce("item_ids", array()))
        )
        return ContaminationResult(materialize(report, "contamination"), spans)


def drop_contaminated(
    documents: DataFrame,
    benchmark: DataFrame,
    ngram_size: int = WINDOW_WORDS,
    slop: int = 0,
) -> DataFrame:
    """Drop the rows in which ``find_contamination`` finds a match, preserving all columns.

    Rows with a null id are also dropped because they cannot be searched.
    """
    return anti_join_ids(
        documents, find_contamination(documents, benchmark, ngram_size, slop).spans
    )


def _build_benchmark_windows(benchmark: DataFrame, ngram_size: int) -> DataFrame:
    """Return distinct n-grams and their item ids. ``phrase_id`` is stable only once materialized."""
    items = benchmark.select(
        col("item_id").cast("string"), extract_terms("text").alias("words")
    )
    starts = sequence(lit(1), greatest(size("words") - ngram_size + 1, lit(1)))
    ngrams = transform(starts, lambda start: F.slice("words", start, ngram_size))
    return (
        items.filter(size("words") > 0)
        .select("item_id", explode(ngrams).alias("terms"))
        .groupBy("terms")
        .agg(collect_set("item_id").alias("item_ids"))
        .withColumn("phrase_id", monotonically_increasing_id())
    )


def _merge_spans(matches: DataFrame) -> DataFrame:
    """Merge overlapping or adjacent matches within each document."""
    doc_window = Window.partitionBy("doc_id").orderBy("start", "stop")
    prev_max_stop = F.max("stop").over(
        doc_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    is_span_start = coalesce(col("start") > prev_max_stop, lit(True)).cast("int")
    return (
        matches.withColumn("begins_span", is_span_start)
        .withColumn("span", F.sum("begins_span").over(doc_window))
        .groupBy("doc_id", "span")
        .agg(F.min("start").alias("start"), F.max("stop").alias("stop"))
        .drop("span")
    )
