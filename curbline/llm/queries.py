"""Run the corpus jobs with default settings against the tables in a data directory."""

from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    crc32,
    length,
    lit,
    sha2,
    size,
    when,
)

from curbline.llm import (
    decontamination,
    extraction,
    jaccard,
    neighbours,
    packing,
    sharding,
    warc,
)
from curbline.llm.inputs import (
    load_subword_vocabulary,
    read_corpus_table,
    load_training_tokenizer,
)
from curbline.llm.language import LanguageModel
from curbline.llm.likelihood import DocumentScorer
from curbline.session import new_scratch_path
from curbline.sources import files
from curbline.sources.tables import materialize

SHARDS = 24


def page_main_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each page, removing boilerplate."""
    pages = read_corpus_table(spark, data_dir, "pages")
    return extraction.extract_main_text(pages.select("page_id", "url", "html"))


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack documents into 2048-token sequences and return each piece's position and checksum."""
    documents = read_corpus_table(spark, data_dir, "documents")
    pieces = packing.tokenize_into_pieces(documents, load_training_tokenizer())
    return packing.pack_pieces(pieces.withColumn("ids_crc32", crc32("ids")).drop("ids"))


def near_duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate cluster and its number of linked documents."""
    clusters = jaccard.jaccard_classes(read_corpus_table(spark, data_dir, "documents"))
    return clusters.select("doc_id", "class_id", "n_links")


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Round-trip all pages through WARC and return each page's record and payload metadata."""
    payload_columns = {
        "payload_bytes": length("payload").cast("long"),
        "payload_digest": sha2("payload", 256),
    }
    pages = read_corpus_table(spark, data_dir, "pages")
    with files.scratch_folder(
        spark, new_scratch_path(spark, "archives")
    ) as scratch_dir:
        warc.write_warc(pages, f"{scratch_dir}/pages", datetime.now(UTC))
        warc_records = warc.read_warc(spark, f"{scratch_dir}/pages").withColumns(
            payload_columns
        )
        records = materialize(warc_records.drop("payload", "headers", "url"), "records")
    return warc.resolve_revisits(records, ["page_id", *payload_columns]).select(
        "page_id",
        "original.payload_bytes",
        "original.payload_digest",
        "record_type",
        when(col("record_type") == "revisit", col("original.page_id")).alias(
            "refers_to"
        ),
    )


def benchmark_hits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize benchmark contamination per document: overlapping words and matched items."""
    documents = read_corpus_table(spark, data_dir, "documents")
    benchmark = read_corpus_table(spark, data_dir, "benchmark")
    return decontamination.find_contamination(documents, benchmark).documents.select(
        "doc_id",
        "n_words",
        "n_hit",
        size("item_ids").cast("long").alias("n_items"),
        sha2(array_join("item_ids", ","), 256).alias("items_sha256"),
        (col("n_hit") > 0).alias("contaminated"),
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the language of all documents, holding out a quarter of them from training."""
    documents = read_corpus_table(spark, data_dir, "documents")
    held_out = _is_in_fold(2, of=4)
    model = LanguageModel.fit(documents.filter(~held_out), load_subword_vocabulary())
    predictions = model.identify(documents)
    return predictions.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score"
    )


def balanced_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign documents to 24 shards of nearly equal byte size, co-locating identical texts."""
    documents = read_corpus_table(spark, data_dir, "documents")
    checksum = crc32(coalesce("text", lit("")).cast("binary")).alias("text_crc32")
    document_sizes = sharding.compute_document_sizes(
        documents.select("doc_id", "text", checksum)
    )
    return sharding.shard_evenly(document_sizes, SHARDS).select(
        "doc_id",
        "size",
        "text_crc32",
        lit("bytes").alias("law"),
        "shard",
        "slot",
        lit(None).cast("int").alias("grown_shard"),
    )


def document_likelihoods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the log10 probability of all documents, holding out a fifth of them from training."""
    documents = read_corpus_table(spark, data_dir, "documents")
    held_out = _is_in_fold(1, of=5)
    scores = DocumentScorer.fit(
        documents.filter(~held_out), load_subword_vocabulary()
    ).score(documents)
    return scores.select("doc_id", held_out.alias("held_out"), *scores.columns[1:])


def embedding_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vector's near-duplicate component, along with the search's audited recall."""
    result = neighbours.find_near_duplicates(
        read_corpus_table(spark, data_dir, "embeddings")
    )
    return result.vectors.withColumn("audited_recall", lit(result.recall))


def _is_in_fold(fold: int, of: int) -> Column:
    """Check whether ``doc_id`` hashes to the given fold. Null ids belong to no fold."""
    return (crc32(col("doc_id").cast("string").cast("binary")) % of).eqNullSafe(fold)
