"""Pipeline that turns raw documents into packed training sequences.

Each stage takes a SparkSession, the previous stage's output and the data directory. Filter stages
return the retained rows unchanged, including any extra columns. All stages accept an empty
DataFrame.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import crc32

from curbline.llm import decontamination, jaccard, packing
from curbline.llm.inputs import (
    load_subword_vocabulary,
    read_corpus_table,
    load_training_tokenizer,
)
from curbline.llm.language import LanguageModel
from curbline.session import new_scratch_path
from curbline.sources.tables import write_table


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Fit a language classifier on the document labels and drop texts it cannot identify.

    Drops null and empty texts, texts without letters, and texts where no language has a probability
    above 0.5, such as those in a language missing from the labels. Texts with a null label are
    classified like any other. Duplicate rows are preserved.
    """
    return LanguageModel.fit(docs, load_subword_vocabulary()).keep_identified(docs)


def keep_one_of_each(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Remove exact and near duplicates, keeping one row with the smallest id per cluster.

    Texts without words are never treated as duplicates. Rows with a null id are dropped.
    """
    return jaccard.drop_near_duplicates(docs)


def keep_uncontaminated(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Drop documents that contain a word 10-gram of a benchmark item, or an entire shorter item.

    Null and empty texts and uncontaminated duplicates are kept. Rows with a null id are dropped.
    """
    return decontamination.drop_contaminated(
        docs, read_corpus_table(spark, data_dir, "benchmark")
    )


def pack(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Tokenize each document and pack its pieces into 2048-token sequences.

    A null or empty text yields only the end token. Long texts are split into multiple pieces.
    """
    pieces = packing.tokenize_into_pieces(docs, load_training_tokenizer())
    return packing.pack_pieces(pieces.withColumn("ids_crc32", crc32("ids"))).select(
        "doc_id",
        "piece",
        "start",
        "length",
        "ids_crc32",
        "sequence_id",
        "offset",
        "ids",
    )


STAGES = [
    ("language_id", keep_known_languages),
    ("near_duplicates", keep_one_of_each),
    ("decontamination", keep_uncontaminated),
    ("packing", pack),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run all stages on the documents in ``data_dir``, materializing each stage's output."""
    docs = read_corpus_table(spark, data_dir, "documents")
    scratch_dir = new_scratch_path(spark, "corpus")
    for name, stage in STAGES:
        docs = write_table(stage(spark, docs, data_dir), f"{scratch_dir}/{name}")
    return docs
