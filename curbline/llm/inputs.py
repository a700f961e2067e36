"""Load the tables in a data directory and the public vocabularies used by the named jobs."""

from pyspark.sql import DataFrame, SparkSession

from curbline.llm.lattice import Vocabulary
from curbline.llm.tokenizing import Tokenizer, tokenizer_file


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the ``documents``, ``pages``, ``benchmark`` or ``embeddings`` table."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def load_training_tokenizer() -> Tokenizer:
    """Load the tokenizer used to encode training sequences."""
    return Tokenizer.load(tokenizer_file("byte_bpe_50k.json"))


def load_subword_vocabulary() -> Vocabulary:
    """Load the subword vocabulary used by the language and likelihood models."""
    return Vocabulary.load(tokenizer_file("piece_bpe_32k.model"))
