"""Small synthetic corpora and related test helpers."""

import random
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from curbline.sources.tables import create_local_dataframe

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n",
    "12 345 !!",
    "word",
    "Été  À  la  MER,\n\n straße.\x0bİ 日本語 🙂 it's \x00 <|endoftext|> ",
]


def generate_text(
    seed: int, num_words: int, alphabet: str = "abcdefghiklmnoprstu"
) -> str:
    """Generate random words. Texts from different seeds share almost no word n-grams."""
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(alphabet, k=rng.randint(2, 7))) for _ in range(num_words)
    )


def documents(spark: SparkSession, texts, ids=None) -> DataFrame:
    """Create a documents DataFrame with the given IDs, or sequential IDs starting at 0."""
    rows = zip(range(len(texts)) if ids is None else ids, texts, strict=True)
    return create_local_dataframe(spark, rows, "doc_id long, text string")


def with_conflicting_columns(df: DataFrame, *names: str) -> DataFrame:
    """Prepend dummy columns whose names collide with a job's internal columns."""
    return df.select(*[lit("clash").alias(name) for name in names], "*")


def read_stored_rows(data_dir: str, table: str) -> list[dict]:
    """Read all rows of a table in a data directory."""
    return pq.read_table(Path(data_dir, f"{table}.parquet")).to_pylist()


def write_data_folder(data_dir: Path, **tables: DataFrame) -> str:
    """Write each table to ``<name>.parquet`` in a data directory and return the directory path."""
    for name, df in tables.items():
        pq.write_table(df.toArrow(), data_dir / f"{name}.parquet")
    return str(data_dir)


def run_corpus_sql(data_dir: str, sql: str) -> pa.Table:
    """Run a DuckDB query against the tables in a data directory."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            connection.read_parquet(str(path)).create_view(path.stem)
        return connection.sql(sql).to_arrow_table()


def brute_force_connected_components(
    ids: list[int], has_edge
) -> list[tuple[int, int, int]]:
    """Return (ID, degree, minimum ID in component) per row by testing all pairs of row indices."""
    nodes = range(len(ids))
    neighbours = [[b for b in nodes if a != b and has_edge(a, b)] for a in nodes]
    labels = list(ids)
    while labels != (
        new_labels := [min(labels[b] for b in [a, *neighbours[a]]) for a in nodes]
    ):
        labels = new_labels
    return sorted(zip(ids, map(len, neighbours), labels, strict=True))
