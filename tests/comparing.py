"""Helpers for comparing Spark results with expected rows and DuckDB reference results."""

from collections.abc import Callable
from pathlib import Path

import duckdb
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from curbline.session import run_concurrently

TABLES = ("taxi_trips", "ride_trips", "ride_messages", "taxi_zones")


def run_sql(data_dir: str, sql: str) -> pa.Table:
    """Run a DuckDB query against the tables in a data directory."""
    with duckdb.connect() as connection:
        for table in TABLES:
            path = Path(data_dir, f"{table}.parquet")
            source = path / "*.parquet" if path.is_dir() else path
            connection.read_parquet(str(source)).create_view(table)
        return connection.sql(sql).to_arrow_table()


def to_sorted_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns (default: all) of a small result as sorted tuples, nulls first."""
    records = (df.select(*columns) if columns else df).toArrow().to_pylist()
    rows = [tuple(record.values()) for record in records]
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])


def assert_same_rows(actual: DataFrame, expected: pa.Table | DataFrame) -> None:
    """Assert equal columns, types and rows, ignoring row order and with a tolerance for floats."""
    left = _normalize_types(actual.toArrow())
    right = _normalize_types(
        expected.toArrow() if isinstance(expected, DataFrame) else expected
    )
    assert left.schema.names == right.schema.names
    assert left.schema.types == right.schema.types
    assert left.num_rows == right.num_rows
    left_pdf = _to_sorted_pandas(left)
    right_pdf = _to_sorted_pandas(right)
    for field in left.schema:
        exact = not pa.types.is_floating(field.type)
        tolerance = {} if exact else {"rtol": 1e-9, "atol": 1e-12}
        pd.testing.assert_series_equal(
            left_pdf[field.name], right_pdf[field.name], check_exact=exact, **tolerance
        )


def assert_matches_sql(
    spark: SparkSession, query: Callable, sql: str, data_dirs: list[str]
) -> None:
    """Assert that a Spark query matches its reference SQL on each data directory."""

    def compare_results(data_dir: str) -> None:
        assert_same_rows(query(spark, data_dir), run_sql(data_dir, sql))

    run_concurrently(spark, compare_results, data_dirs)


def _normalize_types(table: pa.Table) -> pa.Table:
    """Convert timestamps to naive UTC and lists to strings so that rows can be sorted."""
    columns = []
    for column in table.columns:
        if pa.types.is_timestamp(column.type):
            column = column.cast(pa.timestamp("us"))
        elif pa.types.is_list(column.type):
            column = pa.array([str(items) for items in column.to_pylist()], pa.string())
        columns.append(column)
    return pa.table(columns, names=table.schema.names)


def _to_sorted_pandas(table: pa.Table) -> pd.DataFrame:
    sort_fields = sorted(
        table.schema, key=lambda field: pa.types.is_floating(field.type)
    )
    sorted_table = table.sort_by([(field.name, "ascending") for field in sort_fields])
    return sorted_table.to_pandas(integer_object_nulls=True)
