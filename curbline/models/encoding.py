"""Category indexing and one-hot encoding, for feature consumers outside this library."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array, array_remove, col, desc, lit, row_number, when

from curbline.models.spec import ModelSpec
from curbline.operators.joins import broadcast_if_small


def category_index(df: DataFrame, categories: Sequence[str]) -> DataFrame:
    """Index each column's labels from 0 by descending frequency, with ties in code point order."""
    combination_counts = df.groupBy(*categories).count()
    label_counts = (
        combination_counts.unpivot("count", list(categories), "column_name", "label")
        .groupBy("column_name", "label")
        .agg(F.sum("count").alias("row_count"))
    )
    by_frequency = Window.partitionBy("column_name").orderBy(desc("row_count"), "label")
    return label_counts.withColumn("label_index", row_number().over(by_frequency) - 1)


def one_hot_vectors(df: DataFrame, index_df: DataFrame, spec: ModelSpec) -> DataFrame:
    """Add each row's sparse vector as ``vector_size``, ``vector_indices`` and ``vector_values``.

    The vector has one block per categorical column, followed by the numeric features. Each block
    drops its last label, which is implied by the others. Rows with a label missing from the stored
    ``index_df`` are dropped.
    """
    cardinalities = dict(index_df.groupBy("column_name").count().collect())
    encoded, size = df, 0
    entries: list[tuple[Column, Column]] = []
    for category in spec.categories:
        index_col = f"_{category}_index"
        lookup = index_df.filter(col("column_name") == category).select(
            col("label").alias(category), col("label_index").alias(index_col)
        )
        encoded = encoded.join(broadcast_if_small(lookup), category)
        width = cardinalities.get(category, 1) - 1
        entries.append((col(index_col) + size, (col(index_col) < width).cast("double")))
        size += width
    for name in spec.numbers:
        entries.append((lit(size), col(name).cast("double")))
        size += 1

    indices = array(
        *[when(value != 0, index).otherwise(-1) for index, value in entries]
    )
    values = array(*[value for _, value in entries])
    return encoded.select(
        *df.columns,
        lit(size).alias("vector_size"),
        array_remove(indices, -1).alias("vector_indices"),
        array_remove(values, 0.0).alias("vector_values"),
    )
