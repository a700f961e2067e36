"""The linear model as a ``pyspark.ml`` pipeline.

Use this for tools that expect a ``PipelineModel`` or feature vectors, and for categorical columns
whose cardinality is too high for ``least_squares``. It finds the same fit, but takes several scans
instead of one.
"""

from itertools import compress

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import (
    OneHotEncoder,
    SQLTransformer,
    StringIndexer,
    VectorAssembler,
)
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, lit, sequence, unwrap_udt

from curbline.models.spec import ModelSpec
from curbline.sources.tables import create_local_dataframe

_ADDED_COLUMNS = "vector_size int, vector_indices array<int>, vector_values array<double>, prediction double"


def vector_predictions(
    train_df: DataFrame, df: DataFrame, spec: ModelSpec
) -> DataFrame:
    """Add ``vector_columns`` and ``prediction``, dropping rows with labels not in ``train_df``."""
    if train_df.isEmpty():
        return create_local_dataframe(
            df.sparkSession, [], f"{df.schema.toDDL()}, {_ADDED_COLUMNS}"
        )
    scored = fit_vector_model(train_df, spec).transform(df)
    return scored.select(*df.columns, *vector_columns(), "prediction")


def fit_vector_model(train_df: DataFrame, spec: ModelSpec) -> PipelineModel:
    """Fit a model that adds ``features`` and ``prediction``, and skips rows with unseen labels.

    ``train_df`` must not be empty. Categorical columns with one label are omitted from the vector.
    """
    prefixed_cols, indexed_cols, encoded_cols = (
        [f"_{category}_{step}" for category in spec.categories]
        for step in ("named", "indexed", "encoded")
    )
    # Prefix every label: the encoder names vector entries after labels and rejects empty names.
    prefix_exprs = [
        f"concat('=', {c}) AS {name}" for c, name in zip(spec.categories, prefixed_cols)
    ]
    indexing_stages = [
        SQLTransformer(statement=f"SELECT *, {', '.join(prefix_exprs)} FROM __THIS__"),
        StringIndexer(
            inputCols=prefixed_cols, outputCols=indexed_cols, handleInvalid="skip"
        ),
    ]
    prefixer, indexer = Pipeline(stages=indexing_stages).fit(train_df).stages
    nonconstant = [len(labels) > 1 for labels in indexer.labelsArray]
    indexed_cols = list(compress(indexed_cols, nonconstant))
    encoded_cols = list(compress(encoded_cols, nonconstant))
    stages = [
        prefixer,
        indexer,
        *(
            [OneHotEncoder(inputCols=indexed_cols, outputCols=encoded_cols)]
            if indexed_cols
            else []
        ),
        VectorAssembler(inputCols=[*encoded_cols, *spec.numbers], outputCol="features"),
        # Singular problems are solved iteratively, and the defaults stop well before convergence.
        LinearRegression(labelCol=spec.target, maxIter=1000, tol=1e-10),
    ]
    return Pipeline(stages=stages).fit(train_df)


def vector_columns() -> list[Column]:
    """Unpack ``features`` into ``vector_size``, ``vector_indices`` and ``vector_values``."""
    vector = unwrap_udt("features")
    # A dense vector stores only its values.
    size = coalesce(vector["size"], F.size(vector["values"]))
    indices = coalesce(vector["indices"], sequence(lit(0), size - 1))
    return [
        size.alias("vector_size"),
        indices.alias("vector_indices"),
        vector["values"].alias("vector_values"),
    ]
