"""Persistence and batch or streaming inference for fitted linear models."""

from collections.abc import Mapping
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit

from curbline.operators.joins import broadcast_if_small
from curbline.sources.tables import create_local_dataframe, write_table

INTERCEPT = "intercept"

_TERM_SCHEMA = "feature string, label string, row_count bigint, coefficient double"


class Term(NamedTuple):
    """The intercept, a numeric feature's weight or, if ``label`` is set, that label's effect."""

    feature: str
    label: str | None
    row_count: int
    coefficient: float


@dataclass(frozen=True)
class LinearModel:
    """A sum of linear terms. A model fitted on empty data has no terms and predicts null."""

    terms: tuple[Term, ...] = ()

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "LinearModel":
        """Load a model written by ``save``."""
        rows = spark.read.schema(_TERM_SCHEMA).parquet(path).collect()
        return cls(tuple(Term(*row) for row in rows))

    def save(self, spark: SparkSession, path: str) -> None:
        """Write the terms, including the known labels, as a small Parquet table."""
        write_table(self.as_table(spark).coalesce(1), path)

    def as_table(self, spark: SparkSession) -> DataFrame:
        """Return a DataFrame with one row per term."""
        return create_local_dataframe(spark, self.terms, _TERM_SCHEMA)

    @property
    def weights(self) -> dict[str, float]:
        """The coefficients of the intercept and the numeric features."""
        return {
            term.feature: term.coefficient for term in self.terms if term.label is None
        }

    @property
    def effects(self) -> dict[str, dict[str, float]]:
        """The effect of each label seen in training, keyed by categorical column."""
        effects: dict[str, dict[str, float]] = {}
        for term in self.terms:
            if term.label is not None:
                effects.setdefault(term.feature, {})[term.label] = term.coefficient
        return effects

    def predict(
        self,
        df: DataFrame,
        output_col: str = "prediction",
        unseen_effect: float | None = None,
    ) -> DataFrame:
        """Add a prediction column. Unseen labels yield null unless ``unseen_effect`` is set."""
        weights = self.weights
        prediction = lit(weights.pop(INTERCEPT, None)).cast("double")
        for name, weight in weights.items():
            prediction += col(name) * weight
        joined = df
        for category, effects in self.effects.items():
            effect_col = f"_{category}_effect"
            schema = f"{category} string, {effect_col} double"
            lookup = create_local_dataframe(df.sparkSession, effects.items(), schema)
            joined = joined.join(broadcast_if_small(lookup), category, "left")
            prediction += coalesce(effect_col, lit(unseen_effect))
        return joined.select(*df.columns, prediction.alias(output_col))


def predict_by_key(
    df: DataFrame, key: str, models: Mapping[object, LinearModel]
) -> DataFrame:
    """Add a ``prediction`` to each row using the model for its key, in a single scan.

    Rows whose key has no model are dropped. Unseen labels yield null.
    """
    spark = df.sparkSession
    key_field = f"{key} {df.schema[key].dataType.simpleString()}"
    numeric_cols = sorted(
        {name for model in models.values() for name in model.weights} - {INTERCEPT}
    )
    categorical_cols = sorted(
        {name for model in models.values() for name in model.effects}
    )

    weights = [
        (k, [m.weights.get(n) for n in (INTERCEPT, *numeric_cols)])
        for k, m in models.items()
    ]
    lookup = create_local_dataframe(
        spark, weights, f"{key_field}, _weights array<double>"
    )
    joined = df.join(broadcast_if_small(lookup), key)
    prediction = col("_weights")[0]
    for position, name in enumerate(numeric_cols, start=1):
        prediction += col(name) * col("_weights")[position]
    for category in categorical_cols:
        effect_col = f"_{category}_effect"
        effects = [
            (k, *e)
            for k, m in models.items()
            for e in m.effects.get(category, {}).items()
        ]
        lookup = create_local_dataframe(
            spark, effects, f"{key_field}, {category} string, {effect_col} double"
        )
        joined = joined.join(broadcast_if_small(lookup), [key, category], "left")
        prediction += col(effect_col)
    return joined.select(*df.columns, prediction.alias("prediction"))
