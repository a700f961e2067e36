"""Specification of a model's target and feature columns."""

from dataclasses import dataclass

from pyspark.sql.types import StringType, StructType


@dataclass(frozen=True)
class ModelSpec:
    """Column names of the numeric target, the categorical features and the numeric features."""

    target: str
    categories: tuple[str, ...]
    numbers: tuple[str, ...]

    @classmethod
    def from_schema(cls, schema: StructType, target: str) -> "ModelSpec":
        """Infer features from the non-target columns: strings are categorical, the rest numeric."""
        fields = [field for field in schema if field.name != target]
        categories = tuple(f.name for f in fields if isinstance(f.dataType, StringType))
        return cls(
            target,
            categories,
            tuple(f.name for f in fields if f.name not in categories),
        )
