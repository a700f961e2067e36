"""Exact least squares in a single scan of the data.

A linear fit depends on the data only through sums of products of its columns. Spark aggregates
these sufficient statistics per label and label pair instead of over one-hot vectors, leaving the
normal equations with one unknown per label and numeric feature. The sums are additive, so one scan
also covers every month of a backtest and every penalty in a grid search. Rare zones that only
occur together make the system singular; in that case the minimum-norm solution is used.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import combinations, combinations_with_replacement

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, bit_count, expr, grouping_id, lit, when

from curbline.models.linear import INTERCEPT, LinearModel, Term
from curbline.models.spec import ModelSpec
from curbline.sources.tables import cached

# Memory use is quadratic in the number of terms. Two zone columns produce about 530 terms.
MAX_TERMS = 4096

# Relative magnitudes below this are floating-point noise in the sums.
_NOISE_TOLERANCE = 1e-11
# Far above that noise, and far below the variance of any real direction in standardized features.
_DAMPING = 1e-8


@dataclass(frozen=True)
class Moments:
    """Gram matrix of the constant 1, the numeric features, the target and the label indicators."""

    spec: ModelSpec
    labels: tuple[tuple[str, str], ...]
    products: np.ndarray

    @property
    def row_count(self) -> int:
        """The number of rows aggregated."""
        return int(self.products[0, 0])

    def __add__(self, other: "Moments") -> "Moments":
        return Moments(self.spec, self.labels, self.products + other.products)

    def solve(self, penalty: float = 0.0, label_prior_rows: float = 0.0) -> LinearModel:
        """Fit the model that minimizes mean squared error, with optional regularization.

        ``penalty`` is an L2 penalty on each squared weight times its feature's variance. Each label
        effect is shrunk as if ``label_prior_rows`` additional rows had shown it to be 0. The
        intercept is not penalized, and constant features get weight 0.
        """
        row_count = self.row_count
        if not row_count:
            return LinearModel()
        target_idx = 1 + len(self.spec.numbers)
        mean_products = self.products / row_count
        means = mean_products[0]
        covariance = mean_products - np.outer(means, means)
        has_variance = np.diag(covariance) > _NOISE_TOLERANCE * np.diag(mean_products)
        feature_idx = np.array(
            [i for i in np.flatnonzero(has_variance) if i != target_idx], dtype=int
        )

        scale = np.sqrt(np.diag(covariance)[feature_idx])
        correlation = covariance[np.ix_(feature_idx, feature_idx)] / np.outer(
            scale, scale
        )
        ridge = penalty + (feature_idx > target_idx) * label_prior_rows / (
            row_count * scale**2
        )
        target_cov = covariance[feature_idx, target_idx] / scale
        weights = np.zeros(len(means))
        weights[feature_idx] = (
            _solve_min_norm(correlation + np.diag(ridge), target_cov) / scale
        )
        weights[0] = means[target_idx] - weights @ means

        names = (INTERCEPT, *self.spec.numbers)
        terms = [
            Term(name, None, row_count, float(weights[i]))
            for i, name in enumerate(names)
        ]
        for i, (category, label) in enumerate(self.labels, start=target_idx + 1):
            if self.products[0, i]:
                terms.append(
                    Term(category, label, int(self.products[0, i]), float(weights[i]))
                )
        return LinearModel(tuple(terms))


def measure(df: DataFrame, spec: ModelSpec) -> Moments:
    """Compute the moments of ``df``, skipping rows with a null in any of the spec's columns."""
    empty_moments = Moments(spec, (), np.zeros((len(spec.numbers) + 2,) * 2))
    return compute_moments_by(df, spec, lit(True)).get(True, empty_moments)


def compute_moments_by(
    df: DataFrame, spec: ModelSpec, group_key: Column
) -> dict[object, Moments]:
    """Compute moments per group, ordered by key. All share one layout, so they can be summed."""
    with cached(_sums_by_label(df, spec, group_key)) as sums_df:
        count = sums_df.where("_labels = 1").select(*spec.categories).distinct().count()
        if count > MAX_TERMS:
            raise ValueError(
                f"{count} labels are too many to solve for; use models.mllib instead."
            )
        sums = sums_df.toArrow().to_pandas(strings_to_categorical=True)
    labels = tuple(
        (category, label)
        for category in spec.categories
        for label in sorted(sums[category].dropna().unique())
    )
    return {
        key: Moments(spec, labels, _product_matrix(group_sums, spec, labels))
        for key, group_sums in sums.groupby("_part", observed=True)
    }


def pairwise_products(exprs: Sequence[str]) -> list[str]:
    """Return SQL for all pairwise products, ordered for ``symmetric_from_upper_triangle``."""
    return [
        f"{left} * {right}" for left, right in combinations_with_replacement(exprs, 2)
    ]


def with_constant(columns: Sequence[str]) -> list[str]:
    """Return SQL for the constant 1, followed by the columns cast to double."""
    return ["1D", *[f"double(`{name}`)" for name in columns]]


def symmetric_from_upper_triangle(
    upper_triangle: Sequence[float], size: int
) -> np.ndarray:
    """Build a symmetric matrix from its upper triangle, given in row-major order."""
    matrix = np.zeros((size, size))
    matrix[np.triu_indices(size)] = upper_triangle
    return matrix + np.triu(matrix, 1).T


def _sums_by_label(df: DataFrame, spec: ModelSpec, group_key: Column) -> DataFrame:
    """Aggregate each group's sums of products, column sums per label and counts per label pair."""
    numeric_cols = (*spec.numbers, spec.target)
    exprs = with_constant(numeric_cols)
    products = pairwise_products(exprs)
    partial_sums = (
        df.dropna(subset=[*numeric_cols, *spec.categories])
        .groupBy(group_key.alias("_part"), *spec.categories)
        .agg(
            *[expr(f"sum({product}) AS _sum{i}") for i, product in enumerate(products)]
        )
    )
    groupings = [
        ["_part", *cols] for n in (0, 1, 2) for cols in combinations(spec.categories, n)
    ]
    totals = array(*[F.sum(f"_sum{i}") for i in range(len(products))])
    # The first expression is 1, so the array starts with the row count and then the column sums.
    n_labels = len(spec.categories) - bit_count(grouping_id())
    n_sums = (
        when(n_labels == 0, len(products)).when(n_labels == 1, len(exprs)).otherwise(1)
    )
    return partial_sums.groupingSets(groupings, "_part", *spec.categories).agg(
        n_labels.alias("_labels"), F.slice(totals, 1, n_sums).alias("_sums")
    )


def _solve_min_norm(matrix: np.ndarray, rhs: np.ndarray) -> np.ndarray:
    """Solve a possibly singular system with light damping, then correct for the damping bias."""
    damped = matrix + _DAMPING * np.eye(len(matrix))
    initial_solution = np.linalg.solve(damped, rhs)
    return initial_solution + np.linalg.solve(damped, _DAMPING * initial_solution)


def _product_matrix(
    sums: pd.DataFrame, spec: ModelSpec, labels: Sequence[tuple[str, str]]
) -> np.ndarray:
    """Build the ``Moments`` Gram matrix from one group's ``_sums_by_label`` rows."""
    n_dense = len(spec.numbers) + 2
    index_by_label = {label: i for i, label in enumerate(labels, start=n_dense)}

    def get_label_indices(rows: pd.DataFrame, category: str) -> list[int]:
        return [index_by_label[category, label] for label in rows[category]]

    def get_grouping_set(*categories: str) -> pd.DataFrame:
        return sums[sums["_labels"] == len(categories)].dropna(subset=list(categories))

    matrix = np.zeros((n_dense + len(labels),) * 2)
    matrix[:n_dense, :n_dense] = symmetric_from_upper_triangle(
        get_grouping_set()["_sums"].item(), n_dense
    )
    for category in spec.categories:
        rows = get_grouping_set(category)
        indices = get_label_indices(rows, category)
        totals = np.stack(rows["_sums"])
        matrix[indices, :n_dense], matrix[:n_dense, indices] = totals, totals.T
        matrix[indices, indices] = totals[:, 0]
    for first, second in combinations(spec.categories, 2):
        rows = get_grouping_set(first, second)
        left = get_label_indices(rows, first)
        right = get_label_indices(rows, second)
        matrix[left, right] = matrix[right, left] = np.concatenate(
            rows["_sums"].to_list()
        )
    return matrix
