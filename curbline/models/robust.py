"""Linear regression with Huber loss, which is robust to outliers in the target.

The loss is quadratic up to a fixed error threshold and linear beyond it. MLlib's variant estimates
the threshold along with the weights; here it is a parameter, in the same unit as the target.
"""

from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, expr

from curbline.models.least_squares import (
    pairwise_products,
    symmetric_from_upper_triangle,
    with_constant,
)
from curbline.models.spec import ModelSpec
from curbline.sources.tables import create_local_dataframe, temporary_table


class _LossEvaluation(NamedTuple):
    """The mean loss, negative gradient (``descent``) and curvature at the given weights."""

    weights: np.ndarray
    rows: int
    loss: float
    descent: np.ndarray
    # The exact Hessian. Only rows in the quadratic region contribute to it.
    curvature: np.ndarray
    # The curvature that the remaining rows add to form a quadratic upper bound on the loss.
    safety: np.ndarray

    def step(self, caution: float) -> np.ndarray:
        """Return a damped Newton step: undamped at ``caution`` 0, guaranteed to descend at 1."""
        hessian = self.curvature + caution * self.safety
        scale = np.sqrt(np.diag(hessian))
        scale[scale == 0] = 1
        inverse = np.linalg.pinv(
            hessian / np.outer(scale, scale), rcond=1e-13, hermitian=True
        )
        return inverse @ (self.descent / scale) / scale


def fit_huber(
    df: DataFrame,
    spec: ModelSpec,
    threshold: float = 1.0,
    tolerance: float = 1e-6,
    max_scans: int = 1000,
) -> DataFrame:
    """Fit a Huber regression on the numeric features and return a one-row summary.

    The row holds the row count, the minimum mean loss, the intercept and a ``w_NAME`` weight per
    feature. Empty input produces an empty result.

    Each iteration takes one scan. Damping decreases while steps undershoot, and the fit converges
    when a lightly damped step predicts a relative improvement below ``tolerance``. Raises
    ``RuntimeError`` if that takes more than ``max_scans``.
    """
    result = []
    with temporary_table(
        df.select(*spec.numbers, spec.target).dropna(), "robust-fit"
    ) as train_df:
        if not train_df.isEmpty():
            best = _minimize(train_df, spec, threshold, tolerance, max_scans)
            result.append((best.rows, best.loss, *best.weights.tolist()))
    fields = ["mean_loss", "intercept", *[f"w_{name}" for name in spec.numbers]]
    schema = ", ".join(["feature_rows bigint", *[f"{name} double" for name in fields]])
    return create_local_dataframe(df.sparkSession, result, schema)


def _minimize(
    df: DataFrame, spec: ModelSpec, threshold: float, tolerance: float, max_scans: int
) -> _LossEvaluation:
    best = _evaluate_loss(df, spec, threshold, np.zeros(1 + len(spec.numbers)))
    caution = 1.0
    for _ in range(max_scans):
        if best.descent @ best.step(caution=1e-3) <= tolerance * best.loss + 1e-20:
            return best
        step = best.step(caution)
        trial = _evaluate_loss(df, spec, threshold, best.weights + step)
        if trial.loss < best.loss:
            overshot = trial.descent @ step < 0
            best = trial
            caution = caution if overshot else caution / 4
        elif caution < 1:
            caution = min(caution * 16, 1.0)
        else:
            return best
    raise RuntimeError(f"The robust fit was still improving after {max_scans} scans.")


def _evaluate_loss(
    df: DataFrame, spec: ModelSpec, threshold: float, weights: np.ndarray
) -> _LossEvaluation:
    inputs = with_constant(spec.numbers)
    fitted = " + ".join(
        f"{value} * {weight}D" for value, weight in zip(inputs, weights.tolist())
    )
    error = f"`{spec.target}` - ({fitted})"

    def build_weighted_sums(terms: list[str]) -> Column:
        return array(*[expr(f"sum(pull * {term})") for term in terms])

    # "pull" is the Huber weight: 1 in the quadratic region; beyond that it clips the error to the
    # threshold.
    regions = (
        df.selectExpr("*", f"{error} AS error")
        .selectExpr("*", f"{threshold}D / greatest(abs(error), {threshold}D) AS pull")
        .groupBy(expr("pull = 1 AS is_near"))
        .agg(
            expr("count(*) AS rows"),
            expr("sum(pull * (1 - pull / 2) * error * error) AS loss"),
            build_weighted_sums([f"error * {value}" for value in inputs]).alias(
                "descent"
            ),
            build_weighted_sums(pairwise_products(inputs)).alias("products"),
        )
        .collect()
    )
    count = sum(region.rows for region in regions)
    products = {
        region.is_near: symmetric_from_upper_triangle(region.products, len(inputs))
        / count
        for region in regions
    }
    zero_matrix = np.zeros((len(inputs), len(inputs)))
    return _LossEvaluation(
        weights,
        count,
        loss=sum(region.loss for region in regions) / count,
        descent=np.sum([region.descent for region in regions], axis=0) / count,
        curvature=products.get(True, zero_matrix),
        safety=products.get(False, zero_matrix),
    )
