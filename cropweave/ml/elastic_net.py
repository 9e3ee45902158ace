"""Elastic-net regression in a single pass over the data.

Fits weights ``w`` on unscaled features and an unpenalised intercept to minimise

    MSE / 2 + alpha * l1_ratio * sum(|w|) + alpha * (1 - l1_ratio) * sum(w^2) / 2.

The means and covariances are sufficient statistics for this objective. Spark aggregates them once,
and any number of penalties can then be solved on the driver from the covariance matrix. Spark ML's
``LinearRegression`` would scan once per penalty, and scales its L2 term by the target's standard
deviation.
"""

from collections.abc import Sequence
from dataclasses import asdict, dataclass
from itertools import combinations_with_replacement
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame, SparkSession

from cropweave.functions.common import double
from cropweave.sources import files

_MAX_SWEEPS = 100_000
_TOLERANCE = 1e-13


class Penalty(NamedTuple):
    """The regularisation strength and the fraction of it applied to the L1 term."""

    alpha: float
    l1_ratio: float


@dataclass(frozen=True)
class LinearModel:
    """An intercept and one weight per feature column."""

    intercept: float
    weights: dict[str, float]

    def prediction(self) -> str:
        """Return a SQL expression for a row's predicted value."""
        terms = [
            f"{double(weight)} * `{name}`"
            for name, weight in self.weights.items()
            if weight
        ]
        return "(" + " + ".join([double(self.intercept), *terms]) + ")"

    def save(self, spark: SparkSession, model_dir: str) -> None:
        """Save the model as JSON, which preserves full floating-point precision."""
        files.write_json(
            f"{files.qualify_path(spark, model_dir)}/model.json", asdict(self)
        )

    @classmethod
    def load(cls, spark: SparkSession, model_dir: str) -> "LinearModel":
        """Load a model written by :meth:`save`."""
        return cls(
            **files.read_json(f"{files.qualify_path(spark, model_dir)}/model.json")
        )


@dataclass(frozen=True)
class Moments:
    """Means and population covariances of the features and target, with the target last."""

    features: tuple[str, ...]
    n_rows: int
    means: np.ndarray
    covariance: np.ndarray

    def fit(self, penalty: Penalty) -> LinearModel:
        """Fit the model that minimises the objective for the given penalty."""
        if penalty.alpha < 0 or not 0 <= penalty.l1_ratio <= 1:
            raise ValueError(
                f"alpha must be at least 0 and l1_ratio from 0 to 1, not {penalty}."
            )
        l1 = penalty.alpha * penalty.l1_ratio
        l2 = penalty.alpha * (1 - penalty.l1_ratio)
        hessian = self.covariance[:-1, :-1] + l2 * np.eye(len(self.features))
        weights = _coordinate_descent(hessian, self.covariance[:-1, -1], l1)
        intercept = self.means[-1] - weights @ self.means[:-1]
        return LinearModel(float(intercept), dict(zip(self.features, weights.tolist())))


def compute_moments(
    df: DataFrame, features: Sequence[str], target: str
) -> Moments | None:
    """Compute means and covariances, or return None for empty input. Assumes no missing values.

    One reference row is subtracted before summing. This avoids catastrophic cancellation in columns
    with a large mean and a small variance, and gives constant columns a variance of exactly 0.
    """
    values_df = df.selectExpr(*(f"double(`{name}`)" for name in (*features, target)))
    values_df = values_df.toDF(*(f"v{i}" for i in range(len(features) + 1)))
    origin = values_df.first()
    if origin is None:
        return None
    shifted_df = values_df.selectExpr(
        *(f"v{i} - {double(shift)} AS v{i}" for i, shift in enumerate(origin))
    )
    products = [
        f"{a} * {b}" for a, b in combinations_with_replacement(values_df.columns, 2)
    ]
    sum_exprs = [f"sum({term})" for term in (*values_df.columns, *products)]
    n_rows, *totals = shifted_df.selectExpr("count(*)", *sum_exprs).collect()[0]

    n_columns = len(origin)
    offsets, upper_triangle = np.split(np.array(totals) / n_rows, [n_columns])
    second_moments = np.zeros((n_columns, n_columns))
    second_moments[np.triu_indices(n_columns)] = upper_triangle
    covariance = (
        second_moments + np.triu(second_moments, 1).T - np.outer(offsets, offsets)
    )
    return Moments(tuple(features), n_rows, np.array(origin) + offsets, covariance)


def _coordinate_descent(
    hessian: np.ndarray, cov_xy: np.ndarray, l1: float
) -> np.ndarray:
    """Minimise w'Hw / 2 - cov_xy'w + l1 * sum(|w|), as in Friedman, Hastie and Tibshirani (2010)."""
    weights = np.zeros(len(cov_xy))
    free_indices = np.flatnonzero(np.diag(hessian) > 0)
    for _ in range(_MAX_SWEEPS):
        prev_weights = weights.copy()
        for j in free_indices:
            weights[j] = 0.0
            residual_cov = cov_xy[j] - hessian[j] @ weights
            if abs(residual_cov) > l1:
                weights[j] = (residual_cov - np.copysign(l1, residual_cov)) / hessian[
                    j, j
                ]
        if np.abs(weights - prev_weights).max() <= _TOLERANCE * np.abs(weights).max():
            return weights
        weights = _active_set_step(hessian, cov_xy, l1, weights)
    raise ArithmeticError(
        "The elastic net did not converge; check for collinear features."
    )


def _active_set_step(
    hessian: np.ndarray, cov_xy: np.ndarray, l1: float, weights: np.ndarray
) -> np.ndarray:
    """Step towards the exact minimum for the current signs, stopping at the first zero crossing.

    Coordinate descent alone converges slowly when features are strongly correlated.
    """
    active = np.flatnonzero(weights)
    start = weights[active]
    sub_hessian = hessian[np.ix_(active, active)]
    step = np.linalg.lstsq(
        sub_hessian, cov_xy[active] - l1 * np.sign(start) - sub_hessian @ start
    )[0]
    crosses_zero = (start + step) * start < 0
    new_weights = weights.copy()
    new_weights[active] += step * np.min(
        -start[crosses_zero] / step[crosses_zero], initial=1.0
    )
    return new_weights
