"""Linear models and feature selection from a single pass over the data.

Column means and covariances are sufficient statistics for least squares. Spark aggregates them
once; each subsequent fit, on any subset of the features, solves a small linear system whose size
depends only on the number of features.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, col, covar_pop, expr, lit, posexplode

from tidetable.functions.missing import finite_or_null
from tidetable.functions.probability import f_test_p_value
from tidetable.functions.quoting import quoted
from tidetable.operators.cleaning import drop_incomplete_rows
from tidetable.operators.columns import non_finite_to_null, select_columns
from tidetable.operators.correlation import PERFECT_CORRELATION_TOLERANCE
from tidetable.scratch import literal_table

# Features are collinear if a linear combination has less than this fraction of their variance.
_COLLINEARITY_TOLERANCE = 1e-12

# Scores and coefficients that agree to this many significant digits are treated as ties.
_TIE_DIGITS = 10


@dataclass(frozen=True)
class LinearModel:
    """An ordinary least-squares fit with an intercept.

    ``r_squared`` is None for a constant target. If the fit is not ``unique``, the coefficients are
    the minimum-norm solution.
    """

    n_rows: int
    intercept: float | None
    coefficients: Mapping[str, float]
    r_squared: float | None
    unique: bool

    def predict(self) -> Column:
        """Return the prediction column; null if a feature is missing or no rows were fitted."""
        terms = [
            finite_or_null(name) * weight for name, weight in self.coefficients.items()
        ]
        return sum(terms, lit(self.intercept).cast("double"))

    def significance(self, spark: SparkSession) -> DataFrame:
        """Return one row with the coefficients, ``r_squared`` and the overall F-test.

        All columns except ``n_rows`` are null unless the fit is unique and has at least one
        residual degree of freedom.
        """
        n_features = len(self.coefficients)
        residual_dof = self.n_rows - n_features - 1
        names = [
            "intercept",
            *[f"coef_{n}" for n in self.coefficients],
            "r_squared",
            "f_statistic",
        ]
        stats = [None] * len(names)
        if self.unique and residual_dof > 0 and self.r_squared is not None:
            f_statistic = _f_statistic(self.r_squared, n_features, residual_dof)
            stats = [
                self.intercept,
                *self.coefficients.values(),
                self.r_squared,
                f_statistic,
            ]
        schema = ", ".join(
            ["n_rows bigint", *[f"{quoted(name)} double" for name in names]]
        )
        p_value = f_test_p_value(col("r_squared"), n_features, lit(residual_dof))
        summary = literal_table(spark, [(self.n_rows, *stats)], schema)
        return summary.withColumn("p_value", p_value)


@dataclass(frozen=True)
class Moments:
    """Means, ranges and covariances of the features and the target, which is at the last index."""

    features: Sequence[str]
    n_rows: int
    mean: np.ndarray
    span: np.ndarray
    covariance: np.ndarray

    @classmethod
    def of(cls, df: DataFrame, features: Sequence[str], target: str) -> Moments:
        """Compute moments over the rows in which the target and all features are finite."""
        names = [*features, target]
        aliases = [f"v{index}" for index in range(len(names))]
        complete_df = drop_incomplete_rows(
            select_columns(non_finite_to_null(df, names), names).toDF(*aliases)
        )
        # One group per matrix row keeps the generated code size linear in the number of columns.
        matrix_rows = (
            complete_df.select("*", posexplode(array(*aliases)).alias("place", "value"))
            .groupBy("place")
            .agg(
                expr("count(*)"),
                expr("avg(value)"),
                expr("max(value) - min(value)"),
                *[covar_pop("value", alias) for alias in aliases],
            )
        )
        n_rows = 0
        stats = np.zeros((len(names), len(names) + 2))
        for index, n_rows, *values in matrix_rows.collect():
            stats[index] = values
        mean = stats[:, 0]
        span = stats[:, 1]
        covariance = stats[:, 2:]
        # Rounding error can give a constant column a tiny nonzero variance, so zero it out.
        covariance *= np.outer(span > 0, span > 0)
        return cls(list(features), n_rows, mean, span, covariance)

    def correlation(self, feature: str) -> float | None:
        """Return the feature's correlation with the target, or None if either is constant."""
        index = self.features.index(feature)
        std_product = math.sqrt(self.covariance[index, index]) * math.sqrt(
            self.covariance[-1, -1]
        )
        if std_product == 0:
            return None
        r = float(self.covariance[index, -1] / std_product)
        return math.copysign(1, r) if abs(r) > 1 - PERFECT_CORRELATION_TOLERANCE else r

    def fit(self, features: Sequence[str] | None = None) -> LinearModel:
        """Regress the target on ``features``, which defaults to all features."""
        features = list(self.features if features is None else features)
        indices = [self.features.index(name) for name in features]
        target_cov = self.covariance[indices, -1]
        weights, unique = _solve_least_squares(
            self.covariance[np.ix_(indices, indices)], target_cov
        )
        intercept = (
            float(self.mean[-1] - self.mean[indices] @ weights) if self.n_rows else None
        )
        r_squared = None
        if self.covariance[-1, -1] > 0:
            r_squared = max(0.0, float(weights @ target_cov / self.covariance[-1, -1]))
            r_squared = (
                1.0 if r_squared > 1 - PERFECT_CORRELATION_TOLERANCE else r_squared
            )
        coefficients = dict(zip(features, weights.tolist()))
        return LinearModel(self.n_rows, intercept, coefficients, r_squared, unique)

    def per_range(self) -> Moments:
        """Return the moments with each non-constant feature scaled to unit range."""
        scale = np.append(np.where(self.span[:-1] > 0, self.span[:-1], 1.0), 1.0)
        covariance = self.covariance / np.outer(scale, scale)
        return Moments(
            self.features, self.n_rows, self.mean / scale, self.span / scale, covariance
        )


def _solve_least_squares(
    covariance: np.ndarray, target_cov: np.ndarray
) -> tuple[np.ndarray, bool]:
    """Return the minimum-norm least-squares coefficients and whether the solution is unique.

    Collinearity is detected on the correlation matrix, so it is insensitive to feature scale.
    """
    std = np.sqrt(np.diag(covariance))
    is_constant = std == 0
    std[is_constant] = 1.0
    eigenvalues, eigenvectors = np.linalg.eigh(covariance / np.outer(std, std))
    is_degenerate = eigenvalues <= _COLLINEARITY_TOLERANCE * len(eigenvalues)
    basis = eigenvectors[:, ~is_degenerate]
    weights = basis @ (basis.T @ (target_cov / std) / eigenvalues[~is_degenerate]) / std
    if is_degenerate.any():
        null_basis, _ = np.linalg.qr(eigenvectors[:, is_degenerate] / std[:, None])
        weights -= null_basis @ (null_basis.T @ weights)
        weights[is_constant] = 0.0
    return weights, not is_degenerate.any()


def _f_statistic(r_squared: float, n_features: int, residual_dof: int) -> float:
    return (
        math.inf
        if r_squared == 1
        else (r_squared / n_features) / ((1 - r_squared) / residual_dof)
    )


def _rounded_abs(value: float) -> float:
    """Return the absolute value, rounded to remove floating-point noise caused by row order."""
    return float(f"{abs(value):.{_TIE_DIGITS}g}")


def top_k_by_magnitude(scores: Mapping[str, float | None], k: int) -> list[str]:
    """Return the ``k`` names with the largest absolute score, in input order.

    None scores rank last, and ties are broken by input order.
    """
    ranked = sorted(
        scores,
        key=lambda name: 1 if scores[name] is None else -_rounded_abs(scores[name]),
    )
    return [name for name in scores if name in ranked[:k]]


def select_k_best(
    df: DataFrame, features: Sequence[str], target: str, k: int
) -> DataFrame:
    """Select the ``k`` features with the highest univariate F-score against the target.

    Returns ``(feature, n_rows, f_score, selected)``. The score is null with fewer than three
    complete rows, or if the feature or target is constant.
    """
    moments = Moments.of(df, features, target)
    n_rows = moments.n_rows
    scores = {}
    for name in features:
        r = moments.correlation(name)
        scores[name] = (
            None if r is None or n_rows < 3 else _f_statistic(r * r, 1, n_rows - 2)
        )
    selected = top_k_by_magnitude(scores, k)
    return literal_table(
        df.sparkSession,
        [(name, n_rows, score, name in selected) for name, score in scores.items()],
        "feature string, n_rows bigint, f_score double, selected boolean",
    )


def eliminate_features(
    df: DataFrame, features: Sequence[str], target: str, k: int
) -> DataFrame:
    """Run recursive feature elimination until ``k`` features remain.

    Each step drops the feature with the smallest absolute coefficient and refits. Features are
    scaled to unit range so their coefficients are comparable. Returns ``(feature, selected,
    ranking, coefficient)``: selected features have ranking 1 and the coefficients of the final fit,
    and features dropped later have smaller rankings. The result is empty if no rows are complete.
    """
    moments = Moments.of(df, features, target).per_range()
    coefficients = moments.fit().coefficients
    ranking = dict.fromkeys(features, 1)
    while len(coefficients) > k:
        weakest = min(coefficients, key=lambda name: _rounded_abs(coefficients[name]))
        ranking[weakest] = len(coefficients) - k + 1
        coefficients = moments.fit(
            [name for name in coefficients if name != weakest]
        ).coefficients
    rows = [
        (name, rank == 1, rank, coefficients.get(name))
        for name, rank in ranking.items()
    ]
    return literal_table(
        df.sparkSession,
        rows if moments.n_rows else [],
        "feature string, selected boolean, ranking int, coefficient double",
    )
