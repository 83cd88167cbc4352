"""Regression error metrics and comparisons against constant baselines.

Sums skip rows where a required value is missing, and an empty sum is 0. Mean errors divide by the
group's total row count, so an incomplete row counts as an error of 0.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from tidetable.functions.quoting import as_column, quoted
from tidetable.operators.columns import nan_to_null
from tidetable.operators.joins import join_aggregates
from tidetable.operators.quantiles import quantiles

# A sum of squares about any centre can be derived from the mean and variance, so one scan suffices.
_ERROR_AGGREGATES = (
    "count(*) AS n_rows",
    "count(_y) AS _n_actual",
    "avg(_y) AS mean_value",
    "coalesce(sum((_y - _fit) * (_y - _fit)), 0) AS sse",
    "coalesce(count(_fit) * (var_pop(_fit) + pow(avg(_fit) - avg(_y), 2)), 0) AS ess",
    "if(max(_y) - min(_y) != 0, count(_y) * var_pop(_y), 0) AS tss",
)
_BETTER_THAN_BASELINE_SQL = "sse < tss AND NOT isnan(tss) AS better_than_baseline"


def _sums_of_squares(
    df: DataFrame, actual: str, predicted: str, by: Sequence[str]
) -> DataFrame:
    pairs = nan_to_null(df).selectExpr(
        *map(quoted, by),
        f"double({quoted(actual)}) AS _y",
        f"double({quoted(predicted)}) AS _fit",
    )
    return pairs.groupBy(*map(quoted, by)).agg(*map(expr, _ERROR_AGGREGATES))


def _error_metric_exprs(prefix: str, sse: str) -> list[str]:
    mse = f"try_divide({sse}, n_rows)"
    return [f"{mse} AS {prefix}mse", f"sqrt({mse}) AS {prefix}rmse"]


def with_residual(df: DataFrame, actual: str, predicted: str) -> DataFrame:
    """Add ``residual`` (actual minus predicted), which is positive for underpredictions."""
    return nan_to_null(
        df.withColumn("residual", as_column(actual) - as_column(predicted))
    )


def regression_errors(
    df: DataFrame, actual: str, predicted: str, by: Sequence[str] = ()
) -> DataFrame:
    """Compute the error, explained and total sums of squares, ``mse`` and ``rmse`` per group.

    ``better_than_baseline`` is true if the error is strictly below that of predicting the mean.
    """
    return _sums_of_squares(df, actual, predicted, by).selectExpr(
        *map(quoted, by),
        "n_rows",
        "sse",
        "ess",
        "tss",
        *_error_metric_exprs("", "sse"),
        _BETTER_THAN_BASELINE_SQL,
    )


def baseline_comparison(
    df: DataFrame, actual: str, predicted: str, by: Sequence[str] = ()
) -> DataFrame:
    """Compare the model's error with the mean and exact median baselines for each group."""
    sums = _sums_of_squares(df, actual, predicted, by)
    medians = quantiles(df, [actual], {"median_value": 0.5}, by, infinite=True)
    medians = medians.drop("column_name", "n_values")
    stats = (
        join_aggregates(sums, medians, by)
        if by
        else sums.withColumn("median_value", medians.scalar())
    )
    # An infinite value makes the SSE about a finite median infinite, even though the SSE about the
    # mean is NaN.
    median_sse = """if(isnan(tss) AND abs(median_value) < double('Infinity'), double('Infinity'),
                       tss + coalesce(_n_actual * pow(mean_value - median_value, 2), 0))"""
    return stats.selectExpr(
        *map(quoted, by),
        "n_rows",
        "mean_value",
        "tss AS mean_sse",
        *_error_metric_exprs("mean_", "tss"),
        "median_value",
        f"{median_sse} AS median_sse",
        *_error_metric_exprs("median_", median_sse),
        "sqrt(try_divide(sse, n_rows)) AS model_rmse",
        _BETTER_THAN_BASELINE_SQL,
    )
