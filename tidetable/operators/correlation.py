"""Pearson correlations and significance tests."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import combinations_with_replacement

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, concat, lit, when

from tidetable.functions.probability import f_test_p_value
from tidetable.functions.quoting import quoted, text_sql
from tidetable.operators.columns import non_finite_to_null

# Correlations within this tolerance of 1 or -1 are treated as perfect, to absorb rounding error.
PERFECT_CORRELATION_TOLERANCE = 1e-14

# A significant correlation is labelled "weak" below this magnitude and "stronger" above it.
STRONG_CORRELATION_THRESHOLD = 0.6


def _pair_aggregates_sql(x: str, y: str) -> str:
    """Build SQL aggregates for the count and correlation of rows where both values are non-null."""
    x_sql = f"if({quoted(y)} IS NULL, NULL, {quoted(x)})"
    y_sql = f"if({quoted(x)} IS NULL, NULL, {quoted(y)})"
    # Rounding error can give a constant column a tiny variance, so compare min and max instead.
    both_vary = f"min({x_sql}) < max({x_sql}) AND min({y_sql}) < max({y_sql})"
    r = f"try_divide(covar_pop({x_sql}, {y_sql}), stddev_pop({x_sql}) * stddev_pop({y_sql}))"
    return f"count({x_sql}), if({both_vary}, if(abs({r}) > 1 - {PERFECT_CORRELATION_TOLERANCE}, signum({r}), {r}), NULL)"


def correlations(df: DataFrame, pairs: Sequence[tuple[str, str]]) -> DataFrame:
    """Compute ``(column_a, column_b, n_pairs, r)`` for each column pair in a single scan.

    Each pair uses the rows where both values are finite. ``r`` is null if either is constant.
    """
    row_exprs = [
        f"{text_sql(x)}, {text_sql(y)}, {_pair_aggregates_sql(x, y)}" for x, y in pairs
    ]
    return non_finite_to_null(df, {name for pair in pairs for name in pair}).selectExpr(
        f"stack({len(row_exprs)}, {', '.join(row_exprs)}) AS (column_a, column_b, n_pairs, r)"
    )


def correlation_matrix(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute ``correlations`` for every ordered pair of ``columns``, including the diagonal."""
    upper_triangle_df = correlations(
        df, list(combinations_with_replacement(columns, 2))
    )
    symmetric_pairs_sql = """inline(array_distinct(array(
        struct(column_a, column_b), struct(column_b AS column_a, column_a AS column_b))))"""
    return upper_triangle_df.selectExpr(symmetric_pairs_sql, "n_pairs", "r")


def correlation_p_value(r: Column, n_pairs: Column) -> Column:
    """Return the two-sided p-value of ``r`` (t-test with ``n_pairs - 2`` degrees of freedom)."""
    return f_test_p_value(r * r, 1, n_pairs - 2)


def pearson_test(
    df: DataFrame, x_columns: Sequence[str], y: str, alpha: float = 0.05
) -> DataFrame:
    """Test each of ``x_columns`` for a linear relationship with ``y``.

    Returns ``(x_column, n_pairs, r, p_value, reject_null, strength)``. ``r`` is null with fewer
    than three pairs. ``strength`` labels the sign and magnitude of a significant ``r``, and is
    null if the magnitude is exactly 0, 1 or ``STRONG_CORRELATION_THRESHOLD``.
    """
    r, abs_r = col("r"), F.abs("r")
    magnitude_label = when(
        (abs_r > 0) & (abs_r < STRONG_CORRELATION_THRESHOLD), "weak "
    ).when((abs_r > STRONG_CORRELATION_THRESHOLD) & (abs_r < 1), "stronger ")
    strength = concat(magnitude_label, when(r > 0, "positive").otherwise("negative"))
    return (
        correlations(df, [(x, y) for x in x_columns])
        .selectExpr("column_a AS x_column", "n_pairs", "if(n_pairs >= 3, r, NULL) AS r")
        .withColumn("p_value", correlation_p_value(r, col("n_pairs")))
        .withColumn("reject_null", coalesce(col("p_value") < alpha, lit(False)))
        .withColumn("strength", when(col("reject_null"), strength))
    )
