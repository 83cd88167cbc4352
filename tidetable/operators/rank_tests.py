"""Spearman's rank correlation and the Mann-Whitney U test, for any number of groups at once.

Both aggregate to value counts before ranking, so heavy ties reduce work instead of causing skew.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, sqrt, try_divide, when

from tidetable.functions.missing import finite_or_null
from tidetable.functions.numeric import count_rows
from tidetable.functions.probability import normal_two_sided_p_value, normal_upper_tail
from tidetable.operators.correlation import correlation_p_value
from tidetable.operators.joins import lookup_join
from tidetable.operators.ranks import rank_value_counts, with_exclusive_cumsum
from tidetable.scratch import materialize


def with_pair_ranks(
    pairs: DataFrame, by: Sequence[str], weight: str | None = None
) -> DataFrame:
    """Add average ranks ``_x_rank`` and ``_y_rank``, using ``weight`` as a frequency weight."""
    counts = (
        pairs.unpivot(
            [*by, weight] if weight else list(by), ["_x", "_y"], "_axis", "_value"
        )
        .groupBy(*by, "_axis", "_value")
        .agg(count_rows(weight).alias("_ties"))
    )
    ranks = materialize(rank_value_counts(counts, "_value", "_ties", [*by, "_axis"]))
    ranked = pairs
    for axis in ("_x", "_y"):
        axis_ranks = ranks.filter(col("_axis") == axis).select(
            *by, col("_value").alias(axis), col("rank").alias(f"{axis}_rank")
        )
        ranked = lookup_join(
            ranked,
            axis_ranks,
            [*by, axis],
            "inner",
            match_nulls=True,
            key_source=pairs,
            packed=True,
        )
    return ranked


def spearman_test(df: DataFrame, x: str, y: str, by: Sequence[str] = ()) -> DataFrame:
    """Return ``(*by, n_pairs, rho, p_value)`` over the rows where ``x`` and ``y`` are both finite.

    Tied values get their average rank. ``rho`` and its two-sided p-value are null with fewer than
    three pairs or a constant column.
    """
    pairs = df.select(
        *by, finite_or_null(x).alias("_x"), finite_or_null(y).alias("_y")
    ).filter("_x IS NOT NULL AND _y IS NOT NULL")
    # Detect perfect correlation directly from the ranks, which have no rounding error.
    rho_sql = """CASE
        WHEN count(*) < 3 OR min(_x) = max(_x) OR min(_y) = max(_y) THEN NULL
        WHEN bool_and(_x_rank = _y_rank) THEN 1d
        WHEN min(_x_rank + _y_rank) = max(_x_rank + _y_rank) THEN -1d
        ELSE greatest(-1d, least(1d,
            covar_pop(_x_rank, _y_rank) / (stddev_pop(_x_rank) * stddev_pop(_y_rank))))
        END"""
    return (
        with_pair_ranks(pairs, by)
        .groupBy(*by)
        .agg(count_rows().alias("n_pairs"), expr(rho_sql).alias("rho"))
        .withColumn("p_value", correlation_p_value(col("rho"), col("n_pairs")))
    )


def mann_whitney_test(
    df: DataFrame, value: str, flag: str, by: Sequence[str] = ()
) -> DataFrame:
    """Run a Mann-Whitney U test on finite values, comparing ``flag`` 0 (false) with 1 (true).

    Returns ``(*by, n0, n1, u, p_two_sided, p_less, p_greater)``. ``u`` counts the pairs in which
    the group 0 value is greater, with ties counting as half. ``p_greater`` tests whether group 0 is
    stochastically greater. The p-values use the normal approximation with tie and continuity
    corrections, and are null if all values are equal. If either group is empty, ``u`` and the
    p-values are null.
    """
    counts = (
        df.select(
            *by,
            finite_or_null(value).alias("_value"),
            col(flag).cast("double").alias("_flag"),
        )
        .groupBy(*by, "_value")
        .agg(
            expr("count_if(_flag = 0) AS _zeros"), expr("count_if(_flag = 1) AS _ones")
        )
        .filter("_value IS NOT NULL AND _zeros + _ones > 0")
    )
    summary = (
        with_exclusive_cumsum(counts, "_ones", ["_value"], by, "_ones_below")
        .groupBy(*by)
        .agg(
            count_rows("_zeros").alias("n0"),
            count_rows("_ones").alias("n1"),
            expr("sum(_zeros * (_ones_below + _ones / 2)) AS u"),
            expr("sum(pow(_zeros + _ones, 3) - (_zeros + _ones)) AS _ties"),
            expr("count(*) AS _distinct"),
        )
    )
    n0 = col("n0").cast("double")
    n1 = col("n1").cast("double")
    n = n0 + n1
    has_both_groups = n0 * n1 > 0
    variance = n0 * n1 / 12 * (n + 1 - col("_ties") / (n * (n - 1)))
    stats = summary.withColumns(
        {
            "u": when(has_both_groups, col("u")),
            "_excess": col("u") - n0 * n1 / 2,
            "_spread": when(has_both_groups & (col("_distinct") > 1), sqrt(variance)),
        }
    )
    u_centered = col("_excess")
    u_std = col("_spread")
    return stats.select(
        *by,
        "n0",
        "n1",
        "u",
        normal_two_sided_p_value(try_divide(F.abs(u_centered) - 0.5, u_std)).alias(
            "p_two_sided"
        ),
        normal_upper_tail(try_divide(-u_centered - 0.5, u_std)).alias("p_less"),
        normal_upper_tail(try_divide(u_centered - 0.5, u_std)).alias("p_greater"),
    )
