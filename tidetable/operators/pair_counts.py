"""Pairwise Pearson, Spearman and Kendall correlations from a single scan of the input."""

from __future__ import annotations

import math
from collections.abc import Sequence
from itertools import chain, combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, expr, spark_partition_id

from tidetable.functions.missing import finite_sql
from tidetable.functions.numeric import count_rows
from tidetable.functions.quoting import text_sql
from tidetable.operators.columns import union_tables
from tidetable.operators.rank_tests import with_pair_ranks
from tidetable.scratch import literal_table, materialize
from tidetable.session import add_package_to_worker_path, shuffle_partitions

PAIR_KEYS = ["column_a", "column_b"]

# Approximate upper bound on the number of distinct points compared within one task.
POINTS_PER_TASK = 1_000_000


class PairCounts:
    """Counts of distinct points for each pair of ``columns``, over rows where both are finite.

    ``points`` has the schema ``(column_a, column_b, _x, _y, n_rows)``. Each coefficient is returned
    as ``(column_a, column_b, n_rows, r)``; ``r`` is null if either column is constant on those rows.
    """

    def __init__(self, df: DataFrame, columns: Sequence[str]):
        self._pairs = list(combinations(columns, 2))
        row_exprs = [
            [*map(text_sql, pair), *map(finite_sql, pair)] for pair in self._pairs
        ]
        stack_args = ", ".join(chain.from_iterable(row_exprs))
        stacked_df = df.selectExpr(
            f"stack({len(row_exprs)}, {stack_args}) AS (column_a, column_b, _x, _y)"
        )
        self.points = materialize(
            stacked_df.dropna()
            .groupBy(*stacked_df.columns)
            .agg(count_rows().alias("n_rows"))
        )

    def pearson(self) -> DataFrame:
        """Compute the Pearson correlation."""
        return self._correlation(self.points, "_x", "_y")

    def spearman(self) -> DataFrame:
        """Compute the Spearman rank correlation, using average ranks for ties."""
        return self._correlation(
            with_pair_ranks(self.points, PAIR_KEYS, "n_rows"), "_x_rank", "_y_rank"
        )

    def kendall(self) -> DataFrame:
        """Compute Kendall's tau-b without materializing pairs of rows."""

        def count_tied_pairs(*axes: str) -> DataFrame:
            """Count the ordered pairs of rows tied on ``axes``, including self-pairs."""
            groups_df = self.points.groupBy(*PAIR_KEYS, *axes).agg(
                F.sum("n_rows").alias("n")
            )
            n_squared = "CAST(n AS decimal(19, 0)) * CAST(n AS decimal(18, 0))"
            return groups_df.selectExpr(
                *PAIR_KEYS, f"{n_squared} AS same{''.join(axes)}"
            )

        tie_count_dfs = [
            count_tied_pairs(),
            count_tied_pairs("_x"),
            count_tied_pairs("_y"),
            count_tied_pairs("_x", "_y"),
        ]
        # Pairs tied in neither column are concordant or discordant, so one count gives the other.
        numerator = "double(sum(same) - sum(same_x) - sum(same_y) + sum(same_x_y)) - 4 * sum(opposed)"
        denominator = (
            "sqrt(double(sum(same) - sum(same_x)) * double(sum(same) - sum(same_y)))"
        )
        counts_df = union_tables(
            [
                self.points[[*PAIR_KEYS, "n_rows"]],
                *tie_count_dfs,
                *_count_discordant_pairs(self.points),
            ]
        )
        return self._result(counts_df, f"try_divide({numerator}, {denominator})")

    def _correlation(self, points_df: DataFrame, x: str, y: str) -> DataFrame:
        # Safe to broadcast: one row per column pair.
        means_df = points_df.groupBy(*PAIR_KEYS).agg(
            *[
                expr(f"sum(n_rows * {axis}) / sum(n_rows) AS {axis}_mean")
                for axis in (x, y)
            ]
        )
        dx, dy = f"({x} - {x}_mean)", f"({y} - {y}_mean)"
        denominator = (
            f"sqrt(sum(n_rows * {dx} * {dx})) * sqrt(sum(n_rows * {dy} * {dy}))"
        )
        both_vary = f"min({x}) < max({x}) AND min({y}) < max({y})"
        r_sql = f"if({both_vary}, try_divide(sum(n_rows * {dx} * {dy}), {denominator}), NULL)"
        return self._result(points_df.join(broadcast(means_df), PAIR_KEYS), r_sql)

    def _result(self, rows: DataFrame, r_sql: str) -> DataFrame:
        coefficients_df = rows.groupBy(*PAIR_KEYS).agg(
            F.sum("n_rows").alias("n_rows"), expr(r_sql).alias("r")
        )
        all_pairs_df = literal_table(
            rows.sparkSession, self._pairs, "column_a string, column_b string"
        )
        return all_pairs_df.join(
            broadcast(coefficients_df), PAIR_KEYS, "left"
        ).selectExpr(
            *PAIR_KEYS,
            "coalesce(n_rows, 0) AS n_rows",
            "if(abs(r) > 1, signum(r), r) AS r",
        )


def _count_discordant_pairs(points_df: DataFrame) -> list[DataFrame]:
    """Return DataFrames of partial counts whose ``opposed`` values sum to the discordant pairs.

    Points are range-partitioned along each axis, and those sharing a partition are compared within
    its task. For all other pairs the partition IDs determine the order, so the grid of partitions
    is a smaller instance of the same problem.
    """
    partial_counts, n_points = [], points_df.count()
    while not partial_counts or n_points > POINTS_PER_TASK:
        num_tasks = max(
            shuffle_partitions(points_df.sparkSession), n_points // POINTS_PER_TASK
        )
        num_partitions = max(min(num_tasks, math.isqrt(n_points) // 2), 1)
        for axis, other_axis in (("_x", "_y"), ("_y", "_x")):
            partitioned_df = points_df.repartitionByRange(
                num_partitions, *PAIR_KEYS, axis, other_axis
            )
            points_df = materialize(
                partitioned_df.withColumn(f"{axis}_slice", spark_partition_id())
            )
        partial_counts.append(
            _count_inversions_by_group(points_df, ["_x_slice"], ["_x", "_y"], "_y")
        )
        partial_counts.append(
            _count_inversions_by_group(
                points_df, ["_y_slice"], ["_y", "_x"], "_x_slice"
            )
        )
        grid = points_df.groupBy(
            *PAIR_KEYS, expr("_x_slice AS _x"), expr("_y_slice AS _y")
        )
        points_df = grid.agg(F.sum("n_rows").alias("n_rows"))
        n_points = num_partitions**2
    return [
        *partial_counts,
        _count_inversions_by_group(points_df, [], ["_x", "_y"], "_y"),
    ]


def _count_inversions_by_group(
    points_df: DataFrame, by: Sequence[str], order_by: Sequence[str], value: str
) -> DataFrame:
    def count_group_inversions(group: pa.Table) -> pa.Table:
        group = group.sort_by([(name, "ascending") for name in order_by])
        inversions = _count_inversions(
            group[value].to_numpy(), group["n_rows"].to_numpy().astype(float)
        )
        return (
            group.select(PAIR_KEYS)
            .slice(0, 1)
            .append_column("opposed", pa.array([inversions]))
        )

    add_package_to_worker_path(points_df.sparkSession)
    schema = "column_a string, column_b string, opposed double"
    return points_df.groupBy(*PAIR_KEYS, *by).applyInArrow(
        count_group_inversions, schema
    )


def _count_inversions(values: np.ndarray, weights: np.ndarray) -> float:
    """Return the weighted count of inversions: pairs in which the earlier value is greater.

    Each pair is counted at the most significant bit where the ranks of its values differ.
    """
    ranks = np.unique(values, return_inverse=True)[1]
    total = 0.0
    for bit in reversed(range(int(ranks.max()).bit_length())):
        prefixes = ranks >> (bit + 1)
        is_bit_set = (ranks >> bit) & 1 == 1
        preceding_set_weight = np.cumsum(weights * is_bit_set) - weights * is_bit_set
        preceding_set_weight -= preceding_set_weight[
            np.searchsorted(prefixes, prefixes)
        ]
        total += float(weights[~is_bit_set] @ preceding_set_weight[~is_bit_set])
        sort_indices = np.argsort(ranks >> bit, kind="stable")
        ranks = ranks[sort_indices]
        weights = weights[sort_indices]
    return total
