"""Contingency tables and the chi-square test of independence."""

from __future__ import annotations

import math
from collections.abc import Sequence
from functools import cached_property

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    expr,
    grouping,
    isnotnull,
    lit,
    pmod,
    struct,
    when,
    xxhash64,
)

from tidetable.functions.numeric import count_rows
from tidetable.functions.probability import chi2_upper_tail
from tidetable.functions.quoting import quoted
from tidetable.operators.columns import nan_to_null, union_tables
from tidetable.operators.joins import join_aggregates, with_group_total
from tidetable.scratch import literal_table, materialize
from tidetable.session import shuffle_partitions

# Counts are cast to decimal so that their products are exact.
_COUNT_TYPE = "decimal(18, 0)"


class Crosstab:
    """Contingency table of two categorical columns, computed for each group in ``by``.

    Rows missing either label are excluded. ``weight`` names an optional frequency weight column.
    """

    def __init__(
        self,
        df: DataFrame,
        row: str,
        column: str,
        by: Sequence[str] = (),
        weight: str | None = None,
    ):
        self.row = row
        self.column = column
        self.by = list(by)
        self.occupied = (
            nan_to_null(df)
            .filter(col(row).isNotNull() & col(column).isNotNull())
            .groupBy(*by, row, column)
            .agg(count_rows(weight).alias("observed"))
        )

    @cached_property
    def _counts(self) -> DataFrame:
        """Non-empty cell counts, materialized because the marginal totals take several passes."""
        return materialize(self.occupied)

    def _margin(self, label_column: str, total_column: str) -> DataFrame:
        return self._counts.groupBy(*self.by, label_column).agg(
            F.sum("observed").alias(total_column)
        )

    def _all_cells(
        self, row_margin_df: DataFrame, column_margin_df: DataFrame
    ) -> DataFrame:
        """Return every cell, including empty ones, with its count and both margins' columns.

        This is a tiled cross join: each label is hashed to a bucket and replicated only to that
        bucket's tiles. Neither margin has to fit in one task, and cells are spread about evenly.
        """
        num_partitions = shuffle_partitions(row_margin_df.sparkSession)
        num_buckets = 2 * math.isqrt(num_partitions)
        all_buckets = expr(f"explode(sequence(0L, {num_buckets - 1}L))")

        def partition_by_tile(
            margin_df: DataFrame, label: str, hash_axis: str, replica_axis: str
        ) -> DataFrame:
            bucket = pmod(xxhash64(label), lit(num_buckets))
            # Set the partition count explicitly, or Spark would derive it from the small input.
            return (
                margin_df.select(
                    "*", bucket.alias(hash_axis), all_buckets.alias(replica_axis)
                )
                .select(
                    *margin_df.columns,
                    struct(*self.by, "_down", "_across").alias("_tile"),
                )
                .repartition(num_partitions, "_tile")
            )

        grid_df = partition_by_tile(row_margin_df, self.row, "_down", "_across").join(
            partition_by_tile(column_margin_df, self.column, "_across", "_down").drop(
                *self.by
            ),
            "_tile",
        )
        cells_df = join_aggregates(
            grid_df.drop("_tile"), self._counts, [*self.by, self.row, self.column]
        )
        return cells_df.na.fill(0, ["observed"])

    def cells(self) -> DataFrame:
        """Return ``(*by, row, column, observed)`` for every combination of observed labels."""
        return self._all_cells(
            self._counts.select(*self.by, self.row).distinct(),
            self._counts.select(*self.by, self.column).distinct(),
        ).select(*self.by, self.row, self.column, "observed")

    def expected(self) -> DataFrame:
        """Return ``cells`` with ``expected`` counts under independence and both marginal totals."""
        row_totals_df = with_group_total(
            self._margin(self.row, "row_total"), "row_total", "_all", self.by
        )
        return self._all_cells(
            row_totals_df, self._margin(self.column, "column_total")
        ).select(
            *self.by,
            self.row,
            self.column,
            "observed",
            expr("double(row_total) * column_total / _all AS expected"),
            "row_total",
            "column_total",
        )

    def with_margins(self, total_label: str = "All") -> DataFrame:
        """Return ``cells`` with string labels, plus row, column and grand totals.

        Totals are labelled ``total_label``. The ``all_rows`` and ``all_columns`` flags distinguish
        them from an actual label with the same name.
        """
        row, column = self.row, self.column
        grouping_sets = [
            [*self.by, *labels] for labels in ([row, column], [row], [column], [])
        ]
        cells_df = self.cells()
        if not self.by:
            # Add an unlabelled zero-count cell so that empty input still gets a grand total.
            placeholder_df = literal_table(
                cells_df.sparkSession, [(0,)], "observed bigint"
            )
            cells_df = union_tables([cells_df, placeholder_df])
        totals_df = cells_df.groupingSets(grouping_sets, *self.by, row, column).agg(
            (grouping(row) == 1).alias("all_rows"),
            (grouping(column) == 1).alias("all_columns"),
            F.sum("observed").alias("observed"),
        )
        is_not_placeholder = (
            isnotnull(row) | isnotnull(column) | expr("all_rows AND all_columns")
        )
        return totals_df.filter(is_not_placeholder).withColumns(
            {
                label: when(col(is_total), total_label).otherwise(
                    col(label).cast("string")
                )
                for label, is_total in ((row, "all_rows"), (column, "all_columns"))
            }
        )

    def wide(self, labels: Sequence) -> DataFrame:
        """Pivot to one row per row label, with a count column for each of ``labels``."""
        pivoted = self.occupied.groupBy(*self.by, self.row).pivot(
            self.column, list(labels)
        )
        counts_df = pivoted.sum("observed")
        return counts_df.na.fill(
            0, [quoted(name) for name in counts_df.columns[len(self.by) + 1 :]]
        )

    def chi2_test(self) -> DataFrame:
        """Return ``(*by, n_rows, chi2, dof, p_value)``, with Yates' correction when ``dof`` is 1.

        An empty cell contributes its expected count, and expected counts sum to ``n_rows``, so only
        non-empty cells are scanned. Differences use exact integer arithmetic, which keeps the
        statistic accurate at any scale. A task holds at most one row or column of counts.
        """

        def marginal_total(label: str) -> Column:
            return (
                F.sum("observed")
                .over(Window.partitionBy(*self.by, label))
                .cast(_COUNT_TYPE)
            )

        totals_df = self.occupied.groupBy(*self.by).agg(
            F.sum("observed").cast(_COUNT_TYPE).alias("_all")
        )
        cells_df = self.occupied.select(
            *self.by,
            "observed",
            marginal_total(self.row).alias("_row"),
            marginal_total(self.column).alias("_column"),
        )
        if self.by:
            cells_df = join_aggregates(cells_df, totals_df, self.by)
        else:
            cells_df = cells_df.withColumn("_all", totals_df.scalar())
        scaled_residual = (
            f"double(CAST(observed AS {_COUNT_TYPE}) * _all - _row * _column)"
        )
        non_empty_term = f"sum(pow({scaled_residual}, 2) / double(_row * _column))"
        empty_term = "double(max(_all) * max(_all) - sum(_row * _column))"
        # Cell proportions sum to 1 within each row, so their total is the number of row labels.
        summary_df = (
            cells_df.filter("observed > 0")
            .groupBy(*self.by)
            .agg(
                expr("sum(observed) AS n_rows"),
                expr("rint(sum(observed / double(_row))) AS _rows"),
                expr("rint(sum(observed / double(_column))) AS _columns"),
                expr(f"({non_empty_term} + {empty_term}) / sum(observed) AS _chi2"),
                expr(f"max(abs({scaled_residual})) / sum(observed) AS _distance"),
            )
        )
        # In a 2 x 2 table, |observed - expected| is the same for all four cells.
        statistic_sql = """CASE WHEN dof > 1 THEN _chi2
                            WHEN _distance > 0.5 THEN _chi2 * pow(1 - 0.5d / _distance, 2)
                            ELSE 0d END"""
        result_df = (
            summary_df.filter("n_rows > 0")
            .selectExpr("*", "int((_rows - 1) * (_columns - 1)) AS dof")
            .select(*self.by, "n_rows", expr(f"{statistic_sql} AS chi2"), "dof")
        )
        p_value = chi2_upper_tail(col("chi2"), col("dof"))
        return result_df.withColumn(
            "p_value", when(col("dof") == 0, 1.0).otherwise(p_value)
        )
