"""Drop sparse columns and rows, impute missing values and bin by quantile."""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, lit, when

from tidetable.functions.binning import cut
from tidetable.functions.missing import finite_or_null, is_present_sql
from tidetable.functions.quoting import quoted
from tidetable.operators.columns import nan_to_null, require_columns
from tidetable.operators.quantiles import collect_quantiles
from tidetable.scratch import literal_table


def drop_sparse_required(
    df: DataFrame,
    column_share: float = 0.5,
    row_share: float = 0.7,
    keys: Sequence[str] = (),
) -> DataFrame:
    """Keep the columns, then the rows, with at least the given fraction of non-missing values.

    Both thresholds are rounded to whole counts, half to even. ``keys`` are always kept and are
    excluded from the counts.
    """
    return _drop_sparse(df, column_share, row_share, keys, round)


def drop_sparse_allowed(
    df: DataFrame, column_share: float, row_share: float, keys: Sequence[str] = ()
) -> DataFrame:
    """Keep the columns, then the rows, with at most the given fraction of missing values.

    The thresholds are not rounded. ``keys`` are always kept and are excluded from the counts.
    """
    return _drop_sparse(df, 1 - column_share, 1 - row_share, keys, math.ceil)


def _drop_sparse(
    df: DataFrame,
    column_share: float,
    row_share: float,
    keys: Sequence[str],
    round_fn: Callable[[float], int],
) -> DataFrame:
    """Drop sparse columns, then sparse rows.

    The output schema depends on the data, so all columns are counted eagerly in a single pass.
    """
    value_fields = [
        field for field in require_columns(df, keys).schema if field.name not in keys
    ]
    count_exprs = [f"count_if{is_present_sql(field)}" for field in value_fields]
    n_rows, *present_counts = df.selectExpr("count(*)", *count_exprs).first()
    dense_fields = [
        field
        for field, n in zip(value_fields, present_counts)
        if n >= round_fn(column_share * n_rows)
    ]
    pruned_df = df.drop(
        *[field.name for field in value_fields if field not in dense_fields]
    )
    n_present_sql = " + ".join(
        ["0", *[f"double{is_present_sql(field)}" for field in dense_fields]]
    )
    min_present = round_fn(row_share * len(dense_fields))
    # Constraint propagation rewrites a deterministic filter for every subset of its derived
    # columns, which is prohibitively slow on wide tables. Referencing spark_partition_id() makes
    # this filter non-deterministic, so the optimizer skips it.
    return pruned_df.filter(
        f"{n_present_sql} >= {min_present} + 0 * spark_partition_id()"
    )


def drop_incomplete_rows(df: DataFrame, ignore: Sequence[str] = ()) -> DataFrame:
    """Drop rows with a missing value in any column not listed in ``ignore``."""
    conditions = [
        is_present_sql(field) for field in df.schema if field.name not in ignore
    ]
    return df.filter(" AND ".join(conditions) or "true")


def fill_with_zero(df: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Fill missing numbers with 0, strings with '0' and booleans with false; dates stay null."""
    fill_columns = [quoted(name) for name in df.columns if name not in keys]
    return (
        nan_to_null(df)
        .na.fill(0, fill_columns)
        .na.fill("0", fill_columns)
        .na.fill(False, fill_columns)
    )


def fill_with_medians(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Impute missing values with the exact median of each column's finite values, if it has any."""
    medians = collect_quantiles(df, columns, [0.5])
    return nan_to_null(df).withColumns(
        {
            name: coalesce(quoted(name), lit(median))
            for name, (median,) in medians.items()
        }
    )


@dataclass(frozen=True)
class QuantileBins:
    """Equal-frequency bins for a column. Tied values share a bin, so bin sizes may differ."""

    column: str
    labels: Sequence[str]
    edges: Sequence[float]

    @classmethod
    def fit(
        cls,
        df: DataFrame,
        column: str,
        labels: Sequence[str] = ("q1", "q2", "q3", "q4"),
    ) -> QuantileBins:
        """Compute bin edges from exact quantiles. A column with no finite values gets no edges."""
        probabilities = [i / len(labels) for i in range(len(labels) + 1)]
        return cls(
            column,
            labels,
            collect_quantiles(df, [column], probabilities).get(column, []),
        )

    def label(self) -> Column:
        """Return the label of the first bin whose upper edge is >= the value; null if not finite.

        The outer bins are unbounded, so values outside the fitted range also get a label.
        """
        if not self.edges:
            return lit(None).cast("string")
        binned = cut(self.column, [-math.inf, *self.edges[1:-1], math.inf], self.labels)
        return when(finite_or_null(self.column).isNotNull(), binned)

    def report(self, spark: SparkSession) -> DataFrame:
        """Return each bin's edges and whether they coincide because of heavy ties."""
        bins = zip(self.labels, self.edges, self.edges[1:])
        return literal_table(
            spark,
            [(label, lower, upper, lower == upper) for label, lower, upper in bins],
            "label string, lower_edge double, upper_edge double, edges_coincide boolean",
        )
