"""Summary statistics of numeric columns for describe tables, box plots and bar plots.

Results have one row per group and ``column_name``, computed from each column's finite values.
Ungrouped results include a row for every column, even one that has no values.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    broadcast,
    col,
    collect_list,
    count,
    map_from_entries,
    sqrt,
    stddev_samp,
    struct,
)

from tidetable.functions.missing import finite_or_null
from tidetable.functions.numeric import total
from tidetable.functions.quoting import quoted, text_sql
from tidetable.operators.columns import finite_values
from tidetable.operators.joins import join_aggregates, lookup_join
from tidetable.operators.quantiles import QUARTILES, approx_quantiles, quantiles
from tidetable.scratch import literal_table, materialize, pin_summary

# The half-width of a 95% normal confidence interval, in standard errors.
Z_95 = 1.96

# Rounding error can give a constant column a nonzero standard deviation, so check min = max.
_MOMENT_AGGREGATES = (
    "avg(_value) AS mean_value",
    "if(count(*) > 1 AND min(_value) = max(_value), 0d, stddev_samp(_value)) AS std_value",
    "min(_value) AS min_value",
    "max(_value) AS max_value",
)
_DESCRIBE_COLUMNS = (
    "n_values",
    "mean_value",
    "std_value",
    "min_value",
    *QUARTILES,
    "max_value",
)
_OUTLIER_COUNT_SQL = (
    "count_if(_value < lower_bound OR _value > upper_bound) AS n_outliers"
)


def pad_summary(
    summary: DataFrame, columns: Sequence[str], by: Sequence[str] = ()
) -> DataFrame:
    """Add a row for each column missing from an ungrouped ``summary``: counts 0, the rest null."""
    if by:
        return summary
    names_df = literal_table(summary.sparkSession, zip(columns), "column_name string")
    count_cols = [name for name, dtype in summary.dtypes if dtype == "bigint"]
    return names_df.join(broadcast(summary), "column_name", "left").na.fill(
        0, count_cols
    )


def _iqr_bounds(multiplier: float) -> dict[str, Column]:
    margin = (col("q3") - col("q1")) * multiplier
    return {"upper_bound": col("q3") + margin, "lower_bound": col("q1") - margin}


def _aggregate_with_bounds(
    df: DataFrame,
    columns: Sequence[str],
    by: Sequence[str],
    bounds: DataFrame,
    *agg_exprs: str,
) -> DataFrame:
    """Join each group's values to ``bounds`` and aggregate; ``agg_exprs`` can use its columns."""
    bounds = materialize(bounds) if by else pin_summary(bounds)
    values = finite_values(df, columns, by)
    return (
        lookup_join(
            values,
            bounds,
            [*by, "column_name"],
            "inner",
            match_nulls=True,
            bounded=not by,
        )
        .groupBy(*map(quoted, bounds.columns))
        .agg(*map(F.expr, agg_exprs))
    )


def describe(
    df: DataFrame, columns: Sequence[str], by: Sequence[str] = (), **extra: str
) -> DataFrame:
    """Compute the count, mean, sample standard deviation, minimum, exact quartiles and maximum.

    Each keyword argument adds a column: a SQL aggregate over ``_value``, computed in the same scan.
    """
    group_cols = [*by, "column_name"]
    keys = list(map(quoted, group_cols))
    agg_exprs = [
        *_MOMENT_AGGREGATES,
        *[f"{aggregate} AS {name}" for name, aggregate in extra.items()],
    ]
    moments = finite_values(df, columns, by).groupBy(*keys).agg(*map(F.expr, agg_exprs))
    summary = join_aggregates(
        moments, quantiles(df, columns, QUARTILES, by), group_cols
    )
    return pad_summary(summary.select(*keys, *_DESCRIBE_COLUMNS, *extra), columns, by)


def box_summary(
    df: DataFrame,
    columns: Sequence[str],
    by: Sequence[str] = (),
    multiplier: float = 1.5,
) -> DataFrame:
    """Extend ``describe`` with whiskers (the extremes within the IQR bounds) and ``n_outliers``."""
    summary = _aggregate_with_bounds(
        df,
        columns,
        by,
        quantiles(df, columns, QUARTILES, by).withColumns(_iqr_bounds(multiplier)),
        *_MOMENT_AGGREGATES,
        "least(q1, min(_value) FILTER (WHERE _value >= lower_bound)) AS lower_whisker",
        "greatest(q3, max(_value) FILTER (WHERE _value <= upper_bound)) AS upper_whisker",
        _OUTLIER_COUNT_SQL,
    )
    stat_cols = [*_DESCRIBE_COLUMNS, "lower_whisker", "upper_whisker", "n_outliers"]
    return pad_summary(
        summary.select(*map(quoted, by), "column_name", *stat_cols), columns, by
    )


def outlier_bounds(
    df: DataFrame,
    columns: Sequence[str],
    by: Sequence[str] = (),
    multiplier: float = 1.5,
) -> DataFrame:
    """Compute exact ``q1`` and ``q3``, and outlier bounds ``multiplier`` IQRs beyond them."""
    quartiles = quantiles(df, columns, {"q1": 0.25, "q3": 0.75}, by).drop("n_values")
    return pad_summary(quartiles.withColumns(_iqr_bounds(multiplier)), columns, by)


def approx_outlier_counts(
    df: DataFrame,
    columns: Sequence[str],
    by: Sequence[str] = (),
    multiplier: float = 1.5,
) -> DataFrame:
    """Compute outlier bounds from approximate quartiles and the exact count of values outside them.

    Quantile sketches can differ between runs, so the bounds are materialized before counting.
    """
    quartiles = approx_quantiles(df, columns, {"q1": 0.25, "q3": 0.75}, by)
    bounds = quartiles.withColumns(_iqr_bounds(multiplier))
    return pad_summary(
        _aggregate_with_bounds(df, columns, by, bounds, _OUTLIER_COUNT_SQL), columns, by
    )


def letter_values(
    df: DataFrame, columns: Sequence[str], by: Sequence[str] = (), depth: int = 7
) -> DataFrame:
    """Compute the quantiles at ``2^-i`` and ``1 - 2^-i`` for each ``tail_level`` i.

    ``overall_mean`` is the column's mean over all groups, used as the plot's reference line.
    """
    levels = range(1, depth + 1)
    tail_probs = {f"lower{i}": 0.5**i for i in levels} | {
        f"upper{i}": 1 - 0.5**i for i in levels
    }
    stack_args = ", ".join(f"{i}, n_values, lower{i}, upper{i}" for i in levels)
    # One row per column, so it is small enough to broadcast.
    means = (
        finite_values(df, columns)
        .groupBy("column_name")
        .agg(avg("_value").alias("mean"))
    )
    return (
        quantiles(df, columns, tail_probs, by)
        .join(broadcast(means), "column_name")
        .selectExpr(
            *map(quoted, by),
            "column_name",
            f"stack({depth}, {stack_args}) AS (tail_level, n_values, lower_value, upper_value)",
            "mean AS overall_mean",
        )
    )


def rate_by_class(df: DataFrame, flag: str, by: Sequence[str]) -> DataFrame:
    """Return ``(*by, n_rows, rate, ci_lower, ci_upper)``: a 0/1 column's mean with a 95% CI."""
    value = finite_or_null(flag)
    rate = avg(value)
    margin = Z_95 * stddev_samp(value) / sqrt(count(value))
    return (
        df.na.drop(subset=list(map(quoted, by)))
        .groupBy(*map(quoted, by))
        .agg(
            count(value).alias("n_rows"),
            rate.alias("rate"),
            (rate - margin).alias("ci_lower"),
            (rate + margin).alias("ci_upper"),
        )
    )


def overview(df: DataFrame, time_col: str, measures: Sequence[str]) -> DataFrame:
    """Return one row: ``n_rows``, date range, and each measure's min, max, mean, median and sum."""
    # Scalar subquery returning a map from measure name to median.
    medians = (
        quantiles(df, measures, {"median": 0.5})
        .agg(map_from_entries(collect_list(struct("column_name", "median"))))
        .scalar()
    )
    agg_exprs = {
        "n_rows": count("*"),
        "first_date": F.min(time_col).cast("date"),
        "last_date": F.max(time_col).cast("date"),
    }
    for name in measures:
        value = finite_or_null(name)
        agg_exprs |= {
            f"{name}_min": F.min(value),
            f"{name}_max": F.max(value),
            f"{name}_mean": avg(value),
            f"{name}_median": medians[name],
            f"{name}_sum": total(value),
        }
    return df.agg(*[expr.alias(name) for name, expr in agg_exprs.items()])


def transpose_summary(
    summary: DataFrame,
    label: str,
    classes: Mapping[str, str],
    statistics: Mapping[str, str],
) -> DataFrame:
    """Transpose one row per class into one row per ``statistic``, with a double column per class.

    ``classes`` maps values of ``label`` to output columns, and ``statistics`` maps input columns
    to output row names. For a class missing from ``summary``, counts are 0 and the rest null.
    """
    count_cols = {name for name, dtype in summary.dtypes if dtype == "bigint"}

    def statistic_sql(column: str, class_value: str) -> str:
        value = f"max(double({quoted(column)})) FILTER (WHERE {quoted(label)} = {text_sql(class_value)})"
        return f"coalesce({value}, 0d)" if column in count_cols else value

    rows = [
        ", ".join(
            [
                text_sql(row_name),
                *[statistic_sql(column, class_value) for class_value in classes],
            ]
        )
        for column, row_name in statistics.items()
    ]
    output_cols = ", ".join(map(quoted, ["statistic", *classes.values()]))
    return summary.selectExpr(
        f"stack({len(rows)}, {', '.join(rows)}) AS ({output_cols})"
    )
