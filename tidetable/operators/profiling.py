"""Table-level data profiling. The number of scans is independent of the number of columns."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    desc,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    percentile_approx,
    xxhash64,
)
from pyspark.sql.types import BooleanType, NumericType, StructField

from tidetable.functions.missing import finite_sql, is_missing_sql
from tidetable.functions.numeric import count_rows, round_half_even
from tidetable.functions.quoting import quoted, text_sql
from tidetable.operators.columns import finite_values, require_columns
from tidetable.operators.quantiles import QUARTILES, quantiles
from tidetable.operators.summaries import pad_summary
from tidetable.scratch import materialize, pin_summary


def _is_zero_sql(field: StructField) -> str | None:
    """Return a SQL predicate for a numeric zero or boolean false, or None for other types."""
    if isinstance(field.dataType, BooleanType):
        return f"NOT {quoted(field.name)}"
    return (
        f"{quoted(field.name)} = 0" if isinstance(field.dataType, NumericType) else None
    )


def _column_counts(
    df: DataFrame, zeros: bool = False, weight: str | None = None
) -> DataFrame:
    def count_if_sql(condition: str | None) -> str:
        weight_sql = quoted(weight) if weight else "1"
        return (
            f"coalesce(sum(if({condition}, {weight_sql}, 0)), 0)" if condition else "0L"
        )

    stack_rows = [
        f"{text_sql(field.name)}, {column_no}, {text_sql(field.dataType.simpleString())}, "
        f"{count_if_sql('true')}, {count_if_sql(is_missing_sql(field))}, "
        f"{count_if_sql(_is_zero_sql(field) if zeros else None)}"
        for column_no, field in enumerate(df.schema, 1)
    ]
    aliases = "column_name, column_no, data_type, n_rows, n_missing, n_zeros"
    return df.selectExpr(
        f"stack({len(stack_rows)}, {', '.join(stack_rows)}) AS ({aliases})"
    )


def table_info(df: DataFrame, weight: str | None = None) -> DataFrame:
    """Return ``(column_name, column_no, data_type, n_rows, n_missing, n_present)`` per column.

    ``weight`` optionally names a column of frequency weights.
    """
    counts = _column_counts(df, weight=weight).drop("n_zeros")
    return counts.withColumn("n_present", expr("n_rows - n_missing"))


def nulls_by_column(df: DataFrame) -> DataFrame:
    """Return ``number_missing_rows`` and ``percent_rows_missing`` (0 to 1) for each column."""
    return _column_counts(df).selectExpr(
        "column_name",
        "n_missing AS number_missing_rows",
        "try_divide(n_missing, n_rows) AS percent_rows_missing",
    )


def nulls_by_row(df: DataFrame) -> DataFrame:
    """Count rows by their number of missing values.

    Returns ``(num_cols_missing, num_rows, pct_cols_missing)``; the last is a fraction from 0 to 1.
    """
    n_missing = expr(" + ".join(f"int{is_missing_sql(field)}" for field in df.schema))
    return df.groupBy(n_missing.alias("num_cols_missing")).agg(
        count_rows().alias("num_rows"),
        (n_missing / len(df.columns)).alias("pct_cols_missing"),
    )


def missing_patterns(df: DataFrame) -> DataFrame:
    """Return ``(missing_columns, n_rows)`` for each combination of missing columns."""
    names_sql = ", ".join(
        f"if({is_missing_sql(f)}, {text_sql(f.name)}, NULL)" for f in df.schema
    )
    pattern = expr(f"array_compact(array({names_sql})) AS missing_columns")
    return df.groupBy(pattern).agg(count_rows().alias("n_rows"))


def zero_null_profile(df: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return per-column zero and null counts and a one-row table overview, in a single scan.

    Percentages are rounded to one decimal, and columns are sorted by descending null count. The
    overview is ``(n_rows, n_columns, n_columns_with_nulls)``.
    """

    def percent_of_rows(count_sql: str) -> Column:
        return round_half_even(expr(f"try_divide(100 * ({count_sql}), n_rows)"), 1)

    counts = pin_summary(
        _column_counts(df, zeros=True).orderBy(desc("n_missing"), "column_no")
    )
    profile = counts.select(
        "column_name",
        expr("n_zeros AS zero_count"),
        expr("n_missing AS null_count"),
        percent_of_rows("n_missing").alias("null_percent"),
        expr("n_zeros + n_missing AS zero_null_count"),
        percent_of_rows("n_zeros + n_missing").alias("zero_null_percent"),
        "data_type",
    )
    overview = counts.selectExpr(
        "max(n_rows) AS n_rows",
        "count(*) AS n_columns",
        "count_if(n_missing > 0) AS n_columns_with_nulls",
    )
    return profile, overview


def numeric_profile(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return ``describe`` statistics, exact missing, distinct and zero counts, skew and kurtosis.

    ``skew`` and ``excess_kurtosis`` are population statistics, null for a constant column. The
    table is scanned once to compute value counts, and every statistic is derived from those.
    """
    require_columns(df, columns)
    stack_args = ", ".join(f"{text_sql(name)}, {finite_sql(name)}" for name in columns)
    stacked = df.selectExpr(f"stack({len(columns)}, {stack_args}) AS (column_name, x)")
    counts = materialize(
        stacked.groupBy(*stacked.columns).agg(count_rows().alias("n_rows"))
    )
    count_stats = counts.groupBy("column_name").agg(
        expr("sum(if(x IS NULL, n_rows, 0)) AS n_missing"),
        expr("count(x) AS n_distinct"),
        expr("sum(if(x = 0, n_rows, 0)) AS n_zeros"),
    )
    values = counts.filter("x IS NOT NULL")
    quartiles = quantiles(
        pivot_value_counts(values, columns), columns, QUARTILES, weight="_count"
    )
    stats = moments_from_counts(values).join(quartiles.drop("n_values"), "column_name")
    return pad_summary(count_stats.join(stats, "column_name", "left"), columns).select(
        "column_name",
        *("n_values", "n_missing", "n_distinct", "n_zeros"),
        *("mean_value", "std_value", "min_value", *QUARTILES, "max_value"),
        *("skew", "excess_kurtosis"),
    )


def pivot_value_counts(values: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Pivot each value ``x`` into its source column, with its frequency weight in ``_count``."""
    exprs = [
        f"if(column_name = {text_sql(name)}, x, NULL) AS {quoted(name)}"
        for name in columns
    ]
    return values.selectExpr("n_rows AS _count", *exprs)


def moments_from_counts(values: DataFrame) -> DataFrame:
    """Compute moments and range per ``column_name`` from finite ``x`` weighted by ``n_rows``."""
    means = values.groupBy("column_name").agg(
        expr("sum(n_rows * x) / sum(n_rows) AS mean_value")
    )
    m2, m3, m4 = (
        f"(sum(n_rows * pow(x - mean_value, {k})) / sum(n_rows))" for k in (2, 3, 4)
    )
    variance = f"if(min(x) < max(x), {m2}, 0)"
    agg_exprs = [
        "sum(n_rows) AS n_values",
        f"sqrt(try_divide({variance} * sum(n_rows), sum(n_rows) - 1)) AS std_value",
        "min(x) AS min_value",
        "max(x) AS max_value",
        f"try_divide({m3}, pow({variance}, 1.5)) AS skew",
        f"try_divide({m4}, pow({variance}, 2)) - 3 AS excess_kurtosis",
    ]
    with_means = values.join(broadcast(means), "column_name")
    return pin_summary(with_means.groupBy(*means.columns).agg(*map(expr, agg_exprs)))


def approx_profile(
    df: DataFrame,
    columns: Sequence[str],
    rank_error: float = 0.0005,
    sketch_bits: int = 15,
) -> DataFrame:
    """Profile numeric columns in a single scan, shuffling only sketches.

    Count, min and max are exact. Quartiles are accurate to within ``rank_error * n_values`` ranks.
    The distinct count has a standard error of about ``2 ** (-sketch_bits / 2)``, 0.6% by default.
    """
    # Adding 0.0 normalizes -0.0 to 0.0, so both hash to the same value.
    hll_sketch = hll_sketch_agg(xxhash64(col("_value") + 0.0), sketch_bits)
    quartiles = percentile_approx(
        "_value", list(QUARTILES.values()), round(1 / rank_error)
    )
    summary = (
        finite_values(df, columns)
        .groupBy("column_name")
        .agg(
            count_rows().alias("n_values"),
            F.min("_value").alias("min_value"),
            F.max("_value").alias("max_value"),
            hll_sketch_estimate(hll_sketch).alias("approx_distinct"),
            *[quartiles[i].alias(f"approx_{name}") for i, name in enumerate(QUARTILES)],
        )
    )
    return pad_summary(summary, columns)
