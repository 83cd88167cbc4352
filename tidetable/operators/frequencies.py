"""Frequency counts of values and rows.

Where supported, ``weight`` names a frequency weight column. Pre-aggregating facts by key and then
joining their attributes is much cheaper than joining every fact row.
"""

from __future__ import annotations

import sys
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_last, broadcast, desc, expr
from pyspark.sql.types import DecimalType, LongType, NumericType, StructField

from tidetable.functions.numeric import count_rows, round_half_even
from tidetable.functions.quoting import quoted, text_sql
from tidetable.operators.cleaning import drop_incomplete_rows
from tidetable.operators.columns import cast_columns, nan_to_null


def value_counts(df: DataFrame, column: str, keep_missing: bool = False) -> DataFrame:
    """Return each distinct value of ``column`` with its count ``n_rows``, most frequent first."""
    df = nan_to_null(df)
    filtered_df = df if keep_missing else df.filter(f"{quoted(column)} IS NOT NULL")
    counts_df = filtered_df.groupBy(quoted(column)).agg(count_rows().alias("n_rows"))
    return counts_df.orderBy(desc("n_rows"), asc_nulls_last(quoted(column)))


def value_counts_by_column(df: DataFrame, ignore: Sequence[str] = ()) -> DataFrame:
    """Return ``(column_name, number_value, text_value, n_rows)`` per column and distinct value.

    Numeric values go in ``number_value`` and all others in ``text_value``; missing values are
    excluded. Numbers that exceed double precision also have their exact value in ``text_value``.
    """

    def build_value_sql(field: StructField) -> str:
        column_sql = quoted(field.name)
        dtype = field.dataType
        if not isinstance(dtype, NumericType):
            return f"double(NULL), string({column_sql})"
        if isinstance(dtype, LongType):
            loses_precision = f"{column_sql} NOT BETWEEN {-(2**53)} AND {2**53}"
        else:
            loses_precision = (
                isinstance(dtype, DecimalType) and dtype.precision > sys.float_info.dig
            )
        return (
            f"double({column_sql}), if({loses_precision}, string({column_sql}), NULL)"
        )

    row_exprs = [
        f"{text_sql(f.name)}, {build_value_sql(f)}"
        for f in df.schema
        if f.name not in ignore
    ]
    group_keys = ["column_name", "number_value", "text_value"]
    return (
        nan_to_null(df)
        .selectExpr(
            f"stack({len(row_exprs)}, {', '.join(row_exprs)}) AS ({', '.join(group_keys)})"
        )
        .filter("number_value IS NOT NULL OR text_value IS NOT NULL")
        .groupBy(*group_keys)
        .agg(count_rows().alias("n_rows"))
    )


def row_counts(df: DataFrame, keep_incomplete: bool = False) -> DataFrame:
    """Count each distinct row in ``n_rows``, excluding rows with missing values by default."""
    cleaned_df = nan_to_null(df) if keep_incomplete else drop_incomplete_rows(df)
    return cleaned_df.groupBy(*map(quoted, df.columns)).agg(
        count_rows().alias("n_rows")
    )


def frequency_table(
    df: DataFrame, columns: Sequence[str], weight: str | None = None
) -> DataFrame:
    """Return each label's count and percentage as ``(column_name, label, n_rows, pct)``.

    ``pct`` is relative to the column's non-missing rows and is rounded to two decimal places.
    """
    counts_df = (
        cast_columns(nan_to_null(df), dict.fromkeys(columns, "string"))
        .unpivot(
            [weight] if weight else [],
            list(map(quoted, columns)),
            "column_name",
            "label",
        )
        .filter("label IS NOT NULL")
        .groupBy("column_name", "label")
        .agg(count_rows(weight).alias("n_rows"))
    )
    # Safe to broadcast: one row per column.
    totals_df = broadcast(
        counts_df.groupBy("column_name").agg(F.sum("n_rows").alias("_labelled"))
    )
    percent = round_half_even(expr("n_rows / _labelled * 100"), 2)
    return (
        counts_df.join(totals_df, "column_name")
        .withColumn("pct", percent)
        .drop("_labelled")
    )
