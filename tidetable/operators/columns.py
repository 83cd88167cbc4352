"""Helpers for selecting, validating and reshaping columns."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.types import NumericType, StringType, StructType

from tidetable.functions.missing import can_hold_nan, finite_sql
from tidetable.functions.quoting import quoted


def require_columns(
    df: DataFrame, columns: Iterable[str], table_name: str = "The table"
) -> DataFrame:
    """Return ``df`` unchanged, or raise ``ValueError`` listing all missing required columns."""
    existing_columns = set(df.columns)
    missing_columns = [name for name in columns if name not in existing_columns]
    if missing_columns:
        raise ValueError(
            f"{table_name} lacks the columns {missing_columns}; it has {df.columns}."
        )
    return df


def select_columns(df: DataFrame, columns: Iterable[str]) -> DataFrame:
    """Select columns by their literal names, in the given order."""
    return df.selectExpr(*map(quoted, columns))


def drop_columns(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Drop columns. Unlike ``DataFrame.drop``, raise an error if a column does not exist."""
    return require_columns(df, columns).drop(*columns)


def replace_columns(df: DataFrame, expressions: Mapping[str, str]) -> DataFrame:
    """Replace each named column with a SQL expression, preserving column order."""
    require_columns(df, expressions)
    return df.selectExpr(
        *[
            (
                f"{expressions[name]} AS {quoted(name)}"
                if name in expressions
                else quoted(name)
            )
            for name in df.columns
        ]
    )


def cast_columns(df: DataFrame, types: Mapping[str, str]) -> DataFrame:
    """Cast columns. Integer casts truncate toward zero; values that cannot be cast become null."""
    return replace_columns(
        df,
        {name: f"try_cast({quoted(name)} AS {dtype})" for name, dtype in types.items()},
    )


def nan_to_null(df: DataFrame, columns: Iterable[str] | None = None) -> DataFrame:
    """Replace NaN with null in the given columns (all columns by default)."""
    float_fields = filter(
        can_hold_nan, df.schema if columns is None else [df.schema[c] for c in columns]
    )
    return replace_columns(
        df,
        {
            f.name: f"nanvl({quoted(f.name)}, {f.dataType.simpleString()}(NULL))"
            for f in float_fields
        },
    )


def non_finite_to_null(df: DataFrame, columns: Iterable[str]) -> DataFrame:
    """Cast the given columns to double, replacing NaN and infinite values with null."""
    return replace_columns(df, {name: finite_sql(name) for name in columns})


def pad_to_schema(df: DataFrame, schema: StructType) -> DataFrame:
    """Select exactly the columns in ``schema``, filling any missing from ``df`` with nulls."""
    existing_columns = set(df.columns)
    return df.selectExpr(
        *[
            (
                quoted(field.name)
                if field.name in existing_columns
                else f"CAST(NULL AS {field.dataType.simpleString()}) AS {quoted(field.name)}"
            )
            for field in schema
        ]
    )


def text_columns(df: DataFrame) -> list[str]:
    """Return the names of the string columns."""
    return [field.name for field in df.schema if isinstance(field.dataType, StringType)]


def numeric_columns(df: DataFrame) -> list[str]:
    """Return the names of the numeric columns, which excludes dates and booleans."""
    return [
        field.name for field in df.schema if isinstance(field.dataType, NumericType)
    ]


def split_by_type(
    df: DataFrame, keys: Sequence[str] = ()
) -> tuple[DataFrame, DataFrame]:
    """Split ``df`` into its string and non-string columns, including ``keys`` in both results."""
    string_columns = [name for name in text_columns(df) if name not in keys]
    other_columns = [
        name for name in df.columns if name not in keys and name not in string_columns
    ]
    return select_columns(df, [*keys, *string_columns]), select_columns(
        df, [*keys, *other_columns]
    )


def union_tables(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by name, keeping duplicates and filling missing columns with nulls."""
    dfs = list(dfs)
    if not dfs:
        raise ValueError("There must be at least one table to stack.")
    if len(dfs) == 1:
        return dfs[0]
    # Union as a balanced tree to avoid quadratic plan analysis time with many inputs.
    midpoint = len(dfs) // 2
    return union_tables(dfs[:midpoint]).unionByName(
        union_tables(dfs[midpoint:]), allowMissingColumns=True
    )


def stacked_values(
    df: DataFrame, columns: Sequence[str], keep: Sequence[str] = ()
) -> DataFrame:
    """Unpivot ``columns`` to ``(*keep, column_name, _value)`` rows, dropping null and NaN values.

    The long format lets one aggregation cover any number of columns in a single scan.
    """
    require_columns(df, [*keep, *columns])
    double_df = replace_columns(
        df, {name: f"double({quoted(name)})" for name in columns}
    )
    return double_df.unpivot(
        [quoted(name) for name in keep],
        [quoted(name) for name in columns],
        "column_name",
        "_value",
    ).filter("_value <= double('Infinity')")


def finite_values(
    df: DataFrame, columns: Sequence[str], keep: Sequence[str] = ()
) -> DataFrame:
    """Return ``stacked_values`` with infinite values filtered out."""
    return stacked_values(df, columns, keep).filter("abs(_value) < double('Infinity')")
