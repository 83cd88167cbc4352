"""Null and NaN handling.

Spark orders NaN above all other numbers, so it satisfies ``> 0``, is returned by ``max`` and
propagates through ``sum``. This library treats NaN as a missing value, like null.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import expr, when
from pyspark.sql.types import DoubleType, FloatType, StructField

from tidetable.functions.quoting import quoted


def can_hold_nan(field: StructField) -> bool:
    """Return whether the field has a floating-point type."""
    return isinstance(field.dataType, (DoubleType, FloatType))


def is_missing_sql(field: StructField) -> str:
    """Build a SQL predicate that is true where the field is null or NaN."""
    name = quoted(field.name)
    return (
        f"({name} IS NULL OR isnan({name}))"
        if can_hold_nan(field)
        else f"({name} IS NULL)"
    )


def is_present_sql(field: StructField) -> str:
    """Build a SQL predicate that is true where the field is neither null nor NaN."""
    name = quoted(field.name)
    return f"({f'nanvl({name}, NULL)' if can_hold_nan(field) else name} IS NOT NULL)"


def finite_sql(name: str) -> str:
    """Build SQL that casts the column to double and replaces NaN and infinity with null."""
    value = f"double({quoted(name)})"
    return f"if(abs({value}) < double('Infinity'), {value}, NULL)"


def finite_or_null(name: str) -> Column:
    """Cast the column to double, replacing NaN and infinity with null."""
    return expr(finite_sql(name))


def indicator(condition: Column) -> Column:
    """Return 1 where ``condition`` is true, and 0 where it is false or null."""
    return when(condition, 1).otherwise(0)
