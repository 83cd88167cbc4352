"""Quoting and escaping of identifiers and literals for SQL expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import col


def quoted(name: str) -> str:
    """Quote ``name`` as a SQL identifier so that dots and spaces are not parsed as syntax."""
    return "`" + name.replace("`", "``") + "`"


def as_column(column: Column | str) -> Column:
    """Convert an exact column name to a ``Column``, or return an existing ``Column`` unchanged."""
    return col(quoted(column)) if isinstance(column, str) else column


def text_sql(text: str) -> str:
    """Escape ``text`` as a SQL string literal."""
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def double_sql(value: float) -> str:
    """Format ``value`` as a SQL double without losing precision."""
    return f"double('{float(value)!r}')"


def literal_sql(value: str | float | None) -> str:
    """Format a string, float, integer or ``None`` as a SQL literal."""
    if isinstance(value, str):
        return text_sql(value)
    if isinstance(value, float):
        return double_sql(value)
    return "NULL" if value is None else str(value)
