"""Rounding, null-safe aggregates and strict numeric parsing."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, expr, lit, rint, trim, when

from tidetable.functions.quoting import as_column

# Integers that are guaranteed to fit in 64 bits, and decimals with an optional exponent.
INTEGER_PATTERN = r"\A[+-]?[0-9]{1,18}\z"
DECIMAL_PATTERN = r"\A[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)?\z"


def round_half_even(value: Column | str, digits: int = 0) -> Column:
    """Round half to even as NumPy does: scale, round and unscale in double precision."""
    scale = 10.0**digits
    return rint(as_column(value) * scale) / scale


def total(value: Column | str) -> Column:
    """Sum the values, returning 0 instead of null for empty or all-null input."""
    return coalesce(F.sum(as_column(value)), lit(0))


def count_rows(weight_col: str | None = None) -> Column:
    """Count rows, weighted by ``weight_col`` if given."""
    return total(weight_col) if weight_col else expr("count(*)")


def parse_double(text: Column | str) -> Column:
    """Parse a decimal string as a double, returning null for any other input.

    A plain cast would also accept ``NaN``, ``inf`` and literals such as ``0x1p4``.
    """
    text = trim(as_column(text))
    return when(text.rlike(DECIMAL_PATTERN), text.try_cast("double"))
