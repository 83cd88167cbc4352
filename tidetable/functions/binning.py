"""Column expressions for binning numeric values and mapping codes to labels."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from itertools import pairwise

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, expr, lit, when

from tidetable.functions.quoting import as_column, double_sql, literal_sql, quoted


def map_codes(code: Column | str, labels: Mapping, default=None) -> Column:
    """Map each code to its label, using ``default`` for null and unmapped codes."""
    code = as_column(code)
    cases = [when(code == key, label) for key, label in labels.items()]
    return coalesce(*cases, lit(default))


def cut(col_name: str, edges: Sequence[float], labels: Sequence[str | float]) -> Column:
    """Return the bin label for each value, or null if the value is out of range.

    Bins are right-closed, ``(lower, upper]``, so a bin with equal edges is always empty.
    """
    if len(labels) != len(edges) - 1:
        raise ValueError(
            f"{len(edges)} edges need {len(edges) - 1} labels, not {len(labels)}."
        )
    if any(lower > upper for lower, upper in pairwise(edges)):
        raise ValueError(f"Edges must not decrease: {list(edges)}")
    cases = " ".join(
        f"WHEN {quoted(col_name)} <= {double_sql(edge)} THEN {literal_sql(label)}"
        for edge, label in zip(edges, [None, *labels])
    )
    return expr(f"CASE {cases} END")


def equal_width_edges(low: float, high: float, num_bins: int) -> list[float]:
    """Return the edges of ``num_bins`` equal-width bins from ``low`` to ``high``.

    If the bounds are equal, the range is widened by 0.5 on each side.
    """
    if num_bins < 1:
        raise ValueError("There must be at least one bin.")
    if low == high:
        low, high = low - 0.5, high + 0.5
    width = (high - low) / num_bins
    return [low + i * width for i in range(num_bins)] + [high]


def histogram_bin_index(col_name: str, edges: Sequence[float]) -> Column:
    """Return the 1-based histogram bin index for each value, or null if it is out of range.

    Bins are left-closed, ``[lower, upper)``, except the last, which includes both edges. Comparing
    against the edges, rather than dividing by the bin width, keeps boundary values in the right bin.
    """
    value = quoted(col_name)
    cases = " ".join(
        f"WHEN {value} < {double_sql(edge)} THEN {index or 'NULL'}"
        for index, edge in enumerate(edges[:-1])
    )
    return expr(
        f"CASE {cases} WHEN {value} <= {double_sql(edges[-1])} THEN {len(edges) - 1} END"
    )
