"""One- and two-dimensional binned counts for histograms and joint plots.

Each takes two scans, one for the ranges and one for the counts, and shuffles only the counts.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import combinations_with_replacement, pairwise

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col, expr

from tidetable.functions.binning import histogram_bin_index, equal_width_edges
from tidetable.functions.missing import finite_or_null, finite_sql
from tidetable.functions.numeric import count_rows
from tidetable.functions.quoting import quoted, text_sql
from tidetable.scratch import literal_table

Ranges = dict[str, tuple[float, float]]


def column_ranges(df: DataFrame, columns: Sequence[str]) -> Ranges:
    """Return the min and max finite value of each column, omitting columns that have none."""
    min_max_exprs = [
        f"array(min({finite_sql(name)}), max({finite_sql(name)}))" for name in columns
    ]
    ranges = zip(columns, df.selectExpr(*min_max_exprs).first())
    return {name: (low, high) for name, (low, high) in ranges if low is not None}


def _assign_bins(
    df: DataFrame,
    columns: Sequence[str],
    bins: int,
    keep: Sequence[str],
    ranges: Ranges,
) -> tuple[DataFrame, dict[str, list[float]]]:
    """Return the ``keep`` columns with a bin index ``_bin<i>`` per column, and the bin edges."""
    edges = {
        name: equal_width_edges(low, high, bins) for name, (low, high) in ranges.items()
    }
    bin_columns = [
        (
            histogram_bin_index(name, edges[name])
            if name in edges
            else expr("int(NULL)")
        ).alias(f"_bin{i}")
        for i, name in enumerate(columns)
    ]
    return df.select(*keep, *bin_columns), edges


def histogram(
    df: DataFrame,
    columns: Sequence[str],
    bins: int = 10,
    weight: str | None = None,
    ranges: Ranges | None = None,
) -> DataFrame:
    """Return ``(column_name, bin_no, lower_edge, upper_edge, n_values)``, including empty bins.

    Equal-width bins span each column's finite values; a column with none produces no rows.
    ``weight`` names an optional frequency weight column. Pass precomputed ``ranges`` to skip a scan.
    """
    weight_columns = [weight] if weight else []
    ranges = column_ranges(df, columns) if ranges is None else ranges
    binned_df, edges = _assign_bins(df, columns, bins, weight_columns, ranges)
    stack_args = ", ".join(
        f"{text_sql(name)}, _bin{i}" for i, name in enumerate(columns)
    )
    counts_df = (
        binned_df.selectExpr(
            *weight_columns,
            f"stack({len(columns)}, {stack_args}) AS (column_name, bin_no)",
        )
        .groupBy("column_name", "bin_no")
        .agg(count_rows(weight).alias("n_values"))
    )
    all_bins_df = literal_table(
        df.sparkSession,
        [
            (name, bin_no, lower, upper)
            for name in edges
            for bin_no, (lower, upper) in enumerate(pairwise(edges[name]), 1)
        ],
        "column_name string, bin_no int, lower_edge double, upper_edge double",
    )
    # Safe to broadcast: at most bins + 1 rows per column.
    return all_bins_df.join(
        broadcast(counts_df), ["column_name", "bin_no"], "left"
    ).na.fill(0)


def pair_grid(
    df: DataFrame, columns: Sequence[str], by: Sequence[str] = (), bins: int = 10
) -> DataFrame:
    """Return ``(*by, column_a, column_b, bin_a, bin_b, n_rows)`` for each pair's non-empty cells.

    All groups use the same bins as ``histogram``. A column paired with itself gives its histogram.
    """
    binned_df, _ = _assign_bins(df, columns, bins, by, column_ranges(df, columns))
    row_exprs = [
        f"{text_sql(columns[a])}, {text_sql(columns[b])}, _bin{a}, _bin{b}"
        for a, b in combinations_with_replacement(range(len(columns)), 2)
    ]
    cell_keys = ["column_a", "column_b", "bin_a", "bin_b"]
    stack_sql = (
        f"stack({len(row_exprs)}, {', '.join(row_exprs)}) AS ({', '.join(cell_keys)})"
    )
    return (
        binned_df.selectExpr(*map(quoted, by), stack_sql)
        .filter("bin_a IS NOT NULL AND bin_b IS NOT NULL")
        .groupBy(*by, *cell_keys)
        .agg(count_rows().alias("n_rows"))
    )


def filter_finite_points(df: DataFrame, x: str, y: str) -> DataFrame:
    """Return the rows where both coordinates are finite."""
    return df.filter(finite_or_null(x).isNotNull() & finite_or_null(y).isNotNull())


def hexbin(
    df: DataFrame, x: str, y: str, x_bins: int = 50, y_bins: int = 28
) -> DataFrame:
    """Return ``(hex_col, hex_row, center_x, center_y, n_points)`` for each non-empty hexagon.

    Centres lie on two lattices: one of ``x_bins`` by ``y_bins`` steps over the data range, and one
    offset by half a step. ``hex_col`` and ``hex_row`` count half steps from the lower left corner.
    """
    points_df = filter_finite_points(df, x, y)
    ranges = column_ranges(points_df, [x, y])
    (x_min, x_max), (y_min, y_max) = ranges.get(x, (0.0, 0.0)), ranges.get(
        y, (0.0, 0.0)
    )
    step_x = (x_max - x_min) / x_bins or 1.0
    step_y = (y_max - y_min) / y_bins or 1.0

    def squared_distance_sql(center_u: str, center_v: str) -> str:
        du, dv = f"(u - {center_u})", f"(v - {center_v})"
        return f"{du} * {du} + 3 * ({dv} * {dv})"

    on_main_lattice = f"{squared_distance_sql('rint(u)', 'rint(v)')} < {squared_distance_sql('(floor(u) + 0.5d)', '(floor(v) + 0.5d)')}"
    u = (finite_or_null(x) - x_min) / step_x
    v = (finite_or_null(y) - y_min) / step_y
    return (
        points_df.select(u.alias("u"), v.alias("v"))
        .groupBy(
            expr(
                f"int(if({on_main_lattice}, 2 * rint(u), 2 * floor(u) + 1)) AS hex_col"
            ),
            expr(
                f"int(if({on_main_lattice}, 2 * rint(v), 2 * floor(v) + 1)) AS hex_row"
            ),
        )
        .agg(
            (x_min + col("hex_col") / 2 * step_x).alias("center_x"),
            (y_min + col("hex_row") / 2 * step_y).alias("center_y"),
            count_rows().alias("n_points"),
        )
    )
