"""Assign row positions in a deterministic pseudorandom order, within groups of any size.

Rows are ordered by a seeded hash whose leading bits split each group into evenly sized slices. A
row's position is its slice's offset plus a running total within the slice. This shuffles the rows
only once, needs no sampling, and spreads large groups across all tasks.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, shiftright, struct, xxhash64

from tidetable.session import shuffle_partitions

_SLICES_PER_TASK = 4


def with_seeded_order(
    df: DataFrame,
    group_cols: Sequence[str],
    keys: Sequence[Column | str],
    seed: int = 0,
) -> DataFrame:
    """Add ``group`` (a struct of ``group_cols``), ``draw`` (a hash of ``keys``) and ``slice``."""
    slice_bits = (_SLICES_PER_TASK * shuffle_partitions(df.sparkSession)).bit_length()
    sort_hash = xxhash64(lit(seed), *keys)
    group = struct(*group_cols) if group_cols else lit(0)
    return df.withColumns(
        {
            "group": group,
            "draw": sort_hash,
            "slice": shiftright(sort_hash, 64 - slice_bits),
        }
    )


def compute_slice_offsets(
    ordered_df: DataFrame, weight_col: str | None = None
) -> DataFrame:
    """Return the ``total`` row count or weight and starting ``position`` per group and slice."""
    totals_df = ordered_df.groupBy("group", "slice").agg(
        F.sum(weight_col or lit(1)).alias("total")
    )
    group_window = Window.partitionBy("group").orderBy("slice")
    return totals_df.withColumn(
        "position", _exclusive_running_sum(col("total"), group_window)
    )


def with_position(
    ordered_df: DataFrame,
    offsets_df: DataFrame | None = None,
    weight_col: str | None = None,
    ties: Sequence[Column | str] = (),
) -> DataFrame:
    """Add ``position``, the count or total weight of the preceding rows in the same group.

    ``offsets_df`` is an optional precomputed result of ``compute_slice_offsets`` for the same rows.
    Any extra columns it has are also added. Rows with equal hashes are ordered by ``ties``, and
    remaining ties are broken arbitrarily.
    """
    if offsets_df is None:
        offsets_df = compute_slice_offsets(ordered_df, weight_col)
    slice_window = Window.partitionBy("group", "slice").orderBy("draw", *ties)
    position_in_slice = _exclusive_running_sum(
        col(weight_col) if weight_col else lit(1), slice_window
    )
    return (
        ordered_df.join(offsets_df.drop("total"), ["group", "slice"], "left")
        .withColumn("position", col("position") + position_in_slice)
        .drop("group", "slice", "draw")
    )


def _exclusive_running_sum(value: Column, window: WindowSpec) -> Column:
    return F.sum(value).over(window.rowsBetween(Window.unboundedPreceding, 0)) - value
