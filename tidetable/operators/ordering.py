"""Sorting, top-N selection and deterministic sampling."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    asc_nulls_last,
    col,
    desc,
    desc_nulls_last,
    lit,
    nanvl,
    spark_partition_id,
    when,
    xxhash64,
)

from tidetable.operators.columns import nan_to_null

# Sums and means within this tolerance are tied, because floating-point error depends on row order.
TIE_TOLERANCE = 1e-9


def _nulls_last(order_by: Sequence[Column | str]) -> list[Column]:
    return [asc_nulls_last(key) if isinstance(key, str) else key for key in order_by]


def sort_rows(df: DataFrame, *order_by: Column | str) -> DataFrame:
    """Sort ``df`` globally. Columns given by name sort ascending with nulls last.

    The input partition ID is the final sort key, which spreads skewed keys across tasks.
    """
    tagged_df = df.withColumn("_source", spark_partition_id())
    return tagged_df.orderBy(*_nulls_last(order_by), "_source").drop("_source")


def first_n_per_group(
    df: DataFrame,
    n: int,
    order_by: Sequence[Column | str],
    by: Sequence[str] = (),
    position_column: str = "position",
) -> DataFrame:
    """Return each group's first ``n`` rows by ``order_by``, numbered from 1 in ``position_column``.

    Each input partition emits at most ``n`` rows per group, so a large group is never sorted in one
    task. Spark applies this window group limit for small ``n``; larger ``n`` needs an extra pass.
    """
    order_by = _nulls_last(order_by)

    def limit_per_group(input_df: DataFrame, keys: Sequence[str]) -> DataFrame:
        row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
        return input_df.withColumn(position_column, row_number).filter(
            col(position_column) <= n
        )

    if n > int(
        df.sparkSession.conf.get("spark.sql.optimizer.windowGroupLimitThreshold")
    ):
        tagged_df = df.withColumn("_source", spark_partition_id())
        df = limit_per_group(tagged_df, [*by, "_source"]).drop(
            "_source", position_column
        )
    return limit_per_group(df, by)


def latest_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Deduplicate by ``keys``, keeping the first row by ``order_by`` descending, nulls last."""
    newest_first = [desc_nulls_last(name) for name in order_by]
    return first_n_per_group(df, 1, newest_first, keys, "_position").drop("_position")


def top_k(
    df: DataFrame,
    k: int,
    value_column: str,
    label_column: str,
    by: Sequence[str] = (),
    lowest: bool = False,
    position_column: str = "position",
) -> DataFrame:
    """Return the ``k`` rows with the highest (or ``lowest``) value in each group.

    Missing values are excluded, and ties are broken by ascending ``label_column``.
    """
    non_null_df = nan_to_null(df).filter(col(value_column).isNotNull())
    direction = asc if lowest else desc
    return first_n_per_group(
        non_null_df, k, [direction(value_column), label_column], by, position_column
    )


def flag_extreme_period(
    periods_df: DataFrame,
    flag_column: str,
    value_column: str,
    label_column: str,
    by: Sequence[str] = (),
    lowest: bool = False,
) -> DataFrame:
    """Add ``flag_column``, true for the period with each series' highest (or ``lowest``) value.

    Values within ``TIE_TOLERANCE`` of the extreme are tied, and only the earliest ``label_column``
    is flagged. Missing values are never flagged. ``periods_df`` has one row per series and period,
    so each window partition is bounded by the number of calendar periods.
    """
    series_window = Window.partitionBy(*by)
    score = nanvl(col(value_column).cast("double"), lit(None)) * (-1 if lowest else 1)
    is_extreme = score >= F.max(score).over(series_window) - TIE_TOLERANCE
    earliest_label = F.min(when(col(flag_column), col(label_column))).over(
        series_window
    )
    return periods_df.withColumn(flag_column, is_extreme).withColumn(
        flag_column, earliest_label.eqNullSafe(col(label_column))
    )


def value_at_extreme(flag_column: str, column: str) -> Column:
    """Return an aggregate that takes ``column`` from the row flagged by ``flag_extreme_period``."""
    return F.max(when(col(flag_column), col(column)))


def seeded_hash(keys: Sequence[str], seed: int) -> Column:
    """Return a pseudo-random 64-bit hash that depends only on the keys and the seed.

    Unlike ``rand``, it is deterministic regardless of row order, partitioning or task retries.
    """
    return xxhash64(lit(seed).cast("long"), *keys)


def sample_rows(
    df: DataFrame,
    n: int,
    keys: Sequence[str],
    seed: int,
    by: Sequence[str] = (),
    position_column: str = "position",
) -> DataFrame:
    """Return a deterministic sample of ``n`` rows per group, with every key equally likely."""
    return first_n_per_group(
        df, n, [seeded_hash(keys, seed), *keys], by, position_column
    )
