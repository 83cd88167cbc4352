"""Exact ranks and cumulative sums over groups of any size.

An ordered window sorts each whole group in a single task. This module range-partitions the table
into similarly sized partitions instead, computes a cumulative sum within each, and adds the total
of the preceding partitions as an offset.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, expr, spark_partition_id

from tidetable.functions.numeric import count_rows
from tidetable.functions.quoting import quoted
from tidetable.operators.columns import nan_to_null
from tidetable.operators.joins import join_aggregates, lookup_join
from tidetable.scratch import materialize

# monotonically_increasing_id() stores a row's index within its partition in this many low bits.
_ROW_INDEX_BITS = 33


def _exclusive_cumsum(weight: str, by: Sequence[str], order: Sequence[str]) -> Column:
    window = (
        Window.partitionBy(*by)
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return F.sum(weight).over(window) - col(weight)


def _partition_offset(partitioned: DataFrame, weight: str | None = None) -> Column:
    """Return the row count, or total ``weight``, of all partitions before the current row's.

    Collects one row per partition to the driver.
    """
    sizes = dict(partitioned.groupBy("_slice").agg(count_rows(weight)).collect())
    offsets = accumulate(
        (sizes.get(index, 0) for index in range(max(sizes, default=0))), initial=0
    )
    return expr(f"array({', '.join(map(repr, offsets))})[_slice]")


def with_exclusive_cumsum(
    df: DataFrame,
    weight: str,
    order: Sequence[str],
    by: Sequence[str] = (),
    name: str = "before",
) -> DataFrame:
    """Add the cumulative sum of ``weight`` per group in ``order``, excluding the current row.

    ``order`` must be unique within a group; aggregate to value counts first if there are ties.
    """
    # Range boundaries are sampled, so materialize first to keep partition ids stable across reads.
    partitioned = materialize(
        df.repartitionByRange(*by, *order).withColumn("_slice", spark_partition_id())
    )
    keys = [*by, "_slice"]
    local_cumsum = _exclusive_cumsum(weight, keys, order)
    if not by:
        cumsum = _partition_offset(partitioned, weight) + local_cumsum
        return partitioned.withColumn(name, cumsum).drop("_slice")

    # Only a partition's first group can start in an earlier one, so each has at most one offset.
    offsets = broadcast(
        partitioned.groupBy(*keys)
        .agg(F.sum(weight).alias("_weight"))
        .select(*keys, _exclusive_cumsum("_weight", by, ["_slice"]).alias("_offset"))
        .filter("_offset != 0")
    )
    cumsum = expr("coalesce(_offset, 0)") + local_cumsum
    return (
        join_aggregates(partitioned, offsets, keys)
        .withColumn(name, cumsum)
        .drop("_slice", "_offset")
    )


def rank_value_counts(
    counts: DataFrame, value_col: str, count_col: str, by: Sequence[str] = ()
) -> DataFrame:
    """Add the average ``rank`` to a table with one row per value and its count in ``count_col``."""
    return (
        with_exclusive_cumsum(counts, count_col, [value_col], by, "_before")
        .withColumn("rank", expr(f"_before + ({quoted(count_col)} + 1) / 2"))
        .drop("_before")
    )


def with_average_rank(
    df: DataFrame, column: str, name: str, by: Sequence[str] = ()
) -> DataFrame:
    """Add each row's 1-based ascending rank within its group. Ties get their average rank.

    Missing values are excluded from the ranking and get a null rank.
    """
    df = nan_to_null(df)
    counts = (
        df.filter(col(column).isNotNull())
        .groupBy(*by, col(column).alias("_value"))
        .agg(count_rows().alias("_ties"))
    )
    ranks = rank_value_counts(counts, "_value", "_ties", by).select(
        *by, col("_value").alias(column), col("rank").alias(name)
    )
    return lookup_join(
        df, materialize(ranks), [*by, column], match_nulls=True, packed=True
    )


def with_row_number(df: DataFrame, order: Sequence[str], name: str) -> DataFrame:
    """Add a global 1-based row number sorted by ``order``, breaking ties arbitrarily.

    For a table without a key, ordering by every column gives ids that are independent of its
    physical layout, since exact duplicates are interchangeable.
    """
    sort_keys = [*map(quoted, order), "_source"]
    partitioned = materialize(
        df.withColumn("_source", spark_partition_id())
        .repartitionByRange(*sort_keys)
        .sortWithinPartitions(*sort_keys)
        .selectExpr(
            *map(quoted, df.columns),
            "spark_partition_id() AS _slice",
            f"monotonically_increasing_id() % {2**_ROW_INDEX_BITS} AS _place",
        )
    )
    row_number = _partition_offset(partitioned) + col("_place") + 1
    return partitioned.select(row_number.alias(name), *map(quoted, df.columns))
