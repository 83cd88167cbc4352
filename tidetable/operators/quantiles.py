"""Exact quantiles without a full sort and without loading a whole group into one task.

Spark's exact ``percentile`` collects every distinct value of a group in a single buffer. This
module counts values in ordered buckets instead. Cumulative counts identify the buckets containing
the target ranks; those are split until each is small, and only their values are compared
individually. Every pass is a scan with map-side aggregation: two for millions of rows, about four
for trillions.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, lit, percentile_approx

from tidetable.functions.quoting import as_column, double_sql, quoted
from tidetable.operators.columns import finite_values, stacked_values
from tidetable.operators.joins import lookup_join
from tidetable.scratch import materialize, pin_summary

QUARTILES = {"q1": 0.25, "q2": 0.5, "q3": 0.75}

# Buckets with at most this many rows are resolved to individual values; larger ones are split.
MAX_BUCKET_ROWS = 200_000

# The initial buckets are data-independent: 16 per power of two on either side of zero, so fewer
# than 70,000 cover all doubles. Each refinement splits a bucket into 16,384 equal-width steps.
_LOG_MAGNITUDE_SQL = "least(log2(abs(_value)), 1025) + 1100"
_INITIAL_BUCKET_SQL = (
    f"if(_value = 0, 0, int(signum(_value) * floor(({_LOG_MAGNITUDE_SQL}) * 16)))"
)
_REFINED_BUCKET_SQL = (
    "if(_low = _high, 0, floor((_value - _low) / (_high - _low) * 16384))"
)


def quantiles(
    df: DataFrame,
    columns: Sequence[str],
    probabilities: Mapping[str, float],
    by: Sequence[str] = (),
    cell_rows: int = MAX_BUCKET_ROWS,
    weight: str | None = None,
    infinite: bool = False,
) -> DataFrame:
    """Return ``(*by, column_name, n_values, *probabilities)`` per group and non-empty column.

    ``probabilities`` maps each output name to its p. Quantile p is linearly interpolated at the
    zero-based position ``p * (n - 1)`` of the column's sorted finite values; with ``infinite``,
    infinite values are included too. ``weight`` optionally names a column of frequency weights.
    """
    if not probabilities or not all(0 <= p <= 1 for p in probabilities.values()):
        raise ValueError(
            f"Probabilities must lie between 0 and 1: {dict(probabilities)}"
        )
    group_cols = [*by, "column_name"]
    keys = list(map(quoted, group_cols))
    positions = {
        name: f"({double_sql(p)} * (n_values - 1))" for name, p in probabilities.items()
    }
    is_target_bucket = " OR ".join(
        f"({pos} > _before - 1 AND {pos} < _before + _rows)"
        for pos in sorted(set(positions.values()))
    )
    weighted = df.withColumn("_weight", as_column(weight) if weight else lit(1))
    values = (stacked_values if infinite else finite_values)(
        weighted, columns, [*by, "_weight"]
    )
    values = values.selectExpr("*", f"{_INITIAL_BUCKET_SQL} AS _first")
    # Without grouping, there are at most two target buckets per column and probability.
    persist = materialize if by else pin_summary

    def split_buckets(buckets: DataFrame, bucket_sql: str) -> DataFrame:
        join_keys = [*group_cols, "_first"]
        joined = lookup_join(
            values, buckets, join_keys, "inner", match_nulls=True, bounded=not by
        )
        sub_buckets = _aggregate_buckets(
            joined.filter("_value BETWEEN _low AND _high").withColumn(
                "_part", expr(bucket_sql)
            ),
            [*keys, "n_values", "_first", "_before"],
            "_part",
        )
        return sub_buckets.withColumn("_before", expr("_before + _ahead")).drop(
            "_ahead", "_part"
        )

    buckets = persist(
        _aggregate_buckets(values, keys, "_first")
        .withColumnRenamed("_ahead", "_before")
        .withColumn("n_values", F.sum("_rows").over(Window.partitionBy(*keys)))
        .filter(is_target_bucket)
    )
    while not buckets.filter(f"_rows > {cell_rows} AND _low < _high").isEmpty():
        buckets = persist(
            split_buckets(buckets, _REFINED_BUCKET_SQL).filter(is_target_bucket)
        )

    return (
        split_buckets(buckets, "_value")
        .filter(is_target_bucket)
        .groupBy(*keys, "n_values")
        .agg(
            *[
                expr(f"{_interpolation_sql(pos)} AS {quoted(name)}")
                for name, pos in positions.items()
            ]
        )
    )


def _aggregate_buckets(
    values: DataFrame, parent_keys: Sequence[str], bucket_col: str
) -> DataFrame:
    """Compute each bucket's ``_rows``, ``_low``, ``_high`` and offset ``_ahead`` in its parent."""
    window = (
        Window.partitionBy(*parent_keys)
        .orderBy(bucket_col)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    agg_exprs = ["sum(_weight) AS _rows", "min(_value) AS _low", "max(_value) AS _high"]
    return (
        values.groupBy(*parent_keys, bucket_col)
        .agg(*map(expr, agg_exprs))
        .withColumn("_ahead", F.sum("_rows").over(window) - col("_rows"))
    )


def _interpolation_sql(position: str) -> str:
    """Return a SQL aggregate that interpolates single-value buckets at a fractional position."""
    lower = f"max(if(_before <= floor({position}), _low, NULL))"
    upper = f"max(if(_before <= ceil({position}), _low, NULL))"
    interpolated = f"{lower} + ({upper} - {lower}) * ({position} - floor({position}))"
    # Interpolating with an infinite bound can yield NaN; summing the bounds gives that infinity.
    return f"nanvl({interpolated}, {lower} + {upper})"


def collect_quantiles(
    df: DataFrame, columns: Sequence[str], probabilities: Sequence[float]
) -> dict[str, list[float]]:
    """Collect whole-table quantiles to the driver, omitting columns with no finite values."""
    named_probs = {f"p{i}": p for i, p in enumerate(probabilities)}
    rows = quantiles(df, columns, named_probs).collect()
    return {row["column_name"]: [row[name] for name in named_probs] for row in rows}


def approx_quantiles(
    df: DataFrame,
    columns: Sequence[str],
    probabilities: Mapping[str, float],
    by: Sequence[str] = (),
    rank_error: float = 0.0005,
) -> DataFrame:
    """Approximate ``quantiles`` in a single scan, to within ``rank_error * n`` ranks."""
    sketch = percentile_approx(
        "_value", list(probabilities.values()), round(1 / rank_error)
    )
    estimates = [
        f"_sketch[{i}] AS {quoted(name)}" for i, name in enumerate(probabilities)
    ]
    return (
        finite_values(df, columns, by)
        .groupBy(*map(quoted, by), "column_name")
        .agg(count("_value").alias("n_values"), sketch.alias("_sketch"))
        .selectExpr(*map(quoted, by), "column_name", "n_values", *estimates)
    )
