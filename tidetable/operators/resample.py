"""Resampling time series to calendar days, months and years."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import col, expr, isnotnull, lead

from tidetable.functions.quoting import quoted
from tidetable.operators.columns import nan_to_null
from tidetable.scratch import materialize

# Frequency -> (SQL for a date's consecutive period index, SQL for the period's end date).
_FREQUENCIES = {
    "day": ("unix_date(_day)", "date_from_unix_date(_period)"),
    "month": (
        "year(_day) * 12 + month(_day) - 1",
        "last_day(make_date(int(_period DIV 12), _period % 12 + 1, 1))",
    ),
    "year": ("year(_day)", "make_date(_period, 12, 31)"),
}

# Statistic -> (aggregate SQL template, fill value for empty periods).
_STATISTICS = {
    "size": ("count(*)", "0"),
    "count": ("count({0})", "0"),
    "sum": ("coalesce(sum({0}), 0)", "0"),
    "mean": ("avg({0})", "NULL"),
    "min": ("min({0})", "NULL"),
    "max": ("max({0})", "NULL"),
    "range": ("max({0}) - min({0})", "NULL"),
}


def _get_option(options: Mapping[str, tuple[str, str]], choice: str) -> tuple[str, str]:
    if choice not in options:
        raise ValueError(f"{choice!r} is not one of {list(options)}.")
    return options[choice]


def resample(
    df: DataFrame,
    time_col: str,
    frequency: str,
    aggregations: Mapping[str, tuple[str, str]],
    by: Sequence[str] = (),
    label: str = "period",
    fill_gaps: bool = True,
) -> DataFrame:
    """Aggregate each series identified by ``by`` to one row per 'day', 'month' or 'year'.

    ``aggregations`` maps each output name to ``(column, statistic)``, where the statistic is
    'size', 'count', 'sum', 'mean', 'min', 'max' or 'range'. Missing values and rows with a null
    ``time_col`` are ignored. The ``label`` column holds the period's end date. Dates and
    timezone-naive timestamps are used as stored; other timestamps use the session time zone.

    With ``fill_gaps``, missing periods between a series' first and last are added, with 0 for
    sizes, counts and sums, and null otherwise. Gaps are detected after aggregation, so the input
    is never sorted and a task holds at most one row per calendar period for each series.
    """
    period_index_sql, period_end_sql = _get_option(_FREQUENCIES, frequency)
    agg_exprs, fill_exprs = [], []
    for name, (column, statistic) in aggregations.items():
        agg_template, fill_value = _get_option(_STATISTICS, statistic)
        agg_exprs.append(
            expr(f"{agg_template.format(quoted(column))} AS {quoted(name)}")
        )
        fill_exprs.append(
            f"if(_occupied, {quoted(name)}, {fill_value}) AS {quoted(name)}"
        )
    group_cols = [quoted(name) for name in by]
    output_cols = [quoted(name) for name in aggregations]
    label_expr = f"{period_end_sql} AS {quoted(label)}"

    # Drop null dates after aggregating: a row filter would evaluate a parsed timestamp twice.
    periods = (
        nan_to_null(df)
        .selectExpr("*", f"date({quoted(time_col)}) AS _day")
        .groupBy(*group_cols, expr(f"{period_index_sql} AS _period"))
        .agg(expr("count(_day) AS _dated"), *agg_exprs)
        .filter("_dated > 0")
    )
    if not fill_gaps:
        return periods.selectExpr(*group_cols, label_expr, *output_cols)
    return _fill_missing_periods(periods, group_cols).selectExpr(
        *group_cols, label_expr, *fill_exprs
    )


def _fill_missing_periods(periods: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Add a row for each missing period in a series, with ``_occupied`` set to false."""
    if not group_cols:
        periods = materialize(periods)
        calendar = periods.selectExpr(
            "explode(sequence(min(_period), max(_period))) AS _period"
        )
        dense = calendar.join(periods, "_period", "left")
        return dense.withColumn("_occupied", isnotnull("_dated"))
    next_period = lead("_period").over(
        Window.partitionBy(*group_cols).orderBy("_period")
    )
    return (
        periods.withColumn("_gap", next_period - col("_period") - 1)
        .withColumn("_step", expr("explode(sequence(0, coalesce(_gap, 0)))"))
        .withColumns(
            {"_period": expr("_period + _step"), "_occupied": expr("_step = 0")}
        )
    )
