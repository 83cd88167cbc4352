"""DuckDB reference queries for the jobs in ``property_profiles`` and ``error_study``."""

from __future__ import annotations

from tidetable.plans.shared_sql import (
    COUNTY_NAME_SQL,
    DESCRIBE_AGGREGATES,
    finite_values,
    histograms,
    equal_width_bins,
    without_nan,
)
from tidetable.sources.catalog import SCHEMAS, TEXT

_FIELDS = SCHEMAS["properties_2017"].fields
_PROPERTIES_CTE = f"WITH roll AS {without_nan('properties_2017')} "
_AREA = "calculatedfinishedsquarefeet"
_LOT = "lotsizesquarefeet"
_VALUE = "taxvaluedollarcnt"

VALUE_COUNTS = _PROPERTIES_CTE + " UNION ALL ".join(
    f"""SELECT '{field.name}' AS column_name,
               {"NULL::DOUBLE" if field.dataType == TEXT else field.name} AS number_value,
               {field.name if field.dataType == TEXT else "NULL::TEXT"} AS text_value,
               count(*) AS n_rows
        FROM roll WHERE {field.name} IS NOT NULL GROUP BY {field.name}"""
    for field in _FIELDS
    if field.name not in ("parcelid", "id")
)

NULLS_BY_COLUMN = _PROPERTIES_CTE + " UNION ALL ".join(
    f"""SELECT '{field.name}' AS column_name, count(*) - count({field.name}) AS number_missing_rows,
               number_missing_rows / nullif(count(*), 0) AS percent_rows_missing
        FROM roll"""
    for field in _FIELDS
)

NULLS_BY_ROW = f"""{_PROPERTIES_CTE}
SELECT num_cols_missing, count(*) AS num_rows, num_cols_missing / {len(_FIELDS)} AS pct_cols_missing
FROM (SELECT {" + ".join(f"({field.name} IS NULL)::INT" for field in _FIELDS)} AS num_cols_missing
      FROM roll)
GROUP BY num_cols_missing
"""

_ZERO_NULL_COUNTS = " UNION ALL ".join(
    f"""SELECT '{field.name}' AS column_name, '{field.dataType.simpleString()}' AS data_type,
               count(*) FILTER ({"false" if field.dataType == TEXT else f"{field.name} = 0"})
                   AS zero_count,
               count(*) - count({field.name}) AS null_count, nullif(count(*), 0) AS n
        FROM roll"""
    for field in _FIELDS
)
ZERO_NULL_PROFILE = f"""{_PROPERTIES_CTE}
SELECT column_name, zero_count, null_count,
       round_even(100 * null_count / n * 10, 0) / 10 AS null_percent,
       zero_count + null_count AS zero_null_count,
       round_even(100 * zero_null_count / n * 10, 0) / 10 AS zero_null_percent, data_type
FROM ({_ZERO_NULL_COUNTS}) ORDER BY null_count DESC
"""


def _finite_or_null(column: str) -> str:
    return f"(SELECT if(isfinite({column}), {column}, NULL) AS value, fips FROM properties_2017)"


OUTLIER_BOUNDS = " UNION ALL ".join(
    f"""SELECT '{column}' AS column_name, q1, q3, q3 + 1.5 * (q3 - q1) AS upper_bound,
               q1 - 1.5 * (q3 - q1) AS lower_bound
        FROM (SELECT {DESCRIBE_AGGREGATES} FROM {_finite_or_null(column)})"""
    for column in (
        _AREA,
        _LOT,
        _VALUE,
        "structuretaxvaluedollarcnt",
        "landtaxvaluedollarcnt",
    )
)

BOX_SUMMARIES = " UNION ALL ".join(
    f"""SELECT '{column}' AS column_name, * EXCLUDE (items),
               least(q1, list_min([v FOR v IN items IF v >= q1 - 1.5 * (q3 - q1)]))
                   AS lower_whisker,
               greatest(q3, list_max([v FOR v IN items IF v <= q3 + 1.5 * (q3 - q1)]))
                   AS upper_whisker,
               coalesce(len([v FOR v IN items
                             IF v < q1 - 1.5 * (q3 - q1) OR v > q3 + 1.5 * (q3 - q1)]), 0)
                   AS n_outliers
        FROM (SELECT {DESCRIBE_AGGREGATES}, list(value) AS items FROM {_finite_or_null(column)})"""
    for column in ("bathroomcnt", "bedroomcnt", _AREA, _LOT, _VALUE, "yearbuilt")
)

_STATISTICS = {
    "count": "count(value)",
    "mean": "avg(value)",
    "std": "stddev_samp(value)",
    "min": "min(value)",
    "25%": "quantile_cont(value, 0.25)",
    "50%": "quantile_cont(value, 0.5)",
    "75%": "quantile_cont(value, 0.75)",
    "max": "max(value)",
}
VALUE_BY_COUNTY = " UNION ALL ".join(f"""SELECT '{label}' AS statistic,
               ({agg_expr} FILTER ({COUNTY_NAME_SQL} = 'Los_Angeles'))::DOUBLE AS los_angeles,
               ({agg_expr} FILTER ({COUNTY_NAME_SQL} = 'Orange'))::DOUBLE AS orange,
               ({agg_expr} FILTER ({COUNTY_NAME_SQL} = 'Ventura'))::DOUBLE AS ventura
        FROM {_finite_or_null(_VALUE)}""" for label, agg_expr in _STATISTICS.items())

_PAIR_GRID_COLUMNS = ("bathroomcnt", _AREA, _VALUE, "yearbuilt")
PAIR_GRID = f"""
WITH binned AS (
    SELECT parcelid, {COUNTY_NAME_SQL} AS county, column_name, bin_no
    FROM properties_2017 UNPIVOT (value FOR column_name IN ({", ".join(_PAIR_GRID_COLUMNS)}))
    JOIN {equal_width_bins(finite_values("properties_2017", _PAIR_GRID_COLUMNS))} USING (column_name)
    WHERE isfinite(value) AND value >= lower_edge AND (value < upper_edge OR bin_no = 10))
SELECT a.county, a.column_name AS column_a, b.column_name AS column_b, a.bin_no AS bin_a,
       b.bin_no AS bin_b, count(*) AS n_rows
FROM binned a JOIN binned b ON a.parcelid = b.parcelid AND a.column_name <= b.column_name
GROUP BY ALL
"""

VALUE_RANKS = f"""{_PROPERTIES_CTE}
SELECT parcelid, {_VALUE},
       CASE WHEN {_VALUE} IS NOT NULL THEN rank() OVER (ORDER BY {_VALUE} NULLS LAST)
            + (count(*) OVER (PARTITION BY {_VALUE}) - 1) / 2 END AS value_rank
FROM roll
"""

_TRANSACTIONS_CTE = (
    "WITH sold AS (FROM predictions_2017 JOIN properties_2017 USING (parcelid))"
)

TRANSACTION_HISTOGRAMS = _TRANSACTIONS_CTE + histograms(
    finite_values("sold", ["bedroomcnt", _AREA, "logerror", _VALUE])
)

HEXBIN_COUNTS = f"""{_TRANSACTIONS_CTE},
points AS (
    SELECT x, y, min(x) OVER () AS x0, min(y) OVER () AS y0,
           coalesce(nullif((max(x) OVER () - x0) / 50, 0), 1) AS sx,
           coalesce(nullif((max(y) OVER () - y0) / 28, 0), 1) AS sy
    FROM (SELECT {_AREA} AS x, logerror AS y FROM sold) WHERE isfinite(x) AND isfinite(y)),
placed AS (
    SELECT *, (x - x0) / sx AS u, (y - y0) / sy AS v,
           round_even(u, 0) AS au, round_even(v, 0) AS av,
           floor(u) + 0.5 AS bu, floor(v) + 0.5 AS bv,
           (u - au) ** 2 + 3 * (v - av) ** 2 < (u - bu) ** 2 + 3 * (v - bv) ** 2 AS on_a,
           if(on_a, au, bu) AS cu, if(on_a, av, bv) AS cv
    FROM points)
SELECT (2 * cu)::INT AS hex_col, (2 * cv)::INT AS hex_row, x0 + cu * sx AS center_x,
       y0 + cv * sy AS center_y, count(*) AS n_points
FROM placed GROUP BY ALL
"""
