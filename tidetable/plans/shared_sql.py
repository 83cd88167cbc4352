"""Shared SQL fragments for the ``*_sql`` modules.

Those modules define each job's expected output as a DuckDB query over views named after the input
tables. The queries favour clarity over scalability, and tests compare each job against its query.
"""

from __future__ import annotations

from collections.abc import Iterable

from tidetable.sources.catalog import measure_columns


def without_nan(table: str) -> str:
    """Build a subquery that replaces NaN with null in the table's measure columns."""
    replacements = ", ".join(
        f"if(isnan({c}), NULL, {c}) AS {c}" for c in measure_columns(table)
    )
    return f"(SELECT * REPLACE ({replacements}) FROM {table})"


def finite_values(source: str, columns: Iterable[str]) -> str:
    """Build a subquery that unpivots the columns' finite values into ``(column_name, value)``."""
    selects = [
        f"SELECT '{name}' AS column_name, {name} AS value FROM {source} WHERE isfinite({name})"
        for name in columns
    ]
    return f"({' UNION ALL '.join(selects)})"


def period_spine(source: str, time_col: str, unit: str, group_key: str) -> str:
    """Build a ``(group_key, period)`` subquery of every period start in each group's time range."""
    return f"""(
        SELECT * EXCLUDE (lo, hi), unnest(generate_series(lo, hi, INTERVAL 1 {unit})) AS period
        FROM (SELECT {group_key}, date_trunc('{unit}', min({time_col})) AS lo, max({time_col}) AS hi
              FROM {source} WHERE {time_col} IS NOT NULL GROUP BY 1))"""


def parse_standard_timestamp(column: str) -> str:
    """Build an expression that parses a date string in any of the three standard formats."""
    return rf"""CASE
        WHEN regexp_full_match(trim({column}, ' '), '\d{{4}}-\d\d-\d\d( \d\d:\d\d:\d\d)?')
            THEN try_strptime(trim({column}, ' '), ['%Y-%m-%d', '%Y-%m-%d %H:%M:%S'])
        WHEN regexp_full_match(trim({column}, ' '), '[A-Z][a-z][a-z] \d\d? \d{{4}}')
            THEN try_strptime(trim({column}, ' '), '%b %d %Y') END"""


def equal_width_bins(values_sql: str) -> str:
    """Build a subquery of ten equal-width bins for each column of a ``finite_values`` subquery."""
    return f"""(
        SELECT column_name, bin_no::INT AS bin_no,
               low + (bin_no - 1) * ((high - low) / 10) AS lower_edge,
               if(bin_no = 10, high, low + bin_no * ((high - low) / 10)) AS upper_edge
        FROM (SELECT column_name, unnest(range(1, 11)) AS bin_no,
                     min(value) - if(min(value) = max(value), 0.5, 0) AS low,
                     max(value) + if(min(value) = max(value), 0.5, 0) AS high
              FROM {values_sql} GROUP BY column_name))"""


def histograms(values_sql: str) -> str:
    """Build a query for the ten-bin histogram of each column of a ``finite_values`` subquery."""
    return f"""
        SELECT bins.*, count(value) AS n_values
        FROM {equal_width_bins(values_sql)} bins LEFT JOIN {values_sql} v
          ON v.column_name = bins.column_name AND value >= lower_edge
         AND (value < upper_edge OR bin_no = 10)
        GROUP BY ALL"""


def earliest_extreme(
    value_col: str, period_col: str, group_keys: str, lowest: bool = False
) -> str:
    """Build a subquery for each group's earliest ``periods`` row within 1e-9 of its max or min."""
    score = f"-{value_col}" if lowest else value_col
    return f"""(
        SELECT {group_keys}, min({period_col}) AS label, arg_min({value_col}, {period_col}) AS figure
        FROM (FROM periods QUALIFY {score} >= max({score}) OVER (PARTITION BY {group_keys}) - 1e-9)
        GROUP BY ALL)"""


def with_quartile(source: str, output_col: str) -> str:
    """Build a query that adds each row's ``logerror`` quartile to ``source`` as ``output_col``."""
    quantile_sql = (
        f"(SELECT quantile_cont(logerror, {{}}) FROM {source} WHERE isfinite(logerror))"
    )
    return f"""
        SELECT *, CASE WHEN logerror IS NULL OR NOT isfinite(logerror) THEN NULL
                       WHEN logerror <= {quantile_sql.format(0.25)} THEN 'q1'
                       WHEN logerror <= {quantile_sql.format(0.5)} THEN 'q2'
                       WHEN logerror <= {quantile_sql.format(0.75)} THEN 'q3' ELSE 'q4' END AS {output_col}
        FROM {source}"""


DESCRIBE_AGGREGATES = """
    count(value) AS n_values, avg(value) AS mean_value, stddev_samp(value) AS std_value,
    min(value) AS min_value, quantile_cont(value, 0.25) AS q1, quantile_cont(value, 0.5) AS q2,
    quantile_cont(value, 0.75) AS q3, max(value) AS max_value"""

COUNTY_NAME_SQL = (
    "CASE fips WHEN 6037 THEN 'Los_Angeles' WHEN 6059 THEN 'Orange' ELSE 'Ventura' END"
)
