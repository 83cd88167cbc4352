"""DuckDB reference queries for the jobs in ``energy``."""

from __future__ import annotations

from itertools import product

from tidetable.plans.shared_sql import (
    DESCRIBE_AGGREGATES,
    parse_standard_timestamp,
    without_nan,
)

_MEASURES = ("consumption", "wind", "solar")

PREPARED_ENERGY = f"""
SELECT area_id, energy_date, coalesce(consumption, 0) AS consumption, coalesce(wind, 0) AS wind,
       coalesce(solar, 0) AS solar, coalesce(month(energy_date), 0)::INT AS month,
       coalesce(year(energy_date), 0)::INT AS year
FROM (SELECT *, {parse_standard_timestamp("date_text")} AS energy_date FROM {without_nan("daily_energy")})
"""

PARSED_DATES = rf"""
SELECT date_text, count(*) AS n_rows, ({parse_standard_timestamp("date_text")})::DATE AS usual_date,
       CASE WHEN regexp_full_match(trim(date_text, ' '), '[A-Z][a-z][a-z]:\d\d?:\d{{4}}')
            THEN try_strptime(trim(date_text, ' '), '%b:%d:%Y')::DATE END AS pattern_date
FROM daily_energy WHERE date_text IS NOT NULL GROUP BY date_text
"""

MEASURE_PROFILES = " UNION ALL ".join(
    f"""
    SELECT '{name}' AS column_name, n_values, n_missing, n_distinct, n_zeros, mean_value, std_value,
           min_value, q1, q2, q3, max_value,
           CASE WHEN n_distinct > 1 THEN m3 / m2 ** 1.5 END AS skew,
           CASE WHEN n_distinct > 1 THEN m4 / m2 ** 2 - 3 END AS excess_kurtosis
    FROM (SELECT {DESCRIBE_AGGREGATES}, count(*) - count(value) AS n_missing,
                 count(DISTINCT value + 0) AS n_distinct, count(*) FILTER (value = 0) AS n_zeros,
                 avg(d * d) AS m2, avg(d * d * d) AS m3, avg(d * d * d * d) AS m4
          FROM (SELECT value, value - avg(value) OVER () AS d
                FROM (SELECT if(isfinite({name}), {name}, NULL) AS value FROM daily_energy)))"""
    for name in _MEASURES
)

MEASURE_CORRELATIONS = " UNION ALL ".join(
    f"""SELECT '{a}' AS column_a, '{b}' AS column_b, count(*) AS n_pairs,
               CASE WHEN min({a}) < max({a}) AND min({b}) < max({b}) THEN corr({a}, {b}) END AS r
        FROM daily_energy WHERE isfinite({a}) AND isfinite({b})"""
    for a, b in product(_MEASURES, repeat=2)
)
