"""DuckDB SQL reference queries for the jobs in ``weather``."""

from __future__ import annotations

from tidetable.plans.shared_sql import period_spine, earliest_extreme, without_nan
from tidetable.plans.weather import WEATHER_TYPES

_REPORTS_CTE = f"""
WITH reports AS (
    SELECT *, date_trunc('month', obs_date) AS period, if(precipitation > 0, 1, 0) AS wet
    FROM {without_nan("daily_weather")})
"""
_MONTH_SPINE_JOIN = f"""{period_spine("reports", "obs_date", "month", "station_id")}
LEFT JOIN reports USING (station_id, period)"""

MONTHLY_WEATHER = f"""{_REPORTS_CTE}
SELECT station_id, last_day(period) AS month_end,
       coalesce(sum(precipitation), 0) AS precipitation_sum, coalesce(sum(wind), 0) AS wind_sum,
       avg(wind) AS wind_mean
FROM {_MONTH_SPINE_JOIN} GROUP BY ALL
"""

MONTHLY_MAXIMA = f"""{_REPORTS_CTE}
SELECT station_id, last_day(period) AS month_end, max(precipitation) AS precipitation_max,
       max(wind) AS wind_max, max(weather) AS weather_max
FROM {_MONTH_SPINE_JOIN} GROUP BY ALL
"""

WEATHER_RECORDS = f"""{_REPORTS_CTE},
periods AS (
    SELECT station_id, last_day(period) AS month_end, max(precipitation) AS peak,
           sum(precipitation) AS total, avg(wind) AS breeze
    FROM reports WHERE obs_date IS NOT NULL GROUP BY ALL)
SELECT station_id, p.label AS wettest_day_month, p.figure AS precipitation_max,
       t.label AS wettest_month, t.figure AS precipitation_sum,
       b.label AS windiest_month, b.figure AS wind_mean
FROM (SELECT DISTINCT station_id FROM periods)
LEFT JOIN {earliest_extreme("peak", "month_end", "station_id")} p USING (station_id)
LEFT JOIN {earliest_extreme("total", "month_end", "station_id")} t USING (station_id)
LEFT JOIN {earliest_extreme("breeze", "month_end", "station_id")} b USING (station_id)
"""


def _weather_day_counts_sql(
    label: str, unit: str, count_col: str, flag_col: str
) -> str:
    return f"""
    WITH kept AS (
        SELECT *, date_trunc('{unit}', obs_date) AS period
        FROM daily_weather WHERE weather = '{label}')
    SELECT station_id, (period + INTERVAL 1 {unit} - INTERVAL 1 day)::DATE AS {unit}_end,
           count(weather) AS {count_col},
           row_number() OVER (PARTITION BY station_id ORDER BY count(weather) DESC, period) = 1
               AS {flag_col}
    FROM {period_spine("kept", "obs_date", unit, "station_id")}
    LEFT JOIN kept USING (station_id, period) GROUP BY station_id, period"""


SUNNY_DAYS_BY_YEAR = _weather_day_counts_sql("sun", "year", "sunny_days", "is_sunniest")
RAIN_DAYS_BY_MONTH = _weather_day_counts_sql(
    "rain", "month", "rain_days", "is_rainiest"
)

SEASONAL_PRECIPITATION = f"""{_REPORTS_CTE},
periods AS (
    SELECT station_id, month(obs_date)::INT AS month,
           coalesce(sum(precipitation), 0) AS precipitation_sum,
           avg(precipitation) AS precipitation_mean, sum(wet)::BIGINT AS wet_days,
           avg(wet) AS wet_share
    FROM reports WHERE obs_date IS NOT NULL GROUP BY ALL)
SELECT periods.*, month = s.label AS is_wettest, month = o.label AS is_most_often_wet
FROM periods
JOIN {earliest_extreme("precipitation_sum", "month", "station_id")} s USING (station_id)
JOIN {earliest_extreme("wet_share", "month", "station_id")} o USING (station_id)
"""

_STATS_TEMPLATE = """min({0}) AS {0}_min, max({0}) AS {0}_max, avg({0}) AS {0}_mean,
    quantile_cont({0}, 0.5) AS {0}_median, coalesce(sum({0}), 0) AS {0}_sum"""
WEATHER_OVERVIEW = f"""
SELECT count(*) AS n_rows, min(obs_date)::DATE AS first_date, max(obs_date)::DATE AS last_date,
       {_STATS_TEMPLATE.format("precipitation")}, {_STATS_TEMPLATE.format("wind")}
FROM (SELECT obs_date, if(isfinite(precipitation), precipitation, NULL) AS precipitation,
             if(isfinite(wind), wind, NULL) AS wind
      FROM daily_weather)
"""

LABEL_COUNTS = "SELECT weather, count(*) AS n_rows FROM daily_weather GROUP BY weather"

WEATHER_TYPES_BY_MONTH = f"""
SELECT station_id, month(obs_date)::INT AS month,
       {", ".join(f"count(*) FILTER (weather = '{label}') AS {label}" for label in WEATHER_TYPES)},
       count(*) FILTER (weather NOT IN {WEATHER_TYPES}) AS other
FROM daily_weather WHERE obs_date IS NOT NULL AND weather IS NOT NULL GROUP BY ALL
"""

DAILY_CLIMATE = f"""{_REPORTS_CTE}
SELECT *
FROM (SELECT station_id, read_at::DATE AS obs_day, avg(temperature) AS temp_mean,
             max(temperature) - min(temperature) AS temp_diff
      FROM {without_nan("temperatures")} WHERE read_at IS NOT NULL GROUP BY ALL)
FULL JOIN (SELECT station_id, obs_date::DATE AS obs_day, avg(precipitation) AS precipitation,
                  avg(wind) AS wind
           FROM reports WHERE obs_date IS NOT NULL GROUP BY ALL) USING (station_id, obs_day)
"""

WET_RATES = f"""{_REPORTS_CTE}
SELECT weather, count(*) AS n_rows, avg(wet) AS wet_rate,
       avg(wet) - 1.96 * stddev_samp(wet) / sqrt(count(*)) AS ci_lower,
       avg(wet) + 1.96 * stddev_samp(wet) / sqrt(count(*)) AS ci_upper
FROM reports WHERE weather IS NOT NULL GROUP BY weather
"""
