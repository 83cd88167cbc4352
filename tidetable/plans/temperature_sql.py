"""DuckDB reference queries for the jobs in ``temperature``."""

from __future__ import annotations

from tidetable.plans.shared_sql import period_spine, earliest_extreme, without_nan

_READINGS_CTE = f"WITH readings AS {without_nan('temperatures')}"

DAILY_TEMPERATURES = f"""{_READINGS_CTE}
SELECT days.station_id, period::DATE AS obs_day, count(temperature) AS n_readings,
       min(temperature) AS temp_min, avg(temperature) AS temp_mean, max(temperature) AS temp_max,
       max(temperature) - min(temperature) AS temp_diff
FROM {period_spine("readings", "read_at", "day", "station_id")} days
LEFT JOIN readings r ON r.station_id = days.station_id AND date_trunc('day', read_at) = period
GROUP BY ALL
"""

OBSERVED_DAILY_TEMPERATURES = (
    f"SELECT * FROM ({DAILY_TEMPERATURES}) WHERE n_readings > 0"
)

MONTHLY_TEMPERATURES = f"""{_READINGS_CTE}
SELECT station_id, month_end, temp_mean, mean_daily_range
FROM (SELECT station_id, last_day(obs_day) AS month_end, avg(temp_diff) AS mean_daily_range
      FROM ({DAILY_TEMPERATURES}) GROUP BY ALL)
LEFT JOIN (SELECT station_id, last_day(read_at) AS month_end, avg(temperature) AS temp_mean
           FROM readings GROUP BY ALL) USING (station_id, month_end)
"""

TEMPERATURE_RECORDS = f"""
WITH periods AS ({MONTHLY_TEMPERATURES})
SELECT station_id, c.label AS coldest_month, c.figure AS coldest_mean, w.label AS warmest_month,
       w.figure AS warmest_mean, v.label AS most_variable_month, v.figure AS mean_daily_range
FROM {earliest_extreme("temp_mean", "month_end", "station_id", lowest=True)} c
JOIN {earliest_extreme("temp_mean", "month_end", "station_id")} w USING (station_id)
JOIN {earliest_extreme("mean_daily_range", "month_end", "station_id")} v USING (station_id)
"""

EXTREME_MONTHS = f"""
SELECT station_id, kind,
       row_number() OVER (PARTITION BY station_id, kind
                          ORDER BY if(kind = 'coldest', mean, -mean), month_end)::INT AS position,
       month_end, mean AS temp_mean
FROM (SELECT *, round(temp_mean, 9) AS mean, unnest(['coldest', 'warmest']) AS kind
      FROM ({MONTHLY_TEMPERATURES}) WHERE temp_mean IS NOT NULL)
QUALIFY position <= 3
"""

FIRST_READINGS = f"""{_READINGS_CTE}
SELECT station_id,
       row_number() OVER (PARTITION BY station_id
                          ORDER BY read_at NULLS LAST, temperature NULLS LAST)::INT AS reading_no,
       read_at, temperature
FROM readings QUALIFY reading_no <= 5
"""

READING_COUNTS = f"""{_READINGS_CTE}
SELECT *, count(*) AS n_rows FROM readings
WHERE read_at IS NOT NULL AND temperature IS NOT NULL GROUP BY ALL
"""
