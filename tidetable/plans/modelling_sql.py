"""DuckDB reference queries for the jobs in ``modelling``."""

from __future__ import annotations

from tidetable.plans.shared_sql import without_nan
from tidetable.sources.catalog import measure_columns

_MEASURES = measure_columns("properties_2017")
_TRAIN_WINDOW = "FILTER (split_name = 'train') OVER ()"
_SCALED_COLUMNS = ", ".join(
    f"""({name} - min({name}) {_TRAIN_WINDOW})
        / coalesce(nullif(max({name}) {_TRAIN_WINDOW} - min({name}) {_TRAIN_WINDOW}, 0), 1) AS {name}"""
    for name in _MEASURES
)
SCALED_PROPERTIES = f"""
SELECT parcelid, split_name, {_SCALED_COLUMNS}
FROM (SELECT parcelid, ('0x' || md5('3210:' || parcelid)[:8])::BIGINT / 2 ** 32 AS draw,
             CASE WHEN draw < 0.56 THEN 'train' WHEN draw < 0.8 THEN 'validate' ELSE 'test' END
                 AS split_name,
             {", ".join(f"if(isfinite({name}), {name}, NULL) AS {name}" for name in _MEASURES)}
      FROM properties_2017)
"""

_SCORED_CTE = f"""
WITH scored AS (
    SELECT *, avg(actual) OVER model AS mean_value, median(actual) OVER model AS median_value
    FROM {without_nan("valuations")} WINDOW model AS (PARTITION BY model_name))
"""

RESIDUALS = f"""{_SCORED_CTE}
SELECT valuation_id, model_name, actual, nullif(actual - predicted, 'NaN') AS residual FROM scored
"""

REGRESSION_ERRORS = f"""{_SCORED_CTE}
SELECT model_name, count(*) AS n_rows, coalesce(sum((actual - predicted) ** 2), 0) AS sse,
       coalesce(sum((predicted - mean_value) ** 2), 0) AS ess,
       coalesce(sum((actual - mean_value) ** 2), 0) AS tss, sse / n_rows AS mse, sqrt(mse) AS rmse
FROM scored GROUP BY model_name
"""

_BASELINE_TEMPLATE = """{0}_value, coalesce(sum((actual - {0}_value) ** 2), 0) AS {0}_sse,
    {0}_sse / n_rows AS {0}_mse, sqrt({0}_mse) AS {0}_rmse"""
BASELINE_ERRORS = f"""{_SCORED_CTE}
SELECT model_name, count(*) AS n_rows, {_BASELINE_TEMPLATE.format("mean")}, {_BASELINE_TEMPLATE.format("median")},
       sqrt(coalesce(sum((actual - predicted) ** 2), 0) / n_rows) AS model_rmse,
       model_rmse < mean_rmse AS better_than_baseline
FROM scored GROUP BY model_name, mean_value, median_value
"""
