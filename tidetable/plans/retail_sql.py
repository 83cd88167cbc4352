"""DuckDB reference queries for the jobs in ``retail`` and ``retail_reports``."""

from __future__ import annotations

from tidetable.plans.shared_sql import (
    period_spine,
    earliest_extreme,
    finite_values,
    histograms,
    without_nan,
)
from tidetable.sources.catalog import SCHEMAS

COMBINED_SALES = f"""
SELECT i.*, s.*, t.*
FROM {without_nan("store_sales")} s
LEFT JOIN {without_nan("store_items")} i ON item = item_id
LEFT JOIN stores t ON store = store_id
"""

_SALES_CTE = rf"""
WITH sales AS (
    SELECT *, nullif(sale_amount * item_price, 'NaN') AS sales_total,
           CASE WHEN regexp_full_match(sale_date,
               '(Mon|Tue|Wed|Thu|Fri|Sat|Sun), \d\d [A-Z][a-z][a-z] \d{{4}} \d\d:\d\d:\d\d GMT')
           THEN try_strptime(sale_date[6:25], '%d %b %Y %H:%M:%S') END AS sold_at,
           date_trunc('month', sold_at) AS period
    FROM ({COMBINED_SALES}))
"""

SALES_WITH_SHARED_KEYS = f"""
SELECT sale_id, item, store, sale_date, sale_amount, item_upc14, item_upc12, item_brand, item_name,
       item_price, store_address, store_zipcode, store_city, store_state
FROM ({COMBINED_SALES})
"""

PREPARED_SALES = f"""{_SALES_CTE}
SELECT sold_at AS sale_date, store_id, item_id, sale_id, sale_amount, item_upc14, item_upc12,
       item_brand, item_name, item_price, store_address, store_zipcode, store_city, store_state,
       month(sold_at)::INT AS month, dayname(sold_at) AS day_of_week, sales_total
FROM sales ORDER BY sold_at NULLS LAST
"""

MONTHLY_REVENUE = f"""{_SALES_CTE}
SELECT last_day(period) AS month_end, count(sale_id) AS n_sales,
       coalesce(sum(sales_total), 0) AS revenue
FROM {period_spine("sales", "sold_at", "month", "true AS whole")} LEFT JOIN sales USING (period)
GROUP BY ALL
"""

MONTHLY_STORE_REVENUE = f"""{_SALES_CTE}
SELECT store_id, last_day(period) AS month_end, count(sale_id) AS n_sales,
       coalesce(sum(sale_amount), 0) AS units, coalesce(sum(sales_total), 0) AS revenue
FROM {period_spine("sales", "sold_at", "month", "store_id")} LEFT JOIN sales USING (store_id, period)
WHERE store_id IS NOT NULL GROUP BY ALL
"""

ACTIVE_MONTH_REVENUE = f"""{_SALES_CTE}
SELECT store, last_day(period) AS month_end, count(*) AS n_sales,
       coalesce(sum(sales_total), 0) AS revenue
FROM sales WHERE store IS NOT NULL AND sold_at IS NOT NULL GROUP BY ALL
"""

SALES_BY_MONTH_AND_WEEKDAY = f"""{_SALES_CTE}
SELECT store_id, month(sold_at)::INT AS month, dayname(sold_at) AS day_of_week, count(*) AS n_sales,
       coalesce(sum(sales_total), 0) AS total_sum, avg(sales_total) AS total_mean
FROM sales WHERE store_id IS NOT NULL AND sold_at IS NOT NULL GROUP BY ALL
"""

ITEM_PEAK_MONTHS = f"""{_SALES_CTE},
periods AS (
    SELECT item_id, item_price, period, sum(sale_amount) AS units FROM sales
    WHERE item_id IS NOT NULL AND sold_at IS NOT NULL AND isfinite(sale_amount) GROUP BY ALL)
SELECT item_id, last_day(label) AS peak_month, figure AS units,
       nullif(figure * item_price, 'NaN') AS revenue
FROM {earliest_extreme("units", "period", "item_id, item_price")}
"""

_COMBINED_FIELDS = [
    *SCHEMAS["store_items"],
    *SCHEMAS["store_sales"],
    *SCHEMAS["stores"],
]
COMBINED_SALES_INFO = f"WITH combined AS ({COMBINED_SALES})" + " UNION ALL ".join(
    f"""SELECT '{field.name}' AS column_name, {position} AS column_no,
               '{field.dataType.simpleString()}' AS data_type, count(*) AS n_rows,
               count(*) - count({field.name}) AS n_missing, count({field.name}) AS n_present
        FROM combined""" for position, field in enumerate(_COMBINED_FIELDS, 1)
)

SALES_HISTOGRAMS = _SALES_CTE + histograms(
    finite_values("sales", ["sale_amount", "item_price"])
)

LABEL_FREQUENCIES = f"""{_SALES_CTE}
SELECT column_name, label, count(*) AS n_rows,
       round_even(count(*) / sum(count(*)) OVER (PARTITION BY column_name) * 100 * 100, 0) / 100
           AS pct
FROM sales UNPIVOT (label FOR column_name IN (item_brand, store_city, store_state))
GROUP BY column_name, label
"""

SALES_BY_STATE_AND_WEEKDAY = f"""{_SALES_CTE},
counted AS (
    SELECT store_state, dayname(sold_at) AS day, count(*) AS n FROM sales
    WHERE store_state IS NOT NULL AND sold_at IS NOT NULL GROUP BY ALL),
grid AS (
    SELECT store_state, unnest((SELECT list(DISTINCT day) FROM counted)) AS day
    FROM (SELECT DISTINCT store_state FROM counted))
SELECT coalesce(store_state, 'All') AS store_state, coalesce(day, 'All') AS day_of_week,
       store_state IS NULL AS all_states, n_sales
FROM (SELECT store_state, day, coalesce(sum(n), 0)::BIGINT AS n_sales
      FROM grid LEFT JOIN counted USING (store_state, day) GROUP BY CUBE (store_state, day))
"""

EXPECTED_SALES_BY_STORE_AND_BRAND = f"""{_SALES_CTE},
counted AS (
    SELECT store, item_brand, count(*) AS n FROM sales
    WHERE store IS NOT NULL AND item_brand IS NOT NULL GROUP BY ALL),
grid AS (
    SELECT store, unnest((SELECT list(DISTINCT item_brand) FROM counted)) AS item_brand
    FROM (SELECT DISTINCT store FROM counted))
SELECT store, item_brand, coalesce(n, 0) AS observed,
       sum(n) OVER (PARTITION BY store) * sum(n) OVER (PARTITION BY item_brand) / sum(n) OVER ()
           AS expected
FROM grid LEFT JOIN counted USING (store, item_brand)
"""

STORE_TAIL_QUANTILES = _SALES_CTE + " UNION ALL ".join(
    f"""SELECT store, {level} AS tail_level, count(*) AS n_values,
               quantile_cont(sales_total, {0.5**level}) AS lower_value,
               quantile_cont(sales_total, {1 - 0.5**level}) AS upper_value,
               (SELECT avg(sales_total) FROM sales WHERE isfinite(sales_total)) AS overall_mean
        FROM sales WHERE store IS NOT NULL AND isfinite(sales_total) GROUP BY store"""
    for level in range(1, 8)
)
