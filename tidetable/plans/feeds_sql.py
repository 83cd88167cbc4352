"""DuckDB reference queries for the jobs in ``feeds``."""

from __future__ import annotations

from tidetable.plans.shared_sql import without_nan
from tidetable.sources.catalog import ID, NUMBER, SCHEMAS


def _typed_fields_sql(table: str) -> str:
    """Build a select list that parses the JSON column ``record`` using the schema of ``table``."""
    is_integer = "json_type(record, '$.{0}') IN ('BIGINT', 'UBIGINT')"
    cast_templates = {
        ID: f"CASE WHEN {is_integer} THEN try_cast(record ->> '$.{{0}}' AS BIGINT) END",
        NUMBER: f"""CASE WHEN {is_integer} OR json_type(record, '$.{{0}}') = 'DOUBLE'
                    THEN try_cast(record ->> '$.{{0}}' AS DOUBLE) END""",
    }
    return ", ".join(
        cast_templates.get(field.dataType, "(record ->> '$.{0}')").format(field.name)
        + f" AS {field.name}"
        for field in SCHEMAS[table]
    )


def _unnest_records_sql(cte_name: str, resource: str) -> str:
    return f"""(
        SELECT * EXCLUDE (records), unnest(records) AS record,
               generate_subscripts(records, 1)::INT AS record_no
        FROM {cte_name} WHERE resource_name = '{resource}')"""


_PAGES_CTE = """
WITH RECURSIVE opened AS (
    SELECT * EXCLUDE (body),
           CASE WHEN http_status = 200 AND json_valid(body) THEN body::JSON -> '$.payload' END
               AS payload
    FROM api_responses),
usable AS (
    SELECT response_id, feed_id, resource_name, page_no, url_path,
           CASE WHEN json_type(payload, '$.max_page') IN ('BIGINT', 'UBIGINT')
                THEN try_cast(payload ->> '$.max_page' AS INT) END AS max_page,
           payload ->> '$.next_page' AS next_page,
           json_extract(json_extract(payload, '/' || resource_name), '$[*]') AS records
    FROM opened WHERE json_type(payload, '/' || resource_name) = 'ARRAY'),
by_number AS (
    FROM usable
    QUALIFY response_id = max(response_id) OVER (PARTITION BY feed_id, resource_name, page_no)),
first_pages AS (FROM by_number WHERE page_no = 1),
numbered AS (
    SELECT p.* FROM by_number p JOIN first_pages f USING (feed_id, resource_name)
    WHERE p.page_no BETWEEN 1 AND f.max_page),
by_path AS (
    FROM usable
    QUALIFY response_id = max(response_id) OVER (PARTITION BY feed_id, resource_name, url_path)),
walk AS (
    SELECT response_id, feed_id, resource_name, next_page, [url_path] AS visited
    FROM by_path WHERE url_path = '/api/v1/' || resource_name || '?page=1'
    UNION ALL
    SELECT p.response_id, p.feed_id, p.resource_name, p.next_page, list_append(visited, url_path)
    FROM walk w JOIN by_path p
      ON p.feed_id = w.feed_id AND p.resource_name = w.resource_name AND url_path = w.next_page
    WHERE NOT list_contains(visited, url_path)),
linked AS (SELECT p.*, len(visited)::INT AS hop FROM walk JOIN by_path p USING (response_id))
"""

COMBINED_FEED_SALES = f"""{_PAGES_CTE},
items AS (SELECT feed_id, {_typed_fields_sql("store_items")} FROM {_unnest_records_sql("linked", "items")}),
shops AS (SELECT feed_id, {_typed_fields_sql("stores")} FROM {_unnest_records_sql("linked", "stores")}),
sales AS (SELECT feed_id, {_typed_fields_sql("store_sales")} FROM {_unnest_records_sql("linked", "sales")})
SELECT s.feed_id, i.* EXCLUDE (feed_id), s.* EXCLUDE (feed_id), t.* EXCLUDE (feed_id)
FROM sales s
LEFT JOIN items i ON i.feed_id = s.feed_id AND item = item_id
LEFT JOIN shops t ON t.feed_id = s.feed_id AND store = store_id
"""

SALES_FROM_NUMBERED_PAGES = f"""{_PAGES_CTE}
SELECT feed_id, page_no, record_no, {_typed_fields_sql("store_sales")} FROM {_unnest_records_sql("numbered", "sales")}
"""

APPENDED_SALES = f"""
SELECT * FROM {without_nan("store_sales")}
UNION ALL BY NAME SELECT * EXCLUDE (record_no) FROM ({SALES_FROM_NUMBERED_PAGES})
"""

ITEMS_FROM_LINKED_PAGES = f"""{_PAGES_CTE}
SELECT feed_id, hop, record_no, {_typed_fields_sql("store_items")} FROM {_unnest_records_sql("linked", "items")}
"""

STORES_FROM_FIRST_PAGES = f"""{_PAGES_CTE}
SELECT feed_id, record_no, {_typed_fields_sql("stores")}, max_page, next_page
FROM {_unnest_records_sql("first_pages", "stores")}
"""

PAGING_REPORT = f"""{_PAGES_CTE},
requests AS (
    SELECT feed_id, resource_name, count(*) AS n_responses,
           count(*) FILTER (response_id NOT IN (SELECT response_id FROM usable)) AS n_failed
    FROM api_responses GROUP BY feed_id, resource_name),
loaded AS (
    SELECT feed_id, resource_name, count(*) AS n_pages, sum(len(records))::BIGINT AS n_records,
           count(*) FILTER (page_no = place) AS unbroken
    FROM (SELECT *, rank() OVER (PARTITION BY feed_id, resource_name ORDER BY page_no) AS place
          FROM numbered)
    GROUP BY ALL)
SELECT r.*, max_page, coalesce(n_pages, 0) AS pages_loaded, coalesce(n_records, 0) AS n_records,
       CASE WHEN max_page IS NULL THEN 1 WHEN unbroken < max_page THEN unbroken + 1 END::INT
           AS first_missing_page,
       first_missing_page IS NULL AS is_complete
FROM requests r
LEFT JOIN first_pages USING (feed_id, resource_name)
LEFT JOIN loaded USING (feed_id, resource_name)
"""

LATEST_FETCHED_SALES = f"""{_PAGES_CTE}
SELECT * EXCLUDE (record_no)
FROM (SELECT {_typed_fields_sql("store_sales")}, response_id, record_no FROM {_unnest_records_sql("usable", "sales")})
WHERE sale_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY sale_id ORDER BY response_id DESC, record_no DESC) = 1
"""

REFRESHED_SALES = f"""
WITH fetched AS ({LATEST_FETCHED_SALES})
SELECT * EXCLUDE (response_id),
       if(sale_id IN (SELECT sale_id FROM store_sales), 'replaced', 'inserted') AS origin
FROM fetched
UNION ALL
SELECT DISTINCT *, 'kept' FROM {without_nan("store_sales")} ANTI JOIN fetched USING (sale_id)
"""
