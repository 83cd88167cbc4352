"""Parse records from the stored responses of a paginated JSON API.

A response is valid if its status is 200 and its body is well-formed JSON of the form
``{"payload": {"max_page": 9, "next_page": "<url path>", "<resource name>": [records]}}``.
When a page was fetched more than once, the valid response with the highest id is used.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    desc,
    expr,
    from_json,
    get,
    inline,
    isnull,
    lit,
    posexplode,
    row_number,
    transform,
    when,
)
from pyspark.sql.types import ArrayType, StructType

from tidetable.functions.numeric import total
from tidetable.operators.joins import lookup_join
from tidetable.operators.ordering import latest_per_key

# A listing is one resource of one feed.
LISTING_KEYS = ["feed_id", "resource_name"]
_REQUEST_COLUMNS = ["response_id", *LISTING_KEYS, "page_no", "url_path", "http_status"]
_COUNT_COLUMNS = ("n_responses", "n_failed", "n_records")

_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
_SENTINEL = f"mark{uuid.uuid4().hex}"

# Parse as a typed field: a string map cannot distinguish the string "2" from the number 2.
_PAGE_COUNT_SQL = "from_json(body, 'payload struct<max_page: int>').payload.max_page"

# Page numbers are 32-bit, so a listing has at most 32,768 blocks of this many pages.
_PAGES_PER_BLOCK = 65_536


def _parse_json_records(json_array: Column, schema: StructType) -> Column:
    """Parse a JSON array into structs. A slower per-element fallback isolates non-object entries."""
    per_element = transform(
        from_json(json_array, "array<string>"),
        lambda text: from_json(text, schema, _STRICT_JSON_OPTIONS),
    )
    return coalesce(
        from_json(json_array, ArrayType(schema), _STRICT_JSON_OPTIONS), per_element
    )


def parse_responses(responses: DataFrame, **record_schemas: StructType) -> DataFrame:
    """Parse each response into request columns, ``problem``, ``max_page``, ``next_page``, ``n_records``.

    ``problem`` is the failure reason, or null for a valid response. Each keyword argument names a
    resource and adds a column of that name with the records from that resource's responses. Missing
    fields and values of the wrong type are null; fields not in the schema are ignored. ``max_page``
    is only set for page 1, since the page count from other pages is never used.
    """
    # Spark stops parsing after the first JSON value. Wrapping the body makes trailing text an error,
    # and a body that tries to close the wrapper itself cannot forge the random sentinel at its end.
    wrapped_body = concat(
        lit(f'{{"{_SENTINEL}":['), "body", lit(f',{{"{_SENTINEL}":true}}]}}')
    )
    document = from_json(
        wrapped_body,
        f"{_SENTINEL} array<struct<payload: map<string, string>, {_SENTINEL}: boolean>>, broken string",
        {**_STRICT_JSON_OPTIONS, "columnNameOfCorruptRecord": "broken"},
    )
    wrapper_array = f"document.{_SENTINEL}"
    # The payload map cannot distinguish an array from a string containing one, but a variant can.
    is_text_sql = """contains(body, '"[') AND 'STRING' <=> schema_of_variant(try_variant_get(
        try_parse_json(body), '$.payload', 'map<string, variant>')[resource_name])"""
    payloads = (
        responses.withColumn("document", when(col("http_status") == 200, document))
        .selectExpr(
            *_REQUEST_COLUMNS,
            f"{is_text_sql} AS is_text",
            f"document.broken IS NULL AND get({wrapper_array}, 1).{_SENTINEL} AS valid",
            f"get({wrapper_array}, 0).payload AS payload",
            f"if(page_no = 1, {_PAGE_COUNT_SQL}, NULL) AS max_page",
        )
        .selectExpr(
            "*", "if(valid AND NOT is_text, payload[resource_name], NULL) AS listed"
        )
        .selectExpr("*", "json_array_length(listed) AS n_records")
    )
    problem_sql = """CASE WHEN http_status IS NULL THEN 'no answer'
                      WHEN http_status != 200 THEN 'error status'
                      WHEN valid IS NOT TRUE THEN 'malformed body'
                      WHEN n_records IS NULL THEN 'no record list' END"""
    record_columns = [
        when(
            col("resource_name") == name, _parse_json_records(col("listed"), schema)
        ).alias(name)
        for name, schema in record_schemas.items()
    ]
    return payloads.select(
        *_REQUEST_COLUMNS,
        expr(f"{problem_sql} AS problem"),
        "max_page",
        expr("payload['next_page'] AS next_page"),
        "n_records",
        *record_columns,
    )


def failed_responses(parsed: DataFrame) -> DataFrame:
    """Return the failed requests, with the failure reason in ``problem``."""
    return parsed.filter("problem IS NOT NULL").select(*_REQUEST_COLUMNS, "problem")


def latest_valid_responses(parsed: DataFrame, page_key: str) -> DataFrame:
    """Return the latest valid response per listing and ``page_key`` ('page_no' or 'url_path')."""
    return latest_per_key(
        parsed.filter("problem IS NULL"), [*LISTING_KEYS, page_key], ["response_id"]
    )


def explode_records(
    pages: DataFrame, resource: str, keep_columns: Sequence[str] = ()
) -> DataFrame:
    """Return one row per ``resource`` record with ``keep_columns``, ``record_no`` and its fields."""
    exploded = pages.select(
        *keep_columns, posexplode(resource).alias("_place", "_record")
    )
    return exploded.selectExpr(*keep_columns, "_place + 1 AS record_no", "_record.*")


def page_counts(parsed: DataFrame) -> DataFrame:
    """Return ``(*LISTING_KEYS, last_page)`` for each listing whose first page has a page count."""
    first_pages = latest_valid_responses(parsed.filter("page_no = 1"), "page_no")
    return first_pages.filter("max_page IS NOT NULL").selectExpr(
        *LISTING_KEYS, "max_page AS last_page"
    )


def numbered_pages(parsed: DataFrame) -> DataFrame:
    """Return the latest valid response for pages 1 to ``last_page`` of each listing."""
    with_last_page = lookup_join(parsed, page_counts(parsed), LISTING_KEYS, "inner")
    return latest_valid_responses(
        with_last_page.filter("page_no BETWEEN 1 AND last_page"), "page_no"
    )


def _aggregate_page_blocks(parsed: DataFrame) -> DataFrame:
    """Compute totals and ``gaps`` per block of pages, so that no task holds an entire listing."""
    valid_page_sql = "problem IS NULL AND page_no BETWEEN 1 AND last_page"
    per_page = (
        lookup_join(parsed, page_counts(parsed), LISTING_KEYS)
        .groupBy(*LISTING_KEYS, "last_page", "page_no")
        .agg(
            expr("count(*) AS n_responses"),
            expr("count(problem) AS n_failed"),
            expr(
                f"max_by(n_records, response_id) FILTER (WHERE {valid_page_sql}) AS n_records"
            ),
        )
    )
    block = expr(f"page_no DIV {_PAGES_PER_BLOCK} AS block")
    blocks = per_page.groupBy(*LISTING_KEYS, "last_page", block).agg(
        *[total(name).alias(name) for name in _COUNT_COLUMNS],
        expr(
            "array_sort(collect_list(if(n_records IS NULL, NULL, page_no))) AS loaded"
        ),
    )
    descending_window = Window.partitionBy(*LISTING_KEYS).orderBy(desc("block"))
    later_blocks_window = descending_window.rowsBetween(Window.unboundedPreceding, -1)
    candidate_gaps_sql = """transform(loaded, (page, place) -> named_struct(
        'first_missing', try_add(page, 1),
        'last_missing', coalesce(get(loaded, place + 1) - 1, next_loaded - 1, last_page)))"""
    gaps_sql = f"""if(
        last_page IS NULL AND is_last_block,
        array(named_struct('first_missing', 1, 'last_missing', int(NULL))),
        filter({candidate_gaps_sql}, gap -> gap.first_missing <= gap.last_missing))"""
    return blocks.withColumns(
        {
            "next_loaded": F.min(get("loaded", 0)).over(later_blocks_window),
            "is_last_block": row_number().over(descending_window) == 1,
        }
    ).withColumn("gaps", expr(gaps_sql))


def missing_pages(parsed: DataFrame) -> DataFrame:
    """Return page ranges with no valid response as ``(*LISTING_KEYS, first_missing, last_missing)``.

    A listing without a page count has a single range that starts at page 1, with a null ``last_missing``.
    """
    return _aggregate_page_blocks(parsed).select(*LISTING_KEYS, inline("gaps"))


def paging_report(parsed: DataFrame) -> DataFrame:
    """Summarize each listing's failed requests, loaded pages and records, and first missing page."""
    n_responses, n_failed, n_records = (
        F.sum(name).alias(name) for name in _COUNT_COLUMNS
    )
    return (
        _aggregate_page_blocks(parsed)
        .groupBy(*LISTING_KEYS)
        .agg(
            n_responses,
            n_failed,
            expr("max(last_page) AS max_page"),
            expr("sum(size(loaded)) AS pages_loaded"),
            n_records,
            expr("min(get(gaps, 0).first_missing) AS first_missing_page"),
        )
        .withColumn("is_complete", isnull("first_missing_page"))
    )
