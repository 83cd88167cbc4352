"""Ingest items, stores and sales from recorded retail API responses."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import bool_or, col, count, lit, max_by, struct

from tidetable.operators.columns import union_tables
from tidetable.plans.retail import join_sales
from tidetable.scratch import materialize
from tidetable.session import repartition_if_small
from tidetable.sources import pages
from tidetable.sources.catalog import SCHEMAS, load_table
from tidetable.sources.links import LinkedListings
from tidetable.sources.output import JobOutput
from tidetable.sources.saved import KeyedTable, id_range_partition

# Record schema for each API resource.
RECORD_SCHEMAS = {
    "items": SCHEMAS["store_items"],
    "stores": SCHEMAS["stores"],
    "sales": SCHEMAS["store_sales"],
}
SALE_VALUE_COLUMNS = [
    name for name in RECORD_SCHEMAS["sales"].names if name != "sale_id"
]


def parse_listings(responses: DataFrame, *resources: str) -> DataFrame:
    """Parse and materialize the responses for ``resources`` so reports and records share one parse."""
    filtered = repartition_if_small(
        responses.filter(col("resource_name").isin(*resources))
    )
    return materialize(
        pages.parse_responses(
            filtered, **{name: RECORD_SCHEMAS[name] for name in resources}
        )
    )


def retail_cold_load(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load each feed's items, stores and sales by following pagination links, then join sales to
    items and stores within the same feed.

    Writes ``items``, ``stores`` and ``sales``; later runs reuse them only if all three exist.
    Writes ``combined`` on every run, and ``unfinished_listings`` whenever pages are read.
    """
    output = JobOutput(spark, output_dir)
    tables = {name: output.table(name) for name in RECORD_SCHEMAS}
    missing_names = [name for name, table in tables.items() if not table.is_saved()]
    if missing_names:
        responses = load_table(spark, data_dir, "api_responses")
        listings = LinkedListings(parse_listings(responses, *RECORD_SCHEMAS))
        to_replace = {
            tables[name]: listings.records(name)
            for name in tables
            if name not in missing_names
        }
        to_create = {tables[name]: listings.records(name) for name in missing_names}
        # Write missing tables last so an interrupted run can't leave a mix of stale and new
        # tables that looks like a complete load.
        output.overwrite(to_replace)
        output.overwrite(
            {**to_create, output.table("unfinished_listings"): listings.unfinished()}
        )
    saved_dfs = {name: table.read() for name, table in tables.items()}
    items, stores, sales = (
        saved_dfs[name].drop("hop", "record_no") for name in RECORD_SCHEMAS
    )
    combined_table = output.table("combined")
    combined_table.overwrite(join_sales(sales, items, stores, within=["feed_id"]))
    return combined_table.read()


def acquire_sales_pages(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    cached: bool = False,
) -> DataFrame:
    """Load each feed's sales records using page-number pagination.

    Writes the CSV table ``sales`` and the ``missing_pages`` report. If ``cached`` is set and the
    table already exists, reads it instead of parsing the pages.
    """
    output = JobOutput(spark, output_dir)
    if cached and output.csv_table("sales").is_saved():
        return output.csv_table("sales").read()
    parsed = parse_listings(load_table(spark, data_dir, "api_responses"), "sales")
    sales_pages = materialize(
        pages.numbered_pages(parsed).select("feed_id", "page_no", "sales")
    )
    sales = pages.explode_records(sales_pages, "sales", ["feed_id", "page_no"])
    output.export("sales", sales, missing_pages=pages.missing_pages(parsed))
    return sales


def acquire_items_by_cursor(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load each feed's item catalogue by following next-page links to the last page.

    Writes the CSV table ``items`` and reports broken or cyclic links in ``unfinished_listings``.
    """
    output = JobOutput(spark, output_dir)
    listings = LinkedListings(
        parse_listings(load_table(spark, data_dir, "api_responses"), "items")
    )
    items = listings.records("items")
    output.export("items", items, unfinished_listings=listings.unfinished())
    return items


def acquire_stores_first_page(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load only the first page of each feed's store listing, with its pagination metadata.

    Writes the CSV table ``stores`` and reports feeds with no valid first page in ``failed_feeds``.
    """
    responses = load_table(spark, data_dir, "api_responses").filter("page_no = 1")
    parsed = parse_listings(responses, "stores")
    pagination_columns = ["max_page", "next_page"]
    stores = pages.explode_records(
        pages.latest_valid_responses(parsed, "page_no"),
        "stores",
        ["feed_id", *pagination_columns],
    ).select(
        "feed_id", "record_no", *RECORD_SCHEMAS["stores"].names, *pagination_columns
    )
    failed_feeds = (
        parsed.groupBy("feed_id")
        .agg(
            count("*").alias("n_responses"),
            count("problem").alias("n_failed"),
            max_by("problem", "response_id").alias("last_problem"),
        )
        .filter("n_failed = n_responses")
    )
    JobOutput(spark, output_dir).export("stores", stores, failed_feeds=failed_feeds)
    return stores


def api_paging_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each listing's failed requests, record count and pages missing from its page count."""
    responses = repartition_if_small(load_table(spark, data_dir, "api_responses"))
    return pages.paging_report(materialize(pages.parse_responses(responses)))


def appended_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union ``store_sales`` with the records from all numbered sales pages, keeping duplicates.

    ``feed_id`` and ``page_no`` identify each row's source and are null for ``store_sales`` rows.
    """
    parsed = parse_listings(load_table(spark, data_dir, "api_responses"), "sales")
    fetched = pages.explode_records(
        pages.numbered_pages(parsed), "sales", ["feed_id", "page_no"]
    )
    return union_tables(
        [load_table(spark, data_dir, "store_sales"), fetched.drop("record_no")]
    )


def extract_sales(parsed: DataFrame) -> DataFrame:
    """Return ``(response_id, record_no, *fields)`` for every sale in a valid response of any feed."""
    return pages.explode_records(
        parsed.filter("problem IS NULL"), "sales", ["response_id"]
    )


def latest_sale_aggregates() -> list[Column]:
    """Return aggregates that select a sale's latest record by ``(response_id, record_no)``.

    Null values in the latest record are preserved.
    """
    version = struct("response_id", "record_no")
    latest = max_by(struct(*SALE_VALUE_COLUMNS, "response_id", "record_no"), version)
    return [
        latest[name].alias(name)
        for name in (*SALE_VALUE_COLUMNS, "response_id", "record_no")
    ]


def refreshed_sales_table(output: JobOutput) -> KeyedTable:
    """Return the keyed table that holds the latest version of each sale.

    ``in_start`` flags sales that were present in the initial load.
    """
    merge_exprs = [*latest_sale_aggregates(), bool_or("in_start").alias("in_start")]
    return output.keyed_table(
        "refreshed_sales", ["sale_id"], merge_exprs, id_range_partition("sale_id")
    )


def refresh_sales_table(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert the sales from the API responses into ``refreshed_sales``.

    The table is initialized from ``store_sales``, and each run rewrites only the ID-range
    partitions that contain fetched sales. ``origin`` gives each sale's status relative to the
    initial load. Writes the ``unusable_responses`` and ``records_without_id`` reports.
    """
    output = JobOutput(spark, output_dir)
    table = refreshed_sales_table(output)
    if not table.is_saved():
        # Rows that share a sale_id are exact duplicates, so distinct() is enough. The null
        # version sorts before that of any fetched record.
        metadata_exprs = [
            "bigint(NULL) AS response_id",
            "int(NULL) AS record_no",
            "true AS in_start",
        ]
        sales = load_table(spark, data_dir, "store_sales").distinct()
        table.overwrite(sales.selectExpr("*", *metadata_exprs))

    parsed = parse_listings(load_table(spark, data_dir, "api_responses"), "sales")
    records = extract_sales(parsed)
    with output.saving(
        unusable_responses=pages.failed_responses(parsed),
        records_without_id=records.filter("sale_id IS NULL"),
    ):
        table.upsert(
            records.filter("sale_id IS NOT NULL").withColumn("in_start", lit(False))
        )
    origin_expr = """CASE WHEN response_id IS NULL THEN 'kept'
                     WHEN in_start THEN 'replaced' ELSE 'inserted' END"""
    return table.read().selectExpr(
        "sale_id", *SALE_VALUE_COLUMNS, f"{origin_expr} AS origin"
    )
