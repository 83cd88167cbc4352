"""Jobs that join sales to items and stores and aggregate them into time series.

Sales rows are not deduplicated. Sale dates are parsed only in the format
'Tue, 01 Jan 2013 00:00:00 GMT', and month and weekday are derived in UTC.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import compress

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import avg, count, expr, month

from tidetable.functions.dates import (
    day_name,
    parse_http_date,
    parse_http_time,
    ntz_to_utc_timestamp,
)
from tidetable.functions.numeric import total
from tidetable.operators.columns import require_columns
from tidetable.operators.joins import lookup_join
from tidetable.operators.ordering import flag_extreme_period, sort_rows
from tidetable.operators.resample import resample
from tidetable.session import fits_broadcast, repartition_if_small
from tidetable.sources.catalog import load_table
from tidetable.sources.output import JobOutput

_TABLES = ("store_sales", "store_items", "stores")
_SALES_TOTAL = "nanvl(sale_amount * item_price, NULL)"

# Prepared sales columns in output order, after sale_date and before the derived columns.
PREPARED_COLUMNS = (
    "store_id",
    "item_id",
    "sale_id",
    "sale_amount",
    "item_upc14",
    "item_upc12",
    "item_brand",
    "item_name",
    "item_price",
    "store_address",
    "store_zipcode",
    "store_city",
    "store_state",
)


def load_retail(spark: SparkSession, data_dir: str) -> list[DataFrame]:
    """Load the sales, items and stores tables, in that order."""
    return [load_table(spark, data_dir, name) for name in _TABLES]


def join_sales(
    sales: DataFrame, items: DataFrame, stores: DataFrame, within: Sequence[str] = ()
) -> DataFrame:
    """Left join sales to items and stores, returning the item, sale and store columns in order.

    ``within`` lists additional join keys shared by all three tables, such as the source feed.
    """
    shared_keys = {key: key for key in within}
    with_items = lookup_join(sales, items, {**shared_keys, "item": "item_id"})
    combined = lookup_join(
        with_items, stores, {**shared_keys, "store": "store_id"}, key_source=sales
    )
    return combined.select(
        *dict.fromkeys([*items.columns, *sales.columns, *stores.columns])
    )


def with_sales_total(sales: DataFrame, items: DataFrame) -> DataFrame:
    """Add ``item_price`` and ``sales_total`` (``sale_amount * item_price``)."""
    prices = items.selectExpr("item_id AS item", "item_price")
    with_prices = lookup_join(sales, prices, ["item"])
    return with_prices.withColumn("sales_total", expr(_SALES_TOTAL))


def with_sale_day(sales: DataFrame) -> DataFrame:
    """Add ``sale_day``, the UTC date of the sale, or null if ``sale_date`` cannot be parsed."""
    return sales.withColumn("sale_day", parse_http_date("sale_date"))


def unreadable_sale_dates(sales: DataFrame) -> DataFrame:
    """Return ``(sale_id, sale_date)`` for sales with a missing or unparseable date."""
    return sales.filter(parse_http_date("sale_date").isNull()).select(
        "sale_id", "sale_date"
    )


def sales_timeline(sales: DataFrame, items: DataFrame, stores: DataFrame) -> DataFrame:
    """Return the joined sales sorted by timestamp, with month, weekday and sales total."""
    parsed = require_columns(sales, ["sale_date"]).withColumn(
        "_utc", parse_http_time("sale_date")
    )
    # Broadcast joins preserve order, so join small tables after the sort to avoid shuffling strings.
    lookups = [(items, {"item": "item_id"}), (stores, {"store": "store_id"})]
    broadcast_mask = [fits_broadcast(table) for table, _ in lookups]
    df = parsed
    for table, join_keys in compress(lookups, [not fits for fits in broadcast_mask]):
        df = lookup_join(df, table, join_keys, key_source=parsed)
    # The optimizer eliminates a sort below a join; this partition-dependent filter prevents that.
    df = sort_rows(df.drop("sale_date"), "_utc", "sale_id").filter(
        "spark_partition_id() >= 0"
    )
    for table, join_keys in compress(lookups, broadcast_mask):
        df = lookup_join(df, table, join_keys)
    return require_columns(df, PREPARED_COLUMNS).select(
        ntz_to_utc_timestamp("_utc").alias("sale_date"),
        *PREPARED_COLUMNS,
        month("_utc").alias("month"),
        day_name("_utc").alias("day_of_week"),
        expr(f"{_SALES_TOTAL} AS sales_total"),
    )


def combine_sales(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Join each sale to its item and store, and save the result as the CSV table ``combined``."""
    sales, items, stores = load_retail(spark, data_dir)
    combined = join_sales(repartition_if_small(sales), items, stores)
    JobOutput(spark, output_dir).export("combined", combined)
    return combined


def combine_sales_shared_keys(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Like ``combine_sales``, but keep one column per join key and save the CSV table ``export``."""
    sales, items, stores = load_retail(spark, data_dir)
    combined = repartition_if_small(sales)
    for key, table in (("item", items), ("store", stores)):
        lookup = table.withColumnRenamed(f"{key}_id", key)
        combined = lookup_join(combined, lookup, [key], key_source=sales)
    JobOutput(spark, output_dir).export("export", combined)
    return combined


def prepare_sales(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build the time-ordered sales table with month, weekday and sales total.

    Sales with a missing or unparseable date sort last and are saved to ``unreadable_dates``.
    """
    sales, items, stores = load_retail(spark, data_dir)
    JobOutput(spark, output_dir).save(unreadable_dates=unreadable_sale_dates(sales))
    return sales_timeline(repartition_if_small(sales), items, stores)


def _monthly_item_sales(sales: DataFrame, *extra_keys: str) -> DataFrame:
    """Return ``(item, *extra_keys, month_end, n_sales, sale_amount)`` for months with sales."""
    aggregations = {
        "n_sales": ("sale_id", "size"),
        "sale_amount": ("sale_amount", "sum"),
    }
    with_day = with_sale_day(sales)
    group_keys = ["item", *extra_keys]
    return resample(
        with_day,
        "sale_day",
        "month",
        aggregations,
        group_keys,
        "month_end",
        fill_gaps=False,
    )


def monthly_sales_revenue(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Compute revenue per calendar month from raw sales and prices, filling in missing months.

    Units are pre-aggregated by item and month to reduce the input to the price join. Sales with
    a missing or unparseable date are excluded and saved to ``unreadable_dates``.
    """
    sales = load_table(spark, data_dir, "store_sales")
    items = load_table(spark, data_dir, "store_items")
    # Group by sign and finiteness so that sums are never NaN (Inf - Inf) and the amounts in a
    # group have a defined total for the same prices (0 * Inf is NaN).
    amount_class = expr(
        "signum(sale_amount) * if(abs(sale_amount) = double('Infinity'), 2, 1)"
    )
    monthly_units = _monthly_item_sales(
        sales.withColumn("_kind", amount_class), "_kind"
    )
    with_prices = monthly_units.join(items, expr("item = item_id"), "left")
    with_prices = with_prices.withColumn("sales_total", expr(_SALES_TOTAL))
    aggregations = {"n_sales": ("n_sales", "sum"), "revenue": ("sales_total", "sum")}
    with JobOutput(spark, output_dir).saving(
        unreadable_dates=unreadable_sale_dates(sales)
    ):
        return resample(
            with_prices, "month_end", "month", aggregations, label="month_end"
        )


def _load_priced_store_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    sales, items, stores = load_retail(spark, data_dir)
    sales = sales.withColumnRenamed("store", "store_id")
    matched_sales = lookup_join(sales, stores.select("store_id"), ["store_id"], "semi")
    return with_sales_total(with_sale_day(matched_sales), items)


def monthly_store_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly sales count, units and revenue per store, filling in missing months."""
    aggregations = {
        "n_sales": ("sale_id", "size"),
        "units": ("sale_amount", "sum"),
        "revenue": ("sales_total", "sum"),
    }
    sales = _load_priced_store_sales(spark, data_dir)
    return resample(sales, "sale_day", "month", aggregations, ["store_id"], "month_end")


def sales_by_month_and_weekday(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate each store's sales by month of year and day of week to show seasonality."""
    return (
        _load_priced_store_sales(spark, data_dir)
        .groupBy(
            "store_id",
            month("sale_day").alias("month"),
            day_name("sale_day").alias("day_of_week"),
        )
        .agg(
            count("sale_day").alias("n_sales"),
            total("sales_total").alias("total_sum"),
            avg("sales_total").alias("total_mean"),
        )
        .filter("n_sales > 0")
    )


def item_peak_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the calendar month in which each catalogue item sold the most units."""
    sales = load_table(spark, data_dir, "store_sales")
    monthly = _monthly_item_sales(
        sales.filter("item IS NOT NULL AND abs(sale_amount) < double('Infinity')")
    )
    peaks = flag_extreme_period(
        monthly, "is_peak", "sale_amount", "month_end", ["item"]
    ).filter("is_peak")
    items = load_table(spark, data_dir, "store_items")
    return peaks.join(items, expr("item = item_id")).selectExpr(
        "item_id",
        "month_end AS peak_month",
        "sale_amount AS units",
        f"{_SALES_TOTAL} AS revenue",
    )
