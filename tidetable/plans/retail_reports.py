"""Distributions, frequency tables and statistical tests for sales. Rows are not deduplicated."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, array_position, col, count, explode, lit

from tidetable.functions.dates import day_name, is_weekend, parse_http_date
from tidetable.functions.missing import finite_or_null
from tidetable.operators import rank_tests, summaries
from tidetable.operators.columns import union_tables
from tidetable.operators.crosstab import Crosstab
from tidetable.operators.frequencies import frequency_table
from tidetable.operators.histograms import column_ranges, histogram
from tidetable.operators.joins import lookup_join
from tidetable.operators.profiling import table_info
from tidetable.plans.retail import load_retail, with_sale_day, with_sales_total
from tidetable.scratch import materialize
from tidetable.sources.catalog import load_table


def _weight_by_sales_count(
    sales: DataFrame, dimension: DataFrame, key: str
) -> DataFrame:
    """Return ``n_sales`` per item or store with its dimension columns (null if unmatched)."""
    counts = sales.groupBy(key).agg(count("*").alias("n_sales"))
    joined = counts.join(dimension, col(key) == col(f"{key}_id"), "left")
    return joined.select(*dimension.columns, "n_sales")


def _load_sales_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return ``(store, sales_total)``, materialized because quantiles need multiple passes."""
    sales, items = (
        load_table(spark, data_dir, name) for name in ("store_sales", "store_items")
    )
    return materialize(with_sales_total(sales, items).select("store", "sales_total"))


def combined_sales_info(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the data types and null counts of the joined sales, revealing unmatched join keys.

    Items and stores are weighted by their sales counts, which avoids computing the full join.
    """
    sales, items, stores = load_retail(spark, data_dir)
    profiles = [
        table_info(_weight_by_sales_count(sales, items, "item"), "n_sales"),
        table_info(sales),
        table_info(_weight_by_sales_count(sales, stores, "store"), "n_sales"),
    ]
    column_order = lit([*items.columns, *sales.columns, *stores.columns])
    position = array_position(column_order, col("column_name")).cast("int")
    return (
        union_tables(profiles).withColumn("column_no", position).filter("column_no > 0")
    )


def sales_histograms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute ten-bin equal-width histograms of sale amount and sales-weighted item price."""
    sales, items = (
        load_table(spark, data_dir, name) for name in ("store_sales", "store_items")
    )
    columns = ["sale_amount", "item_price"]
    amount = finite_or_null("sale_amount")
    # The first scan computes the price weights and the amount range; the second bins the amounts.
    per_item = sales.groupBy(col("item").alias("item_id")).agg(
        count("*").alias("n_sales"),
        array(F.min(amount), F.max(amount)).alias("extremes"),
    )
    item_stats = materialize(
        per_item.join(items.select("item_id", "item_price"), "item_id", "left")
    )
    ranges = column_ranges(
        item_stats.withColumn("sale_amount", explode("extremes")), columns
    )
    weighted_values = union_tables(
        [
            sales.selectExpr("sale_amount", "1L AS n_sales"),
            item_stats.select("item_price", "n_sales"),
        ]
    )
    return histogram(weighted_values, columns, weight="n_sales", ranges=ranges)


def univariate_categorical_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the count and percentage of sales for each brand, city and state."""
    sales, items, stores = load_retail(spark, data_dir)
    dimensions = union_tables(
        [
            _weight_by_sales_count(sales, items, "item"),
            _weight_by_sales_count(sales, stores, "store"),
        ]
    )
    return frequency_table(
        dimensions, ["item_brand", "store_city", "store_state"], weight="n_sales"
    )


def crosstab_with_margins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cross-tabulate sales with valid dates by state and weekday, with margins and grand total."""
    sales = with_sale_day(load_table(spark, data_dir, "store_sales"))
    counts = (
        sales.groupBy(
            col("store").alias("store_id"), day_name("sale_day").alias("day_of_week")
        )
        .agg(count("sale_day").alias("n_sales"))
        .join(load_table(spark, data_dir, "stores"), "store_id")
    )
    return (
        Crosstab(counts, "store_state", "day_of_week", weight="n_sales")
        .with_margins()
        .selectExpr(
            "store_state",
            "day_of_week",
            "all_rows AS all_states",
            "observed AS n_sales",
        )
    )


def chi2_expected_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute observed sales counts by store and brand, and expected counts under independence."""
    brands = load_table(spark, data_dir, "store_items").selectExpr(
        "item_id AS item", "item_brand"
    )
    sales = lookup_join(
        load_table(spark, data_dir, "store_sales"), brands, ["item"], "inner"
    )
    return (
        Crosstab(sales, "store", "item_brand")
        .expected()
        .drop("row_total", "column_total")
    )


def mann_whitney_test(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test for each store whether sale amounts differ between weekdays (0) and weekends (1)."""
    sales = load_table(spark, data_dir, "store_sales").filter("store IS NOT NULL")
    flagged = sales.withColumn("weekend", is_weekend(parse_http_date("sale_date")))
    return rank_tests.mann_whitney_test(flagged, "sale_amount", "weekend", ["store"])


def letter_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute seven levels of exact lower and upper tail quantiles of sales totals per store."""
    quantiles = summaries.letter_values(
        _load_sales_totals(spark, data_dir), ["sales_total"], ["store"]
    )
    return quantiles.filter("store IS NOT NULL").drop("column_name")


def approx_sales_outlier_bounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute outlier bounds and counts for each store's sales totals from approximate quartiles."""
    totals = _load_sales_totals(spark, data_dir).filter("store IS NOT NULL")
    bounds = summaries.approx_outlier_counts(totals, ["sales_total"], ["store"])
    return bounds.drop("column_name").withColumnsRenamed(
        {"q1": "approx_q1", "q3": "approx_q3"}
    )
