"""Tables that are updated incrementally as new input files arrive.

Late data is never dropped, and results do not depend on arrival order, micro-batch boundaries or
restarts. Rerun a job with the same ``output_dir`` to process only the new files.
``files_per_batch`` limits the size of a micro-batch. ``every`` sets a trigger interval and keeps
the job running; its tables remain readable while it runs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import year

from tidetable.operators.resample import resample
from tidetable.plans.feeds import (
    RECORD_SCHEMAS,
    SALE_VALUE_COLUMNS,
    extract_sales,
    latest_sale_aggregates,
)
from tidetable.plans.retail import with_sale_day, with_sales_total
from tidetable.sources.catalog import load_table, stream_table
from tidetable.sources.output import JobOutput
from tidetable.sources.pages import parse_responses, failed_responses
from tidetable.sources.saved import KeyedTable, id_range_partition
from tidetable.streaming.runner import upsert_stream

_FAILURE_DETAIL_COLUMNS = ("feed_id", "url_path", "http_status", "problem")


def daily_temperature_table(output: JobOutput) -> KeyedTable:
    """Return the table of daily station stats. Sums and counts let late readings update the mean."""
    aggregates = [
        F.sum("n_readings").alias("n_readings"),
        F.sum("temp_sum").alias("temp_sum"),
        F.min("temp_min").alias("temp_min"),
        F.max("temp_max").alias("temp_max"),
    ]
    month = year("obs_day") * 12 + F.month("obs_day")
    return output.keyed_table(
        "daily_temperature", ["station_id", "obs_day"], aggregates, month
    )


def monthly_revenue_table(output: JobOutput) -> KeyedTable:
    """Return the table of sales counts and revenue per store and month."""
    aggregates = [F.sum(name).alias(name) for name in ("n_sales", "revenue")]
    return output.keyed_table(
        "monthly_revenue", ["store", "month_end"], aggregates, year("month_end")
    )


def latest_sales_table(output: JobOutput) -> KeyedTable:
    """Return the table of each sale's latest version, with its source response and record."""
    return output.keyed_table(
        "latest_sales",
        ["sale_id"],
        latest_sale_aggregates(),
        id_range_partition("sale_id"),
    )


def failed_responses_table(output: JobOutput) -> KeyedTable:
    """Return the table of failed responses, with the failure reason in ``problem``."""
    aggregates = [F.max(name).alias(name) for name in _FAILURE_DETAIL_COLUMNS]
    partition = id_range_partition("response_id")
    return output.keyed_table(
        "failed_responses", ["response_id"], aggregates, partition
    )


def stream_daily_temperature(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    files_per_batch: int | None = None,
    every: str | None = None,
) -> DataFrame:
    """Incrementally update each station's daily minimum, mean, maximum and range.

    Writes the ``daily_temperature`` table.
    """

    def to_daily_rows(readings: DataFrame) -> DataFrame:
        return readings.filter(
            "read_at IS NOT NULL AND temperature IS NOT NULL"
        ).selectExpr(
            "station_id",
            "date(read_at) AS obs_day",
            "1L AS n_readings",
            *[f"temperature AS temp_{stat}" for stat in ("sum", "min", "max")],
        )

    daily_table = daily_temperature_table(JobOutput(spark, output_dir))
    readings = stream_table(spark, data_dir, "temperatures", files_per_batch)
    upsert_stream(readings, {daily_table: to_daily_rows}, every)
    return daily_table.read().selectExpr(
        *daily_table.keys,
        "n_readings",
        "temp_min",
        "temp_sum / n_readings AS temp_mean",
        "temp_max",
        "temp_max - temp_min AS temp_diff",
    )


def stream_monthly_revenue(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    files_per_batch: int | None = None,
    every: str | None = None,
) -> DataFrame:
    """Incrementally update each store's monthly sales and revenue in the ``monthly_revenue`` table."""
    aggregates = {"n_sales": ("sale_id", "size"), "revenue": ("sales_total", "sum")}

    def aggregate_by_month(sales: DataFrame) -> DataFrame:
        items = load_table(sales.sparkSession, data_dir, "store_items")
        enriched = with_sales_total(
            with_sale_day(sales.filter("store IS NOT NULL")), items
        )
        return resample(
            enriched,
            "sale_day",
            "month",
            aggregates,
            ["store"],
            "month_end",
            fill_gaps=False,
        )

    monthly_table = monthly_revenue_table(JobOutput(spark, output_dir))
    sales = stream_table(spark, data_dir, "store_sales", files_per_batch)
    upsert_stream(sales, {monthly_table: aggregate_by_month}, every)
    return monthly_table.read()


def stream_sales_pages(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    files_per_batch: int | None = None,
    every: str | None = None,
) -> DataFrame:
    """Upsert the latest version of each sale into the ``latest_sales`` table as pages arrive.

    A late-arriving older response never overwrites a newer one. Failed responses are written to
    the ``failed_responses`` table.
    """
    output = JobOutput(spark, output_dir)
    sales_table = latest_sales_table(output)
    failures_table = failed_responses_table(output)
    responses = stream_table(spark, data_dir, "api_responses", files_per_batch)
    parsed = parse_responses(
        responses.filter("resource_name = 'sales'"), sales=RECORD_SCHEMAS["sales"]
    )
    targets = {
        sales_table: lambda pages: extract_sales(pages).filter("sale_id IS NOT NULL"),
        failures_table: lambda pages: failed_responses(pages).select(
            "response_id", *_FAILURE_DETAIL_COLUMNS
        ),
    }
    upsert_stream(parsed, targets, every)
    return sales_table.read().select("sale_id", *SALE_VALUE_COLUMNS, "response_id")
