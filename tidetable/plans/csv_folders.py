"""Jobs that ingest CSV files from storage, optionally downloading them first."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import isnotnull, lit

from tidetable.operators.joins import lookup_join
from tidetable.plans.csv_imports import ENERGY_CSV_SCHEMA
from tidetable.plans.energy import prepare_series
from tidetable.plans.retail import join_sales, sales_timeline, unreadable_sale_dates
from tidetable.scratch import literal_table, materialize
from tidetable.session import run_concurrently
from tidetable.sources.catalog import SCHEMAS
from tidetable.sources.csv_files import read_csv_folder
from tidetable.sources.output import JobOutput
from tidetable.sources.web import WebClient


def load_retail_files(
    spark: SparkSession, folder: str, output_dir: str | None = None
) -> DataFrame:
    """Build the prepared sales table from a folder's ``sales_*``, ``items_*`` and ``stores_*.csv``.

    Items and stores are deduplicated by key, taking the maximum of each column. Saves the CSV table
    ``combined`` and the report ``unreadable_dates``; the output can be written to the input folder.
    """

    def load(prefix: str, table: str, key: str | None = None) -> DataFrame:
        records = read_csv_folder(spark, folder, SCHEMAS[table], f"{prefix}_*.csv")
        records = records.drop("file_name")
        if key:
            agg_exprs = [
                F.max(name).alias(name) for name in records.columns if name != key
            ]
            records = records.filter(isnotnull(key)).groupBy(key).agg(*agg_exprs)
        return materialize(records)

    sales, items, stores = run_concurrently(
        spark,
        lambda: load("sales", "store_sales"),
        lambda: load("items", "store_items", "item_id"),
        lambda: load("stores", "stores", "store_id"),
    )
    JobOutput(spark, output_dir).export(
        "combined",
        join_sales(sales, items, stores),
        unreadable_dates=unreadable_sale_dates(sales),
    )
    return sales_timeline(sales, items, stores)


def download_energy(
    spark: SparkSession,
    url: str | Sequence[str] | DataFrame,
    output_dir: str | None = None,
) -> DataFrame:
    """Download daily energy CSV files to storage and read them into one typed table.

    ``url`` is a URL, a sequence of URLs, or a DataFrame with a ``url`` column. The raw files are
    retained and listed in ``downloads``. Saves the CSV table ``energy``.
    """
    output = JobOutput(spark, output_dir)
    records = materialize(_download_and_read_energy(spark, url, output))
    output.export("energy", records)
    return records


def download_energy_series(
    spark: SparkSession,
    url: str | Sequence[str] | DataFrame,
    output_dir: str | None = None,
    date_formats: Sequence[str] = (),
) -> DataFrame:
    """Download energy files like ``download_energy`` and prepare them like ``prepare_energy``.

    ``date_formats`` are fallback strftime patterns, such as '%Y/%m/%d', for dates that match none
    of the common formats.
    """
    output = JobOutput(spark, output_dir)
    return prepare_series(
        _download_and_read_energy(spark, url, output), "file_name", output, date_formats
    )


def _download_and_read_energy(
    spark: SparkSession, url: str | Sequence[str] | DataFrame, output: JobOutput
) -> DataFrame:
    if not isinstance(url, DataFrame):
        url = literal_table(
            spark, zip([url] if isinstance(url, str) else url), "url string"
        )
    folder = output.new_folder("copies")
    downloads = WebClient().download(url, folder)
    output.save(downloads=downloads.withColumn("folder", lit(folder)))
    records = materialize(read_csv_folder(spark, folder, ENERGY_CSV_SCHEMA, "*.copy"))
    records = records.withColumnsRenamed(
        {"file_name": "copy_name", "Date": "date_text"}
    )
    joined = lookup_join(records, downloads, ["copy_name"])
    return joined.select("file_name", *records.drop("copy_name").columns)
