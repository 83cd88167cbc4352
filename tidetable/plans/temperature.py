"""Daily and monthly temperature time series per station.

Timestamps are used as stored, with no time zone conversion, and readings are not deduplicated.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from tidetable.operators.columns import union_tables
from tidetable.operators.frequencies import row_counts
from tidetable.operators.ordering import (
    value_at_extreme,
    first_n_per_group,
    flag_extreme_period,
    top_k,
)
from tidetable.operators.resample import resample
from tidetable.sources.catalog import load_table

STATION_KEY = ["station_id"]


def daily_temperature_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily minimum, mean, maximum and range per station, filling in missing days."""
    aggregations = {
        "n_readings": ("temperature", "count"),
        "temp_min": ("temperature", "min"),
        "temp_mean": ("temperature", "mean"),
        "temp_max": ("temperature", "max"),
        "temp_diff": ("temperature", "range"),
    }
    readings = load_table(spark, data_dir, "temperatures")
    return resample(readings, "read_at", "day", aggregations, STATION_KEY, "obs_day")


def monthly_temperature_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly mean temperature and mean daily range per station, filling in missing months.

    Daily aggregates include sums and counts, so the same scan also yields the mean of all readings.
    """
    daily_aggs = {name: ("temperature", name) for name in ("count", "sum", "range")}
    monthly_aggs = {
        "count": ("count", "sum"),
        "sum": ("sum", "sum"),
        "range": ("range", "mean"),
    }
    readings = load_table(spark, data_dir, "temperatures")
    daily = resample(
        readings, "read_at", "day", daily_aggs, STATION_KEY, "obs_day", fill_gaps=False
    )
    return resample(
        daily, "obs_day", "month", monthly_aggs, STATION_KEY, "month_end"
    ).selectExpr(
        *STATION_KEY,
        "month_end",
        "try_divide(sum, count) AS temp_mean",
        "range AS mean_daily_range",
    )


def temperature_record_months(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each station's coldest month, warmest month and month with the largest mean daily range."""
    monthly = monthly_temperature_stats(spark, data_dir).filter("temp_mean IS NOT NULL")
    monthly = flag_extreme_period(
        monthly, "coldest", "temp_mean", "month_end", STATION_KEY, lowest=True
    )
    monthly = flag_extreme_period(
        monthly, "warmest", "temp_mean", "month_end", STATION_KEY
    )
    monthly = flag_extreme_period(
        monthly, "most_variable", "mean_daily_range", "month_end", STATION_KEY
    )
    return monthly.groupBy(*STATION_KEY).agg(
        value_at_extreme("coldest", "month_end").alias("coldest_month"),
        value_at_extreme("coldest", "temp_mean").alias("coldest_mean"),
        value_at_extreme("warmest", "month_end").alias("warmest_month"),
        value_at_extreme("warmest", "temp_mean").alias("warmest_mean"),
        value_at_extreme("most_variable", "month_end").alias("most_variable_month"),
        value_at_extreme("most_variable", "mean_daily_range").alias("mean_daily_range"),
    )


def extreme_temperature_months(
    spark: SparkSession, data_dir: str, k: int = 3
) -> DataFrame:
    """Return each station's ``k`` coldest and ``k`` warmest months, ranked by mean temperature.

    Means are rounded to nine decimals so that floating-point error does not break ties. The
    earlier of two tied months ranks first.
    """
    readings = load_table(spark, data_dir, "temperatures")
    aggregations = {"temp_mean": ("temperature", "mean")}
    monthly = resample(
        readings,
        "read_at",
        "month",
        aggregations,
        STATION_KEY,
        "month_end",
        fill_gaps=False,
    )
    monthly = monthly.withColumn("temp_mean", F.round("temp_mean", 9))
    rankings = [
        top_k(monthly, k, "temp_mean", "month_end", STATION_KEY, lowest).withColumn(
            "kind", lit(kind)
        )
        for kind, lowest in (("coldest", True), ("warmest", False))
    ]
    return union_tables(rankings).select(
        *STATION_KEY, "kind", "position", "month_end", "temp_mean"
    )


def first_readings(spark: SparkSession, data_dir: str, n: int = 5) -> DataFrame:
    """Return the first ``n`` readings per station, ordered by timestamp."""
    readings = load_table(spark, data_dir, "temperatures")
    order_by = ["read_at", "temperature"]
    earliest = first_n_per_group(readings, n, order_by, STATION_KEY, "reading_no")
    return earliest.select(*STATION_KEY, "reading_no", *order_by)


def temperature_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the occurrences of each row with no missing values, revealing duplicate readings."""
    return row_counts(load_table(spark, data_dir, "temperatures"))
