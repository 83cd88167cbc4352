"""Monthly, yearly and seasonal aggregations of daily weather reports, one series per station.

Dates are used as stored, labels are matched exactly, and reports are not deduplicated.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, expr, month, when

from tidetable.functions.missing import indicator
from tidetable.functions.numeric import total
from tidetable.operators import summaries
from tidetable.operators.crosstab import Crosstab
from tidetable.operators.frequencies import value_counts
from tidetable.operators.joins import align_series
from tidetable.operators.ordering import value_at_extreme, flag_extreme_period
from tidetable.operators.resample import resample
from tidetable.sources.catalog import load_table

STATION_KEY = ["station_id"]
WEATHER_TYPES = ("sun", "rain", "fog", "drizzle", "snow")


def _load_weather_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the reports and add ``wet``: 1 if precipitation is above 0, else 0 (including null)."""
    reports = load_table(spark, data_dir, "daily_weather")
    return reports.withColumn("wet", indicator(col("precipitation") > 0))


def _resample_monthly(reports: DataFrame, **aggregations: tuple[str, str]) -> DataFrame:
    return resample(
        reports, "obs_date", "month", aggregations, STATION_KEY, "month_end"
    )


def monthly_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly total precipitation and total and mean wind per station, filling gaps."""
    return _resample_monthly(
        _load_weather_reports(spark, data_dir),
        precipitation_sum=("precipitation", "sum"),
        wind_sum=("wind", "sum"),
        wind_mean=("wind", "mean"),
    )


def monthly_weather_maxima(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each column's monthly maximum per station, including strings and filling gaps."""
    max_aggregations = {
        f"{name}_max": (name, "max") for name in ("precipitation", "wind", "weather")
    }
    return _resample_monthly(_load_weather_reports(spark, data_dir), **max_aggregations)


def weather_record_months(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each station's months with the wettest day, most precipitation and highest mean wind."""
    monthly_df = _resample_monthly(
        _load_weather_reports(spark, data_dir),
        precipitation_max=("precipitation", "max"),
        precipitation_sum=("precipitation", "sum"),
        wind_mean=("wind", "mean"),
    )
    # A month without measurements sums to 0. Set it to null so it cannot tie with dry months.
    monthly_df = monthly_df.withColumn(
        "precipitation_sum",
        expr("if(precipitation_max IS NULL, NULL, precipitation_sum)"),
    )
    record_metrics = {
        "wettest_day_month": "precipitation_max",
        "wettest_month": "precipitation_sum",
        "windiest_month": "wind_mean",
    }
    agg_exprs = []
    for record_col, metric_col in record_metrics.items():
        monthly_df = flag_extreme_period(
            monthly_df, record_col, metric_col, "month_end", STATION_KEY
        )
        agg_exprs.append(value_at_extreme(record_col, "month_end").alias(record_col))
        agg_exprs.append(value_at_extreme(record_col, metric_col).alias(metric_col))
    return monthly_df.groupBy(*STATION_KEY).agg(*agg_exprs)


def sunny_days_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each station's sunny reports per year and flag its sunniest year."""
    sunny_df = _load_weather_reports(spark, data_dir).filter("weather = 'sun'")
    aggregations = {"sunny_days": ("weather", "count")}
    yearly_df = resample(
        sunny_df, "obs_date", "year", aggregations, STATION_KEY, "year_end"
    )
    return flag_extreme_period(
        yearly_df, "is_sunniest", "sunny_days", "year_end", STATION_KEY
    )


def rain_days_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each station's rain reports per calendar month and flag its rainiest month."""
    rainy_df = _load_weather_reports(spark, data_dir).filter("weather = 'rain'")
    monthly_df = _resample_monthly(rainy_df, rain_days=("weather", "count"))
    return flag_extreme_period(
        monthly_df, "is_rainiest", "rain_days", "month_end", STATION_KEY
    )


def seasonal_precipitation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate precipitation amount and frequency by station and month, across all years."""
    monthly_df = (
        _load_weather_reports(spark, data_dir)
        .filter("obs_date IS NOT NULL")
        .groupBy(*STATION_KEY, month("obs_date").alias("month"))
        .agg(
            total("precipitation").alias("precipitation_sum"),
            avg("precipitation").alias("precipitation_mean"),
            F.sum("wet").alias("wet_days"),
            avg("wet").alias("wet_share"),
        )
    )
    monthly_df = flag_extreme_period(
        monthly_df, "is_wettest", "precipitation_sum", "month", STATION_KEY
    )
    return flag_extreme_period(
        monthly_df, "is_most_often_wet", "wet_share", "month", STATION_KEY
    )


def weather_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise the whole table in one row: its date range and five statistics per measure."""
    return summaries.overview(
        _load_weather_reports(spark, data_dir), "obs_date", ["precipitation", "wind"]
    )


def weather_kind_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the reports per weather label, including null, in descending order of frequency."""
    return value_counts(
        _load_weather_reports(spark, data_dir), "weather", keep_missing=True
    )


def weather_kinds_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cross-tabulate each station's reports by month of the year, with a column per weather type.

    ``other`` counts the non-null labels that are not in ``WEATHER_TYPES``.
    """
    label = col("weather")
    weather_type = when(label.isin(*WEATHER_TYPES), label).when(
        label.isNotNull(), "other"
    )
    reports = _load_weather_reports(spark, data_dir).withColumns(
        {"month": month("obs_date"), "kind": weather_type}
    )
    return Crosstab(reports, "month", "kind", STATION_KEY).wide(
        [*WEATHER_TYPES, "other"]
    )


def aligned_daily_climate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Full outer join daily temperatures and daily weather on station and day."""

    def load_daily(
        table_name: str, time_col: str, **aggregations: tuple[str, str]
    ) -> DataFrame:
        df = load_table(spark, data_dir, table_name)
        return resample(
            df, time_col, "day", aggregations, STATION_KEY, "obs_day", fill_gaps=False
        )

    temperature_df = load_daily(
        "temperatures",
        "read_at",
        temp_mean=("temperature", "mean"),
        temp_diff=("temperature", "range"),
    )
    weather_df = load_daily(
        "daily_weather",
        "obs_date",
        precipitation=("precipitation", "mean"),
        wind=("wind", "mean"),
    )
    return align_series(temperature_df, weather_df, [*STATION_KEY, "obs_day"])


def chi2_test(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a chi-squared independence test per station of wet days and summer (April-September)."""
    reports = _load_weather_reports(spark, data_dir).withColumn(
        "summer", month("obs_date").between(4, 9)
    )
    return Crosstab(reports, "wet", "summer", STATION_KEY).chi2_test()


def rate_by_class(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the share of wet reports per weather label, with a 95% confidence interval."""
    rates = summaries.rate_by_class(
        _load_weather_reports(spark, data_dir), "wet", ["weather"]
    )
    return rates.withColumnRenamed("rate", "wet_rate")
