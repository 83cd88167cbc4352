"""Missing values, distributions and correlations in the properties table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tidetable.operators import correlation, profiling, summaries
from tidetable.operators.frequencies import value_counts_by_column
from tidetable.operators.histograms import filter_finite_points, histogram, pair_grid
from tidetable.operators.ordering import sample_rows
from tidetable.operators.ranks import with_average_rank
from tidetable.plans.properties import COUNTIES, OTHER_COUNTY, county
from tidetable.sources.catalog import measure_columns, read_table
from tidetable.sources.output import JobOutput

AREA = "calculatedfinishedsquarefeet"
LOT = "lotsizesquarefeet"
VALUE = "taxvaluedollarcnt"


def _read_properties(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "properties_2017")


def property_value_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute value counts for every property column except the two ID columns."""
    return value_counts_by_column(
        _read_properties(spark, data_dir), ignore=["parcelid", "id"]
    )


def nulls_by_column(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the count and fraction of missing values in each property column."""
    return profiling.nulls_by_column(_read_properties(spark, data_dir))


def nulls_by_row(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count properties by their number of missing values."""
    return profiling.nulls_by_row(_read_properties(spark, data_dir))


def zero_null_profile(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Report zero and null counts per property column, sorted by null count descending.

    Saves the row count, column count and number of columns with nulls to ``table_shape``.
    """
    profile, shape = profiling.zero_null_profile(_read_properties(spark, data_dir))
    JobOutput(spark, output_dir).save(table_shape=shape)
    return profile


def approx_property_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile numeric columns in one scan, with approximate distinct counts and quartiles."""
    return profiling.approx_profile(
        _read_properties(spark, data_dir), measure_columns("properties_2017")
    )


def iqr_outlier_bounds(
    spark: SparkSession, data_dir: str, multiplier: float = 1.5
) -> DataFrame:
    """Compute IQR outlier bounds from the exact quartiles of the size and value columns."""
    columns = [AREA, LOT, VALUE, "structuretaxvaluedollarcnt", "landtaxvaluedollarcnt"]
    return summaries.outlier_bounds(
        _read_properties(spark, data_dir), columns, multiplier=multiplier
    )


def univariate_numeric_report(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Compute summary and box plot statistics for six columns and save their ``histograms``."""
    properties = _read_properties(spark, data_dir)
    columns = ["bathroomcnt", "bedroomcnt", AREA, LOT, VALUE, "yearbuilt"]
    with JobOutput(spark, output_dir).saving(
        histograms=lambda: histogram(properties, columns)
    ):
        return summaries.box_summary(properties, columns)


def describe_by_county(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise assessed value, with one row per statistic and one column per county."""
    properties = _read_properties(spark, data_dir).withColumn("county", county())
    county_columns = {name: name.lower() for name in (*COUNTIES.values(), OTHER_COUNTY)}
    stat_labels = {
        "n_values": "count",
        "mean_value": "mean",
        "std_value": "std",
        "min_value": "min",
        "q1": "25%",
        "q2": "50%",
        "q3": "75%",
        "max_value": "max",
    }
    summary = summaries.describe(properties, [VALUE], ["county"])
    return summaries.transpose_summary(summary, "county", county_columns, stat_labels)


def pair_grid_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pairwise 2D histograms of four numeric columns, by county."""
    properties = _read_properties(spark, data_dir).withColumn("county", county())
    return pair_grid(properties, ["bathroomcnt", AREA, VALUE, "yearbuilt"], ["county"])


def scatter_sample(
    spark: SparkSession, data_dir: str, n: int = 200, seed: int = 3210
) -> DataFrame:
    """Draw a reproducible random sample of ``n`` (area, value) points per county for plotting."""
    points = filter_finite_points(
        _read_properties(spark, data_dir), AREA, VALUE
    ).withColumn("county", county())
    sample = sample_rows(points, n, ["parcelid"], seed, ["county"], "point_no")
    return sample.select("county", "point_no", "parcelid", AREA, VALUE)


def pearson_test(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test six columns for Pearson correlation with finished area, and label its strength."""
    columns = ["bathroomcnt", "latitude", "longitude", LOT, VALUE, "yearbuilt"]
    return correlation.pearson_test(_read_properties(spark, data_dir), columns, AREA)


def average_ranks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all properties by assessed value, assigning the average rank to ties."""
    return with_average_rank(
        _read_properties(spark, data_dir).select("parcelid", VALUE), VALUE, "value_rank"
    )
