"""Jobs that prepare, profile and split the daily energy data."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, month, when, year

from tidetable.functions.dates import parse_common_formats, parse_with_pattern
from tidetable.operators import rank_tests
from tidetable.operators.cleaning import fill_with_zero
from tidetable.operators.correlation import correlation_matrix
from tidetable.operators.histograms import histogram
from tidetable.operators.pair_counts import PairCounts
from tidetable.operators.profiling import numeric_profile, table_info
from tidetable.operators.quality import quality_report
from tidetable.operators.splitting import (
    assign_splits,
    features_and_target,
    with_row_id,
)
from tidetable.scratch import materialize
from tidetable.sources.catalog import load_table, measure_columns
from tidetable.sources.output import JobOutput

MEASURES = measure_columns("daily_energy")


def prepare_series(
    energy: DataFrame,
    key: str,
    output: JobOutput,
    date_formats: Sequence[str] = (),
    strict: bool = False,
) -> DataFrame:
    """Apply the ``prepare_energy`` steps to a table of ``key``, ``date_text`` and the measures.

    The input is scanned only once. ``date_formats`` are additional date patterns to try.
    """
    energy_date = parse_common_formats("date_text", strict, date_formats).alias(
        "energy_date"
    )
    parsed = materialize(energy.select(key, energy_date, "date_text", *MEASURES))
    date_parts = {"month": month("energy_date"), "year": year("energy_date")}
    with_date_parts = parsed.drop("date_text").withColumns(date_parts)
    filled = fill_with_zero(with_date_parts, keys=[key])
    is_filled = col("column_name").isin(*MEASURES, *date_parts)
    output.save(
        unreadable_dates=parsed.filter("energy_date IS NULL").drop("energy_date"),
        missing_values=table_info(with_date_parts).select(
            "column_name",
            col("n_missing").alias("missing_before"),
            when(is_filled, 0).otherwise(col("n_missing")).alias("missing_after"),
        ),
        histograms=lambda: histogram(filled, [*MEASURES, *date_parts]),
    )
    return filled


def prepare_energy(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    strict: bool = False,
) -> DataFrame:
    """Parse the energy table's dates, add month and year, and fill missing numeric values with 0.

    Rows with unparseable dates are kept with a null date; with ``strict`` they fail the job. Saves
    ``unreadable_dates``, ``missing_values`` (before and after the fill) and ``histograms``.
    """
    energy = load_table(spark, data_dir, "daily_energy")
    return prepare_series(
        energy, "area_id", JobOutput(spark, output_dir), strict=strict
    )


def parse_dates_with_pattern(
    spark: SparkSession, data_dir: str, pattern: str = "%b:%d:%Y"
) -> DataFrame:
    """Parse each distinct date string with both the common formats and ``pattern``."""
    return (
        load_table(spark, data_dir, "daily_energy")
        .filter("date_text IS NOT NULL")
        .groupBy("date_text")
        .agg(count("*").alias("n_rows"))
        .withColumns(
            {
                "usual_date": parse_common_formats("date_text").cast("date"),
                "pattern_date": parse_with_pattern("date_text", pattern).cast("date"),
            }
        )
    )


def energy_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each energy measure: counts, distinct values, zeros, moments and exact quartiles."""
    return numeric_profile(load_table(spark, data_dir, "daily_energy"), MEASURES)


def energy_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the correlation matrix of the energy measures, one row per pair."""
    return correlation_matrix(load_table(spark, data_dir, "daily_energy"), MEASURES)


def energy_kendall_tau(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute Kendall's tau-b rank correlation for each pair of energy measures."""
    pair_counts = PairCounts(load_table(spark, data_dir, "daily_energy"), MEASURES)
    return pair_counts.kendall().withColumnRenamed("r", "tau")


def energy_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report data quality: column types, warnings, missing values, duplicates and interactions."""
    return quality_report(load_table(spark, data_dir, "daily_energy"), keys=["area_id"])


def spearman_test(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a Spearman rank correlation test between wind and solar output for each area."""
    energy = load_table(spark, data_dir, "daily_energy")
    return rank_tests.spearman_test(energy, "wind", "solar", ["area_id"])


def split_features_target(
    spark: SparkSession, data_dir: str, output_dir: str | None = None, seed: int = 3210
) -> DataFrame:
    """Split the energy table into train, validation and test sets for predicting ``consumption``.

    Saves ``features`` and ``target``, both partitioned by ``split_name``. The source has no primary
    key, so a generated ``row_id`` serves as the join key between them.
    """
    energy = with_row_id(load_table(spark, data_dir, "daily_energy"))
    split_df = assign_splits(energy, ["row_id"], seed).select(
        "row_id", "split_name", "area_id", "date_text", "wind", "solar", "consumption"
    )
    output = JobOutput(spark, output_dir)
    tables = [
        output.table(name, partition_by=["split_name"])
        for name in ("features", "target")
    ]
    output.overwrite(
        dict(zip(tables, features_and_target(split_df, "consumption", ["row_id"])))
    )
    return split_df
