"""Exploratory analysis of ``logerror``, the error of a property's price estimate."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast, expr, struct

from tidetable.functions.missing import finite_or_null, indicator
from tidetable.operators.cleaning import QuantileBins
from tidetable.operators.exploration import (
    FlagAnalysis,
    NumericAnalysis,
    combine_test_results,
)
from tidetable.operators.histograms import filter_finite_points, hexbin, histogram
from tidetable.plans.properties import CITY_OF_LA, ORANGE_FIPS, load_transactions
from tidetable.scratch import materialize
from tidetable.session import run_concurrently
from tidetable.sources.output import JobOutput

AREA_COLUMN = "calculatedfinishedsquarefeet"

# Binary flag -> (source column, SQL predicate). Nulls are treated as false.
FLAGS = {
    "cola": ("regionidcity", f"= {CITY_OF_LA}"),
    "orange": ("fips", f"= {ORANGE_FIPS}"),
    "multi_unit": ("unitcnt", "> 1"),
}


def _load_observations(
    spark: SparkSession,
    data_dir: str,
    flags: Sequence[str] = (),
    columns: Sequence[str] = (),
) -> DataFrame:
    """Load transactions with a finite ``logerror``, its ``quartile`` and the given variables.

    Every analysis makes several passes, so the join is materialized with only the needed columns.
    """
    joined = load_transactions(
        spark, data_dir, [*[FLAGS[name][0] for name in flags], *columns]
    )
    indicators = [indicator(expr(" ".join(FLAGS[name]))).alias(name) for name in flags]
    df = materialize(
        joined.filter(finite_or_null("logerror").isNotNull()).select(
            "parcelid", "logerror", *indicators, *columns
        )
    )
    return df.withColumn("quartile", QuantileBins.fit(df, "logerror").label())


def property_histograms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute 10-bin histograms of bedroom count, finished area, tax value and ``logerror``."""
    columns = ["bedroomcnt", AREA_COLUMN, "taxvaluedollarcnt"]
    transactions = load_transactions(spark, data_dir, columns).select(
        *columns, "logerror"
    )
    return histogram(materialize(transactions), transactions.columns)


def hexbin_counts(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Count transactions in hexagonal bins of finished area against ``logerror``.

    Saves the marginal histograms of both axes as ``margins``.
    """
    transactions = load_transactions(spark, data_dir, [AREA_COLUMN]).select(
        AREA_COLUMN, "logerror"
    )
    points = materialize(filter_finite_points(transactions, AREA_COLUMN, "logerror"))
    with JobOutput(spark, output_dir).saving(
        margins=lambda: histogram(points, points.columns)
    ):
        return hexbin(points, AREA_COLUMN, "logerror")


def bivariate_categorical_report(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    flag: str = "cola",
) -> DataFrame:
    """Test a flag against ``logerror``: counts per quartile, chi-square and Mann-Whitney U tests.

    Saves ``crosstab``, with marginal totals, and ``rates``, the flag's rate in each quartile.
    """
    analysis = FlagAnalysis(
        _load_observations(spark, data_dir, [flag]), [flag], "logerror", "quartile"
    )
    output = JobOutput(spark, output_dir)
    with output.saving(crosstab=analysis.crosstab.with_margins, rates=analysis.rates):
        mann_whitney = analysis.mann_whitney()
    # Each test result is a single row, so it is safe to broadcast.
    return (
        analysis.crosstab.expected()
        .join(broadcast(analysis.crosstab.chi2_test()), "variable_name")
        .join(broadcast(mann_whitney), "variable_name")
        .selectExpr(
            f"flag AS {flag}",
            "quartile",
            "observed",
            "expected",
            "observed / column_total AS class_share",
            "chi2",
            "dof",
            "p_value AS chi2_p",
            "u",
            "p_two_sided AS u_p",
        )
    )


def bivariate_numeric_report(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    column: str = AREA_COLUMN,
) -> DataFrame:
    """Summarize a column per ``logerror`` quartile and run a Spearman test against ``logerror``.

    Saves ``tail_quantiles`` per quartile and a deterministic ``sample`` of points.
    """
    observations = _load_observations(spark, data_dir, columns=[column])
    analysis = NumericAnalysis(observations, [column], "logerror", "quartile")
    sample = analysis.points(200, ["parcelid"], seed=3210)
    with JobOutput(spark, output_dir).saving(
        tail_quantiles=analysis.tails, sample=sample
    ):
        summaries, spearman = run_concurrently(
            spark, analysis.summaries, analysis.spearman
        )
    test_result = spearman.select(struct("rho", "p_value")).scalar()
    return (
        observations.select("quartile")
        .distinct()
        .join(summaries.drop("column_name"), "quartile", "left")
        .na.fill(0, ["n_values"])
        .withColumn("test", test_result)
        .select("*", "test.*")
        .drop("test")
    )


def bivariate_report(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    flags: Sequence[str] = tuple(FLAGS),
    columns: Sequence[str] = (
        "bathroomcnt",
        AREA_COLUMN,
        "lotsizesquarefeet",
        "yearbuilt",
    ),
) -> DataFrame:
    """Test flags and numeric columns against ``logerror``, returning one row per variable and test.

    Saves ``flag_counts`` (observed and expected), ``flag_rates`` and ``numeric_summaries``, each
    per variable and error quartile.
    """
    observations = _load_observations(spark, data_dir, flags, columns)
    flag_analysis = FlagAnalysis(observations, flags, "logerror", "quartile")
    numeric_analysis = NumericAnalysis(observations, columns, "logerror", "quartile")
    with JobOutput(spark, output_dir).saving(
        flag_counts=flag_analysis.crosstab.expected,
        flag_rates=flag_analysis.rates,
        numeric_summaries=numeric_analysis.summaries,
    ):
        return combine_test_results(flag_analysis, numeric_analysis)
