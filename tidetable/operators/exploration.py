"""Univariate screening of many variables against one target.

Variables are unpivoted into ``variable_name`` and tested as groups, so the number of Spark jobs is
independent of the variable count, and one variable's missing values never affect another's result.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast

from tidetable.operators.columns import finite_values, union_tables
from tidetable.operators.crosstab import Crosstab
from tidetable.operators.ordering import sample_rows
from tidetable.operators.rank_tests import mann_whitney_test, spearman_test
from tidetable.operators.summaries import describe, letter_values, rate_by_class
from tidetable.scratch import literal_table
from tidetable.session import run_concurrently

_VARIABLE_KEY = ["variable_name"]


class FlagAnalysis:
    """Analysis of binary (0/1) ``flags`` against a numeric ``target`` and its ``class_column``."""

    def __init__(
        self, df: DataFrame, flags: Sequence[str], target: str, class_column: str
    ):
        self.flags = list(flags)
        self.target = target
        self.classes = class_column
        self._stacked = df.unpivot(
            [target, class_column], self.flags, "variable_name", "flag"
        )
        self.crosstab = Crosstab(self._stacked, "flag", class_column, _VARIABLE_KEY)

    def rates(self) -> DataFrame:
        """Return each flag's rate per class, with a 95% confidence interval."""
        return rate_by_class(self._stacked, "flag", [*_VARIABLE_KEY, self.classes])

    def mann_whitney(self) -> DataFrame:
        """Test whether the target differs between rows with and without each flag."""
        return mann_whitney_test(self._stacked, self.target, "flag", _VARIABLE_KEY)


class NumericAnalysis:
    """Analysis of numeric ``columns`` against a numeric ``target`` and its ``class_column``."""

    def __init__(
        self, df: DataFrame, columns: Sequence[str], target: str, class_column: str
    ):
        self._df = df
        self.columns = list(columns)
        self.target = target
        self.classes = class_column

    def _stacked(self, *keep: str) -> DataFrame:
        values_df = finite_values(self._df, self.columns, [*keep, self.target])
        return values_df.withColumnRenamed("column_name", "variable_name")

    def summaries(self) -> DataFrame:
        """Return summary statistics for each column and class."""
        return describe(self._df, self.columns, [self.classes])

    def tails(self) -> DataFrame:
        """Return letter values (nested tail quantiles) per column and class, with overall means."""
        return letter_values(self._df, self.columns, [self.classes])

    def points(self, n: int, keys: Sequence[str], seed: int) -> DataFrame:
        """Return a deterministic sample of ``n`` ``(value, target)`` points per column and class."""
        points_df = self._stacked(*keys, self.classes)
        sample_keys = [*keys, self.target, "_value"]
        sample_df = sample_rows(
            points_df, n, sample_keys, seed, [*_VARIABLE_KEY, self.classes], "point_no"
        )
        return sample_df.withColumnRenamed("_value", "value")

    def spearman(self) -> DataFrame:
        """Return the Spearman rank correlation of each column with the target."""
        return spearman_test(self._stacked(), "_value", self.target, _VARIABLE_KEY)


def combine_test_results(
    flag_analysis: FlagAnalysis, numeric_analysis: NumericAnalysis
) -> DataFrame:
    """Return ``(variable_name, test_name, n_rows, statistic, p_value)`` for both analyses' tests.

    A variable with no usable rows is still included, with ``n_rows`` set to 0.
    """
    chi2_df = flag_analysis.crosstab.chi2_test()
    mann_whitney_df, spearman_df = run_concurrently(
        chi2_df.sparkSession, flag_analysis.mann_whitney, numeric_analysis.spearman
    )
    test_specs = {
        "chi2": (flag_analysis.flags, chi2_df, "n_rows", "chi2", "p_value"),
        "mann_whitney": (
            flag_analysis.flags,
            mann_whitney_df,
            "n0 + n1",
            "u",
            "p_two_sided",
        ),
        "spearman": (
            numeric_analysis.columns,
            spearman_df,
            "n_pairs",
            "rho",
            "p_value",
        ),
    }
    results_df = union_tables(
        test_df.selectExpr(
            "variable_name",
            f"'{test_name}' AS test_name",
            f"{n_rows} AS n_rows",
            f"{statistic} AS statistic",
            f"{p_value} AS p_value",
        )
        for test_name, (_, test_df, n_rows, statistic, p_value) in test_specs.items()
    )
    all_tests_df = literal_table(
        results_df.sparkSession,
        [
            (variable, test_name)
            for test_name, (variables, *_) in test_specs.items()
            for variable in variables
        ],
        "variable_name string, test_name string",
    )
    # Safe to broadcast: one row per variable and test.
    return all_tests_df.join(
        broadcast(results_df), all_tests_df.columns, "left"
    ).na.fill(0, ["n_rows"])
