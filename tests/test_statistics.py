"""Test summaries, profiles and hypothesis tests on hand-computed examples and edge cases."""

from __future__ import annotations

import math

import pytest

from tests import brute_force
from tests.helpers import assert_rows_equal, get_physical_plan, collect_tuples
from tidetable.operators import frequencies, profiling, summaries
from tidetable.operators.correlation import pearson_test
from tidetable.operators.crosstab import Crosstab
from tidetable.operators.histograms import hexbin, histogram
from tidetable.operators.rank_tests import mann_whitney_test, spearman_test
from tidetable.scratch import literal_table


def test_pearson_labels_only_significant_and_imperfect_correlations(spark):
    y = [1.0, 2.0, 3.0, 4.0]
    x_columns = {
        "loose": [1, 3, 2, 4],
        "flat": [0.1] * 4,
        "exact": [-0.1 * value for value in y],
        "near": [1, 2, 3, 5],
    }
    schema = ", ".join(f"{name} double" for name in ["y", *x_columns])
    df = literal_table(spark, zip(y, *x_columns.values()), schema)
    assert_rows_equal(
        pearson_test(df, list(x_columns), "y"),
        [
            ("loose", 4, 0.8, 0.2, False, None),
            ("flat", 4, None, None, False, None),
            ("exact", 4, -1.0, 0.0, True, None),
            (
                "near",
                *brute_force.pearson(zip(x_columns["near"], y)),
                True,
                "stronger positive",
            ),
        ],
    )


def test_spearman_is_exact_for_perfect_correlation_and_null_when_undefined(spark):
    groups = {
        "rising": [(1, 1), (2, 8), (3, 27)],
        "falling": [(1, 9), (2, 5), (2, 5), (3, 0)],
        "constant": [(1, 1), (2, 1), (3, 1)],
        None: [(1, 1), (2, 2), (None, 3)],
    }
    rows = [(name, *pair) for name, pairs in groups.items() for pair in pairs]
    result = spearman_test(
        literal_table(spark, rows, "g string, x int, y int"), "x", "y", ["g"]
    )
    expected = [("rising", 3, 1.0, 0.0), ("falling", 4, -1.0, 0.0)]
    expected += [("constant", 3, None, None), (None, 2, None, None)]
    assert_rows_equal(result, expected, rel=0, margin=0)


def test_mann_whitney_handles_disjoint_identical_tied_and_empty_samples(spark):
    values = list(range(1, 11))
    groups = {
        "apart": (values, [value + 10 for value in values]),
        "alike": (values, values),
        "tied": ([4, 4], [4]),
        "one-sided": (values, []),
    }
    rows = [
        (name, flag, x)
        for name in groups
        for flag in (0, 1)
        for x in groups[name][flag]
    ]
    df = literal_table(spark, [*rows, ("apart", 2, 0)], "g string, flag int, x int")
    expected = [
        (name, *brute_force.mann_whitney(*samples)) for name, samples in groups.items()
    ]
    assert expected[0][3:5] == (0, pytest.approx(0.000183, abs=1e-6))
    assert expected[1][3:5] == (50, 1)
    assert_rows_equal(mann_whitney_test(df, "x", "flag", ["g"]), expected)


def test_chi2_applies_yates_correction_only_to_2x2_and_includes_empty_cells(spark):
    contingency_tables = {
        "square": [[10, 20], [20, 10]],
        "hole": [[5, 0], [1, 9]],
        "even": [[3, 3], [3, 4]],
        "wide": [[4, 0, 9], [0, 7, 2]],
        "line": [[1, 2, 3]],
    }
    pairs = {
        name: [
            (a, b)
            for a, row in enumerate(counts)
            for b, n in enumerate(row)
            for _ in range(n)
        ]
        for name, counts in contingency_tables.items()
    }
    rows = [(name, *pair) for name in pairs for pair in pairs[name]] + [
        ("square", None, 0)
    ]
    crosstab = Crosstab(
        literal_table(spark, rows, "g string, a int, b int"), "a", "b", ["g"]
    )
    assert brute_force.chi2(pairs["square"]) == pytest.approx(
        (60, 5.4, 1, 0.02014), abs=1e-5
    )
    assert_rows_equal(
        crosstab.chi2_test(), [(name, *brute_force.chi2(pairs[name])) for name in pairs]
    )


def test_crosstab_distinguishes_margins_from_literal_all_label(spark):
    df = literal_table(
        spark, [("All", 1), ("b", 2), ("b", 2), (None, 1)], "a string, b int"
    )
    margins_df = Crosstab(df, "a", "b").with_margins()
    assert "NestedLoop" not in get_physical_plan(
        margins_df
    ) and "Cartesian" not in get_physical_plan(margins_df)
    assert_rows_equal(
        margins_df.filter("a = 'All'").drop("a"),
        [
            *[("1", False, False, 1), ("2", False, False, 0), ("All", False, True, 1)],
            *[("1", True, False, 1), ("2", True, False, 2), ("All", True, True, 3)],
        ],
    )


def test_frequencies_exclude_null_labels(spark):
    df = literal_table(spark, zip(["b", "a", "a", None]), "x string")
    assert collect_tuples(frequencies.value_counts(df, "x")) == [("a", 2), ("b", 1)]
    expected = [("x", "a", 2, 66.67), ("x", "b", 1, 33.33)]
    assert_rows_equal(frequencies.frequency_table(df, ["x"]), expected)


def test_box_summary_clamps_whiskers_to_quartiles(spark):
    rows = zip([1.0, 1.0, 1.0, 100.0], [None] * 4)
    summary_df = summaries.box_summary(
        literal_table(spark, rows, "x double, y double"), ["x", "y"]
    )
    result = summary_df[
        ["column_name", "n_values", "lower_whisker", "upper_whisker", "n_outliers"]
    ]
    assert_rows_equal(result, [("x", 4, 1.0, 25.75, 1), ("y", 0, None, None, 0)])


def test_histogram_puts_max_in_last_bin_and_constant_in_middle_bin(spark):
    rows = [(value, 3, None) for value in [*range(11), None]]
    df = literal_table(spark, rows, "x int, flat int, blank int")
    bins_df = histogram(df, df.columns)
    expected = [("x", bin_no, 1 + (bin_no == 10)) for bin_no in range(1, 11)]
    expected += [("flat", bin_no, 12 * (bin_no == 6)) for bin_no in range(1, 11)]
    assert_rows_equal(bins_df.select("column_name", "bin_no", "n_values"), expected)


def test_hexbin_puts_identical_points_in_one_bin(spark):
    df = literal_table(
        spark, [(2.0, 3.0), (2.0, 3.0), (9.0, math.nan)], "x double, y double"
    )
    assert collect_tuples(hexbin(df, "x", "y")) == [(0, 0, 2.0, 3.0, 2)]


def test_zero_null_profile_counts_false_as_zero_but_not_strings(spark):
    rows = [("0", False, -0.0), ("NA", True, math.nan), ("", None, None)]
    df = literal_table(spark, rows, "`it's` string, flag boolean, `x.y` double")
    profile_df, shape_df = profiling.zero_null_profile(df)
    assert collect_tuples(profile_df) == [
        ("x.y", 1, 2, 66.7, 3, 100.0, "double"),
        ("flag", 1, 1, 33.3, 2, 66.7, "boolean"),
        ("it's", 0, 0, 0.0, 0, 0.0, "string"),
    ]
    assert collect_tuples(shape_df) == [(3, 3, 2)]


def test_constant_column_has_zero_stddev_and_null_skewness(spark):
    df = spark.range(999, numPartitions=7).selectExpr("0.1d AS value")
    profile_df = profiling.numeric_profile(df, ["value"])
    assert collect_tuples(
        profile_df.select("n_distinct", "std_value", "skew", "q2")
    ) == [(1, 0.0, None, 0.1)]
