from __future__ import annotations

import math
from datetime import date

import pytest

from tests.helpers import assert_rows_equal, collect_tuples
from tidetable.operators import cleaning, columns
from tidetable.scratch import literal_table, materialize


@pytest.fixture
def mixed(spark):
    rows = [(1, "007", -1.9, True, date(2020, 1, 1)), (2, None, math.nan, None, None)]
    return literal_table(
        spark, rows, "id bigint, `a.b` string, x double, flag boolean, day date"
    )


def test_selects_columns_by_data_type(mixed):
    string_df, non_string_df = columns.split_by_type(mixed, ["id"])
    assert (string_df.columns, non_string_df.columns) == (
        ["id", "a.b"],
        ["id", "x", "flag", "day"],
    )
    assert columns.numeric_columns(mixed) == ["id", "x"]


def test_drop_columns_rejects_unknown_column(mixed):
    assert columns.drop_columns(mixed, ["a.b", "day"]).columns == ["id", "x", "flag"]
    with pytest.raises(ValueError, match="typo"):
        columns.drop_columns(mixed, ["typo"])


def test_integer_cast_truncates_toward_zero(mixed):
    assert collect_tuples(columns.cast_columns(mixed, {"x": "bigint"}).select("x")) == [
        (-1,),
        (None,),
    ]


def test_union_matches_columns_by_name_and_keeps_duplicates(spark):
    first_df = literal_table(spark, [(1, 2)], "a int, b int")
    second_df = literal_table(spark, [(3, 4)], "b int, z int")
    union_df = columns.union_tables([first_df, second_df, first_df])
    assert_rows_equal(union_df, [(1, 2, None), (1, 2, None), (None, 3, 4)])


def test_filling_and_dropping_missing_values(mixed):
    assert collect_tuples(cleaning.fill_with_zero(mixed))[1] == (
        2,
        "0",
        0.0,
        False,
        None,
    )
    assert cleaning.drop_incomplete_rows(mixed).count() == 1
    assert cleaning.drop_incomplete_rows(mixed, ignore=mixed.columns[1:]).count() == 2


def test_drop_sparse_required_rounds_thresholds_half_to_even(spark):
    rows = [
        (1.0, 1.0, 1.0),
        (1.0, 1.0, math.nan),
        *[(1.0, None, None)] * 2,
        (None, None, None),
    ]
    df = literal_table(spark, rows, "a double, b double, c double")
    dense_df = cleaning.drop_sparse_required(df)
    assert dense_df.columns == ["a", "b"]
    assert dense_df.count() == 4


def test_drop_sparse_allowed_does_not_round_thresholds(spark):
    rows = [
        (key, *[1] * n_non_null, *[None] * (10 - n_non_null))
        for key, n_non_null in enumerate([3, 4, 10])
    ]
    df = literal_table(
        spark, rows, "key int, " + ", ".join(f"c{i} int" for i in range(10))
    )
    assert_rows_equal(
        cleaning.drop_sparse_allowed(df, 0.9, 0.7, ["key"]).select("key"), [(1,), (2,)]
    )


def test_wide_table_can_be_filtered_after_pruning(spark):
    schema = ", ".join(f"c{i} double" for i in range(60))
    wide_df = materialize(literal_table(spark, [[1.0] * 60, [None] * 60], schema))
    assert (
        cleaning.drop_sparse_required(wide_df).filter("c0 > 0").toArrow().num_rows == 1
    )


def test_median_imputation_leaves_all_missing_column_null(spark):
    rows = [(1.0, None), (2.0, math.nan), (math.nan, None), (math.inf, None)]
    df = literal_table(spark, rows, "a double, b double")
    imputed_df = cleaning.fill_with_medians(df, ["a", "b"])
    assert collect_tuples(imputed_df) == [
        (1.0, None),
        (2.0, None),
        (1.5, None),
        (math.inf, None),
    ]


@pytest.mark.parametrize(
    ("values", "labels", "coinciding"),
    [
        ([1, 2, 3, 4, 5], ["q1", "q1", "q2", "q3", "q4"], []),
        (
            [1, 2, 2, 2, 5, None],
            ["q1", "q1", "q1", "q1", "q4", None],
            [("q2",), ("q3",)],
        ),
    ],
)
def test_quantile_bins_keep_ties_together(spark, values, labels, coinciding):
    df = literal_table(spark, zip(values), "x int")
    bins = cleaning.QuantileBins.fit(df, "x")
    assert collect_tuples(df.select(bins.label())) == list(zip(labels))
    assert (
        collect_tuples(bins.report(spark).filter("edges_coincide").select("label"))
        == coinciding
    )
