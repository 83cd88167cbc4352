"""Tests for huge counts, 64-bit integers, infinities, unusual column names and malformed responses."""

from __future__ import annotations

import random
from fractions import Fraction
from itertools import combinations
from math import inf, nan

import pytest

from tests import brute_force
from tests.awkward_data import make_page_body, make_response
from tests.helpers import assert_rows_equal, collect_tuples
from tidetable.operators import pair_counts, summaries
from tidetable.operators.crosstab import Crosstab
from tidetable.operators.frequencies import value_counts_by_column
from tidetable.operators.scoring import baseline_comparison
from tidetable.scratch import literal_table
from tidetable.sources.catalog import SCHEMAS
from tidetable.sources.pages import parse_responses


def parse_column_values(spark, bodies: list[str], column: str) -> list:
    rows = [
        make_response(response_id, 1, "sales", 1, body)
        for response_id, body in enumerate(bodies)
    ]
    result = parse_responses(literal_table(spark, rows, SCHEMAS["api_responses"]))
    return [
        value
        for _, value in sorted(collect_tuples(result.select("response_id", column)))
    ]


def test_trailing_text_after_valid_body_is_malformed(spark):
    # The suffixes are deliberately malformed test data.
    valid_body = make_page_body("sales", [{"sale_id": 1}])
    suffixes = [
        '],"x":[1',
        f'],"bodies":[{valid_body}',
        f",{valid_body}",
        "]}",
        ',{"a":[1',
        ',{"a":"',
        "x",
    ]
    errors = parse_column_values(
        spark, [valid_body + suffix for suffix in ["\n", *suffixes]], "problem"
    )
    assert errors == [None, *["malformed body"] * len(suffixes)]


def test_page_count_must_be_an_integer(spark):
    bodies = [
        make_page_body("sales", [], count)
        for count in (2, "2", 2.5, True, None, [2], 2**40)
    ]
    assert parse_column_values(spark, bodies, "max_page") == [2, *[None] * 6]


@pytest.mark.parametrize("rare", [[], [[7], [0]]])
def test_chi_square_is_exact_for_a_trillion_rows(spark, rare):
    n = 125_000_000_000
    observed = [[n + 300_001, n, n - 250_000, n + 11], [n, n + 400_000, n, n - 77_777]]
    observed = [
        row + rare_counts for row, rare_counts in zip(observed, rare or [[], []])
    ]
    row_totals = list(map(sum, observed))
    column_totals = list(map(sum, zip(*observed)))
    cells = [
        (i, j, count) for i, row in enumerate(observed) for j, count in enumerate(row)
    ]
    expected = [
        Fraction(row_totals[i] * column_totals[j], sum(row_totals)) for i, j, _ in cells
    ]
    exact_chi2 = sum((cell[2] - e) ** 2 / e for cell, e in zip(cells, expected))
    counts_df = literal_table(
        spark, [cell for cell in cells if cell[2]], "a int, b int, n bigint"
    )
    result = Crosstab(counts_df, "a", "b", weight="n").chi2_test().first()
    assert result.chi2 == pytest.approx(float(exact_chi2), rel=1e-12)


def test_64_bit_values_stay_distinct(spark):
    df = literal_table(spark, zip([2**53, 2**53 + 1, 2**53 + 1, -(2**63)]), "id bigint")
    expected = [
        (2.0**53, None, 1),
        (2.0**53, str(2**53 + 1), 2),
        (-(2.0**63), str(-(2**63)), 1),
    ]
    assert_rows_equal(value_counts_by_column(df).drop("column_name"), expected)


@pytest.mark.parametrize("summary", [summaries.describe, summaries.box_summary])
def test_summaries_accept_arbitrary_group_column_names(spark, summary):
    rows = [("a", 1, 1.0), ("a", 1, 3.0), ("b", 1, 5.0)]
    df = literal_table(spark, rows, "value string, `a.b` int, x double")
    result = summary(df, ["x"], by=["value", "a.b"]).select("value", "`a.b`", "q2")
    assert_rows_equal(result, [("a", 1, 2.0), ("b", 1, 5.0)])


def test_median_baseline_includes_infinite_values(spark):
    actuals = {
        "a": [1.0, 2.0, 3.0, inf, inf, nan, None],
        "b": [-inf, 3.0],
        "c": [inf, inf],
    }
    rows = [(model, actual, 0.0) for model in actuals for actual in actuals[model]]
    df = literal_table(spark, rows, "model string, actual double, predicted double")
    result = baseline_comparison(df, "actual", "predicted", ["model"])
    expected = [("a", 3.0, inf, False), ("b", -inf, nan, False), ("c", inf, nan, False)]
    assert_rows_equal(
        result[["model", "median_value", "median_sse", "better_than_baseline"]],
        expected,
    )


@pytest.mark.parametrize("points_per_task", [20, 10**6])
def test_kendalls_tau_matches_brute_force(spark, monkeypatch, points_per_task):
    monkeypatch.setattr(pair_counts, "POINTS_PER_TASK", points_per_task)
    rng = random.Random(6)
    tied_values = rng.choices([0.0, -0.0, 1.0, 2.0, 5.0, inf, nan, None], k=400)
    rows = [
        (a, rng.randrange(60) + 9.0 * (a == 5), a and -a, 1.0, None)
        for a in tied_values
    ]
    df = literal_table(spark, rows, ", ".join(f"{name} double" for name in "abcde"))
    columns = dict(zip("abcde", zip(*rows)))
    pairs = combinations("abcde", 2)
    expected = [
        (a, b, *brute_force.kendall(zip(columns[a], columns[b]))) for a, b in pairs
    ]
    assert_rows_equal(pair_counts.PairCounts(df, "abcde").kendall(), expected)
