from __future__ import annotations

import math

import numpy as np
import pandas as pd
import pytest
from hypothesis import given
from hypothesis import strategies as st

from tests.helpers import (
    assert_rows_equal,
    get_physical_plan,
    session_settings,
    collect_tuples,
)
from tidetable.operators.quantiles import collect_quantiles, quantiles
from tidetable.operators.rank_tests import with_pair_ranks
from tidetable.operators.ranks import with_average_rank, with_row_number
from tidetable.scratch import literal_table

PROBABILITIES = [0, 0.001, 0.25, 1 / 3, 0.5, 0.9, 1]


def test_ties_get_average_rank(spark):
    df = literal_table(spark, zip([10.0, 20.0, 20.0, 30.0, math.nan]), "x double")
    expected = [(10.0, 1.0), (20.0, 2.5), (20.0, 2.5), (30.0, 4.0), (None, None)]
    assert_rows_equal(with_average_rank(df, "x", "rank"), expected)


def test_average_rank_for_groups_spanning_multiple_partitions(spark, as_on_a_cluster):
    rng = np.random.default_rng(1)
    pdf = pd.DataFrame(
        {
            "g": rng.choice(
                np.array([None, None, "hot", "hot", "hot", "a", "b"]), 4000
            ),
            "x": np.where(rng.random(4000) < 0.3, 0.0, rng.normal(size=4000).round(2)),
        }
    )
    df = literal_table(spark, pdf.itertuples(index=False), "g string, x double")
    pdf["rank"] = pdf.groupby("g", dropna=False).x.rank()
    assert_rows_equal(
        with_average_rank(df, "x", "rank", ["g"]), pdf.itertuples(index=False)
    )


@pytest.mark.parametrize(("n_values", "is_broadcast"), [(100, True), (20_000, False)])
def test_ranks_are_broadcast_only_below_size_threshold(spark, n_values, is_broadcast):
    pairs_df = spark.range(n_values).selectExpr(
        "int(NULL) AS g", "id * 1d AS _x", "id * -1d AS _y"
    )
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "1m"}):
        expected = [(None, n, -n, n + 1, n_values - n) for n in range(n_values)]
        for ranked_df in (
            with_pair_ranks(pairs_df, ["g"]),
            with_average_rank(pairs_df, "_x", "r", ["g"]),
        ):
            assert_rows_equal(
                ranked_df,
                [row[: len(ranked_df.columns)] for row in expected],
                rel=0,
                margin=0,
            )
            assert ("BroadcastHashJoin" in get_physical_plan(ranked_df)) == is_broadcast


def test_row_numbers_are_unique_for_duplicates_and_independent_of_input_order(
    spark, as_on_a_cluster
):
    df = spark.range(3000, numPartitions=7).selectExpr(
        "if(id % 3 = 0, 7, id % 500) AS x"
    )
    expected = list(enumerate(sorted(x for (x,) in collect_tuples(df)), 1))
    assert_rows_equal(with_row_number(df, ["x"], "n"), expected)
    assert_rows_equal(with_row_number(df.repartition(3), ["x"], "n"), expected)


@given(st.lists(st.floats(-1e300, 1e300), min_size=1, max_size=40))
def test_quantiles_match_numpy(spark, values):
    df = literal_table(spark, zip([*values, None, math.nan, math.inf]), "x double")
    expected = pytest.approx(
        np.quantile(values, PROBABILITIES).tolist(), rel=1e-9, abs=1e-300
    )
    assert collect_quantiles(df, ["x"], PROBABILITIES) == {"x": expected}


@pytest.mark.parametrize("grouped", [False, True])
def test_quantiles_split_oversized_buckets_on_skewed_data(
    spark, as_on_a_cluster, grouped
):
    rng = np.random.default_rng(2)
    samples = {
        "narrow": 6e13 + np.append(rng.integers(0, 900, 1999), 1e11),
        "tied": np.where(rng.random(2000) < 0.6, -3.0, rng.normal(-3, 1e-6, 2000)),
        "tailed": rng.standard_cauchy(2000) ** 3,
    }
    rows = [(name, value) for name, values in samples.items() for value in values]
    df = literal_table(spark, rows, "g string, x double")
    groups = samples if grouped else {None: np.concatenate(list(samples.values()))}
    named_probabilities = {
        f"p{i}": probability for i, probability in enumerate(PROBABILITIES)
    }
    result = quantiles(
        df, ["x"], named_probabilities, ["g"] if grouped else [], cell_rows=20
    )
    assert "percentile" not in get_physical_plan(result)
    expected = [
        (
            *[name] * grouped,
            "x",
            len(values),
            *np.quantile(values, PROBABILITIES).tolist(),
        )
        for name, values in groups.items()
    ]
    assert_rows_equal(result, expected, rel=1e-15, margin=1e-12)


def test_quantiles_reject_out_of_range_probability(spark):
    with pytest.raises(ValueError, match="between 0 and 1"):
        quantiles(spark.range(1), ["id"], {"median": 50})
