from __future__ import annotations

import math
from collections import Counter

import numpy as np
import pandas as pd
import pytest

from tests import brute_force
from tests.helpers import (
    assert_rows_equal,
    get_physical_plan,
    read_rows,
    run_sql,
    saved,
    collect_tuples,
)
from tidetable.operators import regression, scoring, splitting
from tidetable.operators.regression import Moments
from tidetable.operators.scaling import MinMaxScaler
from tidetable.plans import energy, modelling, properties_sql
from tidetable.scratch import literal_table
from tidetable.sources.catalog import SCHEMAS, load_table


def make_double_df(spark, **columns):
    return literal_table(
        spark, zip(*columns.values()), ", ".join(f"{n} double" for n in columns)
    )


def load_complete_transactions(
    data_dir: str, features
) -> tuple[np.ndarray, np.ndarray]:
    homes = pd.DataFrame(read_rows(data_dir, "properties_2017"))
    transactions = pd.DataFrame(read_rows(data_dir, "predictions_2017")).merge(
        homes, on="parcelid"
    )
    rows = transactions[[*features, "logerror"]].to_numpy(float)
    rows = rows[np.isfinite(rows).all(axis=1)]
    return rows[:, :-1], rows[:, -1]


@pytest.mark.parametrize(
    ("n_rows", "sizes"),
    [(0, (0, 0, 0)), (1, (0, 0, 1)), (100, (56, 24, 20)), (113, (63, 27, 23))],
)
def test_splits_have_exact_sizes(spark, n_rows, sizes):
    assigned_df = splitting.assign_splits(spark.range(n_rows), ["id"], seed=1)
    counts = Counter(name for _, name in collect_tuples(assigned_df))
    assert tuple(counts[name] for name in splitting.SPLITS) == sizes


def test_split_is_shuffle_free_deterministic_and_uncorrelated_with_key(spark):
    def collect_splits(df, seed, **options):
        assigned_df = splitting.assign_splits(df, ["id", "note"], seed, **options)
        return dict(collect_tuples(assigned_df.drop("note")))

    input_df = spark.range(20_000).selectExpr("id", "if(id % 2 = 0, 'x', NULL) AS note")
    split_by_id = collect_splits(input_df, 1)
    assert "Exchange" not in get_physical_plan(
        splitting.assign_splits(input_df, ["id"], 1)
    )
    assert (
        split_by_id
        == collect_splits(input_df.repartition(3), 1, bucket_rows=2)
        != collect_splits(input_df, 2)
    )
    test_ids = [key for key, name in split_by_id.items() if name == "test"]
    assert len(test_ids) == 4000 and np.mean(test_ids) == pytest.approx(10_000, abs=300)


def test_split_rejects_heavily_duplicated_key(spark):
    with pytest.raises(ValueError, match="identify a row"):
        splitting.assign_splits(
            spark.range(50).selectExpr("1 AS k"), ["k"], 1, bucket_rows=5
        )


def test_restored_scaler_transforms_unseen_rows_without_clipping(spark):
    train_df = make_double_df(spark, a=[0, 10, math.inf], b=[3, 3, None], c=[None] * 3)
    scaler = MinMaxScaler.from_table(
        MinMaxScaler.fit(train_df, train_df.columns).to_table(spark)
    )
    unseen_df = make_double_df(spark, a=[15, math.nan], b=[5, 3], c=[1, 1])
    assert collect_tuples(scaler.transform(unseen_df)) == [
        (1.5, 2.0, None),
        (None, 0.0, None),
    ]


def test_error_metrics_count_incomplete_rows_in_denominator(spark):
    df = make_double_df(spark, y=[1, 2, 3, None], fit=[1, 2, 5, 2])
    errors_df = scoring.regression_errors(df, "y", "fit")
    assert_rows_equal(errors_df, [(4, 4.0, 10.0, 2.0, 1.0, 1.0, False)])
    df = make_double_df(spark, y=[1, 2, 6], fit=[1, 2, 5])
    metric_cols = ["mean_sse", "median_value", "median_sse", "better_than_baseline"]
    assert_rows_equal(
        scoring.baseline_comparison(df, "y", "fit")[metric_cols],
        [(14.0, 2.0, 17.0, True)],
    )


def test_collinear_features_get_minimum_norm_coefficients_and_null_significance(spark):
    a, b, noise = np.random.default_rng(3).normal(size=(3, 50))
    columns = {"a": a, "twice": 2 * a, "flat": np.full(50, 0.1), "b": b}
    df = make_double_df(spark, **columns, y=5 * a - b + noise)
    model = Moments.of(df, list(columns), "y").fit()
    _, (coef_a, coef_b) = brute_force.least_squares(
        np.column_stack([a, b]), 5 * a - b + noise
    )
    assert list(model.coefficients.values()) == pytest.approx(
        [coef_a / 5, 2 * coef_a / 5, 0, coef_b]
    )
    assert collect_tuples(model.significance(spark)) == [(50, *[None] * 8)]


def test_fit_is_numerically_stable_with_extreme_offsets_and_scales(spark):
    a, b = np.random.default_rng(4).normal(size=(2, 200))
    df = make_double_df(spark, a=1e9 + a, b=1e-7 * b, y=2 * a + 3 * b)
    model = Moments.of(df, ["a", "b"], "y").fit()
    assert model.unique and model.coefficients == pytest.approx(
        {"a": 2, "b": 3e7}, rel=1e-6
    )


def test_select_k_best_ranks_undefined_scores_last_and_breaks_ties_by_feature_order(
    spark,
):
    y = np.array([1.0, 2, 3, 4])
    x = np.array([1.0, 3, 2, 4])
    df = make_double_df(
        spark, flat=[7] * 4, x=x, rescaled=0.37 * x + 1, exact=-0.1 * y, y=y
    )
    result_df = regression.select_k_best(df, df.columns[:-1], "y", k=2)
    score = 0.64 * 2 / 0.36
    expected = [
        ("flat", 4, None, False),
        ("x", 4, score, True),
        ("rescaled", 4, score, False),
    ]
    assert_rows_equal(result_df, [*expected, ("exact", 4, math.inf, True)])


def test_ols_significance(spark, data_dir):
    x, y = load_complete_transactions(data_dir, modelling.OLS_FEATURES)
    intercept, weights = brute_force.least_squares(x, y)
    r_squared = (
        1 - ((y - intercept - x @ weights) ** 2).sum() / ((y - y.mean()) ** 2).sum()
    )
    dof = len(y) - 5
    f_test = (r_squared / 4) / ((1 - r_squared) / dof), brute_force.f_test_p_value(
        r_squared, 4, dof
    )
    expected = [(len(y), intercept, *weights, r_squared, *f_test)]
    assert_rows_equal(
        modelling.ols_significance(spark, data_dir), expected, rel=1e-7, margin=0
    )


def test_select_k_best(spark, data_dir):
    x, y = load_complete_transactions(data_dir, modelling.K_BEST_FEATURES)
    r_squared = np.corrcoef(x.T, y)[-1, :-1] ** 2
    scores = r_squared * (len(y) - 2) / (1 - r_squared)
    expected = [
        (name, len(y), score, score >= sorted(scores)[-8])
        for name, score in zip(modelling.K_BEST_FEATURES, scores)
    ]
    assert_rows_equal(modelling.select_k_best(spark, data_dir), expected, rel=1e-7)


def test_recursive_feature_elimination(spark, data_dir):
    features = list(modelling.RFE_FEATURES)
    x, y = load_complete_transactions(data_dir, features)
    x, expected = (x - x.min(axis=0)) / np.ptp(x, axis=0), []
    for ranking in range(7, 1, -1):
        weakest_idx = np.abs(brute_force.least_squares(x, y)[1]).argmin()
        expected.append((features.pop(weakest_idx), False, ranking, None))
        x = np.delete(x, weakest_idx, axis=1)
    expected += [
        (n, True, 1, w) for n, w in zip(features, brute_force.least_squares(x, y)[1])
    ]
    assert_rows_equal(
        modelling.recursive_feature_elimination(spark, data_dir), expected, rel=1e-7
    )


def read_saved_split(spark, output_dir, table_name: str, split_name: str):
    return (
        saved(spark, output_dir, table_name)
        .where(f"split_name = '{split_name}'")
        .drop("split_name")
    )


def test_models_handle_empty_input(spark, empty_dir):
    assert collect_tuples(modelling.ols_significance(spark, empty_dir)) == [
        (0, *[None] * 8)
    ]
    assert modelling.recursive_feature_elimination(spark, empty_dir).isEmpty()
    assert modelling.logerror_model(spark, empty_dir).isEmpty()


def test_logerror_model_is_fitted_on_train_split_only(spark, sample_dir, tmp_path):
    homes = run_sql(properties_sql.MODELLING_HOMES, sample_dir).to_pandas()
    result = modelling.logerror_model(spark, sample_dir, tmp_path).toArrow().to_pandas()
    rows = homes.merge(result, on=["parcelid", "logerror"], validate="1:1")
    assert len(rows) == len(homes) == len(result)
    train = rows[rows.split_name == "train"]
    n_test = -(-len(rows) // 5)
    assert (rows.split_name == "test").sum() == n_test
    assert len(train) == (len(rows) - n_test) * 7 // 10

    abs_correlations = (
        train[list(modelling.CANDIDATE_FEATURES)].corrwith(train.logerror).abs()
    )
    selected_features = sorted(abs_correlations.nlargest(8).index)
    intercept, weights = brute_force.least_squares(
        train[selected_features].to_numpy(), train.logerror
    )
    np.testing.assert_allclose(
        rows.predicted, intercept + rows[selected_features] @ weights, atol=1e-8
    )
    np.testing.assert_allclose(rows.residual, rows.logerror - rows.predicted)

    assert_rows_equal(
        saved(spark, tmp_path, "features").where("chosen").select("feature"),
        zip(selected_features),
    )
    sse_by_split = (rows.residual**2).groupby(rows.split_name).sum()
    assert_rows_equal(
        saved(spark, tmp_path, "scores").select("split_name", "sse"),
        sse_by_split.items(),
    )
    r_squared = 1 - sse_by_split["train"] / (train.logerror.var(ddof=0) * len(train))
    assert_rows_equal(
        saved(spark, tmp_path, "significance").select("r_squared"), [(r_squared,)]
    )


def test_split_three_way(spark, tiny_dir, tmp_path):
    split_by_parcel = dict(
        collect_tuples(modelling.split_three_way(spark, tiny_dir, tmp_path))
    )
    assert split_by_parcel.keys() == {
        home["parcelid"] for home in read_rows(tiny_dir, "properties_2017")
    }
    for name, size in zip(
        splitting.SPLITS, splitting.split_sizes(len(split_by_parcel), 0.2, 0.3)
    ):
        split_df = read_saved_split(spark, tmp_path, "splits", name)
        assert split_df.columns == SCHEMAS["properties_2017"].names
        assert [
            split_by_parcel[key]
            for (key,) in collect_tuples(split_df.select("parcelid"))
        ] == [name] * size


def test_split_features_target(spark, awkward_dir, as_on_a_cluster, tmp_path):
    result_df = energy.split_features_target(spark, awkward_dir, tmp_path)
    source_df = load_table(spark, awkward_dir, "daily_energy")
    rows = collect_tuples(result_df)
    assert_rows_equal(result_df.select(*source_df.columns), collect_tuples(source_df))
    assert len({row[0] for row in rows}) == len(rows)
    most_duplicated, _ = Counter(row[2:] for row in rows).most_common(1)[0]
    assert {row[1] for row in rows if row[2:] == most_duplicated} == set(
        splitting.SPLITS
    )
    for name, size in zip(splitting.SPLITS, splitting.split_sizes(len(rows), 0.2, 0.3)):
        split_rows = [(row[0], *row[2:]) for row in rows if row[1] == name]
        assert len(split_rows) == size
        assert_rows_equal(
            read_saved_split(spark, tmp_path, "features", name),
            [row[:-1] for row in split_rows],
        )
        assert_rows_equal(
            read_saved_split(spark, tmp_path, "target", name),
            [(r[0], r[-1]) for r in split_rows],
        )
