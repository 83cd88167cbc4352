"""Check jobs that compute p-values, samples or sketches against brute-force reference results."""

from __future__ import annotations

from bisect import bisect_left
from collections import Counter, defaultdict

import numpy as np
import pytest

from tests import brute_force
from tests.helpers import assert_rows_equal, is_finite, read_rows, saved, collect_tuples
from tidetable.plans import (
    energy,
    error_study,
    property_profiles,
    retail_reports,
    weather,
)
from tidetable.sources.catalog import measure_columns

AREA_COLUMN = "calculatedfinishedsquarefeet"


def grouped(pairs) -> dict[object, list]:
    groups = defaultdict(list)
    for key, value in pairs:
        groups[key].append(value)
    return groups


def load_observations(data_dir: str) -> list[dict]:
    homes_by_parcel = {
        home["parcelid"]: home for home in read_rows(data_dir, "properties_2017")
    }
    rows = [
        {**homes_by_parcel[sale["parcelid"]], **sale}
        for sale in read_rows(data_dir, "predictions_2017")
        if sale["parcelid"] in homes_by_parcel and is_finite(sale["logerror"])
    ]
    quartile_edges = np.quantile([row["logerror"] for row in rows], [0.25, 0.5, 0.75])
    for row in rows:
        row["quartile"] = f"q{bisect_left(quartile_edges, row['logerror']) + 1}"
        row["cola"] = int(row["regionidcity"] == 12447)
        row["orange"] = int(row["fips"] == 6059)
        row["multi_unit"] = int((row["unitcnt"] or 0) > 1)
    return rows


def reference_flag_tests(rows: list[dict], flag_col: str) -> tuple[tuple, tuple]:
    errors_by_flag = grouped((row[flag_col], row["logerror"]) for row in rows)
    pairs = [(row[flag_col], row["quartile"]) for row in rows]
    return brute_force.chi2(pairs), brute_force.mann_whitney(
        errors_by_flag[0], errors_by_flag[1]
    )


def assert_close_in_rank(values, estimate: float, probability: float) -> None:
    values = np.array(values)
    assert (values < estimate).sum() <= (probability + 0.001) * len(values) + 1
    assert (values <= estimate).sum() >= (probability - 0.001) * len(values) - 1


def test_pearson_test(spark, data_dir):
    homes = read_rows(data_dir, "properties_2017")
    result = collect_tuples(property_profiles.pearson_test(spark, data_dir))
    assert len(result) == 6
    for col_name, *stats, rejected, strength in result:
        n, r, p = brute_force.pearson(
            (home[col_name], home[AREA_COLUMN]) for home in homes
        )
        assert stats == pytest.approx([n, r, p], rel=1e-7, abs=0)
        label = f"{'weak' if abs(r) < 0.6 else 'stronger'} {'positive' if r > 0 else 'negative'}"
        assert (rejected, strength) == (p < 0.05, label if p < 0.05 else None)


def test_spearman_test(spark, data_dir):
    rows = read_rows(data_dir, "daily_energy")
    pairs_by_area = grouped(
        (row["area_id"], (row["wind"], row["solar"])) for row in rows
    )
    expected = [
        (area, *brute_force.spearman(pairs)) for area, pairs in pairs_by_area.items()
    ]
    result = energy.spearman_test(spark, data_dir)
    assert_rows_equal(result, [row for row in expected if row[1]], rel=1e-7, margin=0)


def test_mann_whitney_test(spark, data_dir):
    sales = read_rows(data_dir, "store_sales")
    timestamps = {
        text: brute_force.parse_sale_time(text)
        for text in {sale["sale_date"] for sale in sales}
    }
    amounts = grouped(
        (
            (sale["store"], timestamps[sale["sale_date"]].weekday() >= 5),
            sale["sale_amount"],
        )
        for sale in sales
        if sale["store"] is not None
        and timestamps[sale["sale_date"]]
        and is_finite(sale["sale_amount"])
    )
    expected = [
        (store, *brute_force.mann_whitney(amounts[store, False], amounts[store, True]))
        for store in {store for store, _ in amounts}
    ]
    assert_rows_equal(
        retail_reports.mann_whitney_test(spark, data_dir), expected, rel=1e-7, margin=0
    )


def test_chi2_test(spark, data_dir):
    pairs_by_station = grouped(
        (
            row["station_id"],
            ((row["precipitation"] or 0) > 0, 4 <= row["obs_date"].month <= 9),
        )
        for row in read_rows(data_dir, "daily_weather")
        if row["obs_date"]
    )
    expected = [
        (station, *brute_force.chi2(pairs))
        for station, pairs in pairs_by_station.items()
    ]
    assert_rows_equal(weather.chi2_test(spark, data_dir), expected, rel=1e-7, margin=0)


def test_bivariate_categorical_report(spark, data_dir, tmp_path):
    rows = load_observations(data_dir)
    (n, *chi2), (_, _, u, u_p, _, _) = reference_flag_tests(rows, "cola")
    cell_counts = Counter((row["cola"], row["quartile"]) for row in rows)
    expected = [
        (
            flag,
            q,
            cell_counts[flag, q],
            n_flag * n_q / n,
            cell_counts[flag, q] / n_q,
            *chi2,
            u,
            u_p,
        )
        for flag, n_flag in Counter(row["cola"] for row in rows).items()
        for q, n_q in Counter(row["quartile"] for row in rows).items()
    ]
    assert_rows_equal(
        error_study.bivariate_categorical_report(spark, data_dir, tmp_path), expected
    )
    grand_total_df = saved(spark, tmp_path, "crosstab").filter(
        "all_rows AND all_columns"
    )
    assert collect_tuples(grand_total_df.select("observed")) == [(n,)]
    expected_rates = [(row[1], row[4]) for row in expected if row[0] == 1]
    assert_rows_equal(
        saved(spark, tmp_path, "rates").select("quartile", "rate"), expected_rates
    )


def test_bivariate_numeric_report(spark, data_dir, tmp_path):
    rows = load_observations(data_dir)
    _, *spearman_stats = brute_force.spearman(
        (row[AREA_COLUMN], row["logerror"]) for row in rows
    )
    areas = grouped((row["quartile"], row[AREA_COLUMN]) for row in rows)
    expected = [
        (q, *brute_force.summary_statistics(values), *spearman_stats)
        for q, values in areas.items()
    ]
    assert_rows_equal(
        error_study.bivariate_numeric_report(spark, data_dir, tmp_path), expected
    )
    medians_df = saved(spark, tmp_path, "tail_quantiles").filter("tail_level = 1")
    assert_rows_equal(
        medians_df.select("quartile", "lower_value"),
        [(row[0], row[6]) for row in expected],
    )
    points = set(
        collect_tuples(
            saved(spark, tmp_path, "sample").select("value", "logerror", "quartile")
        )
    )
    assert points and points <= {
        (row[AREA_COLUMN], row["logerror"], row["quartile"]) for row in rows
    }


def test_bivariate_report(spark, data_dir, tmp_path):
    rows, expected = load_observations(data_dir), []
    for flag_col in ("cola", "orange", "multi_unit"):
        (n, chi2, _, chi2_p), (_, _, u, u_p, _, _) = reference_flag_tests(
            rows, flag_col
        )
        expected += [
            (flag_col, "chi2", n, chi2, chi2_p),
            (flag_col, "mann_whitney", n, u, u_p),
        ]
    for col_name in ("bathroomcnt", AREA_COLUMN, "lotsizesquarefeet", "yearbuilt"):
        spearman_stats = brute_force.spearman(
            (row[col_name], row["logerror"]) for row in rows
        )
        expected.append((col_name, "spearman", *spearman_stats))
    assert_rows_equal(error_study.bivariate_report(spark, data_dir, tmp_path), expected)
    for report in ("flag_counts", "flag_rates", "numeric_summaries"):
        assert not saved(spark, tmp_path, report).isEmpty()


def test_bivariate_report_returns_all_rows_for_empty_input(spark, empty_dir):
    result = error_study.bivariate_report(spark, empty_dir)
    assert (
        collect_tuples(result.drop("variable_name", "test_name"))
        == [(0, None, None)] * 10
    )


def test_approx_property_profile(spark, data_dir):
    homes = read_rows(data_dir, "properties_2017")
    result = collect_tuples(property_profiles.approx_property_profile(spark, data_dir))
    assert sorted(row[0] for row in result) == sorted(
        measure_columns("properties_2017")
    )
    for col_name, n, min_value, max_value, n_distinct, *quartiles in result:
        values = [home[col_name] for home in homes if is_finite(home[col_name])]
        assert (n, min_value, max_value) == (len(values), min(values), max(values))
        assert n_distinct == pytest.approx(len(set(values)), rel=0.03)
        for probability, estimate in zip((0.25, 0.5, 0.75), quartiles):
            assert_close_in_rank(values, estimate, probability)


def test_approx_sales_outlier_bounds(spark, data_dir):
    prices = {
        item["item_id"]: item["item_price"]
        for item in read_rows(data_dir, "store_items")
    }
    totals_by_store = grouped(
        (sale["store"], sale["sale_amount"] * prices[sale["item"]])
        for sale in read_rows(data_dir, "store_sales")
        if is_finite(sale["sale_amount"]) and is_finite(prices.get(sale["item"]))
    )
    result = collect_tuples(retail_reports.approx_sales_outlier_bounds(spark, data_dir))
    assert sorted(row[0] for row in result) == sorted(totals_by_store.keys() - {None})
    for store, n, q1, q3, upper, lower, n_outliers in result:
        totals = totals_by_store[store]
        assert_close_in_rank(totals, q1, 0.25)
        assert_close_in_rank(totals, q3, 0.75)
        assert (n, upper, lower) == (
            len(totals),
            q3 + 1.5 * (q3 - q1),
            q1 - 1.5 * (q3 - q1),
        )
        assert n_outliers == sum(not lower <= total <= upper for total in totals)


def test_scatter_sample(spark, data_dir):
    county_names = {6037: "Los_Angeles", 6059: "Orange"}
    columns = ("parcelid", AREA_COLUMN, "taxvaluedollarcnt")
    points = [
        (
            county_names.get(home["fips"], "Ventura"),
            tuple(home[col_name] for col_name in columns),
        )
        for home in read_rows(data_dir, "properties_2017")
    ]
    candidates_by_county = grouped(
        point for point in points if all(map(is_finite, point[1]))
    )
    sample = collect_tuples(property_profiles.scatter_sample(spark, data_dir))
    sample_by_county = grouped((row[0], row[1:]) for row in sample)
    for county, homes in candidates_by_county.items():
        sample_size = min(200, len(homes))
        assert sorted(row[0] for row in sample_by_county[county]) == list(
            range(1, sample_size + 1)
        )
        assert (
            len({row[1:] for row in sample_by_county[county]} & set(homes))
            == sample_size
        )
