"""Tests for property job caching, filter thresholds and side outputs. Homes built here are synthetic."""

from __future__ import annotations

import math

import pytest

from tests.helpers import (
    assert_rows_equal,
    read_rows,
    saved,
    collect_tuples,
    write_tables,
)
from tidetable.operators.scaling import MinMaxScaler
from tidetable.plans import (
    error_study,
    modelling,
    properties,
    property_cleaning,
    property_profiles,
)
from tidetable.sources.catalog import load_table, measure_columns

AREA_COLUMN = "calculatedfinishedsquarefeet"
BASELINE_HOME = {
    **dict.fromkeys(measure_columns("properties_2017"), 1.0),
    **{
        "propertylandusetypeid": 261,
        "fips": 6037,
        "yearbuilt": 2000,
        AREA_COLUMN: 1000,
    },
}
HOME_VARIANTS = {
    "ordinary": {},
    "gaps": {
        "unitcnt": math.nan,
        "lotsizesquarefeet": None,
        "buildingqualitytypeid": None,
    },
    "tiny": {AREA_COLUMN: 350},
    "small": {AREA_COLUMN: 500},
    "vast": {AREA_COLUMN: 12_500},
    "dear": {"taxvaluedollarcnt": 5_000_000},
    "use 265": {"propertylandusetypeid": 265},
    "use 270": {"propertylandusetypeid": 270},
    "two units": {"unitcnt": 2},
    "bedrooms unknown": {"bedroomcnt": math.nan},
    "no storey code": {"storytypeid": None},
}


@pytest.mark.parametrize(
    ("job", "kept", "fills"),
    [
        (
            property_cleaning.clean_properties_basic,
            {"ordinary", "gaps", "small", "vast"},
            {"unitcnt": 1, "lotsizesquarefeet": 7313, "buildingqualitytypeid": 6},
        ),
        (
            property_cleaning.clean_properties_full,
            {"ordinary", "gaps", "use 265"},
            {"unitcnt": 1, "lot_sqft": 7265, "property_quality": 7, "home_age": 21},
        ),
    ],
)
def test_cleaning_filters_boundary_values_and_fills_missing_values(
    spark, tmp_path, job, kept, fills
):
    homes = [
        {**BASELINE_HOME, "parcelid": parcel_id, "id": parcel_id, **overrides}
        for parcel_id, overrides in enumerate(HOME_VARIANTS.values())
    ]
    transactions = [(parcel_id, 0.1, "2017-05-05") for parcel_id in range(len(homes))]
    write_tables(
        tmp_path,
        properties_2017=homes,
        predictions_2017=transactions,
        property_lookups=[],
    )
    rows_by_variant = {
        list(HOME_VARIANTS)[row.parcelid]: row
        for row in job(spark, str(tmp_path)).collect()
    }
    assert rows_by_variant.keys() == kept
    assert {name: rows_by_variant["gaps"][name] for name in fills} == fills


def test_property_features_match_known_values(spark, tmp_path):
    home = {
        **{
            "parcelid": 1,
            "yearbuilt": 1877,
            AREA_COLUMN: 1250,
            "lotsizesquarefeet": 21_780,
        },
        **{"structuretaxvaluedollarcnt": 125_001, "landtaxvaluedollarcnt": 0},
        **{"bathroomcnt": 2, "bedroomcnt": 0, "regionidcity": 12447},
    }
    data_dir = write_tables(tmp_path, properties_2017=[home])
    result_df = property_cleaning.property_features(spark, data_dir)
    assert_rows_equal(
        result_df, [(1, 140, 0.933, 0.5, 0.3, 0.2, 100.0008, 0.4, 0, None, None, 1)]
    )


def test_assembled_properties_are_rebuilt_unless_cached(
    spark, tiny_dir, empty_dir, tmp_path
):
    assembled_df = properties.assemble_properties(
        spark, tiny_dir, tmp_path, cached=True
    )
    cached_df = properties.assemble_properties(spark, empty_dir, tmp_path, cached=True)
    assert (
        cached_df.dtypes == assembled_df.dtypes
        and cached_df.count() == assembled_df.count() > 0
    )

    cleaned_from_cache_df = property_cleaning.clean_properties_full(
        spark, empty_dir, tmp_path
    )
    expected_df, _ = property_cleaning.clean_for_modelling(assembled_df)
    assert_rows_equal(cleaned_from_cache_df, collect_tuples(expected_df))
    assert saved(spark, tmp_path, "quartile_edges").count() == 4

    assert properties.assemble_properties(spark, empty_dir, tmp_path).isEmpty()


def test_pruned_sparse_column_stays_null_without_dropping_rows(
    spark, tiny_dir, tmp_path
):
    homes = read_rows(tiny_dir, "properties_2017")
    for home in homes[20:]:
        home.update(fips=None, lotsizesquarefeet=None)
    other_tables = {
        name: read_rows(tiny_dir, name)
        for name in ("predictions_2017", "property_lookups")
    }
    data_dir = write_tables(tmp_path, properties_2017=homes, **other_tables)
    cleaned_df = property_cleaning.clean_properties_basic(spark, data_dir)
    distinct_rows = set(
        collect_tuples(cleaned_df.select("fips", "lotsizesquarefeet", "county"))
    )
    assert distinct_rows == {(None, None, "Ventura")}


def test_side_outputs_are_consistent_with_job_results(spark, tiny_dir, tmp_path):
    properties_df = load_table(spark, tiny_dir, "properties_2017")

    null_padded_df = property_cleaning.drop_sparse_required(spark, tiny_dir, tmp_path)
    dense_df = saved(spark, tmp_path, "dense_properties")
    assert len(dense_df.columns) < len(properties_df.columns)
    assert_rows_equal(
        dense_df, collect_tuples(null_padded_df.select(*dense_df.columns))
    )

    text_df = property_cleaning.select_columns_by_type(spark, tiny_dir, tmp_path)
    assert (
        saved(spark, tmp_path, "other_columns").columns
        == properties_df.drop(*text_df.columns[1:]).columns
    )

    boxplot_stats_df = property_profiles.univariate_numeric_report(
        spark, tiny_dir, tmp_path
    )
    histogram_totals_df = (
        saved(spark, tmp_path, "histograms").groupBy("column_name").sum("n_values")
    )
    assert_rows_equal(
        histogram_totals_df,
        collect_tuples(boxplot_stats_df.select("column_name", "n_values")),
    )

    hexbin_df = error_study.hexbin_counts(spark, tiny_dir, tmp_path)
    n_points = sum(row.n_points for row in hexbin_df.collect())
    marginal_totals_df = (
        saved(spark, tmp_path, "margins").groupBy("column_name").sum("n_values")
    )
    assert_rows_equal(
        marginal_totals_df, [(AREA_COLUMN, n_points), ("logerror", n_points)]
    )

    scaled_df = modelling.min_max_scale(spark, tiny_dir, tmp_path).drop("split_name")
    reproduced_df = MinMaxScaler.from_table(saved(spark, tmp_path, "scale")).transform(
        properties_df
    )
    assert_rows_equal(
        reproduced_df.select(*scaled_df.columns), collect_tuples(scaled_df)
    )
