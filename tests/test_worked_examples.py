"""Check each job on a small synthetic dataset against hand-computed results."""

from __future__ import annotations

from datetime import date
from math import inf, nan, sqrt

import pytest

from tests.awkward_data import make_page_body, make_response
from tests.helpers import assert_rows_equal, at, write_tables
from tidetable.plans import (
    energy,
    error_study,
    feeds,
    modelling,
    properties,
    property_cleaning,
    property_profiles,
    retail,
    retail_reports,
    temperature,
    weather,
)
from tidetable.streaming import live_tables

JAN = date(2016, 1, 31)
FEB = date(2016, 2, 29)
MAR = date(2016, 3, 31)
APR = date(2016, 4, 30)
A_SUNDAY = "Mon, 31 Jan 2016 23:59:59 GMT"
A_TUESDAY = "Tue, 01 Mar 2016 00:00:00 GMT"
VALUE = "taxvaluedollarcnt"
AREA = "calculatedfinishedsquarefeet"


def make_home(parcel_id: int, **columns) -> dict:
    return {"parcelid": parcel_id, "id": parcel_id, **columns}


TABLES = {
    "store_items": [(1, None, "01", "Ab", "x", 2.0), (2, None, None, "ab", "y", nan)],
    "stores": [(1, None, "001", "Town", "All"), (2, None, None, "", "tx")],
    "store_sales": [
        (1, 1, 1, A_SUNDAY, 3.0),
        (1, 1, 1, A_SUNDAY, 3.0),
        (2, 1, 1, A_TUESDAY, -1.0),
        (3, 1, 9, A_TUESDAY, 7.0),
        (4, 2, 2, A_TUESDAY, 4.0),
        (5, 9, 1, A_TUESDAY, 5.0),
        (6, 1, None, "2016-04-01", 9.0),
    ],
    "api_responses": [
        make_response(
            1, 1, "items", 1, make_page_body("items", [{"item_id": 9}], 4, 2)
        ),
        make_response(
            2,
            1,
            "items",
            1,
            make_page_body("items", [{"item_id": 1}, {"item_id": "x"}], 3, 3),
        ),
        make_response(3, 1, "items", 1, make_page_body("items", [], 9), status=500),
        make_response(
            4,
            1,
            "items",
            3,
            make_page_body("items", [{"item_id": 1, "item_price": 2}], 3, 1),
        ),
        make_response(5, 1, "items", 4, make_page_body("items", [{"item_id": 4}], 3)),
        make_response(6, 2, "items", 2, make_page_body("items", [{"item_id": 5}], 2)),
        make_response(
            7,
            1,
            "sales",
            1,
            make_page_body("sales", [{"sale_id": 6}, {"sale_id": 7}], 1),
        ),
    ],
    "temperatures": [
        *[(1, at("2016-01-30 01:00"), 10.0)] * 2,
        (1, at("2016-01-30 23:59"), 40.0),
        (1, at("2016-01-31"), 20.0),
        (1, at("2016-03-01"), 20.0),
        (1, at("2016-04-01"), 30.0),
        (1, at("2016-04-01"), 60.0),
        (2, at("2016-01-01"), nan),
        (2, None, 5.0),
    ],
    "daily_weather": [
        (1, at("2016-01-30"), 6.0, 1.0, "rain"),
        (1, at("2016-01-30"), nan, 3.0, "sun"),
        (1, at("2016-03-02"), 4.0, 2.0, "rain"),
        (1, at("2016-03-03"), 4.0, None, "rain "),
        (2, None, 0.0, None, "sun"),
        (2, at("2016-01-01"), None, None, None),
    ],
    "daily_energy": [
        (1, "2015-03-07 13:05:00", 0.0, 3.0, 1.0),
        (1, " Mar 7 2015 ", -0.0, 3.0, 1.0),
        (1, "Mar:7:2015", 3.0, 0.0, nan),
        (2, "Mar:7:2015", inf, None, None),
    ],
    "properties_2017": [
        make_home(
            1,
            fips=6037.0,
            latitude=1.0,
            longitude=2.0,
            lotsizesquarefeet=0.0,
            **{VALUE: 10.0},
        ),
        make_home(
            2,
            fips=6037.0,
            latitude=1.0,
            lotsizesquarefeet=5.0,
            **{VALUE: 20.0, AREA: 7.0},
        ),
        make_home(3, fips=6037.0, lotsizesquarefeet=nan, **{VALUE: 30.0}),
        make_home(4, lotsizesquarefeet=inf, propertyzoningdesc="", **{VALUE: 20.0}),
        make_home(5),
    ],
    "predictions_2017": [
        (1, 0.4, "2018-01-01"),
        (1, 0.3, "2017-01-01"),
        (1, None, "2017-05-01"),
        (1, 0.1, "2017-05-01"),
        (2, 0.1, "2017-05-01"),
        (9, 0.5, "2017-05-01"),
    ],
    "valuations": [(1, 1, "m", 1.0, 2.0), (2, 1, "m", 2.0, nan), (3, 2, "m", 9.0, 7.0)]
    + [(4, 2, "m", None, 4.0)],
}

# Maps each job to (filter condition, columns to compare or "*" for all, expected rows).
EXAMPLES = {
    retail.monthly_sales_revenue: (
        "true",
        "*",
        [(JAN, 2, 12), (FEB, 0, 0), (MAR, 4, 12)],
    ),
    retail.monthly_store_revenue: (
        "true",
        "*",
        [(1, JAN, 2, 6, 12), (1, FEB, 0, 0, 0), (1, MAR, 2, 4, -2), (2, MAR, 1, 4, 0)],
    ),
    retail.sales_by_month_and_weekday: (
        "true",
        "*",
        [
            (1, 1, "Sunday", 2, 12, 6),
            (1, 3, "Tuesday", 2, -2, -2),
            (2, 3, "Tuesday", 1, 0, None),
        ],
    ),
    retail.item_peak_month: ("true", "*", [(1, JAN, 6, 12), (2, MAR, 4, None)]),
    retail.prepare_sales: (
        "sale_id IN (1, 5, 6)",
        "store_id item_id month day_of_week sales_total",
        [
            *[(1, 1, 1, "Sunday", 6)] * 2,
            (1, None, 3, "Tuesday", None),
            (None, 1, None, None, 18),
        ],
    ),
    retail.combine_sales_shared_keys: (
        "sale_id IN (3, 4, 5)",
        "item store item_upc12 item_price store_zipcode",
        [(1, 9, "01", 2, None), (2, 2, None, None, None), (9, 1, None, None, "001")],
    ),
    retail_reports.combined_sales_info: (
        "column_name IN ('item_price', 'store', 'store_city')",
        "column_no data_type n_rows n_missing n_present",
        [(6, "double", 7, 2, 5), (9, "bigint", 7, 1, 6), (15, "string", 7, 2, 5)],
    ),
    retail_reports.sales_histograms: (
        "n_values > 0",
        "bin_no lower_edge n_values",
        [(1, -1, 1), (5, 3, 2), (6, 4, 1), (7, 5, 1), (9, 7, 1), (10, 8, 1), (6, 2, 5)],
    ),
    retail_reports.univariate_categorical_report: (
        "column_name != 'store_state'",
        "label n_rows pct",
        [("Ab", 5, 83.33), ("ab", 1, 16.67), ("Town", 4, 80), ("", 1, 20)],
    ),
    retail_reports.crosstab_with_margins: (
        "day_of_week != 'Tuesday'",
        "*",
        [
            ("All", "Sunday", False, 2),
            ("tx", "Sunday", False, 0),
            ("All", "Sunday", True, 2),
        ]
        + [("All", "All", False, 4), ("tx", "All", False, 1), ("All", "All", True, 5)],
    ),
    retail_reports.chi2_expected_counts: (
        "store != 9",
        "*",
        [(1, "Ab", 3, 2.4), (1, "ab", 0, 0.6), (2, "Ab", 0, 0.8), (2, "ab", 1, 0.2)],
    ),
    retail_reports.letter_values: (
        "tail_level IN (1, 3)",
        "*",
        [(1, 1, 3, 6, 6, 8.4), (1, 3, 3, 0, 6, 8.4)]
        + [(9, 1, 1, 14, 14, 8.4), (9, 3, 1, 14, 14, 8.4)],
    ),
    feeds.acquire_items_by_cursor: (
        "true",
        "feed_id hop record_no item_id item_price",
        [(1, 1, 1, 1, None), (1, 1, 2, None, None), (1, 2, 1, 1, 2)],
    ),
    feeds.api_paging_report: (
        "true",
        "*",
        [
            (1, "items", 5, 1, 3, 2, 3, 2, False),
            (2, "items", 1, 0, None, 0, 0, 1, False),
        ]
        + [(1, "sales", 1, 0, 1, 1, 2, None, True)],
    ),
    feeds.appended_sales: (
        "sale_id NOT BETWEEN 2 AND 5",
        "sale_id feed_id page_no",
        [(1, None, None), (1, None, None), (6, None, None), (6, 1, 1), (7, 1, 1)],
    ),
    temperature.daily_temperature_stats: (
        "obs_day <= '2016-02-01'",
        "*",
        [(1, date(2016, 1, 30), 3, 10, 20, 40, 30), (1, JAN, 1, 20, 20, 20, 0)]
        + [
            (1, date(2016, 2, 1), 0, *[None] * 4),
            (2, date(2016, 1, 1), 0, *[None] * 4),
        ],
    ),
    temperature.monthly_temperature_stats: (
        "true",
        "*",
        [(1, JAN, 20, 15), (1, FEB, None, None), (1, MAR, 20, 0), (1, APR, 45, 30)]
        + [(2, JAN, None, None)],
    ),
    temperature.temperature_record_months: (
        "true",
        "*",
        [(1, JAN, 20, APR, 45, APR, 30)],
    ),
    temperature.extreme_temperature_months: (
        "true",
        "kind position month_end",
        [("coldest", 1, JAN), ("coldest", 2, MAR), ("coldest", 3, APR)]
        + [("warmest", 1, APR), ("warmest", 2, JAN), ("warmest", 3, MAR)],
    ),
    temperature.first_readings: (
        "true",
        "station_id reading_no temperature",
        [
            (1, 1, 10),
            (1, 2, 10),
            (1, 3, 40),
            (1, 4, 20),
            (1, 5, 20),
            (2, 1, None),
            (2, 2, 5),
        ],
    ),
    temperature.temperature_row_counts: (
        "true",
        "temperature n_rows",
        [(10, 2), (40, 1), (20, 1), (20, 1), (30, 1), (60, 1)],
    ),
    weather.monthly_weather: (
        "true",
        "*",
        [
            (1, JAN, 6, 4, 2),
            (1, FEB, 0, 0, None),
            (1, MAR, 8, 2, 2),
            (2, JAN, 0, 0, None),
        ],
    ),
    weather.monthly_weather_maxima: (
        "station_id = 1",
        "*",
        [(1, JAN, 6, 3, "sun"), (1, FEB, None, None, None), (1, MAR, 4, 2, "rain ")],
    ),
    weather.weather_record_months: (
        "true",
        "*",
        [(1, JAN, 6, MAR, 8, JAN, 2), (2, *[None] * 6)],
    ),
    weather.rain_days_by_month: (
        "true",
        "*",
        [(1, JAN, 1, True), (1, FEB, 0, False), (1, MAR, 1, False)],
    ),
    weather.seasonal_precipitation: (
        "true",
        "*",
        [(1, 1, 6, 6, 1, 0.5, False, False), (1, 3, 8, 4, 2, 1, True, True)]
        + [(2, 1, 0, None, 0, 0, True, True)],
    ),
    weather.weather_overview: (
        "true",
        "*",
        [(6, date(2016, 1, 1), date(2016, 3, 3), 0, 6, 3.5, 4, 14, 1, 3, 2, 2, 6)],
    ),
    weather.weather_kind_counts: (
        "true",
        "*",
        [("rain", 2), ("sun", 2), ("rain ", 1), (None, 1)],
    ),
    weather.weather_kinds_by_month: (
        "true",
        "*",
        [(1, 1, 1, 1, 0, 0, 0, 0), (1, 3, 0, 1, 0, 0, 0, 1)],
    ),
    weather.aligned_daily_climate: (
        "obs_day BETWEEN '2016-01-30' AND '2016-03-02'",
        "temp_mean temp_diff precipitation wind",
        [(20, 30, 6, 2), (20, 0, None, None), (20, 0, None, None), (None, None, 4, 2)],
    ),
    weather.rate_by_class: (
        "true",
        "*",
        [("rain", 2, 1, 1, 1), ("sun", 2, 0, 0, 0), ("rain ", 1, 1, None, None)],
    ),
    energy.prepare_energy: (
        "true",
        "energy_date wind solar month year",
        [(at("2015-03-07 13:05"), 3, 1, 3, 2015), (at("2015-03-07"), 3, 1, 3, 2015)]
        + [(None, 0, 0, 0, 0)] * 2,
    ),
    energy.parse_dates_with_pattern: (
        "date_text LIKE '%Mar%'",
        "*",
        [
            (" Mar 7 2015 ", 1, date(2015, 3, 7), None),
            ("Mar:7:2015", 2, None, date(2015, 3, 7)),
        ],
    ),
    energy.energy_profile: (
        "column_name != 'wind'",
        "*",
        [("consumption", 3, 1, 2, 2, 1, sqrt(3), 0, 0, 0, 1.5, 3, sqrt(0.5), -1.5)]
        + [("solar", 2, 2, 1, 0, 1, 0, 1, 1, 1, 1, 1, None, None)],
    ),
    energy.energy_correlations: (
        "column_a = 'wind'",
        "column_b n_pairs r",
        [("consumption", 3, -1), ("wind", 3, 1), ("solar", 2, None)],
    ),
    energy.energy_kendall_tau: (
        "true",
        "*",
        [("consumption", "wind", 3, -1), ("consumption", "solar", 2, None)]
        + [("wind", "solar", 2, None)],
    ),
    properties.latest_transaction_per_parcel: (
        "true",
        "*",
        [(1, "2017-05-01", 0.1, 1, 2)],
    ),
    property_cleaning.fill_with_medians: (
        "true",
        "*",
        [(1, 0, None), (2, 5, None), (3, 2.5, None), (4, inf, None), (5, 2.5, None)],
    ),
    property_cleaning.drop_sparse_allowed: (
        "true",
        "parcelid latitude longitude",
        [(1, 1, None), (2, 1, None), (3, None, None), (4, None, None)],
    ),
    property_cleaning.logerror_quartiles: (
        "true",
        "logerror quartile",
        [(0.1, "q1"), (0.1, "q1"), (0.3, "q2"), (0.4, "q3"), (0.5, "q4"), (None, None)],
    ),
    property_profiles.property_value_counts: (
        f"column_name IN ('{VALUE}', 'propertyzoningdesc')",
        "number_value text_value n_rows",
        [(10, None, 1), (20, None, 2), (30, None, 1), (None, "", 1)],
    ),
    property_profiles.nulls_by_column: (
        "column_name IN ('id', 'lotsizesquarefeet', 'propertyzoningdesc')",
        "*",
        [("id", 0, 0), ("lotsizesquarefeet", 2, 0.4), ("propertyzoningdesc", 4, 0.8)],
    ),
    property_profiles.nulls_by_row: (
        "true",
        "*",
        [(26, 2, 26 / 33), (28, 1, 28 / 33), (29, 1, 29 / 33), (31, 1, 31 / 33)],
    ),
    property_profiles.zero_null_profile: (
        "zero_count > 0",
        "*",
        [("lotsizesquarefeet", 1, 2, 40, 3, 60, "double")],
    ),
    property_profiles.iqr_outlier_bounds: (
        f"column_name IN ('{VALUE}', 'landtaxvaluedollarcnt')",
        "q1 q3 upper_bound lower_bound",
        [(17.5, 22.5, 30, 10), (None,) * 4],
    ),
    property_profiles.describe_by_county: (
        "statistic IN ('count', 'std', '25%', 'max')",
        "*",
        [
            ("count", 3, 0, 1),
            ("std", 10, None, None),
            ("25%", 15, None, 20),
            ("max", 30, None, 20),
        ],
    ),
    property_profiles.pair_grid_counts: (
        f"column_b = '{VALUE}'",
        "county column_a bin_a bin_b n_rows",
        [("Los_Angeles", AREA, 6, 6, 1), ("Ventura", VALUE, 6, 6, 1)]
        + [("Los_Angeles", VALUE, n, n, 1) for n in (1, 6, 10)],
    ),
    property_profiles.average_ranks: (
        "true",
        "parcelid value_rank",
        [(1, 1), (2, 2.5), (3, 4), (4, 2.5), (5, None)],
    ),
    error_study.property_histograms: (
        "n_values > 0",
        "column_name bin_no n_values",
        [(AREA, 6, 1), (VALUE, 1, 4), (VALUE, 10, 1)]
        + [("logerror", 1, 2), ("logerror", 7, 1), ("logerror", 10, 1)],
    ),
    modelling.valuation_residuals: (
        "true",
        "actual residual",
        [(1, -1), (2, None), (9, 2), (None, None)],
    ),
    modelling.regression_errors: ("true", "*", [("m", 4, 5, 13, 38, 1.25, sqrt(1.25))]),
    modelling.baseline_comparison: (
        "true",
        "*",
        [("m", 4, 4, 38, 9.5, sqrt(9.5), 2, 50, 12.5, sqrt(12.5), sqrt(1.25), True)],
    ),
}


@pytest.fixture(scope="module")
def example_dir(tmp_path_factory) -> str:
    return write_tables(tmp_path_factory.mktemp("examples"), **TABLES)


@pytest.mark.parametrize("job", EXAMPLES, ids=lambda job: job.__name__)
def test_worked_example(spark, example_dir, job):
    condition, columns, expected = EXAMPLES[job]
    assert_rows_equal(
        job(spark, example_dir).filter(condition).select(columns.split()), expected
    )


def test_sunny_days_zero_fills_gaps_and_breaks_ties_by_earliest_year(spark, tmp_path):
    labels_by_year = {2012: "Sun", 2013: "sun", 2014: "sun ", 2015: "sun"}
    weather_rows = [
        (1, at(f"{year}-06-01"), None, None, label)
        for year, label in labels_by_year.items()
    ]
    result = weather.sunny_days_by_year(
        spark, write_tables(tmp_path, daily_weather=weather_rows)
    )
    expected = [(2013, 1, True), (2014, 0, False), (2015, 1, False)]
    assert_rows_equal(
        result, [(1, date(year, 12, 31), *values) for year, *values in expected]
    )


@pytest.mark.parametrize(
    ("price", "amounts", "revenue"),
    [
        (2.0, [inf, -inf, 5.0], nan),
        (0.0, [inf, 5.0], 3.0),
        (inf, [0.0, 1.0], inf),
        (inf, [2.0, -1.0], nan),
    ],
)
def test_monthly_revenue_jobs_handle_non_finite_values_per_sale(
    spark, tmp_path, price, amounts, revenue
):
    data_dir = write_tables(
        tmp_path,
        stores=TABLES["stores"],
        store_items=[
            {"item_id": 1, "item_price": price},
            {"item_id": 2, "item_price": 3.0},
        ],
        store_sales=[
            (0, 2, 1, A_SUNDAY, 1.0),
            *[(1, 1, 1, A_SUNDAY, amount) for amount in amounts],
        ],
    )
    for job in (retail.monthly_sales_revenue, retail.monthly_store_revenue):
        assert_rows_equal(
            job(spark, data_dir)[["n_sales", "revenue"]], [(len(amounts) + 1, revenue)]
        )


def test_hexbin_breaks_ties_toward_offset_grid_and_rounds_half_to_even(spark, tmp_path):
    # The first two points set the range so that the grid step is 1 on both axes.
    points = [(0.0, 0.0), (50.0, 28.0), (0.25, 0.25), (2.5, 0.0), (3.5, 0.0)]
    points += [(inf, 1.0), (9.0, nan)]
    transactions = [(parcel_id, y, None) for parcel_id, (_, y) in enumerate(points)]
    data_dir = write_tables(
        tmp_path,
        properties_2017=[
            make_home(parcel_id, **{AREA: x}) for parcel_id, (x, _) in enumerate(points)
        ],
        predictions_2017=[*transactions, transactions[2], (99, 70.0, None)],
    )
    assert_rows_equal(
        error_study.hexbin_counts(spark, data_dir),
        [
            (0, 0, 0.0, 0.0, 1),
            (100, 56, 50.0, 28.0, 1),
            (1, 1, 0.5, 0.5, 2),
            (4, 0, 2.0, 0.0, 1),
            (8, 0, 4.0, 0.0, 1),
        ],
    )


def test_streaming_revenue_counts_unpriced_sales_without_gap_filling(
    spark, example_dir
):
    assert_rows_equal(
        live_tables.stream_monthly_revenue(spark, example_dir),
        [(1, JAN, 2, 12.0), (1, MAR, 2, -2.0), (2, MAR, 1, 0.0), (9, MAR, 1, 14.0)],
    )
