"""Check that each job expressible in SQL returns the same result as its reference query."""

from __future__ import annotations

import re
from concurrent.futures import ThreadPoolExecutor

import pytest

from tests.helpers import CLUSTER_LIKE_CONF, assert_matches_sql, get_physical_plan
from tidetable.plans import (
    energy,
    energy_sql,
    error_study,
    feeds,
    feeds_sql,
    modelling,
    modelling_sql,
    properties,
    properties_sql,
    property_cleaning,
    property_profiles,
    property_profiles_sql,
    retail,
    retail_reports,
    retail_sql,
    temperature,
    temperature_sql,
    weather,
    weather_sql,
)
from tidetable.streaming import live_tables

SQL_BY_JOB = {
    feeds.retail_cold_load: feeds_sql.COMBINED_FEED_SALES,
    feeds.acquire_sales_pages: feeds_sql.SALES_FROM_NUMBERED_PAGES,
    feeds.acquire_items_by_cursor: feeds_sql.ITEMS_FROM_LINKED_PAGES,
    feeds.acquire_stores_first_page: feeds_sql.STORES_FROM_FIRST_PAGES,
    feeds.api_paging_report: feeds_sql.PAGING_REPORT,
    feeds.appended_sales: feeds_sql.APPENDED_SALES,
    feeds.refresh_sales_table: feeds_sql.REFRESHED_SALES,
    retail.combine_sales: retail_sql.COMBINED_SALES,
    retail.combine_sales_shared_keys: retail_sql.SALES_WITH_SHARED_KEYS,
    retail.prepare_sales: retail_sql.PREPARED_SALES,
    retail.monthly_sales_revenue: retail_sql.MONTHLY_REVENUE,
    retail.monthly_store_revenue: retail_sql.MONTHLY_STORE_REVENUE,
    retail.sales_by_month_and_weekday: retail_sql.SALES_BY_MONTH_AND_WEEKDAY,
    retail.item_peak_month: retail_sql.ITEM_PEAK_MONTHS,
    retail_reports.combined_sales_info: retail_sql.COMBINED_SALES_INFO,
    retail_reports.sales_histograms: retail_sql.SALES_HISTOGRAMS,
    retail_reports.univariate_categorical_report: retail_sql.LABEL_FREQUENCIES,
    retail_reports.crosstab_with_margins: retail_sql.SALES_BY_STATE_AND_WEEKDAY,
    retail_reports.chi2_expected_counts: retail_sql.EXPECTED_SALES_BY_STORE_AND_BRAND,
    retail_reports.letter_values: retail_sql.STORE_TAIL_QUANTILES,
    energy.prepare_energy: energy_sql.PREPARED_ENERGY,
    energy.parse_dates_with_pattern: energy_sql.PARSED_DATES,
    energy.energy_profile: energy_sql.MEASURE_PROFILES,
    energy.energy_correlations: energy_sql.MEASURE_CORRELATIONS,
    temperature.daily_temperature_stats: temperature_sql.DAILY_TEMPERATURES,
    temperature.monthly_temperature_stats: temperature_sql.MONTHLY_TEMPERATURES,
    temperature.temperature_record_months: temperature_sql.TEMPERATURE_RECORDS,
    temperature.extreme_temperature_months: temperature_sql.EXTREME_MONTHS,
    temperature.first_readings: temperature_sql.FIRST_READINGS,
    temperature.temperature_row_counts: temperature_sql.READING_COUNTS,
    weather.monthly_weather: weather_sql.MONTHLY_WEATHER,
    weather.monthly_weather_maxima: weather_sql.MONTHLY_MAXIMA,
    weather.weather_record_months: weather_sql.WEATHER_RECORDS,
    weather.sunny_days_by_year: weather_sql.SUNNY_DAYS_BY_YEAR,
    weather.rain_days_by_month: weather_sql.RAIN_DAYS_BY_MONTH,
    weather.seasonal_precipitation: weather_sql.SEASONAL_PRECIPITATION,
    weather.weather_overview: weather_sql.WEATHER_OVERVIEW,
    weather.weather_kind_counts: weather_sql.LABEL_COUNTS,
    weather.weather_kinds_by_month: weather_sql.WEATHER_TYPES_BY_MONTH,
    weather.aligned_daily_climate: weather_sql.DAILY_CLIMATE,
    weather.rate_by_class: weather_sql.WET_RATES,
    properties.assemble_properties: properties_sql.ASSEMBLED_PROPERTIES,
    properties.latest_transaction_per_parcel: properties_sql.LATEST_TRANSACTIONS,
    property_cleaning.clean_properties_basic: properties_sql.BASIC_HOMES,
    property_cleaning.clean_properties_full: properties_sql.MODELLING_HOMES,
    property_cleaning.property_features: properties_sql.PROPERTY_FEATURES,
    property_cleaning.drop_sparse_required: properties_sql.PROPERTIES_WITH_MIN_NON_NULLS,
    property_cleaning.drop_sparse_allowed: properties_sql.PROPERTIES_WITH_MAX_NULLS,
    property_cleaning.fill_with_medians: properties_sql.MEDIAN_FILLED,
    property_cleaning.select_columns_by_type: properties_sql.TEXT_COLUMNS,
    property_cleaning.logerror_quartiles: properties_sql.ERROR_QUARTILES,
    property_profiles.property_value_counts: property_profiles_sql.VALUE_COUNTS,
    property_profiles.nulls_by_column: property_profiles_sql.NULLS_BY_COLUMN,
    property_profiles.nulls_by_row: property_profiles_sql.NULLS_BY_ROW,
    property_profiles.zero_null_profile: property_profiles_sql.ZERO_NULL_PROFILE,
    property_profiles.iqr_outlier_bounds: property_profiles_sql.OUTLIER_BOUNDS,
    property_profiles.univariate_numeric_report: property_profiles_sql.BOX_SUMMARIES,
    property_profiles.describe_by_county: property_profiles_sql.VALUE_BY_COUNTY,
    property_profiles.pair_grid_counts: property_profiles_sql.PAIR_GRID,
    property_profiles.average_ranks: property_profiles_sql.VALUE_RANKS,
    error_study.property_histograms: property_profiles_sql.TRANSACTION_HISTOGRAMS,
    error_study.hexbin_counts: property_profiles_sql.HEXBIN_COUNTS,
    modelling.min_max_scale: modelling_sql.SCALED_PROPERTIES,
    modelling.valuation_residuals: modelling_sql.RESIDUALS,
    modelling.regression_errors: modelling_sql.REGRESSION_ERRORS,
    modelling.baseline_comparison: modelling_sql.BASELINE_ERRORS,
    live_tables.stream_daily_temperature: temperature_sql.OBSERVED_DAILY_TEMPERATURES,
    live_tables.stream_monthly_revenue: retail_sql.ACTIVE_MONTH_REVENUE,
    live_tables.stream_sales_pages: feeds_sql.LATEST_FETCHED_SALES,
}


def compare(spark, job, data_dir: str) -> None:
    result_df = job(spark, data_dir)
    assert not re.search("Cartesian|NestedLoop|Python", get_physical_plan(result_df))
    assert_matches_sql(result_df, SQL_BY_JOB[job], data_dir)


@pytest.fixture(scope="module")
def comparisons(request, spark, sample_dir, awkward_dir, empty_dir):
    """Run the selected comparisons concurrently, since each mostly waits on tiny Spark stages."""
    cluster_like_session = spark.newSession()
    for key, value in {
        **CLUSTER_LIKE_CONF,
        "spark.sql.session.timeZone": "Pacific/Apia",
    }.items():
        cluster_like_session.conf.set(key, value)
    inputs_by_dataset = {
        "sample": (spark, sample_dir),
        "awkward": (cluster_like_session, awkward_dir),
        "empty": (spark, empty_dir),
    }
    pool, futures = ThreadPoolExecutor(4), {}
    for item in request.session.items:
        if item.module is request.module:
            job = item.callspec.params["job"]
            dataset = item.callspec.params["tables"]
            session, data_dir = inputs_by_dataset[dataset]
            futures[job, dataset] = pool.submit(compare, session, job, data_dir)
    yield futures
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("tables", ["sample", "awkward", "empty"])
@pytest.mark.parametrize("job", SQL_BY_JOB, ids=lambda job: job.__name__)
def test_job_matches_reference_sql(comparisons, job, tables):
    comparisons[job, tables].result()
