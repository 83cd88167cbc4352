"""Tests for physical plan structure, the side outputs of batch jobs, and the CLI."""

from __future__ import annotations

from collections.abc import Callable

import pytest
from pyspark.sql import DataFrame

from tests import brute_force
from tests.helpers import (
    assert_rows_equal,
    get_physical_plan,
    read_rows,
    saved,
    session_settings,
    collect_tuples,
    write_tables,
)
from tidetable import cli
from tidetable.operators import joins
from tidetable.plans import (
    csv_imports,
    energy,
    modelling,
    properties,
    property_profiles,
    retail,
    retail_reports,
    temperature,
    weather,
)
from tidetable.session import repartition_if_small
from tidetable.sources.catalog import load_table
from tidetable.sources.saved import CsvTable


@pytest.mark.parametrize(
    ("job", "shuffles"),
    [
        (temperature.daily_temperature_stats, 2),
        (temperature.temperature_record_months, 3),
        (weather.weather_record_months, 2),
        (weather.seasonal_precipitation, 2),
        (property_profiles.nulls_by_column, 1),
        (property_profiles.property_value_counts, 1),
        (property_profiles.pearson_test, 1),
        (energy.energy_correlations, 1),
    ],
)
def test_job_scans_once_and_partially_aggregates_before_shuffle(
    spark, tiny_dir, job, shuffles
):
    plan = get_physical_plan(job(spark, tiny_dir))
    assert (plan.count("FileScan"), plan.count("Exchange")) == (1, shuffles)
    assert "partial_" in plan.split("Exchange")[-1]


def count_table_scans(spark, table_name: str, run_job: Callable[[], DataFrame]) -> int:
    """Count a table's scans in the plans of all queries ``run_job`` triggers and of its result."""
    status_store = spark._jsparkSession.sharedState().statusStore()

    def get_recent_plans() -> dict[int, str]:
        spark.sparkContext._jsc.sc().listenerBus().waitUntilEmpty()
        executions = status_store.executionsList(
            max(status_store.executionsCount() - 100, 0), 100
        )
        queries = map(executions.apply, range(executions.size()))
        return {
            query.executionId(): query.physicalPlanDescription() for query in queries
        }

    plans_before = get_recent_plans()
    with session_settings(spark, {"spark.sql.maxMetadataStringLength": "1000"}):
        run_job().write.format("noop").mode("overwrite").save()
    return sum(
        plan.count(f"{table_name}.parquet")
        for n, plan in get_recent_plans().items()
        if n not in plans_before
    )


@pytest.mark.parametrize(
    ("job", "table", "scans"),
    [
        (energy.energy_quality_report, "daily_energy", 4),
        (energy.prepare_energy, "daily_energy", 1),
        (energy.energy_kendall_tau, "daily_energy", 1),
        (energy.energy_profile, "daily_energy", 1),
        (retail_reports.sales_histograms, "store_sales", 2),
        (modelling.split_three_way, "properties_2017", 3),
        (csv_imports.stack_csv_files, "csv_files", 1),
    ],
)
def test_job_avoids_redundant_source_scans(spark, tiny_dir, job, table, scans):
    assert count_table_scans(spark, table, lambda: job(spark, tiny_dir)) == scans


def test_parcel_hot_key_detection_does_not_recompute_aggregation(
    spark, tiny_dir, as_on_a_cluster, monkeypatch
):
    captured_dfs = []
    monkeypatch.setattr(
        joins, "_hot_hashes", lambda fact_df, _: captured_dfs.append(fact_df) or []
    )
    table_names = ("properties_2017", "predictions_2017", "property_lookups")
    properties.join_property_tables(
        *[load_table(spark, tiny_dir, name) for name in table_names]
    )
    assert "Aggregate" not in get_physical_plan(captured_dfs[0])


def test_shared_key_export_is_compressed_and_detects_hot_keys_without_joining(
    spark, tmp_path, as_on_a_cluster, monkeypatch
):
    captured_dfs = []
    monkeypatch.setattr(
        joins, "_hot_hashes", lambda fact_df, _: captured_dfs.append(fact_df) or []
    )
    sales = [(1, 7, 3, "today", 2.0), (2, 8, None, None, None)]
    item = ("014", "012", "brand", "name", 1.5)
    store = ("address", "005", "city", "state")
    data_dir = write_tables(
        tmp_path, store_sales=sales, store_items=[(7, *item)], stores=[(3, *store)]
    )
    retail.combine_sales_shared_keys(spark, data_dir, tmp_path)
    assert ["Join" in get_physical_plan(fact_df) for fact_df in captured_dfs] == [
        False,
        False,
    ]
    assert {file.suffix for file in tmp_path.glob("export/*/part-*")} == {".gz"}
    expected = [(*sales[0], *item, *store), (*sales[1], *[None] * 9)]
    assert_rows_equal(CsvTable(spark, tmp_path / "export").read(), expected)


def test_filters_and_projections_are_pushed_down_to_scan(spark, tiny_dir):
    with session_settings(spark, {"spark.sql.maxMetadataStringLength": "1000"}):
        scan = get_physical_plan(weather.rain_days_by_month(spark, tiny_dir)).split(
            "FileScan"
        )[1]
    assert "EqualTo(weather,rain)" in scan and "precipitation" not in scan


def test_tiny_and_large_inputs_are_not_repartitioned(spark):
    for n_rows in (10, 10**12):
        df = spark.range(n_rows)
        assert repartition_if_small(df) is df


def test_prepared_sales_are_sorted_by_date_with_unparseable_dates_last(
    spark, data_dir, tmp_path
):
    rows = collect_tuples(
        retail.prepare_sales(spark, data_dir, tmp_path).select("sale_date")
    )
    sales = read_rows(data_dir, "store_sales")
    timestamps = [brute_force.parse_sale_time(sale["sale_date"]) for sale in sales]
    assert [ts for (ts,) in rows] == sorted(filter(None, timestamps)) + [
        None
    ] * timestamps.count(None)
    unparseable_rows = [
        (s["sale_id"], s["sale_date"]) for s, ts in zip(sales, timestamps) if not ts
    ]
    assert_rows_equal(saved(spark, tmp_path, "unreadable_dates"), unparseable_rows)


def test_prepare_energy_reports_imputed_values(spark, tiny_dir, tmp_path):
    energy.prepare_energy(spark, tiny_dir, tmp_path)
    rows = read_rows(tiny_dir, "daily_energy")
    n_unparseable = sum(
        brute_force.parse_common_timestamp(row["date_text"]) is None for row in rows
    )
    assert saved(spark, tmp_path, "unreadable_dates").count() == n_unparseable
    missing_counts = {
        row[0]: row[1:]
        for row in collect_tuples(saved(spark, tmp_path, "missing_values"))
    }
    assert (missing_counts["energy_date"], missing_counts["year"]) == (
        (n_unparseable, n_unparseable),
        (n_unparseable, 0),
    )
    totals_df = (
        saved(spark, tmp_path, "histograms").groupBy("column_name").sum("n_values")
    )
    assert [total for _, total in collect_tuples(totals_df)] == [len(rows)] * 5
    with pytest.raises(Exception, match="Unreadable date text"):
        energy.prepare_energy(spark, tiny_dir, strict=True)


@pytest.mark.parametrize(
    ("arguments", "message"),
    [
        (["nothing", "data"], "unknown job"),
        (["first_readings"], "needs a source"),
        (["first_readings", "data", "--set", "k=1"], "it takes ['n']"),
    ],
)
def test_cli_reports_usage_errors(capsys, arguments, message):
    with pytest.raises(SystemExit):
        cli.main(arguments)
    assert message in capsys.readouterr().err


def test_run_job_saves_result_under_job_name(spark, tiny_dir, tmp_path):
    cli.run_job(spark, temperature.first_readings, tiny_dir, str(tmp_path), {"n": 2})
    assert {
        row[1] for row in collect_tuples(saved(spark, tmp_path, "first_readings"))
    } == {1, 2}
