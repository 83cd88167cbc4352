"""Test late data, micro-batch boundaries and restarts using synthetic readings and responses."""

from __future__ import annotations

import shutil
from datetime import date

import pytest

from tests.awkward_data import make_page_body, make_response
from tests.helpers import (
    assert_matches_sql,
    assert_rows_equal,
    at,
    collect_tuples,
    write_rows,
)
from tidetable.plans import retail_sql
from tidetable.sources.catalog import table_path
from tidetable.sources.output import JobOutput
from tidetable.sources.saved import KeyedTable
from tidetable.streaming import live_tables


def write_stream_file(data_dir, table_name: str, file_stem: str, rows) -> None:
    write_rows(
        f"{table_path(data_dir, table_name)}/{file_stem}.parquet", table_name, rows
    )


def test_late_reading_updates_daily_aggregate(spark, tmp_path):
    def run_stream():
        return live_tables.stream_daily_temperature(
            spark, str(tmp_path), tmp_path / "out"
        )

    (tmp_path / "temperatures.parquet").mkdir()
    assert run_stream().isEmpty()

    latest_day_row = (1, date(2020, 6, 1), 1, 5.0, 5.0, 5.0, 0.0)
    write_stream_file(
        tmp_path,
        "temperatures",
        "a",
        [(1, at("2016-01-01"), 10.0), (1, at("2020-06-01"), 5.0)],
    )
    assert_rows_equal(
        run_stream(), [(1, date(2016, 1, 1), 1, 10.0, 10.0, 10.0, 0.0), latest_day_row]
    )

    write_stream_file(
        tmp_path, "temperatures", "b", [(1, at("2016-01-01 23:59"), 40.0)] * 2
    )
    expected = [(1, date(2016, 1, 1), 3, 10.0, 30.0, 40.0, 30.0), latest_day_row]
    assert_rows_equal(run_stream(), expected)
    assert_rows_equal(run_stream(), expected)


@pytest.mark.parametrize("after_saving", [False, True])
def test_restart_applies_each_batch_exactly_once(
    spark, awkward_dir, tmp_path, monkeypatch, after_saving
):
    def run_stream():
        return live_tables.stream_monthly_revenue(
            spark, awkward_dir, tmp_path, files_per_batch=1
        )

    original_upsert = KeyedTable.upsert

    def fail_on_second_batch(table, batch_df, batch):
        if batch.number != 1 or after_saving:
            original_upsert(table, batch_df, batch)
        if batch.number == 1:
            raise RuntimeError("stopped")

    with monkeypatch.context() as patch, pytest.raises(Exception, match="stopped"):
        patch.setattr(KeyedTable, "upsert", fail_on_second_batch)
        run_stream()
    assert_matches_sql(run_stream(), retail_sql.ACTIVE_MONTH_REVENUE, awkward_dir)


def test_table_with_missing_checkpoint_rejects_new_stream(spark, tmp_path):
    write_stream_file(tmp_path, "temperatures", "a", [(1, at("2016-01-01"), 10.0)])
    live_tables.stream_daily_temperature(spark, str(tmp_path), tmp_path / "out")
    shutil.copytree(
        tmp_path / "out", tmp_path / "copy", ignore=shutil.ignore_patterns("_progress")
    )
    write_stream_file(tmp_path, "temperatures", "b", [(2, at("2016-01-01"), 20.0)])
    for _ in range(2):
        with pytest.raises(Exception, match="Restore the stream's own checkpoint"):
            live_tables.stream_daily_temperature(
                spark, str(tmp_path), tmp_path / "copy"
            )


def test_out_of_order_response_does_not_overwrite_newer_records(spark, tmp_path):
    def ingest_responses(response_id: int, sale_ids: list[int]):
        body = make_page_body("sales", [{"sale_id": sale_id} for sale_id in sale_ids])
        valid_response = make_response(response_id, 1, "sales", 1, body)
        failed_response = make_response(-response_id, 1, "sales", 1, "")
        write_stream_file(
            tmp_path,
            "api_responses",
            str(response_id),
            [valid_response, failed_response],
        )
        return live_tables.stream_sales_pages(spark, str(tmp_path), tmp_path / "out")

    ingest_responses(20, [1, 2])
    latest_df = ingest_responses(10, [2, 3]).select("sale_id", "response_id")
    assert_rows_equal(latest_df, [(1, 20), (2, 20), (3, 10)])
    failures_df = JobOutput(spark, tmp_path / "out").table("failed_responses").read()
    assert sorted(collect_tuples(failures_df.select("response_id"))) == [(-20,), (-10,)]
