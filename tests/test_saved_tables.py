from __future__ import annotations

import os
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from tests.helpers import assert_rows_equal, get_physical_plan
from tidetable import scratch
from tidetable.scratch import literal_table
from tidetable.sources import saved
from tidetable.sources.catalog import load_table, stream_table, table_path
from tidetable.sources.output import JobOutput
from tidetable.sources.saved import Batch, KeyedTable, SavedTable


def make_failing_df(spark):
    return spark.range(4).selectExpr(
        "if(id = 3, raise_error('stopped midway'), id) AS id"
    )


def test_failed_write_is_not_committed(spark, tmp_path):
    table = SavedTable(spark, tmp_path)
    with pytest.raises(Exception, match="stopped midway"):
        table.overwrite(make_failing_df(spark))
    assert not table.is_saved()
    with pytest.raises(FileNotFoundError):
        table.read()

    table.overwrite(spark.range(2))
    with pytest.raises(Exception, match="stopped midway"):
        table.overwrite(make_failing_df(spark))
    assert_rows_equal(SavedTable(spark, tmp_path).read(), [(0,), (1,)])


def test_overwrite_replaces_rows_without_deleting_files(spark, tmp_path):
    (tmp_path / "0 notes.txt").write_text("not part of the table")
    table = SavedTable(spark, tmp_path)
    table.overwrite(spark.range(2))
    v1_paths = table.current_folders()
    table.overwrite(table.read().selectExpr("id + 10 AS id"))
    assert_rows_equal(table.read(), [(10,), (11,)])
    assert_rows_equal(table.read(version=1), [(0,), (1,)])
    assert table.superseded_paths() == v1_paths and os.path.isdir(v1_paths[0])
    assert (tmp_path / "0 notes.txt").exists()


def make_bucketed_sum_table(spark, path) -> KeyedTable:
    return KeyedTable(spark, path, ["key"], [F.sum("n").alias("n")], expr("key div 10"))


def make_unit_counts(spark, *keys):
    return literal_table(spark, [(key, 1) for key in keys], "key int, n bigint")


def test_upsert_is_idempotent_per_batch(spark, tmp_path):
    for batch_id in [0, 1, 1, 2, 3, 3, 2]:
        batch_df = make_unit_counts(spark, None, None, 7 * batch_id)
        make_bucketed_sum_table(spark, tmp_path).upsert(
            batch_df, Batch("stream", batch_id)
        )
    assert_rows_equal(
        SavedTable(spark, tmp_path).read(),
        [(None, 8), (0, 1), (7, 1), (14, 1), (21, 1)],
    )


@pytest.mark.parametrize(
    "batch", [Batch("other", 0), Batch("other", 1), Batch("stream", 2)]
)
def test_upsert_rejects_different_stream_or_batch_id_gap(spark, tmp_path, batch):
    make_bucketed_sum_table(spark, tmp_path).upsert(
        make_unit_counts(spark, 1), Batch("stream", 0)
    )
    with pytest.raises(ValueError, match="holds 1 batches of stream stream"):
        make_bucketed_sum_table(spark, tmp_path).upsert(
            make_unit_counts(spark, 2), batch
        )


def test_upsert_rewrites_only_affected_partitions(spark, tmp_path, as_on_a_cluster):
    table = make_bucketed_sum_table(spark, tmp_path)
    table.upsert(make_unit_counts(spark, 1, 11, 12, 21))
    path_0, path_1, path_2 = table.current_folders()
    table.upsert(make_unit_counts(spark, 12, 35))
    table.upsert(make_unit_counts(spark))
    assert {path_0, path_2} < set(
        table.current_folders()
    ) and table.superseded_paths() == [path_1]
    assert "Exchange" not in get_physical_plan(table.read())
    assert_rows_equal(table.read(), [(1, 1), (11, 1), (12, 2), (21, 1), (35, 1)])


@pytest.mark.parametrize("versions", [0, 1, 2, 7, 8, 10_080])
def test_version_lookup_does_not_scan_history(spark, tmp_path, monkeypatch, versions):
    checked_paths = []

    def fake_exists(_, path: str) -> bool:
        checked_paths.append(path)
        return int(Path(path).stem) <= versions

    monkeypatch.setattr(saved, "exists", fake_exists)
    table = SavedTable(spark, tmp_path)
    assert table.version() == versions and len(checked_paths) < 30
    checked_paths.clear()
    assert table.version() == versions and len(checked_paths) == 1


def test_background_report_failure_fails_job(spark, tmp_path):
    output = JobOutput(spark, tmp_path)
    with pytest.raises(Exception, match="stopped midway"):
        with output.saving(broken=make_failing_df(spark), sound=lambda: spark.range(1)):
            pass
    assert output.table("sound").is_saved() and not output.table("broken").is_saved()


def test_scratch_path_requires_shared_checkpoint_dir_on_cluster():
    class FakeSparkContext:
        master = "yarn"

        def getCheckpointDir(self):
            return None

    def make_session(conf: dict):
        return SimpleNamespace(sparkContext=FakeSparkContext(), conf=conf)

    # The HDFS URI is a placeholder.
    configured_session = make_session(
        {"spark.checkpoint.dir": "hdfs://cluster/shared/"}
    )
    assert scratch.scratch_path(configured_session, "x").startswith(
        "hdfs://cluster/shared/tidetable-"
    )
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        scratch.scratch_path(make_session({}), "x")


@pytest.mark.parametrize("read", [load_table, stream_table])
def test_missing_input_column_is_named_in_error(spark, tmp_path, read):
    data_dir = tmp_path / "odd 100% name"
    spark.range(1).toDF("store_id").write.parquet(table_path(data_dir, "stores"))
    with pytest.raises(ValueError, match="stores lacks .*store_city"):
        read(spark, data_dir, "stores")
    (data_dir / "temperatures.parquet").mkdir()
    read(spark, data_dir, "temperatures")
