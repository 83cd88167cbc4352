"""The output directory for a job's tables and reports."""

from __future__ import annotations

import uuid
from collections.abc import Callable, Mapping, Sequence
from contextlib import AbstractContextManager
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession

from tidetable.filesystem import join_path, make_folder
from tidetable.scratch import scratch_path
from tidetable.session import run_concurrently, in_background
from tidetable.sources.saved import CsvTable, KeyedTable, SavedTable

# A DataFrame, or a callable that returns one for cases where building it triggers Spark jobs.
TableSource = DataFrame | Callable[[], DataFrame]


class JobOutput:
    """Named output tables under ``folder``, which defaults to a new scratch directory."""

    def __init__(self, spark: SparkSession, folder: str | None = None):
        self.spark = spark
        self.folder = str(folder) if folder else scratch_path(spark, "output")

    def path(self, name: str) -> str:
        """Return the path of the output ``name``."""
        return join_path(self.folder, name)

    def new_folder(self, name: str) -> str:
        """Create an empty directory for this run under the output ``name`` and return its URI."""
        return make_folder(self.spark, join_path(self.path(name), uuid.uuid4().hex))

    def table(self, name: str, partition_by: Sequence[str] = ()) -> SavedTable:
        """Return a handle to the Parquet table ``name``, which may not exist yet."""
        return SavedTable(self.spark, self.path(name), partition_by)

    def csv_table(self, name: str) -> CsvTable:
        """Return a handle to the CSV table ``name``, which may not exist yet."""
        return CsvTable(self.spark, self.path(name))

    def keyed_table(
        self,
        name: str,
        keys: Sequence[str],
        merge_exprs: Sequence[Column],
        partition_expr: Column,
    ) -> KeyedTable:
        """Return a handle to the table ``name`` for upserts by key. It may not exist yet."""
        return KeyedTable(
            self.spark, self.path(name), keys, merge_exprs, partition_expr
        )

    def save(self, **tables: TableSource) -> None:
        """Overwrite one Parquet table per keyword argument."""
        self.overwrite({self.table(name): content for name, content in tables.items()})

    def saving(self, **tables: TableSource) -> AbstractContextManager:
        """Like ``save``, but write in the background during a ``with`` block and wait on exit."""
        writes = [
            partial(_overwrite, self.table(name), content)
            for name, content in tables.items()
        ]
        return in_background(self.spark, *writes)

    def export(self, name: str, df: DataFrame, **reports: TableSource) -> None:
        """Overwrite the CSV table ``name`` and one Parquet table per keyword argument."""
        tables = {
            self.table(report_name): content for report_name, content in reports.items()
        }
        self.overwrite({self.csv_table(name): df, **tables})

    def overwrite(self, contents: Mapping[SavedTable, TableSource]) -> None:
        """Overwrite several tables concurrently."""
        run_concurrently(
            self.spark, *[partial(_overwrite, *entry) for entry in contents.items()]
        )


def _overwrite(table: SavedTable, content: TableSource) -> None:
    table.overwrite(content if isinstance(content, DataFrame) else content())
