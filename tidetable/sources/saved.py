"""Versioned tables with atomic commits.

Spark's overwrite mode deletes a table before writing its replacement, so a job that fails midway
loses the data. Here every write goes to a new directory and becomes visible only once a numbered
manifest in ``_commits`` references it. Readers see either the old version or the new one, and
nothing is deleted. Concurrent writers to the same table are not supported.
"""

from __future__ import annotations

import json
import logging
import re
import uuid
from collections.abc import Callable, Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, lit, pmod, shiftright
from pyspark.sql.types import StructType

from tidetable.filesystem import exists, join_path, list_names, publish_text, read_text
from tidetable.scratch import intermediate_tables
from tidetable.sources.csv_files import read_exported_csv, write_csv

log = logging.getLogger(__name__)

# Maximum number of partitions in a keyed table, which bounds the manifest size.
MAX_PARTS = 4096


class Batch(NamedTuple):
    """A micro-batch, identified by its streaming query id and zero-based batch number."""

    stream: str
    number: int


class TableManifest(NamedTuple):
    """Table metadata at version ``number``: partition directories and committed micro-batches."""

    number: int = 0
    parts: Mapping[str, str] = {}
    schema: dict | None = None
    stream: str | None = None
    batches: int = 0


class SavedTable:
    """A versioned Parquet table stored at ``path`` and partitioned by ``partition_by``."""

    def __init__(
        self, spark: SparkSession, path: str, partition_by: Sequence[str] = ()
    ):
        self.spark = spark
        self.path = str(path)
        self.partition_by = list(partition_by)
        self._seen_version = 0

    def version(self) -> int:
        """Return the latest committed version, using exponential search to avoid listing commits."""
        step = 1
        while exists(self.spark, self._manifest_path(self._seen_version + step)):
            self._seen_version += step
            step *= 2
        while step := step // 2:
            if exists(self.spark, self._manifest_path(self._seen_version + step)):
                self._seen_version += step
        return self._seen_version

    def is_saved(self) -> bool:
        """Return whether a version has been committed and its data directories still exist."""
        return self.version() > 0 and all(
            exists(self.spark, f) for f in self.current_folders()
        )

    def overwrite(self, df: DataFrame) -> None:
        """Atomically replace the table's rows. ``df`` may read from this table."""
        self._commit(df, TableManifest(self.version()))

    def read(self, version: int | None = None) -> DataFrame:
        """Read the latest committed version, or an earlier ``version`` if given."""
        manifest = self._manifest(version)
        if not manifest.number:
            raise FileNotFoundError(f"No table is saved in {self.path}.")
        return self._scan(self._folders(manifest), StructType.fromJson(manifest.schema))

    def load_or_build(
        self, build: Callable[[], DataFrame], cached: bool = True
    ) -> DataFrame:
        """Read the table, building it first if it is missing or ``cached`` is false."""
        if not (cached and self.is_saved()):
            self.overwrite(build())
        return self.read()

    def current_folders(self) -> list[str]:
        """Return the data directories of the current version."""
        return self._folders(self._manifest())

    def superseded_paths(self) -> list[str]:
        """Return superseded or orphaned data directories. Unlike manifests, they are safe to delete."""
        manifest = self._manifest()
        active_folders = set(self._folders(manifest))
        candidates = []
        for name in list_names(self.spark, self.path):
            if re.fullmatch(r"\d{10}-\w+", name) and int(name[:10]) <= manifest.number:
                folder = join_path(self.path, name)
                partitions = [
                    part
                    for part in list_names(self.spark, folder)
                    if part[:6] == "_part="
                ]
                candidates += [join_path(folder, part) for part in partitions] or [
                    folder
                ]
        return [folder for folder in candidates if folder not in active_folders]

    def _manifest_path(self, number: int) -> str:
        return join_path(self.path, "_commits", f"{number:010d}.json")

    def _manifest(self, version: int | None = None) -> TableManifest:
        number = self.version() if version is None else version
        if not number:
            return TableManifest()
        return TableManifest(
            **json.loads(read_text(self.spark, self._manifest_path(number)))
        )

    def _folders(self, manifest: TableManifest) -> list[str]:
        return [join_path(self.path, folder) for folder in manifest.parts.values()]

    def _commit(self, df: DataFrame, base: TableManifest) -> None:
        """Commit the version after ``base``, carrying over the partitions ``df`` does not replace."""
        number = base.number + 1
        # The random suffix stops a retried write from reusing the failed attempt's directory.
        name = f"{number:010d}-{uuid.uuid4().hex[:8]}"
        partitions = {**base.parts, **self._write(df, name)}
        manifest = base._replace(
            number=number, parts=partitions, schema=df.schema.jsonValue()
        )
        publish_text(
            self.spark, self._manifest_path(number), json.dumps(manifest._asdict())
        )
        log.info("Saved %s", join_path(self.path, name))

    def _write(self, df: DataFrame, name: str) -> dict[str, str]:
        df.write.parquet(join_path(self.path, name), partitionBy=self.partition_by)
        return {"all": name}

    def _scan(self, folders: list[str], schema: StructType) -> DataFrame:
        return self.spark.read.schema(schema).parquet(*folders)


class CsvTable(SavedTable):
    """A saved table stored as gzipped UTF-8 CSV files, each with a header and no index column."""

    def _write(self, df: DataFrame, name: str) -> dict[str, str]:
        write_csv(df, join_path(self.path, name))
        return {"all": name}

    def _scan(self, folders: list[str], schema: StructType) -> DataFrame:
        return read_exported_csv(self.spark, folders, schema)


def id_range_partition(column: str) -> Column:
    """Return a ``part`` expression that groups sequential ids into ranges of about 16 million."""
    return shiftright(column, 24)


class KeyedTable(SavedTable):
    """A saved table that holds one row per key and supports upserts.

    ``merge`` lists the aggregates that reduce a key's rows to one, such as the latest value or a
    sum. They must be commutative and associative. ``overwrite`` expects rows that are already
    merged.

    ``part`` is an integer partition expression derived from the keys. It should co-locate keys
    that tend to change together, such as those in the same month. An upsert merges and rewrites
    only the affected partitions (copy-on-write), so reads are plain scans.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        keys: Sequence[str],
        merge: Sequence[Column],
        part: Column,
    ):
        super().__init__(spark, path, ["_part"])
        self.keys = list(keys)
        self.merge = list(merge)
        self._part = pmod(coalesce(part, lit(0)), lit(MAX_PARTS)).cast("string")

    def upsert(self, rows: DataFrame, batch: Batch | None = None) -> None:
        """Merge ``rows`` into the table. A streaming ``batch`` is applied exactly once.

        Raises ``ValueError`` if the batch belongs to a different stream or skips a batch number,
        because the table could not determine which of its rows were already applied.
        """
        manifest = self._manifest()
        if batch:
            if (
                manifest.stream not in (None, batch.stream)
                or batch.number > manifest.batches
            ):
                raise ValueError(
                    f"{self.path} holds {manifest.batches} batches of stream {manifest.stream}, so "
                    f"it cannot take {batch}. Restore the stream's own checkpoint, or start again "
                    "in a new folder."
                )
            if batch.number < manifest.batches:
                return
            manifest = manifest._replace(stream=batch.stream, batches=batch.number + 1)
        if not manifest.parts:
            self._commit(self._merged(rows), manifest)
            return
        with intermediate_tables(self.spark) as materialize:
            updates = materialize(self._merged(rows))
            affected_parts = {
                part for (part,) in updates.select(self._part).distinct().collect()
            }
            if not affected_parts and not batch:
                return
            existing_parts = {
                part: manifest.parts[part]
                for part in affected_parts & manifest.parts.keys()
            }
            existing_rows = self._scan(
                self._folders(TableManifest(parts=existing_parts)), updates.schema
            )
            self._commit(self._merged(updates.unionByName(existing_rows)), manifest)

    def _merged(self, rows: DataFrame) -> DataFrame:
        return rows.groupBy(*self.keys).agg(*self.merge)

    def _write(self, df: DataFrame, name: str) -> dict[str, str]:
        # Rebalancing writes a small partition as one file and splits a large one across tasks.
        super()._write(
            df.withColumn("_part", self._part).hint("rebalance", "_part"), name
        )
        entries = list_names(self.spark, join_path(self.path, name))
        return {
            part[6:]: join_path(name, part) for part in entries if part[:6] == "_part="
        }
