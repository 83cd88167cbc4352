"""Materialize intermediate results so that they are computed once and survive executor loss."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Callable, Iterable, Iterator, Sequence
from contextlib import contextmanager
from weakref import WeakKeyDictionary

import pyarrow as pa
from pyspark import SparkContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tidetable.filesystem import join_path, resolve_hadoop_path

# A function that computes a DataFrame once and returns a scan of the stored result.
Materializer = Callable[[DataFrame], DataFrame]

# This process's scratch directory for each running Spark application.
_scratch_dirs: WeakKeyDictionary[SparkContext, str] = WeakKeyDictionary()


def _get_checkpoint_dir(spark: SparkSession) -> str:
    sc = spark.sparkContext
    configured_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if configured_dir:
        return configured_dir
    if sc.master == "local" or sc.master.startswith("local["):
        return tempfile.gettempdir()
    raise ValueError(
        "Set spark.checkpoint.dir to a folder that every executor can reach."
    )


def scratch_path(spark: SparkSession, prefix: str) -> str:
    """An unused path in this run's own folder under ``spark.checkpoint.dir``."""
    sc = spark.sparkContext
    if sc not in _scratch_dirs:
        scratch_dir = join_path(
            _get_checkpoint_dir(spark), f"tidetable-{uuid.uuid4().hex}"
        )
        _scratch_dirs.setdefault(sc, scratch_dir)
    return join_path(_scratch_dirs[sc], f"{prefix}-{uuid.uuid4().hex}")


def cleanup_scratch(spark: SparkSession) -> None:
    """Delete this run's scratch directory, invalidating any DataFrames that still read from it."""
    scratch_dir = _scratch_dirs.pop(spark.sparkContext, None)
    if scratch_dir:
        filesystem, hadoop_path = resolve_hadoop_path(spark, scratch_dir)
        filesystem.delete(hadoop_path, True)


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` to shared scratch space and return a scan of it.

    Unlike an RDD checkpoint, a Parquet table provides size statistics for join planning and
    supports column pruning in downstream steps.
    """
    return _write_and_reload(df, scratch_path(df.sparkSession, "table"))


@contextmanager
def intermediate_tables(spark: SparkSession) -> Iterator[Materializer]:
    """Yield a ``materialize`` function whose tables are deleted when the ``with`` block exits."""
    temp_dir = scratch_path(spark, "steps")
    try:
        yield lambda df: _write_and_reload(df, join_path(temp_dir, uuid.uuid4().hex))
    finally:
        filesystem, hadoop_path = resolve_hadoop_path(spark, temp_dir)
        filesystem.delete(hadoop_path, True)


def _write_and_reload(df: DataFrame, path: str) -> DataFrame:
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def pin_summary(df: DataFrame) -> DataFrame:
    """Collect ``df`` and embed its rows in the query plan, which is cheaper than writing them.

    Use only for results whose size is bounded by the caller's arguments, such as one row per
    column. Use ``materialize`` for anything that can grow with the data.
    """
    return literal_table(df.sparkSession, df.collect(), df.schema)


def literal_table(
    spark: SparkSession, rows: Iterable[Sequence], schema: StructType | str
) -> DataFrame:
    """Create a small DataFrame that has a known size and can be read without a Python worker."""
    if isinstance(schema, str):
        schema = StructType.fromDDL(schema)
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )
