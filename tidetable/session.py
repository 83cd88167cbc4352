"""SparkSession defaults for this library, and helpers for sizing and parallelism.

Every job also runs in an externally created session, and none changes config that affects results.
"""

from __future__ import annotations

import os
from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import contextmanager
from pathlib import Path

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

_DEFAULT_CONFIG = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # The JVM does not JIT-compile longer methods, so skip whole-stage codegen for very wide stages.
    "spark.sql.codegen.hugeMethodLimit": "8000",
    # Recording the Python call site of every expression dominates planning for wide tables.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

# In compressed bytes: Spark's minimum input split, and the minimum input that justifies a task.
_MIN_SPLIT_BYTES = 4 * 2**20
_MIN_TASK_BYTES = 64 * 2**10

# Approximate size of a narrow row in a broadcast join's hash table, including its key and slot.
_HASHED_ROW_BYTES = 128


def build_session(
    app_name: str = "tidetable",
    master: str | None = None,
    settings: Mapping[str, str] | None = None,
) -> SparkSession:
    """Get or create a session. Omit ``master`` when running under ``spark-submit``."""
    builder = SparkSession.builder.appName(app_name).config(
        map={**_DEFAULT_CONFIG, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


def add_package_to_worker_path(spark: SparkSession) -> None:
    """Add this package to the workers' ``PYTHONPATH``. They must be able to read its directory."""
    environment = spark.sparkContext.environment
    paths = [
        *environment.get("PYTHONPATH", "").split(os.pathsep),
        str(Path(__file__).parents[1]),
    ]
    environment["PYTHONPATH"] = os.pathsep.join(filter(None, dict.fromkeys(paths)))


def shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def estimated_bytes(df: DataFrame) -> int:
    """Return the optimizer's size estimate, which is close for a scan but inflated after a join."""
    return int(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())


def fits_broadcast(df: DataFrame, highly_compressed: bool = False) -> bool:
    """Whether the size estimate is within ``spark.sql.autoBroadcastJoinThreshold``.

    A ``packed`` table takes only a few bytes a row on storage, as sorted numbers do, which says
    little about its size in memory. Its rows are counted too, so it should be a plain scan.
    """
    threshold = (
        df.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
    return estimated_bytes(df) <= threshold and (
        not highly_compressed or df.count() * _HASHED_ROW_BYTES <= threshold
    )


def repartition_if_small(df: DataFrame) -> DataFrame:
    """Repartition an input with too few splits to use most cores, before expensive per-row work.

    A large input is returned unchanged.
    """
    size_bytes = estimated_bytes(df)
    num_partitions = min(
        df.sparkSession.sparkContext.defaultParallelism, size_bytes // _MIN_TASK_BYTES
    )
    num_splits = size_bytes // _MIN_SPLIT_BYTES + 1
    return df.repartition(num_partitions) if num_partitions >= 4 * num_splits else df


@contextmanager
def in_background(
    spark: SparkSession, *steps: Callable[[], object]
) -> Iterator[list[Future]]:
    """Run independent steps in background threads while the ``with`` block executes.

    This keeps small steps from leaving the cluster idle. On exit, wait for all steps and re-raise
    the exception of the first failed step, in argument order.
    """
    with ThreadPoolExecutor() as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(step)) for step in steps
        ]
        yield futures
    for future in futures:
        future.result()


def run_concurrently(spark: SparkSession, *steps: Callable[[], object]) -> list:
    """Run independent steps concurrently and return their results in order."""
    with in_background(spark, *steps) as futures:
        return [future.result() for future in futures]
