"""Upsert a stream into keyed tables.

Running aggregates are stored in the saved tables rather than Spark's state store, so no watermark
has to drop late rows to bound the state. Each micro-batch rewrites only the affected partitions.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping
from concurrent.futures import Future

from pyspark.sql import DataFrame

from tidetable.filesystem import join_path
from tidetable.scratch import literal_table
from tidetable.sources.saved import Batch, KeyedTable


def upsert_stream(
    stream: DataFrame,
    targets: Mapping[KeyedTable, Callable[[DataFrame], DataFrame]],
    trigger_interval: str | None = None,
) -> None:
    """Apply each target's transform to every micro-batch and upsert the result into its table.

    By default this processes all available data and returns; with a ``trigger_interval`` such as
    '1 minute' it runs until stopped. The checkpoint is stored in the first table's directory.
    After a failure Spark replays the unfinished batch with the same id, and each table applies a
    batch id only once, so no rows are lost or duplicated. If the checkpoint is lost, Spark starts
    a new stream and the tables reject its batches.
    """
    query_id: Future[str] = Future()

    def upsert_batch(batch_df: DataFrame, batch_id: int) -> None:
        if len(targets) > 1:
            batch_df.persist()
        try:
            for table, transform in targets.items():
                table.upsert(transform(batch_df), Batch(query_id.result(), batch_id))
        finally:
            batch_df.unpersist()

    trigger = (
        {"processingTime": trigger_interval}
        if trigger_interval
        else {"availableNow": True}
    )
    query = (
        stream.writeStream.foreachBatch(upsert_batch)
        .option("checkpointLocation", join_path(next(iter(targets)).path, "_progress"))
        .trigger(**trigger)
        .start()
    )
    query_id.set_result(query.id)
    try:
        query.awaitTermination()
    finally:
        query.stop()

    # No batch runs until the first file arrives, so initialize any missing tables as empty.
    for table, transform in targets.items():
        if not table.is_saved():
            table.upsert(transform(literal_table(table.spark, [], stream.schema)))
