"""Token totals by source, language and tokenizer version, updated incrementally from deltas.

Only changed documents are tokenized. Their counts become signed deltas, which are aggregated
map-side and then added to the saved totals. The cost of a batch therefore depends on its own size
and on the number of groups, never on the size of the corpus.

Texts are never truncated, null text is treated as empty, and extra columns are ignored.
An empty batch is still committed and leaves the totals unchanged.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, greatest, least, lit

from tidetable.llm.batches import map_text_batches, text_bytes
from tidetable.llm.corpus import document_id
from tidetable.llm.tokenizing import TOKEN_BATCH_BYTES, Vocabulary
from tidetable.scratch import intermediate_tables, literal_table
from tidetable.session import repartition_if_small
from tidetable.sources.saved import SavedTable

GROUP = ["source", "lang", "tokenizer_version"]
METRIC_COLUMNS = ["n_documents", "n_tokens", "n_bytes"]
_DELTA_COLUMNS = [f"{metric}_delta" for metric in METRIC_COLUMNS]


def count_tokens(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Return ``doc_id``, the ``GROUP`` columns and the ``METRIC_COLUMNS`` for every input row.

    Empty text counts as a document with zero tokens. Rows with a null or duplicate id are counted
    like any other, and a null source or language forms its own group.
    """

    def count_batch(batch: pa.RecordBatch) -> list:
        lengths = [
            np.diff(encode(batch["text"])[1])
            for encode in (vocabulary.encode, text_bytes)
        ]
        return [batch["doc_id"], batch["source"], batch["lang"], *lengths]

    group_cols = [col(name).cast("string") for name in ("source", "lang")]
    counts = map_text_batches(
        repartition_if_small(docs.select(document_id(), *group_cols, "text")),
        count_batch,
        "doc_id long, source string, lang string, n_tokens long, n_bytes long",
        TOKEN_BATCH_BYTES,
    )
    constants = {
        "tokenizer_version": lit(vocabulary.version),
        "n_documents": expr("1L"),
    }
    return counts.withColumns(constants).select("doc_id", *GROUP, *METRIC_COLUMNS)


def inserted(counts: DataFrame) -> DataFrame:
    """Return the deltas for inserted documents, given their ``count_tokens`` output."""
    return counts.select(*GROUP, *METRIC_COLUMNS)


def deletion_deltas(counts: DataFrame) -> DataFrame:
    """Return the deltas for deleted documents, given the counts they were inserted with."""
    return counts.select(
        *GROUP, *[(-col(metric)).alias(metric) for metric in METRIC_COLUMNS]
    )


def update_deltas(before: DataFrame, after: DataFrame) -> DataFrame:
    """Return the deltas for documents whose counts, source or language changed."""
    return deletion_deltas(before).union(inserted(after))


class TokenRollup:
    """Token totals stored in ``folder``. Batch ids start at 0; only one writer may run at a time."""

    def __init__(self, spark: SparkSession, folder: str):
        self._spark = spark
        # Version n + 1 stores the totals after batch n, along with that batch's deltas.
        self._table = SavedTable(spark, folder)

    def next_batch(self) -> int:
        """Return the id of the first uncommitted batch."""
        return self._table.version()

    def commit(self, batch_id: int, changes: DataFrame) -> bool:
        """Atomically apply ``changes`` to the totals. Return False if already committed.

        Commits are idempotent. Raises ``ValueError`` and writes nothing if a batch is skipped, if
        its id was committed with different changes, or if it deletes more than a group contains.
        """
        if not 0 <= batch_id <= self.next_batch():
            raise ValueError(
                f"Batch {batch_id} cannot be committed before batch {self.next_batch()}."
            )
        with intermediate_tables(self._spark) as materialize:
            delta_aggs = [
                F.sum(metric).alias(delta)
                for metric, delta in zip(METRIC_COLUMNS, _DELTA_COLUMNS)
            ]
            deltas = materialize(
                _drop_all_zero_rows(
                    changes.groupBy(*GROUP).agg(*delta_aggs).na.fill(0), _DELTA_COLUMNS
                )
            )
            if batch_id < self.next_batch():
                committed_deltas = _drop_all_zero_rows(
                    self._table.read(batch_id + 1), _DELTA_COLUMNS
                )
                row_counts = (
                    committed_deltas.union(deltas).groupBy(*deltas.columns).count()
                )
                if not row_counts.filter("count != 2").isEmpty():
                    raise ValueError(
                        f"Batch {batch_id} was committed with other changes."
                    )
                return False

            updated_totals = materialize(
                self.totals()
                .unionByName(deltas, allowMissingColumns=True)
                .na.fill(0)
                .groupBy(*GROUP)
                .agg(
                    *[
                        expr(f"sum({metric} + {delta}) AS {metric}")
                        for metric, delta in zip(METRIC_COLUMNS, _DELTA_COLUMNS)
                    ],
                    *[F.sum(delta).alias(delta) for delta in _DELTA_COLUMNS],
                )
            )
            has_orphaned_counts = (col("n_documents") == 0) & (
                greatest(*METRIC_COLUMNS) > 0
            )
            if invalid_row := updated_totals.filter(
                (least(*METRIC_COLUMNS) < 0) | has_orphaned_counts
            ).first():
                raise ValueError(
                    f"Batch {batch_id} removes what was never inserted: {invalid_row}"
                )
            self._table.overwrite(updated_totals)
        return True

    def totals(self, after_batch: int | None = None) -> DataFrame:
        """Return the metrics of each non-empty group as of ``after_batch`` (default: latest)."""
        version = self.next_batch() if after_batch is None else after_batch + 1
        if version == 0:
            columns = [
                *(f"{name} string" for name in GROUP),
                *(f"{name} long" for name in METRIC_COLUMNS),
            ]
            return literal_table(self._spark, [], ", ".join(columns))
        return _drop_all_zero_rows(self._table.read(version), METRIC_COLUMNS)


def _drop_all_zero_rows(df: DataFrame, metric_columns: list[str]) -> DataFrame:
    return df.filter(" OR ".join(f"{name} != 0" for name in metric_columns)).select(
        *GROUP, *metric_columns
    )
