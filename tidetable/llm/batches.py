"""Vectorized text processing on executors, using Arrow and NumPy on size-limited batches.

These helpers lower ``spark.sql.execution.arrow.maxBytesPerBatch`` unless it is explicitly set.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from itertools import pairwise, starmap
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, make_valid_utf8
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tidetable.llm.corpus import text_or_empty
from tidetable.session import add_package_to_worker_path

# Soft limit that keeps intermediate arrays small. A batch ends with the text that crosses it.
BATCH_BYTES = 2**21

# Spark holds several off-heap copies of each Arrow batch that it sends to Python.
TRANSFER_BYTES = 2**22
_TRANSFER_CONF_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"


def map_text_batches(
    docs: DataFrame,
    func: Callable[[pa.RecordBatch], Sequence],
    schema: str,
    batch_bytes: int = BATCH_BYTES,
) -> DataFrame:
    """Apply ``func`` to batches of ``docs``; it must return the columns of ``schema`` in order.

    Within a batch, ``text`` is always non-null, valid UTF-8.
    """
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_slice in _iter_batch_slices(batch["text"], batch_bytes):
                yield pa.RecordBatch.from_arrays(
                    list(func(batch[row_slice])), schema=arrow_schema
                )
        _release_memory()

    _prepare_session(docs.sparkSession)
    return docs.withColumn("text", make_valid_utf8(text_or_empty())).mapInArrow(
        process_batches, schema
    )


def apply_text_udf(func: Callable[[pa.Array], np.ndarray], return_type: str) -> Column:
    """Apply ``func`` as an Arrow UDF to batches of ``text``, sanitized as in ``map_text_batches``."""

    @arrow_udf(return_type)
    def text_udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            for row_slice in _iter_batch_slices(texts):
                yield pa.array(func(texts[row_slice]))
        _release_memory()

    _prepare_session(SparkSession.active())
    return text_udf(make_valid_utf8(text_or_empty()))


def _prepare_session(spark: SparkSession) -> None:
    """Make the package importable on workers, and cap the Arrow batch size unless already set."""
    add_package_to_worker_path(spark)
    if spark.conf.get(_TRANSFER_CONF_KEY, None) is None:
        spark.conf.set(_TRANSFER_CONF_KEY, TRANSFER_BYTES)


def _release_memory() -> None:
    """Return unused memory to the OS, since the worker stays alive while unrelated tasks run."""
    pa.default_memory_pool().release_unused()
    pa.system_memory_pool().release_unused()


def _iter_batch_slices(
    texts: pa.Array, batch_bytes: int = BATCH_BYTES
) -> Iterator[slice]:
    _, offsets = text_bytes(texts)
    _, batch_starts = np.unique(offsets[:-1] // batch_bytes, return_index=True)
    return starmap(slice, pairwise([*batch_starts, len(texts)]))


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of ``texts``, and their start offsets plus the end offset."""
    texts = texts.cast(pa.large_binary())
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def byte_slices(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Return zero-copy slices of ``data`` between consecutive byte offsets."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def lengths_to_offsets(lengths: Sequence[int] | np.ndarray) -> np.ndarray:
    """Convert the lengths of contiguous segments to their start offsets plus the end offset."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def expand_segments(lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Given segment lengths, return each element's segment index and position in that segment."""
    segment_ids = np.repeat(np.arange(len(lengths)), lengths)
    return (
        segment_ids,
        np.arange(len(segment_ids)) - lengths_to_offsets(lengths)[segment_ids],
    )


class TokenizedTexts(NamedTuple):
    """Dictionary-encoded words: text ``i`` has ``distinct[codes[offsets[i] : offsets[i + 1]]]``."""

    distinct: pa.Array
    codes: np.ndarray
    offsets: np.ndarray


def split_words(texts: pa.Array) -> TokenizedTexts:
    """Tokenize texts on ASCII whitespace."""
    token_lists = pc.ascii_split_whitespace(texts)
    encoded = token_lists.flatten().dictionary_encode()
    codes = encoded.indices.to_numpy()
    offsets = token_lists.offsets.to_numpy()
    # Drop the empty tokens produced by leading or trailing whitespace.
    empty_indices = np.flatnonzero(codes == pc.index(encoded.dictionary, "").as_py())
    offsets = offsets - np.searchsorted(empty_indices, offsets)
    return TokenizedTexts(encoded.dictionary, np.delete(codes, empty_indices), offsets)


def to_python_strings(texts: pa.Array) -> list[str]:
    """Convert an Arrow array to Python strings. This is much faster than ``to_pylist``."""
    return texts.cast(pa.large_string()).to_numpy(zero_copy_only=False).tolist()
