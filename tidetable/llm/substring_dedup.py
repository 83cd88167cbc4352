"""Deduplicate repeated passages using content-defined chunking.

A rolling gear hash is computed over the bytes of each text, and a chunk boundary is placed before
every word where the hash is a local minimum. Boundaries therefore depend only on nearby words, so
an insertion affects only the adjacent chunks. Chunks with equal 128-bit digests are duplicates,
and a sufficiently long run of duplicate chunks is a repeated passage.

Null text becomes an empty string, text is never truncated, extra columns are ignored, and empty
input produces empty output.
"""

from __future__ import annotations

from functools import partial, reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_join,
    array_prepend,
    asc_nulls_last,
    coalesce,
    col,
    collect_list,
    lag,
    lit,
    make_valid_utf8,
    octet_length,
    rank,
    sort_array,
    struct,
    substring,
    transform,
    when,
    xxhash64,
    zip_with,
)

from tidetable.llm.batches import byte_slices, map_text_batches, text_bytes
from tidetable.llm.corpus import document_id, text_or_empty
from tidetable.llm.key_filter import split_by_keys
from tidetable.operators.joins import join_aggregates
from tidetable.scratch import materialize
from tidetable.session import repartition_if_small

# The gear hash shifts left one bit per byte, so its window size in bytes equals its bit width.
GEAR_WINDOW = 16
GEAR_TABLE = np.array(
    [xxhash.xxh32_intdigest(bytes([byte])) >> 16 for byte in range(256)], np.uint16
)

# After this many bytes without a word boundary (e.g. Chinese text or encoded data), the hash
# selects about one in eight characters as a word start.
_MAX_WORD_BYTES = 32
_UNSPACED_HASH_THRESHOLD = 2**GEAR_WINDOW // 8

# The text hash distinguishes different texts that share an ID.
_DOCUMENT_KEY = ["doc_id", "text_key"]
# A chunk's 128-bit digest is split into the 64-bit columns ``high`` and ``low``.
_CHUNKS_SCHEMA = """doc_id long, text_key long, start int, end int, words int, high long, low long,
             seen boolean"""


def remove_repeated_passages(
    docs: DataFrame,
    chunk_words: int = 7,
    min_words: int = 20,
    within_documents: bool = False,
) -> DataFrame:
    """Remove repeated passages, returning one row per input row.

    The result has ``doc_id``, the remaining ``text``, ``removed_spans`` (each passage's ``start``
    and ``end`` as UTF-8 byte offsets into the original text) and their total ``removed_bytes``.
    A chunk is kept in the document with the smallest ID, nulls last. Elsewhere it is removed only
    if it is in a run of duplicates with at least ``min_words`` words, which preserves common
    phrases. ``within_documents`` also removes repeats within a single document. Duplicate rows are
    treated as one document and produce identical results. A document may end up empty.

    Chunks average slightly under ``chunk_words`` words. About one chunk at each end of a passage
    depends on the surrounding text and is kept. The defaults suit passages of 50 words or more.
    """
    if chunk_words < 2:
        raise ValueError("Chunks must have at least two words on average.")
    texts_df = docs.select(
        document_id(), make_valid_utf8(text_or_empty()).alias("text")
    )
    texts_df = texts_df.withColumn("text_key", xxhash64("text"))
    chunker = partial(
        _chunk_batch, reach=chunk_words // 2, within_documents=within_documents
    )
    chunks_df = map_text_batches(
        repartition_if_small(texts_df), chunker, _CHUNKS_SCHEMA
    )
    passages_df = materialize(
        _merge_duplicate_spans(
            _find_duplicate_chunks(chunks_df, within_documents), min_words
        )
    )

    affected_df, unaffected_df = split_by_keys(texts_df, passages_df, "doc_id")
    deduplicated_df = join_aggregates(
        affected_df, passages_df, _DOCUMENT_KEY
    ).withColumn("text", coalesce(_remove_spans(col("text"), col("spans")), "text"))
    spans = coalesce("spans", array())
    removed_bytes = aggregate(
        spans, lit(0).cast("long"), lambda acc, span: acc + span.end - span.start
    )
    return deduplicated_df.unionByName(unaffected_df, allowMissingColumns=True).select(
        "doc_id",
        "text",
        removed_bytes.alias("removed_bytes"),
        spans.alias("removed_spans"),
    )


def gear_hashes(data: np.ndarray) -> np.ndarray:
    """Compute ``hash = 2 * hash + GEAR_TABLE[byte]`` at each byte, vectorized by window doubling."""
    hashes = GEAR_TABLE.take(data)
    for step in range(GEAR_WINDOW.bit_length() - 1):
        hashes[2**step :] += hashes[: -(2**step)] << 2**step
    return hashes


def find_chunk_starts(
    data: np.ndarray, offsets: np.ndarray, reach: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the offset and word count of each chunk for the texts concatenated in ``data``.

    A chunk starts at the beginning of each text and at each word whose hash is the minimum within
    ``reach`` words on either side. Ties count as minima so that repetitive text is also split.
    Words far from any such boundary are compared only with their immediate neighbours, since a
    long chunk at each end of a passage would leave too little of it to detect.
    """
    hashes = gear_hashes(data)
    text_starts = offsets[:-1][np.diff(offsets) > 0]
    word_starts = _find_word_starts(data, hashes, text_starts)
    first_word_indices = np.searchsorted(word_starts, text_starts)
    offsets_in_text = word_starts - np.repeat(
        text_starts, np.diff(first_word_indices, append=len(word_starts))
    )
    # Ignore hashes near the start of a text, where the window still overlaps the previous text.
    scores = np.where(
        offsets_in_text < GEAR_WINDOW,
        2**GEAR_WINDOW,
        hashes[word_starts].astype(np.int32),
    )
    scores[first_word_indices] = -1
    is_start = scores == _sliding_min(scores, reach, -1)
    is_far_from_boundary = _sliding_min(~is_start, reach + 1, False)
    fallback_scores = np.where(is_far_from_boundary, scores, 2**GEAR_WINDOW)
    is_start |= is_far_from_boundary & (scores == _sliding_min(fallback_scores, 1, -1))
    return word_starts[is_start], np.diff(
        np.flatnonzero(is_start), append=len(word_starts)
    )


def _sliding_min(values: np.ndarray, reach: int, pad_value: int) -> np.ndarray:
    """Return the minimum within ``reach`` positions of each value, padding with ``pad_value``."""
    padded = np.pad(values, reach, constant_values=pad_value)
    return reduce(
        np.minimum, (padded[shift:][: len(values)] for shift in range(2 * reach + 1))
    )


def _find_word_starts(
    data: np.ndarray, hashes: np.ndarray, text_starts: np.ndarray
) -> np.ndarray:
    is_word_start = data > ord(" ")
    is_word_start[1:] &= data[:-1] <= ord(" ")
    is_word_start[text_starts] = True
    has_recent_start = is_word_start.copy()
    for step in range(_MAX_WORD_BYTES.bit_length() - 1):
        has_recent_start[2**step :] |= has_recent_start[: -(2**step)].copy()
    is_char_start = (data & 0xC0) != 0x80
    return np.flatnonzero(
        is_word_start
        | (~has_recent_start & is_char_start & (hashes < _UNSPACED_HASH_THRESHOLD))
    )


def _chunk_batch(batch: pa.RecordBatch, reach: int, within_documents: bool) -> list:
    """Split a batch into chunks, flagging duplicates of earlier chunks in the batch as ``seen``."""
    batch = batch.sort_by([(name, "ascending") for name in _DOCUMENT_KEY])
    keys = list(zip(*[batch[name].to_pylist() for name in _DOCUMENT_KEY]))
    batch = batch.filter(
        [key != previous for key, previous in zip(keys, [None, *keys])]
    )

    data, offsets = text_bytes(batch["text"])
    starts, word_counts = find_chunk_starts(data, offsets, reach)
    bounds = np.append(starts, len(data))
    row_indices = np.searchsorted(offsets, starts, "right") - 1
    chunks = pc.dictionary_encode(byte_slices(data, bounds))
    codes = chunks.indices.to_numpy()
    distinct_chunks = chunks.dictionary.to_numpy(zero_copy_only=False)
    digests = np.frombuffer(
        b"".join(map(xxhash.xxh3_128_digest, distinct_chunks)), np.int64
    )
    first_occurrence = np.unique(codes, return_index=True)[1][codes]
    return [
        *(batch[name].take(row_indices) for name in _DOCUMENT_KEY),
        starts - offsets[row_indices],
        bounds[1:] - offsets[row_indices],
        word_counts,
        digests[0::2][codes],
        digests[1::2][codes],
        (
            starts[first_occurrence] != starts
            if within_documents
            else row_indices[first_occurrence] != row_indices
        ),
    ]


def _find_duplicate_chunks(chunks_df: DataFrame, within_documents: bool) -> DataFrame:
    # Chunks flagged as seen are known duplicates and need not be co-located. Salting them avoids
    # skew by leaving at most one row per batch for each digest, however common the chunk is.
    salt = when(col("seen"), F.hash(*_DOCUMENT_KEY, "start"))
    order_cols = [
        asc_nulls_last("doc_id"),
        "text_key",
        *(["start"] if within_documents else []),
    ]
    digest_window = Window.partitionBy("high", "low", salt).orderBy(*order_cols)
    return chunks_df.withColumn("rank", rank().over(digest_window)).filter(
        "seen OR rank > 1"
    )


def _merge_duplicate_spans(duplicates_df: DataFrame, min_words: int) -> DataFrame:
    """Merge adjacent duplicate chunks into per-document ``spans`` of at least ``min_words`` words."""
    doc_window = Window.partitionBy(*_DOCUMENT_KEY).orderBy("start")
    # A row duplicated across batches contributes each of its chunks more than once.
    is_run_start = lag("end", default=-1).over(doc_window) < col("start")
    return (
        duplicates_df.withColumn("run", when(is_run_start, col("start")))
        .withColumn("run", F.max("run").over(doc_window))
        .select(*_DOCUMENT_KEY, "run", "end", "words")
        .distinct()
        .groupBy(*_DOCUMENT_KEY, col("run").alias("start"))
        .agg(F.max("end").alias("end"), F.sum("words").alias("words"))
        .filter(col("words") >= min_words)
        .groupBy(*_DOCUMENT_KEY)
        .agg(sort_array(collect_list(struct("start", "end"))).alias("spans"))
    )


def _remove_spans(text: Column, spans: Column) -> Column:
    """Remove the sorted byte ranges ``spans`` from ``text``. Return null if ``spans`` is null."""
    starts = array_prepend(spans["end"], 0)
    ends = array_append(spans["start"], octet_length(text))

    def extract_segments(data: Column) -> Column:
        return zip_with(
            starts,
            ends,
            lambda start, end: substring(data, start + 1, end - start).cast("string"),
        )

    # Wrap the text in a single-element array so it is cast to binary once rather than per span.
    return array_join(transform(array(text.cast("binary")), extract_segments)[0], "")
