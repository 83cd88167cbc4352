"""Pack documents into fixed-length training sequences.

Each document is split into full-length pieces and a shorter remainder. Spark counts the pieces by
length, and ``cutting_stock`` turns that histogram into packing patterns. The pieces of each length
are then ranked in a seeded order and assigned to the pattern slots of that length.

Texts are tokenized twice, the first time only to build the histogram. This is cheaper than storing
the token ids, which are shuffled once and never written to scratch space.

Null texts are treated as empty, extra columns are ignored, and an empty input gives no pieces.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    broadcast,
    collect_list,
    concat,
    explode,
    expr,
    lit,
    rpad,
    sort_array,
    struct,
    transform,
    xxhash64,
)

from tidetable.llm.batches import (
    byte_slices,
    expand_segments,
    map_text_batches,
    lengths_to_offsets,
)
from tidetable.llm.corpus import document_id, text_or_empty
from tidetable.llm.cutting_stock import PackingPattern, plan_patterns
from tidetable.llm.seeded_order import (
    with_seeded_order,
    compute_slice_offsets,
    with_position,
)
from tidetable.llm.tokenizing import TOKEN_ID_DTYPE, TOKEN_BATCH_BYTES, Vocabulary
from tidetable.scratch import literal_table, materialize
from tidetable.session import repartition_if_small

_PIECES_SCHEMA = "doc_id long, text_key long, start long, length long, doc_tokens long"
_SLOTS_SCHEMA = (
    "place_length long, first_rank long, end_rank long, first_token long, stride long"
)


def pack_documents(
    docs: DataFrame,
    vocabulary: Vocabulary,
    sequence_tokens: int = 1024,
    end_id: int = 0,
    max_padding: float = 0.005,
    seed: int = 0,
) -> DataFrame:
    """Return one row per document piece, with its position in a packed sequence.

    The columns are ``doc_id``; ``start``, the piece's token offset in the document; ``length``;
    ``doc_tokens``; ``sequence_id`` and ``offset``, both contiguous from 0; and ``ids``, encoded as
    little-endian uint32. ``end_id`` is appended to every document, so an empty one yields a
    one-token piece. Rows with a null or duplicate id are treated as separate documents.

    Some lengths pack poorly, such as many copies of a 600-token text. If the padding fraction
    would exceed ``max_padding``, the least full patterns are concatenated without padding, which
    splits some of their pieces in two. With 1.0, only documents longer than a sequence are split.
    """
    if sequence_tokens < 1:
        raise ValueError("A sequence must hold at least one token.")
    texts = repartition_if_small(docs.select(document_id(), "text"))
    texts = texts.withColumn("text_key", xxhash64(text_or_empty()))

    def build_ordered_pieces(with_ids: bool) -> DataFrame:
        pieces = _split_into_pieces(
            texts, vocabulary, sequence_tokens, end_id, with_ids
        )
        return with_seeded_order(
            pieces, ["length"], ["doc_id", "text_key", "start"], seed
        )

    offsets = materialize(compute_slice_offsets(build_ordered_pieces(with_ids=False)))
    histogram = dict(offsets.groupBy("group.length").agg(F.sum("total")).collect())
    patterns = plan_patterns(histogram, sequence_tokens)
    slots = literal_table(
        docs.sparkSession,
        _iter_pattern_slots(patterns, sequence_tokens, max_padding),
        _SLOTS_SCHEMA,
    )
    # The slots are safe to broadcast: like the patterns, their count is bounded by sequence length.
    ranked = with_position(
        build_ordered_pieces(with_ids=True), offsets, ties=["doc_id", "start"]
    )
    matches_slot = expr(
        "length = place_length AND position >= first_rank AND position < end_rank"
    )
    positioned = ranked.join(broadcast(slots), matches_slot).withColumn(
        "token", expr("first_token + (position - first_rank) * stride")
    )
    return _split_at_sequence_boundaries(positioned, sequence_tokens)


def assemble_sequences(
    pieces: DataFrame, sequence_tokens: int = 1024, pad_id: int = 0
) -> DataFrame:
    """Return one row per sequence with ``sequence_id``, padded ``ids`` and ordered ``pieces``."""
    piece = struct("offset", "length", "doc_id", "start", "ids")
    token_ids = aggregate("pieces", lit(b""), lambda acc, piece: concat(acc, piece.ids))
    padding = lit(np.array(pad_id, TOKEN_ID_DTYPE).tobytes())
    return (
        pieces.groupBy("sequence_id")
        .agg(sort_array(collect_list(piece)).alias("pieces"))
        .select(
            "sequence_id",
            rpad(token_ids, sequence_tokens * TOKEN_ID_DTYPE.itemsize, padding).alias(
                "ids"
            ),
            transform("pieces", lambda piece: piece.dropFields("ids")).alias("pieces"),
        )
    )


def _split_into_pieces(
    texts: DataFrame, vocabulary: Vocabulary, capacity: int, end_id: int, with_ids: bool
) -> DataFrame:
    def split_batch(batch: pa.RecordBatch) -> list:
        ids, offsets = vocabulary.encode(batch["text"])
        doc_tokens = np.diff(offsets) + 1
        row_indices, piece_indices = expand_segments(-(-doc_tokens // capacity))
        starts = piece_indices * capacity
        lengths = np.minimum(doc_tokens[row_indices] - starts, capacity)
        keys = [batch[name].take(row_indices) for name in ("doc_id", "text_key")]
        columns = [*keys, starts, lengths, doc_tokens[row_indices]]
        if with_ids:
            ids_with_eos = np.insert(ids, offsets[1:], end_id)
            columns.append(
                byte_slices(
                    ids_with_eos, lengths_to_offsets(lengths) * TOKEN_ID_DTYPE.itemsize
                )
            )
        return columns

    schema = f"{_PIECES_SCHEMA}, ids binary" if with_ids else _PIECES_SCHEMA
    return map_text_batches(texts, split_batch, schema, TOKEN_BATCH_BYTES)


def _iter_pattern_slots(
    patterns: Sequence[PackingPattern], capacity: int, max_padding: float
) -> Iterator[tuple]:
    """Yield each pattern slot's length, range of piece ranks, global token offset and stride."""
    total_tokens = sum(sum(pattern.lengths) * pattern.count for pattern in patterns)
    next_rank: Counter[int] = Counter()
    next_token = padding = 0
    for lengths, count in sorted(patterns, key=lambda pattern: -sum(pattern.lengths)):
        padding += (capacity - sum(lengths)) * count
        stride = (
            capacity
            if padding <= max_padding * (total_tokens + padding)
            else sum(lengths)
        )
        for length, offset in zip(lengths, lengths_to_offsets(lengths).tolist()):
            yield length, next_rank[length], next_rank[
                length
            ] + count, next_token + offset, stride
            next_rank[length] += count
        next_token += stride * count


def _split_at_sequence_boundaries(pieces: DataFrame, capacity: int) -> DataFrame:
    """Split pieces at sequence boundaries, mapping global ``token`` to a sequence id and offset."""
    id_bytes = TOKEN_ID_DTYPE.itemsize
    sequence_ids = (
        f"sequence(token div {capacity}, (token + length - 1) div {capacity})"
    )
    return (
        pieces.withColumn("sequence_id", explode(expr(sequence_ids)))
        .withColumn("skipped", expr(f"greatest(sequence_id * {capacity} - token, 0)"))
        .withColumn(
            "end", expr(f"least((sequence_id + 1) * {capacity} - token, length)")
        )
        .selectExpr(
            "doc_id",
            "start + skipped AS start",
            "end - skipped AS length",
            "doc_tokens",
            "sequence_id",
            f"(token + skipped) % {capacity} AS offset",
            f"substring(ids, int(skipped * {id_bytes} + 1), int((end - skipped) * {id_bytes})) AS ids",
        )
    )
