"""Document fingerprinting with the winnowing algorithm, using only built-in Spark functions.

A rolling hash is computed for each n-gram of ``gram_words`` words, and the minimum of every
``window`` consecutive hashes is kept with its position (Schleimer, Wilkerson and Aiken, 2003). Two
texts that share ``gram_words + window - 1`` consecutive words are guaranteed to share a selected
hash within that passage, and matches shorter than ``gram_words`` are never detected. Case and
whitespace differences are ignored.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_distinct,
    array_intersect,
    array_join,
    array_union,
    bitwise_not,
    coalesce,
    col,
    concat,
    concat_ws,
    get,
    least,
    lit,
    lower,
    regexp_extract_all,
    shiftleft,
    shiftrightunsigned,
    size,
    sort_array,
    struct,
    transform,
    try_divide,
    when,
    xxhash64,
    zip_with,
)

from tidetable.llm.corpus import document_id

# In scripts written without spaces (Thai, Lao, Japanese and Chinese), each character is a word.
_UNSPACED_SCRIPT_RANGES = r"\x{0E00}-\x{0EFF}\x{3000}-\x{9FFF}"
_TOKEN_PATTERN = rf"[^\s{_UNSPACED_SCRIPT_RANGES}]+|[{_UNSPACED_SCRIPT_RANGES}]"

_POSITION_MASK = 2**31 - 1


@dataclass(frozen=True)
class Winnowing:
    """Winnowing by n-gram and window size; keeps about ``2 / (window + 1)`` of all hashes."""

    gram_words: int = 5
    window: int = 8

    def __post_init__(self):
        if not 1 <= self.gram_words <= 64 or self.window < 1:
            raise ValueError("gram_words must be from 1 to 64, and window at least 1.")

    def fingerprint_documents(self, docs: DataFrame) -> DataFrame:
        """Return ``doc_id`` and the ``fingerprint`` of the full text for each input row.

        Rows with a null or duplicate id are processed like any other. Extra columns are ignored.
        """
        return docs.select(
            document_id(), self.fingerprint(col("text")).alias("fingerprint")
        )

    def fingerprint(self, text: Column) -> Column:
        """Return the selected n-grams in order, each as a ``hash`` and its start ``position``.

        Positions are word indexes. Hashes are compared by their leading 33 bits, and ties within a
        window go to the rightmost. A text shorter than an n-gram or a window is treated as a single
        one. A null text or a text without words has an empty fingerprint.
        """
        words = regexp_extract_all(
            lower(coalesce(text, lit(""))), lit(_TOKEN_PATTERN), 0
        )
        word_hashes = transform(words, lambda word: xxhash64(word))
        return _evaluate_once(
            _evaluate_once(word_hashes, self._gram_hashes), self._marks
        )

    def _gram_hashes(self, word_hashes: Column) -> Column:
        """Compute each n-gram's cyclic polynomial hash, with one rotation and one XOR per word.

        Spark has no array scan function, so all n-grams are advanced together, one word at a time.
        """

        def update_hash(acc: Column, word_hash: Column) -> Column:
            rotated = shiftleft(acc, 1).bitwiseOR(shiftrightunsigned(acc, 63))
            return rotated.bitwiseXOR(word_hash)

        n_grams = size(word_hashes) - self.gram_words + 1
        hashes = F.slice(word_hashes, 1, n_grams)
        for offset in range(1, self.gram_words):
            hashes = zip_with(
                hashes, F.slice(word_hashes, offset + 1, n_grams), update_hash
            )
        text_hash = array(aggregate(word_hashes, lit(0).cast("long"), update_hash))
        return (
            when(n_grams > 0, hashes)
            .when(size(word_hashes) > 0, text_hash)
            .otherwise(word_hashes)
        )

    def _marks(self, hashes: Column) -> Column:
        def decode_key(key: Column) -> Column:
            position = bitwise_not(key).bitwiseAND(_POSITION_MASK).cast("int")
            return struct(hashes[position].alias("hash"), position.alias("position"))

        # Each sort key packs the leading bits of a hash with its inverted position.
        keys = transform(
            hashes, lambda h, position: h.bitwiseOR(_POSITION_MASK) - position
        )
        width = 1
        while width < self.window:
            step = min(width, self.window - width)
            keys = _evaluate_once(keys, partial(_extend_window_minima, step=step))
            width = width + step
        return transform(array_distinct(keys), decode_key)


def jaccard_similarity(first: Column, second: Column) -> Column:
    """Return the Jaccard similarity of two fingerprints' hashes, or 1 if both are empty."""
    intersection_size = size(array_intersect(first["hash"], second["hash"]))
    union_size = size(array_union(first["hash"], second["hash"]))
    return coalesce(try_divide(intersection_size, union_size), lit(1.0))


def match_fingerprints(first: Column, second: Column) -> Column:
    """Return the ``first`` and ``second`` position of each ``hash`` shared by two fingerprints.

    Matches are ordered by position in the first text. A hash that repeats within a fingerprint is
    matched at its first occurrence. Matches from one copied passage all have the same offset
    between their positions.
    """

    def tag_side(fingerprint: Column, sign: int) -> Column:
        # Sorting puts a hash's earliest entry in the first text right before that in the second.
        return transform(
            fingerprint,
            lambda x: struct(
                x.hash.alias("hash"), (sign * (x.position + 1)).alias("at")
            ),
        )

    def find_matches(entries: Column) -> Column:
        def match_next(entry: Column, index: Column) -> Column:
            next_entry = get(entries, index + 1)
            positions = (-entry.at - 1).alias("first"), (next_entry.at - 1).alias(
                "second"
            )
            is_match = (
                (entry.hash == next_entry.hash) & (entry.at < 0) & (next_entry.at > 0)
            )
            return when(is_match, struct(*positions, entry.hash.alias("hash")))

        return sort_array(array_compact(transform(entries, match_next)))

    return _evaluate_once(
        sort_array(concat(tag_side(first, -1), tag_side(second, 1))), find_matches
    )


def format_fingerprint(fingerprint: Column) -> Column:
    """Format a fingerprint as space-separated ``HASH@position`` entries, with hashes in hex."""
    entries = transform(
        fingerprint, lambda x: concat_ws("@", F.hex(x.hash), x.position)
    )
    return array_join(entries, " ")


def _evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` once even if lambdas in ``func`` reuse it."""
    return transform(array(value), lambda x: func(x))[0]


def _extend_window_minima(minima: Column, step: int) -> Column:
    """Combine sliding-window minima into the minima of windows that are ``step`` elements wider."""
    n_windows = size(minima) - step
    slices = F.slice(minima, 1, n_windows), F.slice(minima, step + 1, n_windows)
    extended = zip_with(*slices, lambda left, right: least(left, right))
    return when(n_windows > 0, extended).otherwise(F.slice(sort_array(minima), 1, 1))
