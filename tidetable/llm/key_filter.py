"""Bloom filter for join keys, to avoid shuffling the text of documents that have no match."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, expr

# Maximum filter size in 64-bit words, regardless of the number of keys.
FILTER_WORDS = 2**20


def split_by_keys(
    df: DataFrame, keys: DataFrame, key_col: str
) -> tuple[DataFrame, DataFrame]:
    """Split ``df`` into rows whose ``key_col`` may be in ``keys`` and rows where it definitely isn't.

    Uses a Bloom filter with one hash function and a fixed maximum size. The false positive rate
    grows with the number of keys, so an exact join must follow.
    """
    bit_index = f"pmod(xxhash64({key_col}), {64 * FILTER_WORDS})"
    bitmap = keys.groupBy(expr(f"{bit_index} div 64").alias("_word")).agg(
        expr(f"bit_or(shiftleft(1L, int({bit_index} % 64)))").alias("_bits")
    )
    is_set = expr(
        f"{bit_index} div 64 = _word AND bit_get(_bits, int({bit_index} % 64)) = 1"
    )
    return df.join(broadcast(bitmap), is_set, "semi"), df.join(
        broadcast(bitmap), is_set, "anti"
    )
