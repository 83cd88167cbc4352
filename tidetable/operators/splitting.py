"""Deterministic train, validation and test splits."""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from fractions import Fraction
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    col,
    concat,
    conv,
    lit,
    md5,
    row_number,
    shiftright,
    struct,
    when,
)

from tidetable.operators.columns import drop_columns, nan_to_null
from tidetable.operators.ordering import seeded_hash
from tidetable.operators.ranks import with_row_number

SPLITS = ("train", "validate", "test")

# The split boundary search extends the hash prefix by this many bits per scan, and stops once at
# most MAX_BUCKET_ROWS rows share the prefix.
_BITS_PER_SCAN = 10
MAX_BUCKET_ROWS = 1_000_000


def split_sizes(
    n_rows: int, test_share: float, validate_share: float
) -> tuple[int, int, int]:
    """Return the row counts of the train, validation and test splits.

    ``test_share`` applies to all rows and ``validate_share`` to the remainder; both round up.
    """
    if not (0 <= test_share <= 1 and 0 <= validate_share <= 1):
        raise ValueError("Shares must lie between 0 and 1.")
    n_test = math.ceil(Fraction(str(test_share)) * n_rows)
    n_validate = math.ceil(Fraction(str(validate_share)) * (n_rows - n_test))
    return n_rows - n_test - n_validate, n_validate, n_test


def assign_splits(
    df: DataFrame,
    keys: Sequence[str],
    seed: int,
    test_share: float = 0.2,
    validate_share: float = 0.3,
    bucket_rows: int = MAX_BUCKET_ROWS,
) -> DataFrame:
    """Add ``split_name``, with exactly the row counts given by ``split_sizes``.

    ``keys`` must uniquely identify a row. Row order is defined by a seeded hash of the keys, and
    only the two rows at the split boundaries are looked up. Every row is then labelled by comparing
    its sort key with those boundaries, which avoids sorting or shuffling the full table.
    """
    key_hash = seeded_hash(keys, seed)
    sort_key = struct(
        key_hash.alias("draw"), *[col(k).alias(f"key{i}") for i, k in enumerate(keys)]
    )
    sort_keys = df.select(sort_key.alias("ticket")).select("ticket.*")
    bucket_counts = _count_hash_buckets(sort_keys, 64 - _BITS_PER_SCAN)
    n_train, n_validate, n_test = split_sizes(
        sum(bucket_counts.values()), test_share, validate_share
    )
    boundary_ranks = {n_train, n_train + n_validate} - {n_train + n_validate + n_test}
    boundaries = _sort_keys_at_ranks(
        sort_keys, boundary_ranks, bucket_counts, bucket_rows
    )

    def is_in_first(n: int) -> Column:
        return sort_key < boundaries[n] if n in boundaries else lit(True)

    split = when(is_in_first(n_train), "train").when(
        is_in_first(n_train + n_validate), "validate"
    )
    return df.withColumn("split_name", split.otherwise("test"))


class _BucketPosition(NamedTuple):
    """A sort key's hash ``bucket`` and its zero-based offset (``ahead``) within that bucket."""

    bucket: int
    ahead: int


def _count_hash_buckets(sort_keys: DataFrame, shift: int) -> dict[int, int]:
    """Count rows per bucket, where the bucket is the hash shifted right by ``shift`` bits."""
    return dict(sort_keys.groupBy(shiftright("draw", shift)).count().collect())


def _locate_rank(rank: int, bucket_counts: Mapping[int, int]) -> _BucketPosition:
    for bucket in sorted(bucket_counts):
        if rank < bucket_counts[bucket]:
            return _BucketPosition(bucket, rank)
        rank -= bucket_counts[bucket]
    raise ValueError("The table changed while it was being split.")


def _sort_keys_at_ranks(
    sort_keys: DataFrame,
    ranks: set[int],
    bucket_counts: Mapping[int, int],
    bucket_rows: int,
) -> dict[int, Column]:
    """Return the sort key at each zero-based rank as a struct literal."""
    shift = 64 - _BITS_PER_SCAN
    positions = {rank: _locate_rank(rank, bucket_counts) for rank in ranks}

    def get_candidates() -> DataFrame:
        bucketed = sort_keys.withColumn("bucket", shiftright("draw", shift))
        return bucketed.filter(
            col("bucket").isin([pos.bucket for pos in positions.values()])
        )

    while any(bucket_counts[pos.bucket] > bucket_rows for pos in positions.values()):
        if shift < _BITS_PER_SCAN:
            raise ValueError(
                "The keys of a split must identify a row, but one has many copies."
            )
        bucket_counts = _count_hash_buckets(get_candidates(), shift - _BITS_PER_SCAN)
        shift -= _BITS_PER_SCAN
        for rank, pos in positions.items():
            sub_buckets = {
                b: size
                for b, size in bucket_counts.items()
                if b >> _BITS_PER_SCAN == pos.bucket
            }
            positions[rank] = _locate_rank(pos.ahead, sub_buckets)

    window = Window.partitionBy("bucket").orderBy(*sort_keys.columns)
    ranked = get_candidates().withColumn("ahead", row_number().over(window) - 1)
    rows = ranked.filter(
        col("ahead").isin([pos.ahead for pos in positions.values()])
    ).collect()
    rows_by_pos = {_BucketPosition(row.bucket, row.ahead): row for row in rows}
    return {
        rank: struct(
            *[
                lit(rows_by_pos[pos][n]).cast(dtype).alias(n)
                for n, dtype in sort_keys.dtypes
            ]
        )
        for rank, pos in positions.items()
    }


def stable_split_name(
    key: str, seed: int, train_below: float = 0.56, validate_below: float = 0.8
) -> Column:
    """Derive the split from the key and seed alone, so it stays stable as the table grows.

    The first eight hex digits of the MD5 of ``<seed>:<key>`` are normalized to [0, 1). This is
    reproducible in any engine, but the split sizes are only approximate.
    """
    digest = md5(concat(lit(f"{seed}:"), col(key).cast("string")))
    hash_fraction = conv(digest.substr(1, 8), 16, 10).cast("long") / 2.0**32
    split = when(hash_fraction < train_below, "train").when(
        hash_fraction < validate_below, "validate"
    )
    return split.otherwise("test")


def with_row_id(df: DataFrame) -> DataFrame:
    """Add a surrogate key, ``row_id``, that does not depend on the input row order."""
    return with_row_number(nan_to_null(df), df.columns, "row_id")


def features_and_target(
    split_df: DataFrame, target: str, keys: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Return the feature and target DataFrames, both including ``keys`` and ``split_name``."""
    return drop_columns(split_df, [target]), split_df.select(
        *keys, target, "split_name"
    )
