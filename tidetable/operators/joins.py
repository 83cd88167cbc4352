"""Equi-joins that handle skewed join keys."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, desc, expr

from tidetable.functions.quoting import quoted
from tidetable.session import fits_broadcast, shuffle_partitions

# Hot keys are detected by sampling. A key is hot if it has over 1 / MAX_HOT_KEYS of the sampled
# rows, which also caps the number of hot keys, and occurs often enough to rule out sampling noise.
HOT_KEY_SAMPLE_FRACTION = 0.01
MAX_HOT_KEYS = 2_000
_MIN_HOT_KEY_SAMPLES = 10


def lookup_join(
    fact_df: DataFrame,
    lookup_df: DataFrame,
    on: Sequence[str] | Mapping[str, str],
    how: str = "left",
    match_nulls: bool = False,
    bounded: bool = False,
    key_source: DataFrame | None = None,
    packed: bool = False,
) -> DataFrame:
    """Join ``fact_df`` to ``lookup_df``, using a broadcast or salting to mitigate skew.

    ``on`` lists the shared join keys, or maps each key in ``fact_df`` to its name in ``lookup_df``.
    A shared key appears once, with the value from ``fact_df``; other shared column names get the
    suffixes ``_x`` and ``_y``. Set ``match_nulls`` for a null-safe join.

    ``lookup_df`` is broadcast if it is small enough, or ``bounded`` (known not to grow with the
    data). Otherwise both sides are shuffled, and hot keys in ``fact_df`` are salted to spread their
    rows across all tasks. Detecting them takes a scan; if ``fact_df`` is itself a join, pass the
    table its keys come from as ``key_source`` to avoid running that join twice.

    Set ``packed`` if ``lookup_df`` takes only a few bytes per row on disk, so that it is broadcast
    only if its in-memory size is also small enough.
    """
    if how not in ("left", "inner", "semi", "anti"):
        raise ValueError(f"how must be 'left', 'inner', 'semi' or 'anti', not {how!r}.")
    key_mapping = dict(on) if isinstance(on, Mapping) else {key: key for key in on}
    if not key_mapping:
        raise ValueError("A join needs at least one key.")

    # Rename shared columns to avoid ambiguous references when joining a table to its own aggregate.
    shared_columns = [name for name in lookup_df.columns if name in fact_df.columns]
    temp_renames = {
        c: f"_other_{c}"
        for c in shared_columns
        if key_mapping.get(c) == c or how in ("semi", "anti")
    }
    left_renames = {
        name: f"{name}_x" for name in shared_columns if name not in temp_renames
    }
    right_renames = {name: f"{name}_y" for name in left_renames} | temp_renames
    fact_df, lookup_df = fact_df.withColumnsRenamed(
        left_renames
    ), lookup_df.withColumnsRenamed(right_renames)
    join_keys = {
        quoted(left_renames.get(a, a)): quoted(right_renames.get(b, b))
        for a, b in key_mapping.items()
    }

    if bounded or fits_broadcast(lookup_df, packed):
        lookup_df = broadcast(lookup_df)
    else:
        key_source_df = (
            fact_df
            if key_source is None
            else key_source.withColumnsRenamed(left_renames)
        )
        fact_df, lookup_df, join_keys = _salt_hot_keys(
            fact_df, lookup_df, join_keys, key_source_df
        )
        if packed:
            # Force a sort-merge join, or Spark would auto-broadcast based on the on-disk size.
            lookup_df = lookup_df.hint("merge")
    equality_op = "<=>" if match_nulls else "="
    join_condition = " AND ".join(
        f"{left} {equality_op} {right}" for left, right in join_keys.items()
    )
    return fact_df.join(lookup_df, expr(join_condition), how).drop(
        "_salt", "_other_salt", *temp_renames.values()
    )


def _salt_hot_keys(
    fact_df: DataFrame,
    lookup_df: DataFrame,
    keys: dict[str, str],
    key_source: DataFrame,
) -> tuple[DataFrame, DataFrame, dict[str, str]]:
    """Return both DataFrames and their join keys, adding a salt key if there are hot keys.

    Fact rows with a hot key get one of several salt values, and the matching lookup rows are
    replicated once per salt. All other rows get salt 0.
    """
    # Cast both sides to their common type before hashing, so that equal keys have equal hashes.
    common_dtypes = (
        fact_df.selectExpr(*keys).union(lookup_df.selectExpr(*keys.values())).dtypes
    )

    def key_hash_sql(key_columns: Iterable[str]) -> str:
        casts = [
            f"CAST({name} AS {dtype})"
            for name, (_, dtype) in zip(key_columns, common_dtypes)
        ]
        return f"xxhash64({', '.join(casts)})"

    hot_hashes_sql = ", ".join(
        f"{value}L" for value in _hot_hashes(key_source, key_hash_sql(keys))
    )
    if not hot_hashes_sql:
        return fact_df, lookup_df, keys
    num_salts = shuffle_partitions(fact_df.sparkSession)
    # Salt by input partition ID: it is stable across task retries and spreads exact duplicates.
    salt_sql = f"if({key_hash_sql(keys)} IN ({hot_hashes_sql}), spark_partition_id() % {num_salts}, 0)"
    all_salts_sql = f"explode(sequence(0, if({key_hash_sql(keys.values())} IN ({hot_hashes_sql}), {num_salts - 1}, 0)))"
    return (
        fact_df.selectExpr("*", f"{salt_sql} AS _salt"),
        lookup_df.selectExpr("*", f"{all_salts_sql} AS _other_salt"),
        {**keys, "_salt": "_other_salt"},
    )


def _hot_hashes(fact_df: DataFrame, key_hash_sql: str) -> list[int]:
    """Return the hashes of the hot keys. They affect only a join's partitioning, not its result."""
    sample_df = fact_df.selectExpr(f"{key_hash_sql} AS key").sample(
        HOT_KEY_SAMPLE_FRACTION, seed=0
    )
    # Hashes are never null, so the null key identifies the rollup's grand total.
    counts = dict(
        sample_df.rollup("key").count().orderBy(desc("count")).take(MAX_HOT_KEYS + 1)
    )
    threshold = max(counts.pop(None, 0) / MAX_HOT_KEYS, _MIN_HOT_KEY_SAMPLES)
    return sorted(key for key, count in counts.items() if count > threshold)


def join_aggregates(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join two aggregates on their grouping keys using null-safe equality."""
    right_renames = {key: f"_other_{key}" for key in keys}
    join_condition = " AND ".join(
        f"{quoted(key)} <=> {quoted(right_renames[key])}" for key in keys
    )
    return left.join(
        right.withColumnsRenamed(right_renames), expr(join_condition), how
    ).drop(*right_renames.values())


def align_series(left: DataFrame, right: DataFrame, on: Sequence[str]) -> DataFrame:
    """Align two series with a full outer join, leaving nulls where a key is missing from one side.

    Shared non-key columns get the suffixes ``_x`` and ``_y``.
    """
    shared_columns = [
        name for name in left.columns if name in right.columns and name not in on
    ]
    return left.withColumnsRenamed({name: f"{name}_x" for name in shared_columns}).join(
        right.withColumnsRenamed({name: f"{name}_y" for name in shared_columns}),
        list(on),
        "full",
    )


def with_group_total(
    df: DataFrame, column: str, name: str, by: Sequence[str] = ()
) -> DataFrame:
    """Add the group sum of ``column`` to each row, without shuffling a whole group to one task."""
    totals_df = df.groupBy(*by).agg(F.sum(column).alias(name))
    if not by:
        return df.withColumn(name, totals_df.scalar())
    return lookup_join(df, totals_df, by, match_nulls=True)
