"""Exact deduplication using only built-in Spark functions.

Documents are grouped by a 128-bit content hash and also compared byte for byte within each group,
so a hash collision never merges different texts. Duplicates are combined map-side, so a group of
any size shuffles only one text per task.

Texts of any length are compared in full, and empty input gives an empty result. Extra columns are
ignored in the comparison, regardless of their names or whether they are null.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    coalesce,
    col,
    count,
    desc_nulls_last,
    lit,
    row_number,
    sha2,
)

from tidetable.llm.corpus import content_hash, document_id, row_struct, text_or_empty
from tidetable.llm.key_filter import split_by_keys
from tidetable.operators.joins import lookup_join
from tidetable.scratch import materialize

TextFunction = Callable[[Column], Column]

# For each ``keep`` option: the aggregate that selects the id, and the sort order that ranks it first.
_KEEP_STRATEGIES = {
    "smallest": (F.min, asc_nulls_last),
    "largest": (F.max, desc_nulls_last),
}


def exact_duplicate_groups(
    docs: DataFrame,
    normalize: TextFunction | None = None,
    keep: str = "smallest",
    digest: TextFunction = content_hash,
) -> DataFrame:
    """Assign each input row to a group of exact duplicates.

    Returns ``doc_id``, ``keep_id``, ``group_size``, ``kept`` and ``text_sha256`` for every row.
    Texts are compared byte for byte after ``normalize``, and ``text_sha256`` is the hash of the
    normalized text. Null and empty texts form one group. Each group keeps its "smallest" or
    "largest" id, and keeps a null id only if it has no other. Fully duplicated rows each count
    towards the group size and get the same result.
    """
    keep_agg, _ = _get_keep_strategy(keep)
    content_df = _hash_content(docs, normalize, digest, document_id())
    content_df = content_df.withColumn("text_sha256", sha2("content", 256))
    hashes_df = materialize(content_df.drop("content"))
    duplicate_hashes_df = hashes_df.groupBy("hash").count().filter("count > 1")

    def group_by_content(df: DataFrame) -> DataFrame:
        return df.groupBy("hash", "content").agg(
            keep_agg("doc_id").alias("keep_id"), count("*").alias("group_size")
        )

    candidates_df, _ = split_by_keys(content_df, duplicate_hashes_df, "hash")
    groups_df = materialize(group_by_content(candidates_df).drop("content"))
    collisions_df = groups_df.groupBy("hash").count().filter("count > 1")
    if collisions_df.isEmpty():
        matched_df = lookup_join(hashes_df, groups_df, ["hash"])
    else:
        # A colliding hash does not identify a single group, so add the content to the join key.
        colliding_df, _ = split_by_keys(content_df, collisions_df, "hash")
        _, non_colliding_df = split_by_keys(hashes_df, collisions_df, "hash")
        resolved_df = lookup_join(
            colliding_df, group_by_content(colliding_df), ["hash", "content"]
        )
        matched_df = lookup_join(non_colliding_df, groups_df, ["hash"]).unionByName(
            resolved_df.drop("content")
        )

    keep_id = coalesce("keep_id", "doc_id")
    return matched_df.select(
        "doc_id",
        keep_id.alias("keep_id"),
        coalesce("group_size", lit(1)).alias("group_size"),
        keep_id.eqNullSafe(col("doc_id")).alias("kept"),
        "text_sha256",
    )


def drop_exact_duplicates(
    docs: DataFrame,
    normalize: TextFunction | None = None,
    keep: str = "smallest",
    digest: TextFunction = content_hash,
) -> DataFrame:
    """Keep one row per group, as defined by ``exact_duplicate_groups``, in one scan and shuffle.

    Ties between rows with the same id and text, such as fully duplicated rows, are broken
    arbitrarily.
    """
    _, sort_order = _get_keep_strategy(keep)
    window = Window.partitionBy("hash", "content").orderBy(sort_order("row.doc_id"))
    return (
        _hash_content(docs, normalize, digest, row_struct())
        .withColumn("place", row_number().over(window))
        .filter("place = 1")
        .select("row.*")
    )


def _hash_content(
    docs: DataFrame,
    normalize: TextFunction | None,
    digest: TextFunction,
    passthrough_col: Column,
) -> DataFrame:
    content = normalize(text_or_empty()) if normalize else text_or_empty()
    return docs.select(passthrough_col, content.alias("content")).withColumn(
        "hash", digest(col("content"))
    )


def _get_keep_strategy(keep: str) -> tuple[Callable, Callable]:
    if keep not in _KEEP_STRATEGIES:
        raise ValueError(f"keep must be 'smallest' or 'largest', not {keep!r}.")
    return _KEEP_STRATEGIES[keep]
