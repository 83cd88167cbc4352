"""Near-duplicate clustering with bottom-k MinHash sketches.

1. Each distinct text becomes a node with a sketch: the smallest values of one hash function over
   its shingles.
2. Near duplicates share many sketch values, so they must share one among the rarest of each. Only
   those enter the inverted index (prefix filtering), which keeps boilerplate lines out of it.
3. Nodes that share a posting list are sent to tasks in blocks of bounded size. Each task counts
   overlaps from the lists, prunes unlikely pairs with the sketch of their union, and verifies the
   rest by exact Jaccard similarity.
4. The resulting edges are merged into connected components.

Candidate pairs are never materialized, and step 3 runs twice. The first pass compares each node
with its hub, the most typical text in its posting lists, which resolves even a huge cluster in
linear time. That can leave posting lists with many texts that are similar but below the threshold,
which sketches are too coarse to distinguish. The second pass reindexes those texts by the rarest
shingles of their full sets, using an exact bound, and compares their blocks wherever a posting list
still spans several components. No edge that could change a cluster is therefore missed.

Null texts are treated as empty, long texts are never truncated, and an empty input gives an empty
result. Extra columns do not affect the comparison, regardless of their names or null values.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    expr,
    least,
    lit,
    make_valid_utf8,
    monotonically_increasing_id,
    octet_length,
    pmod,
    size,
    sort_array,
    struct,
    xxhash64,
)

from tidetable.llm.batches import expand_segments, map_text_batches
from tidetable.llm.components import connected_components
from tidetable.llm.corpus import content_hash, document_id, row_struct, text_or_empty
from tidetable.llm.key_filter import split_by_keys
from tidetable.llm.shingles import Similarity
from tidetable.operators.joins import join_aggregates, lookup_join
from tidetable.scratch import Materializer, intermediate_tables, materialize
from tidetable.session import repartition_if_small

# Target bytes of text per block. A fixed per-row overhead bounds the row count for short texts.
BLOCK_BYTES = 2**21
_BYTES_PER_ROW = 2**12

# Columns stored for each member of a posting list.
_MEMBER_COLUMNS = ["typical", "node", "component"]
_SHINGLE_COUNTS_SCHEMA = """block long, value long,
                     component_count long, component_min long, component_max long"""
_SHINGLE_ENTRIES_SCHEMA = """typical double, node long, component long,
                      size long, value long, in_common long"""


def near_duplicate_groups(
    docs: DataFrame, similarity: Similarity = Similarity()
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` for each input row.

    ``component_id`` is the smallest id in the document's connected component, and the document
    with that id is ``kept``. A text without words matches nothing. A null id is kept only if its
    cluster has no non-null id, and duplicate rows all get the same result.
    """
    return _cluster_documents(docs, similarity).drop("hash")


def drop_near_duplicates(
    docs: DataFrame, similarity: Similarity = Similarity()
) -> DataFrame:
    """Return the rows that ``near_duplicate_groups`` marks as kept."""
    duplicates = (
        _cluster_documents(docs, similarity).filter("NOT kept").select("doc_id", "hash")
    )
    candidates, unmatched = split_by_keys(
        docs.select(document_id(), row_struct()), duplicates, "doc_id"
    )
    candidates = candidates.withColumn(
        "hash", content_hash(coalesce("row.text", lit("")))
    )
    false_positives = join_aggregates(
        candidates, duplicates, ["doc_id", "hash"], "anti"
    )
    return unmatched.select("row.*").union(false_positives.select("row.*"))


def _cluster_documents(docs: DataFrame, similarity: Similarity) -> DataFrame:
    texts = docs.select(document_id(), text_or_empty().alias("text"))
    texts = texts.withColumn("hash", content_hash(col("text")))

    def compute_sketches(batch: pa.RecordBatch) -> list:
        return [batch["doc_id"], batch["hash"], *similarity.sketches(batch["text"])]

    with intermediate_tables(docs.sparkSession) as keep:
        schema = "doc_id long, hash binary, n_shingles long, sketch array<long>"
        sketches = keep(
            map_text_batches(repartition_if_small(texts), compute_sketches, schema)
        )
        nodes = keep(
            sketches.filter("n_shingles > 0")
            .groupBy("hash", "n_shingles", "sketch")
            .agg(F.min("doc_id").alias("first_id"), count("*").alias("copies"))
            .withColumn("node", monotonically_increasing_id())
        )
        components = _find_components(nodes, texts, similarity, keep)
        members = keep(
            nodes.join(components, "node", "left")
            .filter("component IS NOT NULL OR copies > 1")
            .selectExpr("hash", "first_id", "coalesce(component, node) AS component")
        )
        min_ids = members.groupBy("component").agg(
            F.min("first_id").alias("component_id")
        )
        id_by_hash = keep(
            lookup_join(members, min_ids, ["component"]).select("hash", "component_id")
        )
        component_id = coalesce("component_id", "doc_id")
        return materialize(
            lookup_join(sketches, id_by_hash, ["hash"]).select(
                "doc_id",
                "n_shingles",
                component_id.alias("component_id"),
                component_id.eqNullSafe(col("doc_id")).alias("kept"),
                "hash",
            )
        )


def _find_components(
    nodes: DataFrame, texts: DataFrame, similarity: Similarity, keep: Materializer
) -> DataFrame:
    """Return ``node`` and ``component`` for each node that shares a posting list with another."""
    postings = _filter_multi_component_lists(
        keep(_build_sketch_index(nodes, similarity, keep)), keep
    )
    candidate_nodes = keep(
        _assign_hubs(postings).join(nodes.select("node", "hash"), "node")
    )
    prefiltered, _ = split_by_keys(
        texts.select("hash", "text"), candidate_nodes, "hash"
    )
    row_bytes = octet_length("text").cast("long") + _BYTES_PER_ROW
    candidates = keep(
        prefiltered.distinct()
        .join(candidate_nodes, "hash")
        .withColumns({"text": make_valid_utf8("text"), "bytes": row_bytes})
    )
    node_texts = candidates.select("node", "text")

    blocks = _assign_blocks(candidates.drop("text", "hash"), col("hub.node"))
    block_rows = blocks.select(
        "block", explode(array("node", "hub.node")).alias("node")
    ).distinct()
    block_rows = block_rows.join(node_texts, "node").selectExpr(
        "block AS low", "block AS high", "block", "node AS component", "text"
    )
    members = keep(_merged(blocks, _find_component_edges(block_rows, similarity), keep))

    unresolved = _find_unresolved_members(postings, members, keep).join(
        node_texts, "node"
    )
    postings = _filter_multi_component_lists(
        _build_shingle_index(unresolved, similarity, keep), keep
    )
    # Put nodes outside their hub's component in separate blocks from the many nodes inside it.
    blocking_key = xxhash64("hub.node", col("component") == col("hub.component"))
    sized_nodes = keep(
        _assign_hubs(postings).join(members.select("node", "bytes"), "node")
    )
    blocks = _assign_blocks(sized_nodes, blocking_key)
    block_rows = blocks.join(node_texts, "node").join(
        _find_candidate_block_pairs(postings, blocks), "block"
    )
    return _merged(members, _find_component_edges(block_rows, similarity), keep).select(
        "node", "component"
    )


def _build_sketch_index(
    nodes: DataFrame, similarity: Similarity, keep: Materializer
) -> DataFrame:
    """Index each node by every ``value`` that could be the rarest it shares with a near duplicate.

    If two sketches share ``min_overlap`` values, the rarest of those cannot be among the
    ``min_overlap - 1`` most frequent values of either. ``typical`` scores how frequent a node's
    values are.
    """
    values = nodes.select("node", "n_shingles", explode("sketch").alias("value"))
    shared_values = keep(values.groupBy("value").count().filter("count > 1"))
    numerator, denominator = similarity.ratio.as_integer_ratio()
    min_shingles = expr(
        f"(n_shingles * {numerator} + {denominator - 1}) div {denominator}"
    )
    min_overlap = least(lit(similarity.min_matches), min_shingles).cast("int")
    return (
        lookup_join(values, shared_values, ["value"], "inner")
        .groupBy("node", "n_shingles")
        .agg(sort_array(collect_list(struct("count", "value"))).alias("shared"))
        .filter(size("shared") >= min_overlap)
        .select(
            expr(
                "aggregate(shared, 0D, (total, item) -> total + ln(item.count)) AS typical"
            ),
            "node",
            col("node").alias("component"),
            explode(F.slice("shared.value", 1, size("shared") - min_overlap + 1)).alias(
                "value"
            ),
        )
    )


def _build_shingle_index(
    unresolved: DataFrame, similarity: Similarity, keep: Materializer
) -> DataFrame:
    """Index each node by every shingle that could be the rarest shared on an undiscovered edge.

    ``in_common`` is an upper bound on the overlap of two sets: that shingle plus the more frequent
    ones, counting only shingles that occur in several components. For threshold ``t``, an edge
    requires ``in_common * (1 + t) >= t * (sum of the sizes)``. Shingles are counted and ranked per
    block, so a cluster's shingles are shuffled only once per block.
    """
    numerator, denominator = similarity.ratio.as_integer_ratio()

    def explode_shingles(block: pa.Table) -> pa.Table:
        sizes, sets = similarity.hashed_sets(block["text"].combine_chunks())
        members = block.drop_columns("text").append_column(
            "size", pa.array(sizes, pa.int64())
        )
        return members.take(sets.value_parent_indices()).append_column(
            "value", sets.flatten()
        )

    def count_shingles(block: pa.Table) -> pa.Table:
        aggs = [("component", func) for func in ("count", "min", "max")]
        return (
            explode_shingles(block)
            .group_by(["block", "value"], use_threads=False)
            .aggregate(aggs)
        )

    def select_rarest(block: pa.Table, totals: pa.Table) -> pa.Table:
        shared = explode_shingles(block).join(
            totals, ["block", "value"], join_type="inner"
        )
        sort_keys = {"node": "ascending", "total": "descending", "value": "ascending"}
        shared = shared.sort_by(list(sort_keys.items())).select(
            [*_MEMBER_COLUMNS, "size", "value"]
        )
        max_overlap = (
            expand_segments(
                np.unique(shared["node"].to_numpy(), return_counts=True)[1]
            )[1]
            + 1
        )
        meets_threshold = (
            max_overlap * denominator >= numerator * shared["size"].to_numpy()
        )
        return shared.append_column("in_common", pa.array(max_overlap)).filter(
            meets_threshold
        )

    blocks = keep(unresolved.select(*_MEMBER_COLUMNS, "block", "text")).groupBy("block")
    counts = keep(blocks.applyInArrow(count_shingles, _SHINGLE_COUNTS_SCHEMA))
    totals = counts.groupBy("value").agg(
        F.sum("component_count").alias("total"),
        (F.min("component_min") != F.max("component_max")).alias("is_shared"),
    )
    totals = counts.join(totals.filter("is_shared"), "value").select(
        "block", "value", "total"
    )
    postings = keep(
        blocks.cogroup(totals.groupBy("block")).applyInArrow(
            select_rarest, _SHINGLE_ENTRIES_SCHEMA
        )
    )
    min_sizes = postings.groupBy("value").agg(F.min("size").alias("smallest"))
    return lookup_join(postings, min_sizes, ["value"], "inner").filter(
        f"in_common * {denominator + numerator} >= {numerator} * (size + smallest)"
    )


def _filter_multi_component_lists(postings: DataFrame, keep: Materializer) -> DataFrame:
    """Keep posting lists that span several components; ``leader`` is the most typical member."""
    leader = F.max(struct(*_MEMBER_COLUMNS)).alias("leader")
    lists = (
        postings.groupBy("value")
        .agg(leader, _varies("component"))
        .filter("component_varies")
    )
    filtered = lookup_join(postings, keep(lists), ["value"], "inner")
    return keep(filtered.select("value", *_MEMBER_COLUMNS, "leader"))


def _assign_hubs(postings: DataFrame) -> DataFrame:
    return postings.groupBy(*_MEMBER_COLUMNS).agg(F.max("leader").alias("hub"))


def _assign_blocks(members: DataFrame, blocking_key: Column) -> DataFrame:
    """Add a ``block`` column that salts each ``blocking_key`` into blocks of bounded size."""
    members = members.withColumn("family", blocking_key)
    block_counts = members.groupBy("family").agg(
        ceil(F.sum("bytes") / BLOCK_BYTES).alias("parts")
    )
    block = xxhash64("family", pmod(xxhash64("node"), "parts"))
    return lookup_join(members, block_counts, ["family"]).withColumn("block", block)


def _merged(members: DataFrame, edges: DataFrame, keep: Materializer) -> DataFrame:
    """Relabel ``members`` so that components connected by ``edges`` share one ``component``."""
    mapping = connected_components(edges, keep).toDF("component", "merged")
    joined = lookup_join(members, mapping, ["component"])
    return joined.withColumn("component", coalesce("merged", "component")).drop(
        "merged"
    )


def _find_unresolved_members(
    postings: DataFrame, members: DataFrame, keep: Materializer
) -> DataFrame:
    """Return the members of posting lists that span both several components and several blocks."""
    node_values = postings.select("value", "node")
    lists = (
        node_values.join(members, "node")
        .groupBy("value")
        .agg(*map(_varies, ("component", "block")))
    )
    lists = keep(lists.filter("component_varies AND block_varies"))
    return members.join(
        lookup_join(node_values, lists, ["value"], "semi"), "node", "semi"
    )


def _find_candidate_block_pairs(postings: DataFrame, blocks: DataFrame) -> DataFrame:
    """Return the block pairs (``low``, ``high``) to compare, with one row per ``block`` in a pair.

    If two nodes in a posting list are not connected, at least one is not connected to its leader.
    """
    value_blocks = (
        postings.join(blocks.select("node", "block"), "node")
        .groupBy("value", "block")
        .agg(expr("bool_or(component != leader.component) AS astray"))
    )
    return (
        value_blocks.filter("astray")
        .selectExpr("value", "block AS other")
        .join(value_blocks, "value")
        .selectExpr("least(block, other) AS low", "greatest(block, other) AS high")
        .distinct()
        .withColumn("block", explode(array_distinct(array("low", "high"))))
    )


def _varies(column: str) -> Column:
    return (F.min(column) != F.max(column)).alias(f"{column}_varies")


def _find_component_edges(block_rows: DataFrame, similarity: Similarity) -> DataFrame:
    """Return edges (``a``, ``b``) between components, at most one per row of each block pair."""

    def compare_blocks(block_pair: pa.Table) -> pa.Table:
        old_labels = block_pair["component"].to_numpy()
        texts = block_pair["text"].combine_chunks()
        is_probe = block_pair["is_probe"].to_numpy()
        new_labels = similarity.merge_linked(texts, old_labels, is_probe)
        _, first_indices = np.unique(old_labels, return_index=True)
        changed = first_indices[old_labels[first_indices] != new_labels[first_indices]]
        return pa.table({"a": old_labels[changed], "b": new_labels[changed]})

    return (
        block_rows.selectExpr(
            "low", "high", "block = low AS is_probe", "component", "text"
        )
        .groupBy("low", "high")
        .applyInArrow(compare_blocks, "a long, b long")
    )
