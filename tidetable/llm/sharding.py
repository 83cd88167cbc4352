"""Shard documents with balanced label propagation to co-locate linked documents.

Linked documents are initially distributed evenly. Each round uses a join to count every document's
neighbours per shard and proposes a move if another shard has more of them. A shard accepts moves
that are offset by an opposite move, plus as many as its spare capacity allows, highest gain first.
Unlinked documents then fill the remaining capacity. Only counts per shard pair are collected to
the driver.

Only ``doc_id`` is inspected. All other columns pass through unchanged, regardless of name, length
or nulls, and empty input produces empty output.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    broadcast,
    coalesce,
    col,
    collect_list,
    count,
    expr,
    isnull,
    lit,
    size,
    struct,
    when,
    xxhash64,
)

from tidetable.llm.corpus import document_id, row_struct
from tidetable.llm.seeded_order import with_seeded_order, with_position
from tidetable.operators.joins import lookup_join
from tidetable.operators.ranks import with_exclusive_cumsum
from tidetable.scratch import (
    Materializer,
    intermediate_tables,
    literal_table,
    materialize,
)
from tidetable.sources.saved import SavedTable


def build_group_edges(docs: DataFrame, group_col: str) -> DataFrame:
    """Build an edge from each document ``a`` to the smallest ID ``b`` in its group, if any."""
    members_df = docs.select(
        document_id().alias("a"), col(group_col).alias("group")
    ).dropna()
    min_ids_df = members_df.groupBy("group").agg(
        F.min("a").alias("b"), count("*").alias("members")
    )
    edges_df = lookup_join(
        members_df, materialize(min_ids_df.filter("members > 1")), ["group"], "inner"
    )
    return edges_df.filter("a != b").select("a", "b")


def assign_shards(
    docs: DataFrame,
    links: DataFrame,
    num_shards: int,
    max_rounds: int = 6,
    seed: int = 0,
) -> DataFrame:
    """Add ``shard`` and ``slot`` (the index within the shard), replacing any existing columns.

    Both are zero-based and contiguous. Shard sizes differ by at most one row, so a group larger
    than a shard is split. ``links`` holds undirected edges between IDs ``a`` and ``b``, and
    duplicate edges count once. Edges with a null, unknown or non-unique ID are ignored, and rows
    with such IDs are treated as unlinked. Ties are broken using ``seed``.
    """
    if num_shards < 1:
        raise ValueError("There must be at least one shard.")
    rows_df = docs.drop("shard", "slot").select(document_id(), row_struct())
    capacities = _balanced_shard_sizes(rows_df.count(), num_shards)
    with intermediate_tables(docs.sparkSession) as materializer:
        edges_df = materializer(_symmetrize_edges(links, rows_df, materializer))
        nodes_df = materializer(
            edges_df.groupBy("node").agg(count("*").alias("degree"))
        )
        ranked_nodes_df = with_position(with_seeded_order(nodes_df, [], ["node"], seed))
        assignments_df = materializer(
            ranked_nodes_df.selectExpr(
                "node", "degree", f"int(position % {num_shards}) AS shard"
            )
        )
        spare_capacity = capacities - _balanced_shard_sizes(
            nodes_df.count(), num_shards
        )
        assignments_df, spare_capacity = _propagate_labels(
            assignments_df, edges_df, spare_capacity, max_rounds, seed, materializer
        )
        assignments_df = materialize(
            assignments_df.selectExpr("node AS doc_id", "shard")
        )

    ordered_df = with_seeded_order(
        lookup_join(rows_df, assignments_df, ["doc_id"]), ["shard"], ["doc_id"], seed
    )
    # Unassigned rows are numbered as one group, then split into ranges that fill each shard's
    # spare capacity.
    range_ends = np.cumsum(spare_capacity)
    fallback_shard = size(
        F.filter(_long_array_literal(range_ends), lambda end: end <= col("position"))
    )
    slot_offset = when(
        isnull("shard"), _long_array_literal(range_ends - capacities)[fallback_shard]
    ).otherwise(0)
    return with_position(ordered_df, ties=["doc_id"]).select(
        "row.*",
        coalesce("shard", fallback_shard).alias("shard"),
        (col("position") - slot_offset).alias("slot"),
    )


def save_shards(
    sharded_df: DataFrame, path: str, rows_per_file: int = 100_000
) -> SavedTable:
    """Write the output of ``assign_shards`` as the next version of the table at ``path``.

    Each ``shard=N/part=M`` partition has one sorted file of ``rows_per_file`` consecutive slots,
    or fewer at the end of a shard. This lets large shards be written in parallel and lets readers
    resume at any slot. An existing ``part`` column is replaced, and empty input produces a table
    with no files.
    """
    if rows_per_file < 1:
        raise ValueError("A file must hold at least one row.")
    table = SavedTable(sharded_df.sparkSession, path, partition_by=["shard", "part"])
    table.overwrite(
        sharded_df.withColumn("part", expr(f"slot div {rows_per_file}"))
        .repartition("shard", "part")
        .sortWithinPartitions("shard", "part", "slot")
    )
    return table


def compute_move_quotas(
    move_counts: np.ndarray, spare_capacity: np.ndarray
) -> np.ndarray:
    """Return how many of ``move_counts[source, target]`` to allow within shard capacity.

    Moves in opposite directions are paired as swaps. Each target's ``spare_capacity`` is then
    allocated proportionally among the remaining moves.
    """
    swaps = np.minimum(move_counts, move_counts.T)
    cum_pending = np.cumsum(move_counts - swaps, axis=0).astype(object)
    cum_accepted = (
        cum_pending
        * np.minimum(spare_capacity, cum_pending[-1])
        // np.maximum(cum_pending[-1], 1)
    )
    return swaps + np.diff(cum_accepted.astype(np.int64), axis=0, prepend=0)


def _propagate_labels(
    assignments_df: DataFrame,
    edges_df: DataFrame,
    spare_capacity: np.ndarray,
    max_rounds: int,
    seed: int,
    materializer: Materializer,
) -> tuple[DataFrame, np.ndarray]:
    """Run label propagation and return the final assignments and spare capacity per shard."""
    for round_index in range(max_rounds):
        proposals_df = materializer(_propose_moves(assignments_df, edges_df, seed))
        counts = np.zeros((2, len(spare_capacity), len(spare_capacity)), np.int64)
        counts_df = proposals_df.groupBy("follows", "shard", "target").count()
        for follows, source, target, n in counts_df.collect():
            counts[int(follows), source, target] = n
        # Alternate between followers and leaders, since neighbours that move in the same round
        # would just swap shards.
        quotas = [
            compute_move_quotas(phase_counts, spare_capacity) for phase_counts in counts
        ]
        eligible_phases = [
            phase
            for phase in (1 - round_index % 2, round_index % 2)
            if quotas[phase].any()
        ]
        if not eligible_phases:
            break
        phase = eligible_phases[0]
        moves_df = proposals_df.filter(col("follows") == bool(phase))
        if (quotas[phase] < counts[phase]).any():
            moves_df = _apply_move_quotas(moves_df, quotas[phase], seed)
        joined_df = assignments_df.join(
            moves_df.select("node", "target"), "node", "left"
        )
        assignments_df = materializer(
            joined_df.selectExpr("node", "degree", "coalesce(target, shard) AS shard")
        )
        spare_capacity = (
            spare_capacity + quotas[phase].sum(axis=1) - quotas[phase].sum(axis=0)
        )
    return assignments_df, spare_capacity


def _propose_moves(
    assignments_df: DataFrame, edges_df: DataFrame, seed: int
) -> DataFrame:
    """Return the nodes whose move to a ``target`` shard would reduce the edge cut by ``gain``.

    ``follows`` is true if the node has a higher-degree neighbour in the target shard.
    """
    priority = struct("degree", xxhash64(lit(seed), "node").alias("draw"))
    neighbours_df = assignments_df.select(
        col("node").alias("other"),
        col("shard").alias("target"),
        priority.alias("standing"),
    )
    candidates_df = (
        lookup_join(edges_df, neighbours_df, ["other"], "inner")
        .groupBy("node", "target")
        .agg(count("*").alias("links"), F.max("standing").alias("standing"))
        .groupBy("node")
        .agg(collect_list(struct("links", "standing", "target")).alias("options"))
    )
    best_candidate = array_max("options")
    local_edge_count = expr(
        "aggregate(options, 0L, (n, it) -> if(it.target = shard, it.links, n))"
    )
    return (
        candidates_df.join(assignments_df, "node")
        .select(
            "node",
            "shard",
            best_candidate.target.alias("target"),
            (best_candidate.links - local_edge_count).alias("gain"),
            (best_candidate.standing > priority).alias("follows"),
        )
        .filter("gain > 0")
    )


def _apply_move_quotas(moves_df: DataFrame, quotas: np.ndarray, seed: int) -> DataFrame:
    quota_rows = [(int(i), int(j), int(quotas[i, j])) for i, j in np.argwhere(quotas)]
    quotas_df = literal_table(
        moves_df.sparkSession, quota_rows, "shard int, target int, quota long"
    )
    candidates_df = moves_df.join(
        broadcast(quotas_df), ["shard", "target"]
    ).withColumns(
        {"loss": -col("gain"), "draw": xxhash64(lit(seed), "node"), "one": lit(1)}
    )
    ranked_df = with_exclusive_cumsum(
        candidates_df, "one", ["loss", "draw"], ["shard", "target"], "ahead"
    )
    return ranked_df.filter("ahead < quota")


def _symmetrize_edges(
    links: DataFrame, rows_df: DataFrame, materializer: Materializer
) -> DataFrame:
    """Return distinct ``(node, other)`` edges in both directions between IDs with exactly one row."""
    unique_ids_df = materializer(
        rows_df.groupBy("doc_id").count().filter("count = 1").select("doc_id")
    )
    endpoint_exprs = ["bigint(least(a, b)) AS low", "bigint(greatest(a, b)) AS high"]
    pairs_df = materializer(
        links.filter("a != b").selectExpr(*endpoint_exprs).distinct()
    )
    valid_df = lookup_join(pairs_df, unique_ids_df, {"low": "doc_id"}, "semi")
    valid_df = lookup_join(
        valid_df, unique_ids_df, {"high": "doc_id"}, "semi", key_source=pairs_df
    )
    return valid_df.selectExpr("stack(2, low, high, high, low) AS (node, other)")


def _balanced_shard_sizes(total: int, num_shards: int) -> np.ndarray:
    return total // num_shards + (np.arange(num_shards) < total % num_shards)


def _long_array_literal(values: np.ndarray) -> Column:
    return expr(f"array({', '.join(f'{value}L' for value in values)})")
