"""Traverse many chains of links at once, such as the next-page links of paginated listings."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, row_number

from tidetable.operators.joins import lookup_join
from tidetable.scratch import materialize

# Groups with at most this many links are traversed within a single task.
MAX_ARRAY_WALK_LINKS = 100_000


def follow_links(
    links: DataFrame, by: Sequence[str], max_array_links: int = MAX_ARRAY_WALK_LINKS
) -> DataFrame:
    """Return ``(*by, node, hop)`` for each node reachable from its group's start node (hop 1).

    ``links`` has one row ``(*by, node, next, is_start)`` per node, and at most one start node per
    group. A chain ends when ``next`` is null, is not a node in the group or was already visited.

    Small groups are traversed within a single task, after one shuffle. Larger groups are never
    collected into one task: they are resolved with O(log n) joins, where n is the chain length.
    """
    large_groups = (
        links.groupBy(*by).count().filter(col("count") > max_array_links).select(*by)
    )
    if large_groups.isEmpty():
        return _traverse_in_array(links, by)
    large_groups = materialize(large_groups)
    small_group_hops = _traverse_in_array(
        lookup_join(links, large_groups, by, "anti"), by
    )
    return small_group_hops.unionByName(
        _traverse_by_pointer_doubling(lookup_join(links, large_groups, by, "semi"), by)
    )


def _traverse_in_array(links: DataFrame, by: Sequence[str]) -> DataFrame:
    """Traverse each group's chain within one array. Nodes are numbered from 1; 0 means no node.

    ``jump[n]`` is the node ``size(path)`` links after node n. Applying it to ``path`` doubles the
    path length, and applying it to itself doubles the jump distance. The path is then deduplicated.
    """
    group_window = Window.partitionBy(*by).orderBy("node")
    numbered_links = links.withColumn("number", row_number().over(group_window))
    # Emit each link under both endpoints, so it shares a window partition with its target node.
    endpoints = numbered_links.selectExpr(
        "*", "stack(2, node, true, next, false) AS (name, is_own)"
    )
    target_number = expr("max(if(is_own, number, 0))").over(
        Window.partitionBy(*by, "name")
    )
    resolved_links = endpoints.withColumn("target", target_number).filter("NOT is_own")
    path_sql = """aggregate(
        sequence(0, int(log2(size(nodes)))),
        named_struct('path', array(start), 'jump', concat(array(0), nodes.target)),
        (known, unused) -> named_struct(
            'path', concat(known.path, transform(known.path, at -> known.jump[at])),
            'jump', transform(known.jump, at -> known.jump[at])),
        known -> transform(array_remove(array_distinct(known.path), 0), at -> nodes[at - 1].node)
    )"""
    return (
        resolved_links.groupBy(*by)
        .agg(
            expr("sort_array(collect_list(struct(number, node, target))) AS nodes"),
            expr("max(if(is_start, number, 0)) AS start"),
        )
        .selectExpr(*by, f"posexplode({path_sql}) AS (place, node)")
        .selectExpr(*by, "node", "place + 1L AS hop")
    )


def _traverse_by_pointer_doubling(links: DataFrame, by: Sequence[str]) -> DataFrame:
    """Traverse chains by alternately extending the visited prefix and doubling the jump distance.

    Loop invariant: ``visited`` holds the first ``stride`` nodes of each chain, and ``jumps`` maps
    each node to the one ``stride`` links ahead.
    """
    node_keys = [*by, "node"]
    jumps = materialize(links.filter("next IS NOT NULL").select(*node_keys, "next"))
    visited = materialize(links.filter("is_start").selectExpr(*node_keys, "1L AS hop"))
    stride = 1
    while True:
        next_nodes = visited.join(jumps, node_keys).select(
            *by, "next", col("hop") + stride
        )
        visited = materialize(
            visited.union(next_nodes).groupBy(*node_keys).agg(F.min("hop").alias("hop"))
        )
        stride *= 2
        active_groups = visited.filter(col("hop") == stride).select(*by)
        if active_groups.isEmpty():
            # A broken chain ends in a dangling link, so drop targets that are not nodes.
            return visited.join(links, node_keys, "semi")
        first_jump = lookup_join(jumps, active_groups, by, "semi").withColumnRenamed(
            "next", "via"
        )
        second_jump = jumps.withColumnRenamed("node", "via")
        jumps = materialize(
            lookup_join(first_jump, second_jump, [*by, "via"], "inner").drop("via")
        )
