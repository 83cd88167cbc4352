"""Connected components of a graph stored as a DataFrame of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidetable.operators.joins import lookup_join
from tidetable.scratch import Materializer


def connected_components(
    input_edges: DataFrame, materialize: Materializer
) -> DataFrame:
    """Return each ``node`` and its ``component``, given edges with columns ``a`` and ``b``.

    A component is identified by its smallest node, which has no output row. In each iteration, a
    node's parent is the minimum of its smaller neighbours. The edge to the parent is redirected to
    the grandparent, and every other edge to the parents of its endpoints. This halves long paths
    and never increases the edge count. Each iteration is checkpointed with ``materialize``, so
    losing an executor only recomputes its partitions for that iteration.
    """
    edges = materialize(_orient_edges(input_edges))
    while True:
        parents = materialize(edges.groupBy("high").agg(F.min("low").alias("parent")))
        grandparents = parents.selectExpr("high AS low", "parent AS next")
        joined = lookup_join(edges, grandparents, ["low"])
        joined = lookup_join(joined, parents, ["high"], key_source=edges)
        if joined.filter("low != parent OR next IS NOT NULL").isEmpty():
            return parents.selectExpr("high AS node", "parent AS component")
        next_edges = joined.selectExpr(
            "if(low = parent, high, parent) AS a", "coalesce(next, low) AS b"
        )
        edges = materialize(_orient_edges(next_edges))


def _orient_edges(edges: DataFrame) -> DataFrame:
    return edges.filter("a != b").selectExpr(
        "greatest(a, b) AS high", "least(a, b) AS low"
    )
