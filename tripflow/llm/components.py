"""Connected components of a graph whose edges are rows.

Edges are rewired in turns to the smallest neighbour (large-star and
small-star steps) until every edge points at the smallest node of its
component.  A turn is a few joins and minimum aggregates, so no task and no
driver ever holds a component.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripflow.llm.storage import stored


def _star(edges: DataFrame, large: bool) -> DataFrame:
    """One rewiring turn over edges (a, b) with a > b."""
    both = edges.select("a", "b")
    if large:
        both = both.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
    least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("least"))
    rewired = both.join(least, "a")
    if large:
        rewired = rewired.where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b"))
    else:
        rewired = rewired.select(F.col("b").alias("a"), F.col("least").alias("b")).unionByName(
            least.select("a", F.col("least").alias("b"))
        )
    return rewired.where("a > b").distinct()


def _state(edges: DataFrame) -> tuple:
    """Count and order-free digest of the edges, to see that nothing changed."""
    return tuple(edges.agg(F.count("a"), F.bit_xor(F.xxhash64("a", "b"))).first())


def components(edges: DataFrame) -> DataFrame:
    """Rows (node, component) for every node of ``edges`` (a, b).

    ``component`` is the smallest node reachable.  Nodes that are nobody's
    larger end are their own component and are left out; edges with a null
    end or from a node to itself are ignored.
    """
    edges = edges.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    edges = stored(edges.distinct(), "edges")
    before, state = None, _state(edges)
    while state != before:
        edges = stored(_star(_star(edges, large=True), large=False), "edges")
        before, state = state, _state(edges)
    return edges.select(F.col("a").alias("node"), F.col("b").alias("component"))
