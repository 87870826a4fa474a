"""Connected components of large graphs by repeated contraction."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardlens.llm.storage import stage


def connected_components(edges: DataFrame) -> DataFrame:
    """The smallest node that each node of an undirected graph can reach.

    ``edges`` has the long columns ``a`` and ``b``; the result has one row
    (``node``, ``component``) for each node that occurs in an edge with
    another node.  Null ends, loops and repeated edges are ignored.

    This is union-find over a cluster: each round hooks every node to the
    neighbour (or itself) that comes first in a random order and replaces
    both ends of every edge by what they were hooked to.  Edges inside a
    merged group vanish, so dense groups shrink to a point in a few rounds,
    and no round gathers the neighbours of a node in one place.
    """
    edges = stage(edges.where("a <> b").select("a", "b").distinct(), "edges")
    hooks = []
    while not edges.isEmpty():
        order = lambda name: F.struct(F.xxhash64(name, F.lit(len(hooks))).alias("rank"), F.col(name).alias("node"))
        ends = edges.select("a", "b").union(edges.select("b", "a"))
        hook = stage(ends.groupBy(F.col("a").alias("node"))
                     .agg(F.least(F.min(order("b")), F.min(order("a")))["node"].alias("hook")), "hooks")
        moved = (edges.join(hook.select(F.col("node").alias("a"), F.col("hook").alias("to_a")), "a")
                 .join(hook.select(F.col("node").alias("b"), F.col("hook").alias("to_b")), "b"))
        edges = stage(moved.where("to_a <> to_b")
                      .select(F.least("to_a", "to_b").alias("a"), F.greatest("to_a", "to_b").alias("b")).distinct(), "edges")
        hooks.append(hook)
    if not hooks:
        return edges.select(F.col("a").alias("node"), F.col("b").alias("component"))
    found = hooks[0]
    for hook in hooks[1:]:
        found = (found.join(hook.select(F.col("node").alias("hook"), F.col("hook").alias("next")), "hook", "left")
                 .select("node", F.coalesce("next", "hook").alias("hook")))
    found = stage(found, "groups")
    smallest = found.groupBy("hook").agg(F.min("node").alias("component"))
    return found.join(smallest, "hook").select("node", "component")
