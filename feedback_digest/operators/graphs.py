"""Connected components of a large undirected graph, as DataFrame joins and aggregates.

The method alternates the *large-star* and *small-star* steps of Kiveris, Lattanzi, Mirrokni,
Rastogi and Vassilvitskii, "Connected Components in MapReduce and Beyond" (SoCC 2014). Each step is
one aggregate and one join over the edge list, and the number of rounds grows with the logarithm
of the component size rather than with its diameter. No step ever lists all pairs of a component:
a component of ``n`` nodes is held as at most ``n`` edges.

Every round's edges are checkpointed under the session's checkpoint folder, so the plan of round
``k`` does not carry the lineage of the ``k - 1`` rounds before it and a lost executor only
recomputes one round.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedback_digest import session

# A round count far beyond what the method needs on any real graph (it needs O(log^2 n)); reaching
# it means the input is not what it claims to be, so the job fails rather than returning a guess.
MAX_ROUNDS = 64


def _undirected(edges: DataFrame) -> DataFrame:
    return edges.select("u", "v").union(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))


def _large_star(edges: DataFrame) -> DataFrame:
    """Link every strictly larger neighbour of a node to the smallest node of its neighbourhood."""
    both = _undirected(edges)
    smallest = both.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("m"))
    return (both.filter(F.col("v") > F.col("u")).join(smallest, "u")
            .select(F.col("v").alias("u"), F.col("m").alias("v")).distinct())


def _small_star(edges: DataFrame) -> DataFrame:
    """Link a node and its smaller neighbours to the smallest of them."""
    oriented = edges.select(F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v")) \
        .filter(F.col("u") != F.col("v"))
    smallest = oriented.groupBy("u").agg(F.min("v").alias("m"))
    joined = oriented.join(smallest, "u")
    linked = joined.select(F.col("v").alias("u"), F.col("m").alias("v")) \
        .union(smallest.select("u", F.col("m").alias("v")))
    return linked.filter(F.col("u") != F.col("v")).distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """True when every edge points from a node to the one root of its component."""
    oriented = edges.select(F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v"))
    roots_with_parent = oriented.select(F.col("v").alias("u")).distinct().join(
        oriented.select("u").distinct(), "u", "left_semi")
    if not roots_with_parent.isEmpty():
        return False
    two_parents = oriented.groupBy("u").agg(F.countDistinct("v").alias("n")).filter("n > 1")
    return two_parents.isEmpty()


def connected_components(edges: DataFrame, src: str, dst: str) -> DataFrame:
    """(node, component) for every node of the undirected graph ``edges`` (``src``, ``dst``,
    both bigint and non-NULL); ``component`` is the smallest node of its component."""
    session.checkpoint_root(edges.sparkSession)
    current = edges.select(F.col(src).cast("long").alias("u"),
                           F.col(dst).cast("long").alias("v")).checkpoint()
    nodes = current.select(F.col("u").alias("node")).union(current.select(F.col("v").alias("node"))) \
        .distinct()
    current = current.filter(F.col("u") != F.col("v"))
    for _ in range(MAX_ROUNDS):
        current = _small_star(_large_star(current)).checkpoint()
        if _is_star_forest(current):
            break
    else:
        raise RuntimeError(f"connected components did not converge in {MAX_ROUNDS} rounds")
    parent = current.select(F.greatest("u", "v").alias("node"), F.least("u", "v").alias("root"))
    return nodes.join(parent, "node", "left").select(
        "node", F.coalesce("root", "node").alias("component"))
