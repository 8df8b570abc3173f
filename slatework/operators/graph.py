"""Connected components on DataFrames.

``component_labels`` works on an edge list with the alternating-stars method:
every half-step reconnects each node's neighbours to the smallest of them, so
long chains collapse in a number of steps that grows with the logarithm of
their length.  Each half-step is a grouped ``min`` (partially aggregated
before its shuffle) and one equi-join against a written table, which adaptive
execution can split when one node has very many neighbours.  Lineage is cut
with reliable checkpoints in the session's shared folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from slatework.session import ensure_checkpoint_dir


def _smallest_neighbour(pairs: DataFrame) -> DataFrame:
    """(u, low): the smallest neighbour of each node, where smaller than it."""
    return (pairs.groupBy("u").agg(F.min("v").alias("low"))
            .where(F.col("low") < F.col("u")).checkpoint())


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect every larger neighbour of a node to the node's smallest one."""
    both = edges.union(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
    return (both.where(F.col("v") > F.col("u"))
            .join(_smallest_neighbour(both), "u", "left")
            .select(F.col("v").alias("u"), F.coalesce("low", "u").alias("v")))


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect every smaller neighbour of a node, and the node, to the smallest."""
    joined = edges.join(_smallest_neighbour(edges), "u")
    return (joined.select("u", F.col("low").alias("v"))
            .union(joined.where(F.col("v") > F.col("low"))
                   .select(F.col("v").alias("u"), F.col("low").alias("v")))
            .distinct())


def _state(edges: DataFrame) -> tuple:
    """A summary that is equal only for (almost surely) equal edge sets."""
    return tuple(edges.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("u", "v"))).first())


def component_labels(edges: DataFrame, a: str, b: str) -> DataFrame:
    """(node, component) for every node of the edge list ``edges`` (a, b).

    ``component`` is the smallest node reachable.  Self-loops, repeated edges
    and edges with a NULL end are ignored, so a node that only has those is
    not returned.  The loop ends when nothing changes any more.
    """
    ensure_checkpoint_dir(edges.sparkSession)
    edges = (edges.where(F.col(a) != F.col(b))
             .select(F.greatest(a, b).alias("u"), F.least(a, b).alias("v"))
             .distinct().checkpoint())
    before, now = None, _state(edges)
    while now != before and now[0]:
        edges = _small_star(_large_star(edges).distinct().checkpoint()).checkpoint()
        before, now = now, _state(edges)
    return (edges.select(F.col("u").alias("node"), F.col("v").alias("component"))
            .union(edges.select("v", "v").distinct()))


def connected_components(members: DataFrame, node: str, via: str) -> DataFrame:
    """Label every node with the smallest node of its component.

    ``members`` holds (node, via) rows; nodes that share a ``via`` value are
    linked, and rows with a NULL ``via`` only introduce the node.  Returns
    (node, component) with one row per distinct non-NULL node.
    """
    ensure_checkpoint_dir(members.sparkSession)
    known = members.where(F.col(node).isNotNull())
    links = (known.where(F.col(via).isNotNull())
             .select(F.col(node).alias("n"), F.col(via).alias("v")).distinct().checkpoint())
    # One link to the smallest member of each shared value connects its nodes.
    first = links.groupBy("v").agg(F.min("n").alias("first")).checkpoint()
    labels = component_labels(links.join(first, "v"), "n", "first").checkpoint()
    return (known.select(F.col(node).alias("node")).distinct().join(labels, "node", "left")
            .select(F.col("node").alias(node),
                    F.coalesce("component", "node").alias("component")))
