"""Connected components of a graph with Spark joins.

Each round pulls every node towards the smallest node it can see: first a
node's larger neighbours are linked to its smallest neighbour, then its smaller
neighbours are.  The links shrink to one star per component in a number of
rounds that grows with the logarithm of the longest chain, so long chains need
few rounds.  Every round is written to the shared checkpoint folder: lineage
stays one round deep and a lost executor only costs the current round.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def connected_components(links: DataFrame, left: str, right: str) -> DataFrame:
    """(node, component) for every node named in ``links``, whose rows join ``left`` and ``right``.

    The component is the smallest node reachable.  Rows with a null end are
    ignored; a node linked only to itself is its own component; repeated links
    change nothing; an empty table gives an empty result.
    """
    ends = links.select(F.col(left).alias("node"), F.col(right).alias("other")).dropna()
    nodes = ends.select("node").union(ends.select("other")).distinct().checkpoint()
    edges = ends.where("node != other").distinct().checkpoint()
    before = None
    while (state := _fingerprint(edges)) != before:
        before, edges = state, _pull_smaller(_pull_larger(edges)).distinct().checkpoint()
    return nodes.join(edges.withColumnRenamed("other", "component"), "node", "left").select(
        "node", F.coalesce("component", "node").alias("component")
    )


def _fingerprint(edges: DataFrame) -> tuple:
    return tuple(edges.agg(F.count("*"), F.sum(F.xxhash64("node", "other").cast("decimal(38,0)"))).first())


def _pull_larger(edges: DataFrame) -> DataFrame:
    """Link each node's larger neighbours to the smallest node it sees; every result row points downwards."""
    both = edges.union(edges.select("other", "node"))
    least = both.groupBy("node").agg(F.least(F.min("other"), F.col("node")).alias("least"))
    return (
        both.where("other > node").join(least, "node").select(F.col("other").alias("node"), F.col("least").alias("other"))
    )


def _pull_smaller(edges: DataFrame) -> DataFrame:
    """Link each node and its smaller neighbours to the smallest of them."""
    least = edges.groupBy("node").agg(F.min("other").alias("least"))
    moved = edges.join(least, "node").where("other != least").select(F.col("other").alias("node"), "least")
    return moved.union(least).withColumnRenamed("least", "other")


def min_label_components(edges: DataFrame, node: str, link: str) -> DataFrame:
    """Component label (smallest ``node`` value) of every node in ``edges``.

    ``edges`` holds (node, link) pairs of a bipartite graph: two nodes belong
    together when a chain of shared links joins them.  Returns (node, component).
    """
    first = edges.groupBy(link).agg(F.min(node).alias("first"))
    return connected_components(edges.join(first, link), node, "first").withColumnRenamed("node", node)
