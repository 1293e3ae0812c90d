"""Connected components of a graph held as an edge table.

Each pass sends every node to the neighbour (or itself) that comes first in a
pseudo-random order drawn anew for the pass, then rewrites the edges between
the nodes that remain. Connectivity is kept, the graph shrinks by a constant
factor whatever its shape (a long chain included), and no pass depends on the
length of paths. Edges and hops are checkpointed, so plans stay one pass long
and a lost executor recomputes from the shared folder. The joins read plain
exchanges on both sides, which adaptive execution splits when one node has
very many edges.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from audimart.session import cut_lineage


def _order(column: str, turn: int) -> F.Column:
    """A node's place in the pseudo-random order of one pass, with the node itself."""
    return F.struct(F.xxhash64(F.col(column), F.lit(turn)).alias("rank"), F.col(column).alias("node"))


def connected_components(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Label each ``node`` with the smallest node id reachable over ``edges`` (``src``, ``dst``).

    Edges count in both directions; loops, repeats and edges with a null end
    are ignored, and a node without edges is its own label. Returns one row
    per row of ``nodes``: ``node``, ``label``.
    """
    links = cut_lineage(
        edges.select(F.least("src", "dst").alias("src"), F.greatest("src", "dst").alias("dst"))
        .where("src is not null and dst is not null and src < dst")
        .distinct()
    )
    hops: list[DataFrame] = []
    while not links.isEmpty():
        turn = len(hops)
        both = links.select("src", "dst").unionByName(links.select(F.col("dst").alias("src"), F.col("src").alias("dst")))
        best = both.groupBy("src").agg(F.min(_order("dst", turn)).alias("best"))
        hop = cut_lineage(best.select(F.col("src").alias("node"), F.least("best", _order("src", turn))["node"].alias("target")))
        hops.append(hop)
        links = cut_lineage(
            links.join(hop.withColumnsRenamed({"node": "src", "target": "a"}), "src")
            .join(hop.withColumnsRenamed({"node": "dst", "target": "b"}), "dst")
            .where(F.col("a") != F.col("b"))
            .select(F.least("a", "b").alias("src"), F.greatest("a", "b").alias("dst"))
            .distinct()
        )
    if not hops:
        return nodes.select("node", F.col("node").alias("label"))
    # Follow the hops from the last pass back to the first.
    root = hops[-1].withColumnRenamed("target", "root")
    for hop in reversed(hops[:-1]):
        later = root.select(F.col("node").alias("target"), F.col("root").alias("later"))
        root = hop.join(later, "target", "left").select("node", F.coalesce("later", "target").alias("root"))
    root = cut_lineage(root)
    smallest = cut_lineage(root.groupBy("root").agg(F.min("node").alias("label")))
    labels = root.join(smallest, "root").select("node", "label")
    return nodes.join(labels, "node", "left").select("node", F.coalesce("label", "node").alias("label"))
