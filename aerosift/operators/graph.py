"""Connected components of graphs of any size and shape."""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from aerosift.session import Scratch


def connected_components(edges: DataFrame) -> DataFrame:
    """Label every node of an undirected graph with the smallest node id of its component.

    ``edges`` has ``src, dst`` (bigint); the result has ``node, label``.  Edges
    with a null end are ignored, and a node whose only edge is a loop is left out.

    Every node points at its smallest neighbour, if that is smaller than itself;
    the pointers are followed to their ends, and each tree becomes one node of
    the next, smaller graph.  A node that keeps its place has a neighbour that
    moved, so every pass at least halves the graph: the number of passes is the
    logarithm of its size whatever its shape or numbering.  Each step is an
    equi-join or a pre-aggregated grouping, stored in the shared work folder.
    """
    scratch = Scratch(edges.sparkSession, "components")
    links = scratch.store(_simple(edges.select(F.col("src").cast("bigint"), F.col("dst").cast("bigint"))))
    labels = edges.sparkSession.createDataFrame([], "node bigint, label bigint")
    first = True
    while links.count():
        roots = _follow(
            links.unionByName(links.select(F.col("dst").alias("src"), F.col("src").alias("dst")))
            .groupBy(F.col("src").alias("node")).agg(F.min(F.least("src", "dst")).alias("label")), scratch)
        labels = roots if first else scratch.store(labels.join(
            roots.select(F.col("node").alias("label"), F.col("label").alias("root")), "label", "left"
        ).select("node", F.coalesce("root", "label").alias("label")))
        first = False
        for end in ("src", "dst"):
            links = links.join(roots.withColumnRenamed("node", end), end).drop(end).withColumnRenamed("label", end)
        links = scratch.store(_simple(links))
        scratch.keep_only(labels, links)
    scratch.keep_only(labels)
    return labels


def _simple(edges: DataFrame) -> DataFrame:
    """Each edge between different nodes once, smaller end first."""
    return edges.where("src <> dst").select(
        F.least("src", "dst").alias("src"), F.greatest("src", "dst").alias("dst")).distinct()


def _follow(pointers: DataFrame, scratch: Scratch) -> DataFrame:
    """Replace each node's pointer by the end of its chain, halving chains at every step."""
    pointers = scratch.store(pointers)
    while True:
        moved = Observation()
        further = pointers.select(F.col("node").alias("label"), F.col("label").alias("next"))
        jumped = scratch.store(pointers.join(further, "label").observe(moved, F.count_if(F.col("next") != F.col("label")).alias("n"))
                               .select("node", F.col("next").alias("label")))
        scratch.drop(pointers)
        if not moved.get.get("n", 0):
            return jumped
        pointers = jumped
