"""Connected components of links between numbered rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketry.llm.staging import stage


def _roots(edges: DataFrame) -> DataFrame:
    """(node, root): each node follows its smallest neighbour, and that one's, until a node without a smaller one."""
    both = edges.union(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
    parent = stage(both.groupBy(F.col("a").alias("node")).agg(F.least(F.min("b"), F.col("a")).alias("root")), "parents")
    while True:
        above = parent.select(F.col("node").alias("root"), F.col("root").alias("higher"))
        jumped = stage(parent.join(above, "root").select("node", F.col("higher").alias("root"),
                                                         (F.col("higher") != F.col("root")).alias("moved")), "parents")
        parent = jumped.select("node", "root")
        if jumped.where("moved").isEmpty():
            return parent


def connected_components(links: DataFrame) -> DataFrame:
    """(node, component) for every node that occurs in ``links`` (a, b); a component is named by its smallest node.

    Each round merges every node into a smaller neighbour's tree and keeps
    only links between different trees, so the number of trees at least halves
    and the links shrink; a node with very many links is combined before the
    shuffle. Links to itself, repeated links and NULL ends do no harm.
    """
    edges = stage(links.select("a", "b").where("a != b").distinct(), "links")
    found = None
    while not edges.isEmpty():
        roots = _roots(edges)
        if found is None:
            found = roots.withColumnRenamed("root", "component")
        else:
            found = stage(found.join(roots, found.component == roots.node, "left").select(
                found.node, F.coalesce("root", "component").alias("component")), "components")
        at_a = roots.select(F.col("node").alias("a"), F.col("root").alias("x"))
        at_b = roots.select(F.col("node").alias("b"), F.col("root").alias("y"))
        edges = stage(edges.join(at_a, "a").join(at_b, "b").where("x != y").select(
            F.col("x").alias("a"), F.col("y").alias("b")).distinct(), "links")
    if found is None:
        return edges.select(F.col("a").alias("node"), F.col("b").alias("component"))
    return found
