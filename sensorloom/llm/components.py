"""Connected components of a graph whose edges are a table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sensorloom.llm.corpus import stage


def follow_links(parents: DataFrame) -> DataFrame:
    """Follow (node, parent) links, which always lead to smaller nodes, to their ends."""
    while True:
        above = parents.select(F.col("node").alias("parent"), F.col("parent").alias("above"))
        jumped = stage(parents.join(above, "parent", "left")
                       .select("node", F.coalesce("above", "parent").alias("parent"),
                               F.col("above").isNotNull().alias("moved")), "components")
        parents = jumped.select("node", "parent")
        if jumped.where("moved").isEmpty():
            return parents


def components(edges: DataFrame) -> DataFrame:
    """(node, component) for every node of the ``a``-``b`` edges; a component is named by its smallest node.

    Each round points every node at its smallest neighbour, follows the links
    to their ends and contracts what they join, until no edge is left.  Nulls
    and edges from a node to itself are ignored.
    """
    labels = None
    while True:
        ordered = (edges.where("a <> b").select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("parent")))
        parents = stage(ordered.groupBy("node").agg(F.min("parent").alias("parent")), "components")
        if parents.isEmpty():
            break
        roots = follow_links(parents)
        if labels is None:
            labels = roots
        else:
            up = roots.select(F.col("node").alias("parent"), F.col("parent").alias("root"))
            labels = (labels.join(up, "parent", "left").select("node", F.coalesce("root", "parent").alias("parent"))
                      .unionByName(roots).groupBy("node").agg(F.min("parent").alias("parent")))
            labels = stage(labels, "components")
        up = roots.withColumnRenamed("parent", "root")
        for side in ("a", "b"):
            edges = (edges.join(up.withColumnRenamed("node", side), side, "left")
                     .withColumn(side, F.coalesce("root", side)).drop("root"))
        edges = stage(edges.where("a <> b").select("a", "b").distinct(), "components")
    if labels is None:
        labels = ordered.select("node", "parent")
    tops = labels.select(F.col("parent").alias("node"), "parent").distinct()
    return labels.unionByName(tops).distinct().withColumnRenamed("parent", "component")
