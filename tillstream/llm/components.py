"""Distributed connected components over an edge DataFrame."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillstream.operators.joins import LookupTable
from tillstream.workspace import checkpointed


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each `node` of a two-column edge list to its `root`, the smallest node in its component.

    Roots themselves are omitted. Every edge is directed from its larger node to its smaller one. In
    each iteration a node keeps the edge to its smallest neighbour and reattaches the others to that
    neighbour, and all edges advance one step towards the root (pointer jumping). The edge count
    never grows, path lengths halve, and the join salts any root that is a skewed key.
    """
    node = F.col("node")
    root = F.col("root")
    parent = F.col("lowest")
    endpoints = edges.columns
    edges = edges.select(
        F.greatest(*endpoints).alias("node"), F.least(*endpoints).alias("root")
    )
    edges = checkpointed(edges.filter(node != root))
    while True:
        parents = checkpointed(edges.groupBy("node").agg(F.min("root").alias("lowest")))
        root_parents = LookupTable(parents.toDF("root", "onward"), "root")
        node_parents = LookupTable(parents, "node", is_small=root_parents.is_small)
        source = F.when(root == parent, node).otherwise(parent)
        target = F.coalesce("onward", root)
        edges = checkpointed(
            root_parents.join(node_parents.join(edges), "left")
            .filter(source != target)
            .groupBy(
                F.greatest(source, target).alias("high"),
                F.least(source, target).alias("low"),
            )
            .agg(F.bool_or((source != node) | (target != root)))
            .toDF("node", "root", "moved")
        )
        if edges.filter("moved").isEmpty():
            return edges.drop("moved")
