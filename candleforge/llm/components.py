"""Connected components of a link table, by alternating star contraction."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from candleforge.llm.tables import stored


def connected_components(links: DataFrame) -> DataFrame:
    """(node, component) for every node of ``links`` (a, b) that isn't its component's smallest node.

    Each round hooks the larger neighbours of a node, then the smaller ones, to the smallest node around it, until
    all nodes hang on their component's smallest node. Only minima are gathered per node, so a hub with millions of
    links stays a row at a time. Links with a null end, and of a node to itself, say nothing and are left out.
    """
    tree = links.select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("parent"))
    tree = stored(tree.where("a != b").distinct(), "links")
    before = None
    while (state := _state(tree)) != before:
        before = state
        both = tree.union(tree.select("parent", "node"))
        least = both.groupBy("node").agg(F.least("node", F.min("parent")).alias("low"))
        large = both.join(least, "node").where("parent > node").select(F.col("parent").alias("node"), F.col("low").alias("parent"))
        large = large.distinct()
        low = large.groupBy("node").agg(F.min("parent").alias("low"))
        down = large.join(low, "node").where("parent != low").select(F.col("parent").alias("node"), "low")
        tree = stored(down.union(low).distinct().toDF("node", "parent"), "links")
    return tree.withColumnRenamed("parent", "component")


def _state(tree: DataFrame) -> tuple:
    row = tree.agg(F.count("*"), F.sum(F.xxhash64("node", "parent").cast("decimal(38,0)"))).first()
    return tuple(row)
