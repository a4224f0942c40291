"""Connected components of a graph given as an edge table."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from bazaar.session import stored_copy


def draw(node: str) -> Column:
    """A repeatable random number of a node, at least 0 and below 1."""
    return F.pmod(F.xxhash64(node), F.lit(1 << 40)) / (1 << 40)


def thinned(edges: DataFrame) -> DataFrame:
    """Fewer edges (a, b) with the same components.

    Each node keeps its edge to the neighbour drawn lowest; that neighbour is linked with the node's other
    lower neighbours instead. Nodes linked with the same few others thus need one edge each.
    """
    a, b = F.struct(draw("a").alias("draw"), F.col("a").alias("node")), F.struct(draw("b").alias("draw"), F.col("b").alias("node"))
    lower = edges.where("a <> b").select(F.greatest(a, b).alias("high"), F.least(a, b).alias("low"))
    first = F.min("low").over(Window.partitionBy("high"))
    return (lower.withColumn("first", first)
            .select(F.col("first.node").alias("a"), F.when(F.col("low") == F.col("first"), F.col("high.node")).otherwise(F.col("low.node")).alias("b"))
            .distinct())


def connected_components(edges: DataFrame) -> DataFrame:
    """``node`` and ``component`` (its smallest node) for every node of ``edges`` (a, b).

    Each round gives a node the smallest label among its neighbours and then that label's own
    label, so chains shorten by half at least; every round's labels are stored.
    """
    fewer = thinned(edges)
    both = stored_copy(fewer.union(fewer.select("b", "a")).distinct(), "edges")
    labels = stored_copy(both.groupBy(F.col("a").alias("node")).agg(F.least(F.col("node"), F.min("b")).alias("component")), "labels")
    while True:
        near = (both.join(labels, F.col("b") == F.col("node")).groupBy(F.col("a").alias("node")).agg(F.min("component").alias("near")))
        lower = labels.join(near, "node").select("node", F.least("component", "near").alias("label"), F.col("component").alias("was"))
        roots = labels.select(F.col("node").alias("label"), F.col("component").alias("root"))
        stepped = stored_copy(lower.join(roots, "label").select("node", F.least("label", "root").alias("component"), "was"), "labels")
        labels = stepped.select("node", "component")
        if stepped.where("component <> was").isEmpty():
            return labels
