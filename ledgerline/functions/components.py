"""Connected components of a graph that is held as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.session import stored


def connected_components(links: DataFrame) -> DataFrame:
    """(node, component) for every node of `links` (a, b); the component is its smallest node.

    Each step gives a node, and the node it points to, the smallest label among its neighbours, then
    follows labels one step further, so that the number of steps grows with the logarithm of the
    longest path. All joins are on nodes and every aggregate is combined before its shuffle, so that
    a node with very many links is no burden for one task.
    """
    both = stored(links.select("a", "b").union(links.select("b", "a")).distinct(), "links")
    labels = stored(both.groupBy(F.col("a").alias("node")).agg(F.least(F.min("b"), F.first("a")).alias("component")),
                    "labels")
    total = None
    while True:
        now = labels.agg(F.sum(F.col("component").cast("decimal(38,0)"))).first()[0]
        if now == total:
            return labels
        total = now
        near = both.join(labels.withColumnRenamed("node", "b").withColumnRenamed("component", "other"), "b").groupBy(
            F.col("a").alias("node")).agg(F.min("other").alias("other"))
        seen = labels.join(near, "node")
        lower = seen.select("node", F.least("component", "other").alias("component")).union(
            seen.select(F.col("component").alias("node"), F.least("component", "other").alias("component"))
        ).groupBy("node").agg(F.min("component").alias("component"))
        lower = stored(lower, "labels")
        onward = lower.select(F.col("node").alias("component"), F.col("component").alias("next"))
        labels = stored(lower.join(onward, "component").select("node", F.col("next").alias("component")), "labels")
