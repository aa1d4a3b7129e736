"""Connected components of an undirected graph, as joins and groupings."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimwise.llm.stored import stored


def components(edges: DataFrame) -> DataFrame:
    """Label every node of ``edges`` (longs ``a`` and ``b``) with the smallest node that it is connected to.

    Every round, a node takes the smallest label among its neighbours and then
    that label's own label, so labels travel much faster than one edge a round.
    Returns ``node`` and ``label``.
    """
    both = stored(edges.select("a", "b").union(edges.select("b", "a")).distinct(), "edges")
    labels = stored(both.groupBy(F.col("a").alias("node")).agg(F.least("node", F.min("b")).alias("label")), "labels")
    while True:
        seen = both.join(labels, both["b"] == labels["node"]).groupBy("a").agg(F.min("label").alias("near"))
        nearer = labels.join(seen, labels["node"] == seen["a"]).select(
            "node", F.col("label").alias("old"), F.least("label", "near").alias("near"))
        target = labels.select(F.col("node").alias("near"), F.col("label").alias("far"))
        moved = stored(nearer.join(target, "near").select("node", "old", F.least("near", "far").alias("label")), "labels")
        labels = moved.select("node", "label")
        if moved.where("label <> old").isEmpty():
            return labels
