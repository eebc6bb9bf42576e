"""Connected components of a graph that is too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sentiflow.llm.tables import stored


def connected_components(links: DataFrame) -> DataFrame:
    """(node, component) for all nodes of ``links`` (a, b): the component is its least node.

    Each round gives a node the least label among its neighbours, then follows
    labels to their own labels, so long chains shrink fast.
    """
    both = stored(links.select("a", "b").union(links.select("b", "a")).distinct())
    labels = stored(both.groupBy(F.col("a").alias("node")).agg(F.min(F.least("a", "b")).alias("component")))
    while True:
        near = (both.join(labels, F.col("b") == F.col("node")).groupBy("a").agg(F.min("component").alias("near")))
        lower = labels.join(near, F.col("node") == F.col("a")).select(
            "node", F.col("component").alias("old"), F.least("component", "near").alias("low"))
        further = labels.select(F.col("node").alias("low"), F.col("component").alias("next"))
        moved = stored(lower.join(further, "low").select("node", "old", F.least("low", "next").alias("component")))
        labels = moved.select("node", "component")
        if moved.filter("component < old").isEmpty():
            return labels
