"""Connected components of a graph held in a DataFrame."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from procurelens.session import stored


def connected_components(edges: DataFrame) -> DataFrame:
    """``(node, component)`` for every node of ``edges(a, b)``; a component is named by its smallest node.

    Every round gives a node the smallest label among its neighbours, then the
    label of that label, so that long chains shrink by half. Labels are stored
    after every round; only the number of changed labels reaches the driver.
    """
    edges = edges.where("a <> b")
    both = stored(edges.union(edges.select("b", "a")).distinct().toDF("node", "other"), "component-edges")
    labels = stored(both.groupBy("node").agg(F.min("other").alias("least"))
                    .select("node", F.least("node", "least").alias("component")), "component-labels")
    while True:
        near = (both.join(labels.toDF("other", "component"), "other")
                .groupBy("node").agg(F.min("component").alias("near")))
        lower = labels.join(near, "node").select(
            "node", F.col("component").alias("old"), F.least("component", "near").alias("label"))
        jump = labels.toDF("label", "further")
        moved = stored(lower.join(jump, "label").select("node", "old", F.least("label", "further").alias("component")),
                       "component-labels")
        labels = moved.select("node", "component")
        if moved.where("old <> component").isEmpty():
            return labels
