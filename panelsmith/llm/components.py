"""Connected components of a large graph, as joins that Spark spreads out."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelsmith.llm.storage import stored


def components(edges: DataFrame) -> DataFrame:
    """``node, component`` for all nodes of ``edges`` (``a, b``); a component is named by its smallest node.

    Every node takes the smallest label among its neighbours', then that label's
    own label, which halves the way to go in each pass.  Passes end when no label changes.
    """
    both = stored(edges.select("a", "b").union(edges.select("b", "a")).distinct(), "links")
    labels = stored(both.groupBy(F.col("a").alias("node")).agg(F.least(F.min("b"), F.col("node")).alias("component")), "labels")
    while True:
        near = (
            both.join(labels.withColumnRenamed("node", "b"), "b")
            .groupBy(F.col("a").alias("node"))
            .agg(F.min("component").alias("nearest"))
        )
        lower = labels.join(near, "node").select("node", F.col("component").alias("old"), F.least("component", "nearest").alias("component"))
        up = labels.select(F.col("node").alias("component"), F.col("component").alias("above"))
        after = stored(
            lower.join(up, "component").select("node", "old", F.least("component", "above").alias("component")), "labels"
        )
        labels = after.select("node", "component")
        if after.where("old <> component").isEmpty():
            return labels
