"""Connected components of an undirected graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlens.operators.joins import materialize_compact


def connected_components(links: DataFrame) -> DataFrame:
    """(node, component) for every node of ``links`` (columns a, b).

    A component is named by its smallest node. Each step takes the smallest name among a
    node and its neighbours, then the name of that name, so even long chains settle in few
    steps. Labels stay distributed; only the count of changed labels reaches the driver.
    """
    edges = materialize_compact(links.select("a", "b").union(links.select("b", "a"))
                                .where("a <> b").distinct())
    labels = edges.groupBy(F.col("a").alias("node")).agg(
        F.min(F.least("a", "b")).alias("component"))
    labels = materialize_compact(labels)
    while True:
        hops = (edges.join(labels, edges["b"] == labels["node"])
                .groupBy("a").agg(F.min("component").alias("hop")))
        near = (labels.join(hops, labels["node"] == hops["a"])
                .select("node", F.col("component").alias("old"),
                        F.least("component", "hop").alias("name")))
        parents = labels.select(F.col("node").alias("name"), F.col("component").alias("parent"))
        step = materialize_compact(near.join(parents, "name", "left")
                                   .select("node", "old", F.least("name", "parent").alias("component")))
        if step.where("component <> old").isEmpty():
            return step.select("node", "component")
        labels = step.select("node", "component")
