"""Connected components of a graph given as edges, by label propagation on Spark."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from accessflow import session


def smallest_reachable(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Give every node (``node``, ``label``) the smallest label of its component.

    Each round, a node takes the smallest label among its neighbours, then the label of
    the node that this label came from, so long chains shrink quickly.  Labels must be
    distinct.  Hot nodes are pre-aggregated by the grouping."""
    both = edges.select(F.col("a").alias("to"), F.col("b").alias("node")).unionByName(
        edges.select(F.col("b").alias("to"), F.col("a").alias("node"))
    )
    labels = nodes.select("node", "label")
    while True:
        near = both.join(labels, "node").groupBy("to").agg(F.min("label").alias("near")).withColumnRenamed("to", "node")
        stepped = labels.join(near, "node", "left").select(
            "node", F.col("label").alias("old"), F.least("label", "near").alias("label")
        )
        stepped = session.materialized(stepped, "component-step")
        if stepped.where("label < old").isEmpty():
            return stepped.select("node", "label")
        # Follow the label to its first holder, which may have moved on already.
        holder = labels.join(stepped.select("node", F.col("label").alias("next")), "node").groupBy("label").agg(F.min("next").alias("next"))
        labels = session.materialized(
            stepped.join(holder, "label", "left").select("node", F.least("label", "next").alias("label")), "component-labels"
        )
