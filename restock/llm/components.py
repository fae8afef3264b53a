"""Groups of things that links connect, found with joins only: no link or group is gathered in one place."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def merge_groups(labels: DataFrame, links: DataFrame) -> DataFrame:
    """``labels`` (node, label) after joining the groups that the links connect."""
    at_a, at_b = [labels.select(F.col("node").alias(x), F.col("label").alias(f"l{x}")) for x in "ab"]
    edges = links.join(at_a, "a").join(at_b, "b").where("la != lb").select("la", "lb").distinct().checkpoint()
    while not edges.isEmpty():
        both = edges.union(edges.select("lb", "la"))
        # Every group takes the smallest label next to it, then that one's own new label.
        hooks = (both.groupBy("la").agg(F.min("lb").alias("to")).select(F.col("la").alias("old"), F.least("la", "to").alias("new")))
        hooks = hooks.checkpoint()
        onward = hooks.select(F.col("old").alias("new"), F.col("new").alias("next"))
        hooks = hooks.join(onward, "new", "left").select("old", F.coalesce("next", "new").alias("new")).checkpoint()
        labels = (labels.join(hooks, F.col("label") == F.col("old"), "left")
                  .select("node", F.coalesce("new", "label").alias("label")).checkpoint())
        for side in ("la", "lb"):
            edges = edges.join(hooks, F.col(side) == F.col("old")).withColumn(side, F.col("new")).select("la", "lb")
        edges = edges.where("la != lb").distinct().checkpoint()
    return labels
