"""Connected components of a graph held as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from coachlytics.llm.work import store


def connected_components(links: DataFrame) -> DataFrame:
    """Columns ``node`` and ``component``, the smallest node that it reaches through ``a``-``b``.

    Every round each node takes the smallest label around it, then its
    label's own label, so the rounds grow with the logarithm of the longest
    path. A node with very many links costs one partially aggregated row per
    task.
    """
    both = store(links.select("a", "b").union(links.select("b", "a"))
                 .where(F.col("a") != F.col("b")).distinct(), "links")
    labels = store(both.groupBy(F.col("a").alias("node"))
                   .agg(F.least(F.min("b"), F.first("a")).alias("component")), "components")
    while True:
        around = (both.join(labels.select(F.col("node").alias("b"), "component"), "b")
                  .groupBy("a").agg(F.min("component").alias("near")))
        near = (labels.join(around, F.col("node") == F.col("a"))
                .select("node", F.col("component").alias("old"),
                        F.least("component", "near").alias("component")))
        jump = labels.select(F.col("node").alias("component"), F.col("component").alias("next"))
        moved = store(near.join(jump, "component")
                      .select("node", "old", F.least("component", "next").alias("component")),
                      "components")
        labels = moved.select("node", "component")
        if moved.where("old != component").isEmpty():
            return labels
