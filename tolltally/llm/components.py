"""Connected components of a graph given by its edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tolltally.session import stage


def connected_components(edges: DataFrame) -> DataFrame:
    """``node`` and ``component``, the smallest node it is linked to, of the
    nodes of edges (``a``, ``b``).

    Each round every node takes the smallest label around it, then the label
    of that label, so long chains shrink by half; rounds are written tables.
    """
    both = stage(edges.select("a", "b").union(edges.select("b", "a")).where("a <> b").distinct(), "edges")
    labels = stage(both.groupBy(F.col("a").alias("node")).agg(F.least("node", F.min("b")).alias("component")), "labels")
    while True:
        around = (both.join(labels, both["b"] == labels["node"]).groupBy("a").agg(F.min("component").alias("near")))
        nearer = labels.join(around, labels["node"] == around["a"], "left").select(
            "node", F.col("component").alias("old"), F.least("component", "near").alias("component"))
        up = labels.toDF("above", "top")
        after = stage(nearer.join(up, nearer["component"] == up["above"], "left")
                      .select("node", "old", F.least("component", "top").alias("component")), "labels")
        labels = after.select("node", "component")
        if after.where("component <> old").isEmpty():
            return labels
