"""Connected components of a graph given by its edges, by repeated Spark joins."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def component_labels(edges: DataFrame) -> DataFrame:
    """The smallest node that each node of ``edges`` (a long, b long) can reach: (node, label).

    Each turn lets nodes take the smallest label among their neighbours', then
    the label of their label, so long chains shrink by half or more.
    """
    both = edges.select("a", "b").unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b"))).distinct().checkpoint()
    labels = both.groupBy(F.col("a").alias("node")).agg(F.least(F.min("b"), F.first("a")).alias("label")).checkpoint()
    while True:
        near = both.join(labels.withColumnRenamed("node", "b"), "b").groupBy(F.col("a").alias("node")).agg(F.min("label").alias("near"))
        lower = labels.join(near, "node").select("node", F.least("label", "near").alias("new"), "label")
        jump = lower.select(F.col("node").alias("new"), F.col("new").alias("next"))
        new = lower.join(jump, "new", "left").select("node", F.least("new", F.coalesce("next", "new")).alias("label"), F.col("label").alias("old")).checkpoint()
        labels = new.select("node", "label")
        if new.where("label < old").isEmpty():
            return labels
