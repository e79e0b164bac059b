"""Connected components of a graph of document ids."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from presskeep.operators.common import stage


def connected_components(edges: DataFrame) -> DataFrame:
    """(id, component) for every id in ``edges`` (a, b): the smallest id it is connected with.

    Each round takes the least label among a node's neighbours, then that
    label's own label, which halves the way along a chain.  Rounds end
    when no label changes; each is written to the shared work folder.
    """
    both = stage(edges.select("a", "b").unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
                 .filter("a != b").distinct(), "graph-edges")
    labels = stage(both.groupBy(F.col("a").alias("id")).agg(F.least(F.col("id"), F.min("b")).alias("component")),
                   "graph-labels")
    while True:
        near = (both.join(labels.withColumnRenamed("id", "b"), "b")
                .groupBy(F.col("a").alias("id")).agg(F.min("component").alias("near")))
        hopped = (labels.withColumnRenamed("component", "before").join(near, "id")
                  .withColumn("hop", F.least("before", "near")))
        jumps = labels.select(F.col("id").alias("hop"), F.col("component").alias("jump"))
        found = stage(hopped.join(jumps, "hop", "left")
                      .select("id", F.least("hop", F.coalesce("jump", "hop")).alias("component"), "before"),
                      "graph-labels")
        labels = found.select("id", "component")
        if found.filter("component != before").isEmpty():
            return labels
