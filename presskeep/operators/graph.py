"""Connected groups of stored articles that share image or video URLs.

The graph is bipartite: articles on one side, assets (URLs) on the other,
one edge per (article, asset).  Labels start as the article number and
each round moves the least label article -> asset -> article with two
grouped minimums, so an asset shared by a third of all articles is
reduced map-side instead of expanding into pairs, then jumps each label to
its label's label.  Rounds repeat until no label changes; each round's
labels are checkpointed to cut lineage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def asset_edges(stored_metadata: DataFrame, stored_content: DataFrame) -> DataFrame:
    """(article_no, asset) for every non-empty image and movie URL of a stored article."""
    images = (stored_content.filter(F.col("image").isNotNull() & (F.col("image") != ""))
              .select("article_no", F.concat(F.lit("image:"), F.col("image")).alias("asset")))
    movies = (stored_metadata.filter(F.col("movie").isNotNull() & (F.col("movie") != ""))
              .select("article_no", F.concat(F.lit("movie:"), F.col("movie")).alias("asset")))
    return images.unionByName(movies).distinct()


def connected_labels(edges: DataFrame) -> DataFrame:
    """(article_no, label): label is the least article number in the article's component.

    Each round moves the least label one hop (article -> asset -> article)
    and then lets every article take its label's own label (pointer
    jumping), which halves the distance along a chain, so rounds grow with
    the logarithm of a component's diameter.  A label is always an article
    of the same component, so taking minimums never merges components.
    """
    edges = edges.checkpoint()
    labels = edges.select("article_no").distinct().withColumn("label", F.col("article_no")).checkpoint()
    while True:
        asset_label = (edges.join(labels, "article_no")
                       .groupBy("asset").agg(F.min("label").alias("label")))
        proposed = (edges.join(asset_label, "asset")
                    .groupBy("article_no").agg(F.min("label").alias("proposed")))
        hopped = (labels.join(proposed, "article_no", "left")
                  .select("article_no", F.least("label", F.coalesce("proposed", "label")).alias("label")))
        their = hopped.select(F.col("article_no").alias("label"), F.col("label").alias("label_of_label"))
        updated = (hopped.join(their, "label", "left")
                   .select("article_no", F.least("label", F.coalesce("label_of_label", "label")).alias("label"))
                   .join(labels.withColumnRenamed("label", "before"), "article_no")
                   .withColumn("changed", F.col("label") < F.col("before"))
                   .drop("before")
                   .checkpoint())
        n_changed = updated.filter("changed").count()
        labels = updated.drop("changed")
        if n_changed == 0:
            return labels


def shared_asset_clusters(stored_metadata: DataFrame, stored_content: DataFrame) -> DataFrame:
    """Articles in groups of two or more linked by shared URLs, with group id and size."""
    labels = connected_labels(asset_edges(stored_metadata, stored_content))
    sizes = labels.groupBy("label").agg(F.count(F.lit(1)).alias("size"))
    return (labels.join(sizes.filter(F.col("size") >= 2), "label")
            .select("article_no", F.col("label").alias("cluster_id"), "size"))
