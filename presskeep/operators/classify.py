"""Predict an article's category from its headline and text.

A Spark ML pipeline: words of headline and text, hashed term
frequencies, IDF weights and a multinomial logistic regression fitted by
L-BFGS over distributed gradient sums.  Nothing is sampled, so the same
inputs give the same model and predictions.  Articles whose
number ends in 0 or 1 are held out and predicted; the rest train.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import IDF, HashingTF, IndexToString, RegexTokenizer, StringIndexer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

NUM_FEATURES = 1 << 15
MAX_ITER = 25


def labelled_articles(stored_metadata: DataFrame, stored_content: DataFrame) -> DataFrame:
    """Complete articles with a category: article_no, category_id, doc (headline + text)."""
    meta = stored_metadata.filter(F.col("category_id").isNotNull()).select("article_no", "category_id")
    content = stored_content.select(
        "article_no", F.concat_ws(" ", F.coalesce("headline", F.lit("")), F.coalesce("text", F.lit(""))).alias("doc"))
    return meta.join(content, "article_no")


def is_held_out():
    return F.substring(F.col("article_no"), -1, 1).isin("0", "1")


def category_pipeline() -> Pipeline:
    return Pipeline(stages=[
        StringIndexer(inputCol="category", outputCol="label", stringOrderType="alphabetAsc"),
        RegexTokenizer(inputCol="doc", outputCol="words", pattern=r"(?U)\W+", toLowercase=True),
        HashingTF(inputCol="words", outputCol="tf", numFeatures=NUM_FEATURES),
        IDF(inputCol="tf", outputCol="features"),
        LogisticRegression(featuresCol="features", labelCol="label", maxIter=MAX_ITER, regParam=0.01,
                           family="multinomial"),
    ])


def category_classifier(stored_metadata: DataFrame, stored_content: DataFrame) -> DataFrame:
    """Predicted category_id for each held-out article, from a model trained on the rest."""
    arts = labelled_articles(stored_metadata, stored_content)
    arts = arts.withColumn("category", F.col("category_id").cast("string"))
    train = arts.filter(~is_held_out())
    test = arts.filter(is_held_out()).drop("category")
    model = category_pipeline().fit(train)
    to_category = IndexToString(inputCol="prediction", outputCol="predicted", labels=model.stages[0].labels)
    return to_category.transform(model.transform(test)).select(
        "article_no", F.col("predicted").cast("bigint").alias("predicted_category_id"))
