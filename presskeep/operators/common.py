"""Helpers shared by the operators."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def latest_by(df: DataFrame, keys: list[str], order: list[str], keep: list[str]) -> DataFrame:
    """One row per ``keys``: the ``keep`` columns of the row greatest in ``order``.

    Rows are combined before the shuffle, so a key holding many of them is
    reduced there.
    """
    packed = F.struct(*[F.col(c) for c in keep])
    ordering = F.struct(*[F.col(c) for c in order])
    return (df.groupBy(*keys)
            .agg(F.max_by(packed, ordering).alias("_row"))
            .select(*keys, *[F.col("_row")[c].alias(c) for c in keep if c not in keys]))


def known_articles(stored_metadata: DataFrame, stored_content: DataFrame) -> DataFrame:
    """Article numbers present in both store tables: the articles counted as stored."""
    meta = stored_metadata.select("article_no").distinct()
    content = stored_content.select("article_no")
    return meta.join(content, "article_no", "left_semi")


def stage(df: DataFrame, purpose: str) -> DataFrame:
    """Write ``df`` once as Parquet in a new folder under the shared work folder; read it back.

    For an intermediate that several branches of one plan read: it is
    computed once instead of once per branch, later scans prune its columns
    and push filters into it, and its lineage is cut, so a lost executor
    costs a re-read of files rather than a recomputation from raw input.
    """
    from presskeep.session import new_work_dir
    path = new_work_dir(df.sparkSession, purpose)
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
