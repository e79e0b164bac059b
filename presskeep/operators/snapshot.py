"""Snapshot records: de-duplicate, filter, type and merge.

A snapshot holds the records one discovery run wrote for one category, in
listing order (``seq``).  An article can appear more than once (a pinned
article, a revised copy at the end); the record of an article is the
values of its last copy kept at the position of its first copy.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from presskeep.functions.text import parse_long, run_time_text

SNAPSHOT_VALUE_COLUMNS = (
    "category", "category_id", "geo_flg", "img_update_time", "img_view_flag", "movie",
    "movie_android", "notable_news_flg", "owned_flg", "player_id", "short_title",
    "thumbnail", "update_time", "extra_json",
)


def metadata_dedup(snapshot_items: DataFrame) -> DataFrame:
    """One record per (run_id, article_no): last copy's values, first and last seq.

    A hash aggregate; exact repeated rows share a seq and collapse into one.
    """
    cols = [c for c in SNAPSHOT_VALUE_COLUMNS if c in snapshot_items.columns]
    last = F.max_by(F.struct(*cols), F.col("seq"))
    return (snapshot_items.groupBy("run_id", "article_no")
            .agg(last.alias("_last"), F.min("seq").alias("first_seq"), F.max("seq").alias("last_seq"))
            .select("run_id", "article_no", "first_seq", "last_seq",
                    *[F.col("_last")[c].alias(c) for c in cols]))


def load_snapshot(snapshot_items: DataFrame, predicate: Column | str | None = None) -> DataFrame:
    """De-duplicated records, then those passing ``predicate`` (default: all).

    The predicate sees only the last copy, so a record whose last copy
    fails is dropped even if an earlier copy passed.
    """
    records = metadata_dedup(snapshot_items).withColumnRenamed("first_seq", "seq").drop("last_seq")
    if predicate is not None:
        records = records.filter(predicate)
    return records


def has_video() -> Column:
    """A record has a video when movie is neither null nor the empty string."""
    return F.col("movie").isNotNull() & (F.col("movie") != "")


def metadata_filter(snapshot_items: DataFrame) -> DataFrame:
    """De-duplicated records whose (last) copy names a video."""
    return load_snapshot(snapshot_items, has_video()).select("run_id", "article_no", "seq", "movie")


def metadata_cast(snapshot_items: DataFrame) -> DataFrame:
    """Every snapshot row with category_id and update_time as integers and a validity flag."""
    cid = parse_long(F.col("category_id"))
    upd = parse_long(F.col("update_time"))
    return snapshot_items.select(
        "run_id", "seq", "article_no", cid.alias("category_id_n"), upd.alias("update_time_n"),
        (cid.isNotNull() & upd.isNotNull()).alias("valid"))


def merged_records(snapshot_items: DataFrame, columns: list[str]) -> DataFrame:
    """``columns`` of one record per article across all runs; a later run replaces an earlier one.

    Runs are ordered by the time text after the first '_' of run_id, then
    run_id.  The pinned article listed by every run is reduced map-side.
    """
    records = load_snapshot(snapshot_items)
    order = F.struct(run_time_text(F.col("run_id")), F.col("run_id"))
    return (records.groupBy("article_no").agg(F.max_by(F.struct(*columns), order).alias("_r"))
            .select("article_no", "_r.*"))


def metadata_merge(snapshot_items: DataFrame) -> DataFrame:
    """All snapshots merged into one record per article (see :func:`merged_records`)."""
    return merged_records(snapshot_items, ["run_id", "category", "update_time", "short_title", "movie"])


def article_revision_history(snapshot_items: DataFrame) -> DataFrame:
    """Per article, each distinct integer update_time seen, its first run and row count."""
    upd = parse_long(F.col("update_time"))
    return (snapshot_items.select("article_no", "run_id", upd.alias("update_time"))
            .filter(F.col("update_time").isNotNull())
            .groupBy("article_no", "update_time")
            .agg(F.min("run_id").alias("first_run_id"), F.count(F.lit(1)).alias("n_rows")))


def latest_run_records(snapshot_items: DataFrame) -> DataFrame:
    """Per (category, article_no): the de-duplicated record of the greatest run_id listing it."""
    records = load_snapshot(snapshot_items)
    last = F.max_by(F.struct("run_id", "seq", "movie", "update_time", "short_title"), F.col("run_id"))
    return (records.groupBy("category", "article_no").agg(last.alias("_r"))
            .select("category", "article_no", "_r.run_id", "_r.seq", "_r.movie", "_r.update_time",
                    "_r.short_title"))
