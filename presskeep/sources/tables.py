"""The archive's tables, one Parquet dataset each under a tables folder.

* ``categories``      -- configured categories and their URL templates.
* ``listing_pages``   -- one row per fetched listing page, raw JSON body.
* ``snapshot_items``  -- one row per record of a written discovery snapshot.
* ``article_html``    -- one row per fetch of an article page.
* ``stored_metadata`` -- store table of listing metadata, key ``article_no``.
* ``stored_content``  -- store table of extracted content, key ``article_no``.
* ``asset_ledger``    -- one row per download attempt.
* ``asset_files``     -- listing of the files under the archive roots.
* ``listing_mirror``  -- what the listing endpoint answers, one row per URL.
* ``asset_mirror``    -- what the page, image and video hosts answer, one row per URL.

Jobs over a tables folder crawl and download from its two mirrors; the
operators and :func:`presskeep.plans.archiving.download` use the network.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

ARCHIVE_TABLES = (
    "categories",
    "listing_pages",
    "snapshot_items",
    "article_html",
    "stored_metadata",
    "stored_content",
    "asset_ledger",
    "asset_files",
    "listing_mirror",
    "asset_mirror",
)


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


# Tables whose rows carry raw page text that the jobs parse row by row.
RAW_TEXT_TABLES = ("listing_pages", "article_html")
# Session setting: number of tasks to deal raw page text to before it is
# parsed, for tables held in too few row groups to be read by all cores.
RAW_TASKS = "presskeep.rawTextTasks"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one archive table; column pruning and filters reach the scan."""
    df = spark.read.parquet(table_path(tables_dir, name))
    tasks = spark.conf.get(RAW_TASKS, None) if name in RAW_TEXT_TABLES else None
    return df.repartition(int(tasks)) if tasks else df


class Archive:
    """Lazy access to the tables of one archive folder."""

    def __init__(self, spark: SparkSession, tables_dir: str):
        self.spark = spark
        # Pages repeat keys in JSON objects; the last one counts, in any session.
        spark.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
        self.tables_dir = tables_dir

    def __getattr__(self, name: str) -> DataFrame:
        if name in ARCHIVE_TABLES:
            return read_table(self.spark, self.tables_dir, name)
        raise AttributeError(name)
