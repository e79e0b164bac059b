"""presskeep: a Spark-native news archive.

The library turns the work of an incremental news archiver into DataFrame
jobs: parse paginated category listings, find the articles that are not
stored yet, plan and run resumable downloads of their pages, images and
videos, extract headline, dates, image and text from the JSON-LD of each
page, and upsert the results into two store tables keyed by article number.

Layout:

* ``sources``    -- reading the archive tables and the store.
* ``functions``  -- column expressions shared by the operators.
* ``operators``  -- DataFrame -> DataFrame building blocks.
* ``plans``      -- whole jobs taking ``(spark, tables_dir)``.
* ``streaming``  -- the same jobs fed by Structured Streaming.
"""

__version__ = "0.1.0"
