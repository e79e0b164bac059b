"""Physical plans keep the properties the jobs rely on at scale."""

from __future__ import annotations

import re

from pyspark.sql import functions as F

from presskeep.plans import jobs
from presskeep.sources.tables import RAW_TASKS, read_table


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_extraction_runs_without_python(spark, sf001):
    plan = _plan(jobs.article_extract(spark, sf001))
    for node in ("EvalPython", "ArrowEvalPython", "MapInPandas", "PythonUDF"):
        assert node not in plan


def test_discovery_reads_raw_listing_pages_at_most_once(spark, sf001):
    plan = _plan(jobs.discover_new_articles(spark, sf001))
    assert plan.count("listing_pages.parquet") <= 1


def test_raw_text_is_dealt_to_tasks_only_when_asked(spark, sf001):
    assert "Exchange" not in _plan(read_table(spark, sf001, "listing_pages"))
    spark.conf.set(RAW_TASKS, "5")
    try:
        pages = read_table(spark, sf001, "listing_pages")
    finally:
        spark.conf.unset(RAW_TASKS)
    assert pages.rdd.getNumPartitions() == 5
    plan = _plan(pages.filter(F.col("page") == 1).select("run_id"))
    assert "EqualTo(page,1)" in plan


def test_top_articles_per_category_limit_before_the_shuffle(spark, sf001):
    df = jobs.latest_articles_per_category(spark, sf001)
    plan = df._jdf.queryExecution().sparkPlan().toString()
    assert "WindowGroupLimit" in plan and "Partial" in plan


def _moved(df) -> str:
    """The output columns of every sort and shuffle of a plan."""
    nodes = re.findall(r"\n\(\d+\) (?:Sort|Exchange)\nInput \[\d+\]: \[(.*?)\]\n", df._jdf.queryExecution().explainString(
        df.sparkSession._jvm.org.apache.spark.sql.execution.ExplainMode.fromString("formatted")))
    assert nodes
    return " ".join(nodes)


def test_page_scan_sorts_and_shuffles_no_html(spark, sf001):
    assert "html#" not in _moved(jobs.html_corpus_scan(spark, sf001))


def test_listing_jobs_sort_and_shuffle_no_page_bodies(spark, sf001):
    assert "body#" not in _moved(jobs.listing_flatten(spark, sf001))
    assert "body#" not in _moved(jobs.duplicate_listing_items(spark, sf001))
