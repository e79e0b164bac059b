"""Snapshot de-duplication, typing, and the versioned store.

Records, titles and article numbers here are made up for the test.
"""

from __future__ import annotations

import os
import tempfile
from datetime import datetime

import pytest
from pyspark.sql import functions as F

from presskeep.functions.text import parse_long
from presskeep.operators import snapshot
from presskeep.operators.store import fetch_article

SNAP = "run_id string, category string, seq bigint, article_no string, movie string, update_time string"


def test_last_copy_values_at_first_position_then_filter(spark):
    rows = [("r", "c", 0, "a", "v1", "1"), ("r", "c", 1, "b", "", "1"), ("r", "c", 2, "a", "", "2"),
            ("r", "c", 2, "a", "", "2")]
    df = spark.createDataFrame(rows, SNAP)
    recs = {r.article_no: r for r in snapshot.load_snapshot(df).collect()}
    assert (recs["a"].seq, recs["a"].update_time, recs["a"].movie) == (0, "2", "")
    assert snapshot.load_snapshot(df, snapshot.has_video()).count() == 0


@pytest.mark.parametrize("text,value", [
    ("42", 42), (" 42 ", 42), ("+7", 7), ("-3", -3), ("007", 7), ("", None), ("12.0", None),
    ("1_000", None), ("x3", None), ("9223372036854775807", 9223372036854775807),
    ("9223372036854775808", None), ("１２", None), (None, None),
])
def test_integer_text(spark, text, value):
    df = spark.createDataFrame([(text,)], "t string")
    assert df.select(parse_long(F.col("t")).alias("v")).first().v == value


def _files(root) -> set[str]:
    return {os.path.join(folder, name) for folder, _, names in os.walk(root) for name in names if name.endswith(".parquet")}
