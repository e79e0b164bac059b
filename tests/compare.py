"""Compare a Spark result with a DuckDB statement over the same tables."""

from __future__ import annotations

import datetime as dt
import json
import math
import os

import duckdb
import numpy as np
import pandas as pd

ARCHIVE_TABLES = ("categories", "listing_pages", "snapshot_items", "article_html", "stored_metadata",
                  "stored_content", "asset_ledger", "asset_files", "listing_mirror", "asset_mirror")


def duck(tables_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in ARCHIVE_TABLES:
        path = os.path.join(tables_dir, f"{name}.parquet")
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(value, column: str):
    if value is None:
        return None
    if isinstance(value, float):
        if math.isnan(value):
            return None
        return round(value, 6)
    if isinstance(value, (np.floating,)):
        return None if np.isnan(value) else round(float(value), 6)
    if isinstance(value, (np.integer,)):
        return int(value)
    if isinstance(value, (np.bool_,)):
        return bool(value)
    if isinstance(value, (list, tuple, np.ndarray)):
        return tuple(_norm(v, column) for v in value)
    if isinstance(value, pd.Timestamp):
        if value.tzinfo is not None:
            value = value.tz_convert("UTC").tz_localize(None)
        return value.isoformat()
    if isinstance(value, dt.datetime):
        if value.tzinfo is not None:
            value = value.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return value.isoformat()
    if isinstance(value, dt.date):
        return value.isoformat()
    if column == "json" and isinstance(value, str):
        return json.dumps(json.loads(value), sort_keys=True, ensure_ascii=False)
    if value is pd.NaT:
        return None
    return value


def rows_of(records: list[dict], columns: list[str]) -> list[tuple]:
    out = [tuple(_norm(r[c], c) for c in columns) for r in records]
    return sorted(out, key=repr)


def spark_rows(df) -> tuple[list[str], list[tuple]]:
    columns = df.columns
    records = [r.asDict(recursive=False) for r in df.collect()]
    return columns, rows_of(records, columns)


def duck_rows(con, sql: str, columns: list[str]) -> list[tuple]:
    rel = con.sql(sql)
    names = rel.columns
    records = [dict(zip(names, row)) for row in rel.fetchall()]
    return rows_of(records, columns)


def diff(spark_side: list[tuple], duck_side: list[tuple], limit: int = 5) -> str:
    from collections import Counter
    a, b = Counter(spark_side), Counter(duck_side)
    only_spark = list((a - b).elements())[:limit]
    only_duck = list((b - a).elements())[:limit]
    return f"spark={len(spark_side)} duck={len(duck_side)}\nonly spark: {only_spark}\nonly duck: {only_duck}"
