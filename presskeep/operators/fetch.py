"""Fetching planned files and listing pages, politely paced per remote host.

The rows of a plan are partitioned by host, so one task serves a host and
pauses between its requests; hosts that share a task take turns, and others
download in parallel.  A file is copied in chunks to a hidden temporary name
in its destination folder and renamed into place when complete, so a lost or
retried task leaves no partial file at a destination.  A destination that
holds bytes is skipped, so a restarted run does not fetch it twice.  Every
attempt yields one ledger row; a failure stops no other row and leaves no
file.

The destination root is a path or a URI of any file system that pyarrow
knows (file, hdfs, s3, gs) and that all executors reach.  A *mirror*, a
table of answers (url, http_status, body), can stand in for the remote
hosts; a URL without a row there is one that nobody serves.  Every task then
asks a stand-in of its own, with a pause between two requests to a host, so
the rows of one host are spread over all tasks.
"""

from __future__ import annotations

import hashlib
import io
import time
import urllib.error
import urllib.request
import uuid
from collections.abc import Callable, Iterator
from datetime import datetime, timezone
from typing import BinaryIO

import pandas as pd
from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from presskeep.functions.text import url_host

LEDGER_SCHEMA = (
    "attempt_id bigint, run_id string, kind string, category string, article_no string, url string, dst_path string, "
    "status string, n_bytes bigint, sha256 string, error string, attempted_at timestamp"
)
LEDGER_COLUMNS = [column.split()[0] for column in LEDGER_SCHEMA.split(", ")]

# A transport answers a URL with (HTTP status, stream of the body), error pages included.
Transport = Callable[[str], tuple[int, BinaryIO]]

PAGE_FETCH_SCHEMA = (
    "run_id string, category string, page int, url string, fetched_at timestamp, http_status int, "
    "body string, error string"
)
PAGE_FETCH_COLUMNS = [column.split()[0] for column in PAGE_FETCH_SCHEMA.split(", ")]

CHUNK_BYTES = 1 << 20

# Characters of page text handed on at a time, the last page aside.
PAGE_BATCH_CHARS = 4 << 20
PAGE_BATCH_ROWS = 1000

# What an attempt's error says of a URL that a mirror does not hold.
UNKNOWN_URL = "no such URL"


def http_transport(timeout_seconds: float = 30.0, proxy: str | None = None) -> Transport:
    """GET a URL; an HTTP error page is an answer like any other."""
    def get(url: str) -> tuple[int, BinaryIO]:
        handlers = [urllib.request.ProxyHandler({"http": proxy, "https": proxy})] if proxy else []
        try:
            answer = urllib.request.build_opener(*handlers).open(url, timeout=timeout_seconds)
        except urllib.error.HTTPError as error_page:
            answer = error_page
        return answer.status, answer
    return get


def _requests(plan: DataFrame, mirror: DataFrame | None, n_tasks: int | None, target: str) -> DataFrame:
    """Plan rows dealt to tasks by host or, if there is a mirror, by ``target`` with the mirror's answer beside each row."""
    spark = plan.sparkSession
    n = n_tasks or spark.sparkContext.defaultParallelism
    if mirror is not None:
        answers = mirror.select("url", F.col("http_status").alias("_status"), F.col("body").cast("binary").alias("_body"))
        plan = plan.join(answers, "url", "left").withColumn("_status", F.coalesce("_status", F.lit(0)))
        n = n_tasks or max(n, int(spark.conf.get("spark.sql.shuffle.partitions")))
    # Rows in hash order mix the hosts of a task, so that one's pause is another's turn.
    return (plan.withColumn("_host", F.coalesce(url_host(F.col("url")), F.lit("")))
            .repartition(n, "_host" if mirror is None else target).withColumn("_turn", F.xxhash64("url"))
            .sortWithinPartitions("_turn"))


class _Hosts:
    """Asks for the URLs of one task's rows, pausing between two requests to a host."""

    def __init__(self, transport: Transport, pause_seconds: float):
        self.transport = transport
        self.pause_seconds = pause_seconds
        self.last_request: dict[str, float] = {}

    def ask(self, row: dict) -> tuple[int, BinaryIO]:
        host = row["_host"]
        wait = self.last_request.get(host, float("-inf")) + self.pause_seconds - time.monotonic()
        if wait > 0:
            time.sleep(wait)
        try:
            if "_status" not in row:
                return self.transport(row["url"])
            if not row["_status"]:
                raise OSError(UNKNOWN_URL)
            return row["_status"], io.BytesIO(row["_body"] or b"")
        finally:
            self.last_request[host] = time.monotonic()


def _rows(batch: pd.DataFrame) -> Iterator[dict]:
    for values in batch.itertuples(index=False, name=None):
        yield dict(zip(batch.columns, values))


def _page_batches(pages: Iterator[dict], text: str) -> Iterator[pd.DataFrame]:
    """Pages in batches bounded by the length of their ``text``: many short ones, or one long one, at a time."""
    batch, n_chars = [], 0
    for page in pages:
        batch.append(page)
        n_chars += len(page[text] or "")
        if n_chars >= PAGE_BATCH_CHARS or len(batch) >= PAGE_BATCH_ROWS:
            yield pd.DataFrame(batch)
            batch, n_chars = [], 0
    if batch:
        yield pd.DataFrame(batch)


def _save(files: fs.FileSystem, target: str, body: BinaryIO) -> tuple[int, str]:
    """Copy a body to its place in chunks; return its length and SHA-256 digest."""
    folder, _, name = target.rpartition("/")
    files.create_dir(folder, recursive=True)
    part = f"{folder}/.{uuid.uuid4().hex}.part"
    n_bytes, digest = 0, hashlib.sha256()
    try:
        with files.open_output_stream(part) as out:
            while chunk := body.read(CHUNK_BYTES):
                out.write(chunk)
                digest.update(chunk)
                n_bytes += len(chunk)
        files.move(part, target)
    except BaseException:
        if files.get_file_info(part).type == fs.FileType.File:
            files.delete_file(part)
        raise
    return n_bytes, digest.hexdigest()


def fetch_partition(batches: Iterator[pd.DataFrame], root: str, run_id: str, hosts: _Hosts) -> Iterator[pd.DataFrame]:
    """Download the rows of one task; yield their ledger rows."""
    files, base = fs.FileSystem.from_uri(root)
    for batch in batches:
        attempts = []
        for row in _rows(batch):
            target = f"{base}/{row['dst_path']}"
            outcome = {"status": "failed", "n_bytes": None, "sha256": None, "error": None}
            try:
                there = files.get_file_info(target)
                if there.type == fs.FileType.File and there.size:
                    with files.open_input_stream(target) as saved:
                        digest = hashlib.sha256()
                        while chunk := saved.read(CHUNK_BYTES):
                            digest.update(chunk)
                    outcome |= {"status": "exists", "n_bytes": there.size, "sha256": digest.hexdigest()}
                else:
                    status, body = hosts.ask(row)
                    with body:
                        if status != 200:
                            raise OSError(f"HTTP {status}")
                        n_bytes, digest = _save(files, target, body)
                    outcome |= {"status": "done", "n_bytes": n_bytes, "sha256": digest}
            except Exception as err:
                outcome["error"] = f"{type(err).__name__}: {err}"
            attempts.append(row | outcome | {"attempt_id": uuid.uuid4().int >> 65, "run_id": run_id,
                                             "attempted_at": datetime.now(timezone.utc).replace(tzinfo=None)})
        yield pd.DataFrame(attempts, columns=LEDGER_COLUMNS).astype({"n_bytes": "Int64"})


def fetch_assets(plan: DataFrame, root: str, run_id: str, pause_seconds: float = 5.0, transport: Transport | None = None,
                 mirror: DataFrame | None = None, n_tasks: int | None = None) -> DataFrame:
    """Ledger rows of downloading every plan row (kind, category, article_no, url, dst_path).

    The result is lazy: write it once (see :func:`record_attempts`) so the
    downloads run once.
    """
    hosts = _Hosts(transport or http_transport(), pause_seconds)
    rows = _requests(plan.select("kind", "category", "article_no", "url", "dst_path"), mirror, n_tasks, "dst_path")
    return rows.mapInPandas(lambda batches: fetch_partition(batches, root, run_id, hosts), LEDGER_SCHEMA)


def record_attempts(ledger_rows: DataFrame, ledger_path: str) -> DataFrame:
    """Append attempt rows to the ledger table exactly once and return them, read back."""
    batch_path = f"{ledger_path}/batch={uuid.uuid4().hex}"
    ledger_rows.write.mode("overwrite").parquet(batch_path)
    return ledger_rows.sparkSession.read.parquet(batch_path)


def fetch_rows_of(plan: DataFrame) -> DataFrame:
    """Plan rows to download: action 'fetch' when the plan has actions, else rows with a URL."""
    if "action" in plan.columns:
        plan = plan.filter(F.col("action") == "fetch")
    return plan.filter(F.col("url").isNotNull())


def saved_pages(attempts: DataFrame, root: str) -> DataFrame:
    """The page files that ``attempts`` left under ``root``, in the article_html layout.

    Tasks open the files named by the ledger rows, so no folder is listed.
    An empty file is a page without HTML.
    """
    def saved(batches: Iterator[pd.DataFrame]) -> Iterator[dict]:
        files, base = fs.FileSystem.from_uri(root)
        for batch in batches:
            for row in _rows(batch):
                with files.open_input_stream(f"{base}/{row.pop('dst_path')}") as page:
                    html = page.read().decode("utf-8", errors="replace")
                yield row | {"http_status": 200, "html": html or None}

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        return _page_batches(saved(batches), "html")

    pages = attempts.filter((F.col("kind") == "html") & F.col("status").isin("done", "exists"))
    return pages.select("category", "article_no", F.col("attempt_id").alias("fetch_id"), "url",
                        F.col("attempted_at").alias("fetched_at"), "dst_path").mapInPandas(
        read, "category string, article_no string, fetch_id bigint, url string, fetched_at timestamp, "
              "http_status int, html string")


def _answers(batches: Iterator[pd.DataFrame], hosts: _Hosts, ends: Callable[[str], bool] | None) -> Iterator[dict]:
    last_turn: dict[str, int] = {}
    for batch in batches:
        for row in _rows(batch):
            if ends and row["_turn"] > last_turn.get(row["run_id"], row["_turn"]):
                continue
            status, text, error = None, None, None
            try:
                status, body = hosts.ask(row)
                with body:
                    text = body.read().decode("utf-8", errors="replace") or None
            except Exception as err:
                error = f"{type(err).__name__}: {err}"
            yield {c: row.get(c) for c in PAGE_FETCH_COLUMNS} | {
                "fetched_at": datetime.now(timezone.utc).replace(tzinfo=None), "http_status": status, "body": text, "error": error}
            if ends and text and ends(text):
                last_turn[row["run_id"]] = row["_turn"]


def fetch_page_partition(batches: Iterator[pd.DataFrame], hosts: _Hosts,
                         ends: Callable[[str], bool] | None = None) -> Iterator[pd.DataFrame]:
    """GET the pages of one task; with ``ends``, none of a run's later turns after a page that ends it."""
    for pages in _page_batches(_answers(batches, hosts, ends), "body"):
        yield pages.astype({"http_status": "Int32"})


def fetch_pages(requests: DataFrame, pause_seconds: float = 5.0, transport: Transport | None = None,
                mirror: DataFrame | None = None, n_tasks: int | None = None) -> DataFrame:
    """One row per request (run_id, category, page, url) with fetched_at, http_status, body and error.

    The result is lazy: write it once so each page is fetched once.
    """
    hosts = _Hosts(transport or http_transport(), pause_seconds)
    rows = _requests(requests.select("run_id", "category", "page", "url"), mirror, n_tasks, "url")
    return rows.mapInPandas(lambda batches: fetch_page_partition(batches, hosts), PAGE_FETCH_SCHEMA)


def fetch_page_waves(requests: DataFrame, wave: int, ends: Callable[[str], bool], pause_seconds: float = 5.0,
                     transport: Transport | None = None, mirror: DataFrame | None = None) -> DataFrame:
    """Like :func:`fetch_pages`, but each run's pages in order, and none after the wave with a page that ``ends`` the run.

    Wave k holds the pages (k-1)*wave+1 .. k*wave.
    """
    hosts = _Hosts(transport or http_transport(), pause_seconds)
    rows = _requests(requests.select("run_id", "category", "page", "url"), mirror, None, "run_id")
    turn = F.floor((F.col("page") - 1) / F.lit(wave))
    return (rows.withColumn("_turn", turn).sortWithinPartitions("_turn", "page", "run_id")
            .mapInPandas(lambda batches: fetch_page_partition(batches, hosts, ends), PAGE_FETCH_SCHEMA))
