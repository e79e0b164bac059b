"""Session construction and the shared work folder."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings every archive job relies on: adaptive execution (runtime
# re-planning, skew-join splitting, partition coalescing), UTC as the
# session zone and no web UI.
DEFAULT_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
    "spark.speculation": "false",
    # Pages repeat keys in JSON objects; the last one counts.
    "spark.sql.variant.allowDuplicateKeys": "true",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    # Stream state (one row per unstored article, say) lives in RocksDB on
    # local disk with a bounded memory cache, not wholly in executor memory.
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
}


def build_session(master: str | None = None, app_name: str = "presskeep",
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Return a session configured for the archive jobs."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("WARN")
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    On a cluster this must be storage every executor reaches, so it is read
    from the session.  Only a local session without the setting gets a fresh
    folder of its own, which is then registered as the checkpoint folder.
    """
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        return configured.rstrip("/")
    current = spark.sparkContext.getCheckpointDir()
    if current:
        return current.rstrip("/")
    master = spark.sparkContext.master or ""
    if not master.startswith("local"):
        raise RuntimeError("spark.checkpoint.dir must name a shared folder on a cluster")
    folder = tempfile.mkdtemp(prefix="presskeep-")
    spark.sparkContext.setCheckpointDir(folder)
    return folder


def new_work_dir(spark: SparkSession, purpose: str) -> str:
    """A new, unique folder under the checkpoint root for one job's outputs."""
    root = checkpoint_root(spark)
    path = f"{root}/presskeep/{purpose}/{uuid.uuid4().hex}"
    if path.startswith("/"):
        os.makedirs(path, exist_ok=True)
    return path
