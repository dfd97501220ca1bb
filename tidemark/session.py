"""Session settings the loader relies on, and its shared work folder.

Audit times are whole-second UTC wall times without zone, so the session time
zone is pinned to UTC. Scratch state (snapshot layers, streaming progress,
lineage cuts) lives under the folder the cluster names in
``spark.checkpoint.dir``; only a local session without that setting gets a
private temporary folder.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

# Streaming state (per-run status, de-duplicated call ids) is kept for every
# run ever seen, because no call may be dropped for lateness. RocksDB keeps it
# on local disk, checkpointed to the shared folder, instead of on the heap.
ROCKSDB_STATE = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
_DEFAULT_STATE = "org.apache.spark.sql.execution.streaming.state.HDFSBackedStateStoreProvider"

SESSION_CONF = {
    "spark.sql.streaming.stateStore.providerClass": ROCKSDB_STATE,
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
}


def build_session(master: str | None = None, app_name: str = "tidemark", **conf: str) -> SparkSession:
    """Create or reuse a session with the loader's settings (UI off)."""
    builder = (
        SparkSession.builder.appName(app_name)
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
    )
    if master:
        builder = builder.master(master)
    for k, v in {**SESSION_CONF, **conf}.items():
        builder = builder.config(k, v)
    spark = builder.getOrCreate()
    apply_session_conf(spark)
    return spark


def apply_session_conf(spark: SparkSession) -> None:
    """Pin the runtime settings that results depend on (time zone) on an existing session."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")


def prefer_rocksdb_state(spark: SparkSession) -> None:
    """Use RocksDB for streaming state unless the session chose a provider of its own."""
    key = "spark.sql.streaming.stateStore.providerClass"
    if spark.conf.get(key, _DEFAULT_STATE) == _DEFAULT_STATE:
        spark.conf.set(key, ROCKSDB_STATE)


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder; a private temp folder on a local session only."""
    configured = spark.sparkContext.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        return configured.rstrip("/")
    master = spark.sparkContext.master or ""
    if not master.startswith("local"):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder every executor can reach"
        )
    path = tempfile.mkdtemp(prefix="tidemark-")
    spark.sparkContext.setCheckpointDir(path)
    return spark.sparkContext.getCheckpointDir().rstrip("/")


def scratch_dir(spark: SparkSession, purpose: str) -> str:
    """A fresh, unique folder under the shared folder for one job's intermediate state."""
    base = shared_dir(spark)
    return f"{base}/{purpose}-{uuid.uuid4().hex[:12]}"


def local_path(path: str) -> str | None:
    """The local file-system path behind a ``file:`` or plain path, else None."""
    if path.startswith("file:"):
        return path[len("file:"):].replace("///", "/", 1) if path.startswith("file:///") else path[5:]
    if "://" in path:
        return None
    return os.path.abspath(path)
