"""Session set-up and the shared folder jobs write their state to.

Streaming jobs need durable folders for checkpoints, archives, snapshots and
delivered frames. On a cluster these must live on shared storage, so the jobs
take them from ``spark.checkpoint.dir``, the folder the cluster names for
checkpoints. Only a local-mode session without that setting gets a fresh
temporary folder, which is what tests and laptops use.
"""

from __future__ import annotations

import tempfile
import uuid
from datetime import datetime, timezone

from pyspark.sql import SparkSession

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"
ROCKSDB_PROVIDER = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def build_session(app_name: str = "sensorlake", master: str | None = None, **conf: str) -> SparkSession:
    """A session with the settings the jobs are written for.

    UTC session time, adaptive execution with skew-join splitting and
    partition coalescing, streaming state in RocksDB, and no web UI. Extra
    settings are passed as keyword arguments with dots replaced by double
    underscores, or set later.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    defaults = {
        "spark.sql.session.timeZone": "UTC",
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.ui.enabled": "false",
        # Streaming state (latest value per key, window counts) in RocksDB on
        # local disk with changelog checkpoints, not in executor memory.
        "spark.sql.streaming.stateStore.providerClass": ROCKSDB_PROVIDER,
        "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    }
    for key, value in defaults.items():
        builder = builder.config(key, value)
    for key, value in conf.items():
        builder = builder.config(key.replace("__", "."), value)
    return builder.getOrCreate()


def _configured_checkpoint_dir(spark: SparkSession) -> str | None:
    value = spark.conf.get(CHECKPOINT_DIR_KEY, None)
    if value:
        return value
    value = spark.sparkContext.getConf().get(CHECKPOINT_DIR_KEY, None)
    if value:
        return value
    return spark.sparkContext.getCheckpointDir()


def shared_dir(spark: SparkSession) -> str:
    """The shared folder for job state: ``spark.checkpoint.dir``.

    In local mode without that setting, a new temporary folder is made and
    registered as the session's checkpoint folder. Any other master without
    the setting is refused, because executor-local folders would lose state
    when an executor is lost.
    """
    configured = _configured_checkpoint_dir(spark)
    if configured:
        return configured.rstrip("/")
    master = spark.sparkContext.master or ""
    if not master.startswith("local"):
        raise ValueError(
            f"Set {CHECKPOINT_DIR_KEY} to a folder on shared storage; "
            "streaming jobs keep their checkpoints and outputs there."
        )
    folder = tempfile.mkdtemp(prefix="sensorlake-")
    spark.sparkContext.setCheckpointDir(folder)
    return folder


def new_run_dir(spark: SparkSession, job: str) -> str:
    """A folder no earlier run has used, under the shared folder."""
    stamp = datetime.now(timezone.utc).strftime("%Y%m%dT%H%M%S")
    return f"{shared_dir(spark)}/sensorlake-runs/{job}/{stamp}-{uuid.uuid4().hex[:12]}"


def unique_name(prefix: str) -> str:
    """A table or query name no other run in this session uses."""
    return f"{prefix}_{uuid.uuid4().hex[:12]}"
