"""Spark session settings and the shared work location.

Jobs that write (a new ledger, an open month's readings, a quarantine table)
write under the folder named by ``spark.checkpoint.dir``, which on a cluster is a
shared, fault-tolerant file system. The same folder receives ``checkpoint()``
data that cuts long lineages.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings the jobs are written for: adaptive execution re-plans joins and
# partition counts from runtime sizes, and splits skewed join partitions.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    "spark.sql.parquet.filterPushdown": "true",
    "spark.ui.enabled": "false",
    # Keeps the state of streams on disk instead of in executor memory.
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
}


def build_session(master: str | None = None, app_name: str = "wattbook",
                  extra_conf: dict[str, str] | None = None) -> SparkSession:
    """Create or reuse a session with the recommended settings."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**RECOMMENDED_CONF, **(extra_conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The session's checkpoint folder.

    Read from the session. Only a local-mode session without one gets a fresh
    folder of its own, since there the local disk is the whole cluster.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir()
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a shared folder before "
            "running jobs that write or checkpoint"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="wattbook-ckpt-"))
    return sc.getCheckpointDir()


def new_work_path(spark: SparkSession, label: str) -> str:
    """A fresh, unused location under the checkpoint folder."""
    root = checkpoint_root(spark).rstrip("/")
    return f"{root}/wattbook/{label}-{uuid.uuid4().hex[:12]}"
