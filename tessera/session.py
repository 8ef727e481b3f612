"""Spark session construction and the shared work folder."""

from __future__ import annotations

import hashlib
import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings every job relies on: exact decimal arithmetic under ANSI rules, adaptive
# execution (runtime broadcast conversion, partition coalescing, skew-join splitting),
# UTC so that dates derived from timestamps do not depend on the host.
DEFAULT_CONF = {
    "spark.sql.ansi.enabled": "true",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(master: str = "local[*]", app_name: str = "tessera", shuffle_partitions: int | None = None,
                  driver_memory: str = "16g", extra_conf: dict | None = None) -> SparkSession:
    builder = SparkSession.builder.master(master).appName(app_name)
    conf = dict(DEFAULT_CONF)
    if shuffle_partitions or master.startswith("local"):
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions or 8)
    conf["spark.driver.memory"] = driver_memory
    conf.update(extra_conf or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared folder for checkpoints and written tables.

    Uses the folder the session names (``spark.checkpoint.dir`` or an earlier
    ``setCheckpointDir``). Only a local-mode session without one gets a fresh
    private folder; on a cluster the setting is required, because a
    machine-local folder would not survive the loss of an executor.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = sc.getConf().get("spark.checkpoint.dir", None)
    if not configured:
        if not _is_local(spark):
            raise RuntimeError("set spark.checkpoint.dir to a shared folder for this cluster")
        configured = tempfile.mkdtemp(prefix="tessera-ckpt-")
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir() or configured


def store_dir(spark: SparkSession) -> str:
    """Root folder under which jobs write their table snapshots.

    ``spark.tessera.store.dir`` when set, else a ``store`` folder inside the
    checkpoint folder.
    """
    configured = spark.conf.get("spark.tessera.store.dir", None)
    if configured:
        return configured
    return checkpoint_dir(spark).rstrip("/") + "/store"


def new_run_dir(spark: SparkSession, job: str) -> str:
    """A folder no earlier run has used, for one job's outputs."""
    return f"{store_dir(spark)}/{job}-{uuid.uuid4().hex[:12]}"


def feed_dir(spark: SparkSession, job: str, feed: str) -> str:
    """The folder in which a job keeps its progress on one feed, the same in every session.

    Spark gives each session a checkpoint folder of its own, so this one lies beside it, in the
    folder that ``spark.checkpoint.dir`` names.
    """
    root = spark.conf.get("spark.tessera.store.dir", None)
    if not root:
        shared = spark.sparkContext.getConf().get("spark.checkpoint.dir", None)
        root = f"{shared.rstrip('/')}/store" if shared else store_dir(spark)
    return f"{root}/{job}-{hashlib.sha256(feed.encode()).hexdigest()[:16]}"
