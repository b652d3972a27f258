"""Spark session settings and the shared folder jobs write to.

Jobs write outputs, streaming checkpoints and lineage cuts under the shared
folder the cluster names in ``spark.checkpoint.dir``. Only a local-mode
session without that setting gets a fresh temporary folder of its own.
"""

from __future__ import annotations

import hashlib
import tempfile

from pyspark.sql import SparkSession

# Settings that matter at scale: adaptive execution re-plans joins at run time
# (size-checked broadcasts, skewed-partition splits, partition coalescing).
SCALE_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Split a skewed join partition even when that costs an extra shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.adaptive.localShuffleReader.enabled": "true",
    # Broadcast a join side whose measured shuffle output is at most 64 MB;
    # larger sides keep the shuffle join.
    "spark.sql.adaptive.autoBroadcastJoinThreshold": "64MB",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    # Large keyed state: RocksDB, checkpointing only the changes of each batch.
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
}


def build_session(
    app_name: str = "basketcast",
    master: str | None = None,
    shuffle_partitions: int | None = None,
    conf: dict | None = None,
) -> SparkSession:
    """A session with the package's settings; ``conf`` overrides them."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    settings = dict(SCALE_CONF)
    if shuffle_partitions:
        settings["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    settings.update(conf or {})
    for k, v in settings.items():
        builder = builder.config(k, v)
    return builder.getOrCreate()


def shared_dir(spark: SparkSession) -> str:
    """The shared folder of this session: ``spark.checkpoint.dir``.

    On a cluster the setting is required. A local-mode session without it
    gets a new temporary folder, which also becomes its checkpoint folder.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    configured = sc.getConf().get("spark.checkpoint.dir", None) or spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir().rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by all executors")
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="basketcast-"))
    return sc.getCheckpointDir().rstrip("/")


# Version of the on-disk layout of job outputs, streaming state and checkpoints.
# A release that changes any of them raises it, so no job resumes from state
# written in another layout.
LAYOUT_VERSION = 6


def job_dir(spark: SparkSession, job: str, source: str) -> str:
    """A stable folder for ``job`` run over ``source``: reruns, in
    later applications too, find their earlier outputs and streaming progress there."""
    sc = spark.sparkContext
    # The folder as configured: Spark's own checkpoint folder below it is a new one in every application.
    configured = sc.getConf().get("spark.checkpoint.dir", None) or spark.conf.get("spark.checkpoint.dir", None)
    root = configured.rstrip("/") if configured else shared_dir(spark)
    key = hashlib.sha1(source.rstrip("/").encode()).hexdigest()[:12]
    return f"{root}/basketcast/layout-{LAYOUT_VERSION}/{job}/{key}"
