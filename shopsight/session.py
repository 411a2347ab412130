"""Session helpers: the settings every job relies on, and where jobs may write.

Jobs that store tables or cut lineage write below the cluster's shared
checkpoint folder (``spark.checkpoint.dir``). Only a single-machine session
without that setting falls back to a fresh temporary folder.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings the jobs assume: UTC day boundaries, adaptive execution with skew
# handling, and Arrow for the few pandas steps.
JOB_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
}


# Starting points for a large cluster: many shuffle partitions that adaptive
# execution coalesces to about 256 MB each, input splits of the same size, and
# the RocksDB state store so streaming state lives off the JVM heap.
CLUSTER_CONF = {
    "spark.sql.shuffle.partitions": "4000",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "256m",
    "spark.sql.files.maxPartitionBytes": "256m",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1g",
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
}


def build_session(master: str | None = None, app_name: str = "shopsight",
                  extra: dict[str, str] | None = None, cluster: bool = False) -> SparkSession:
    """Create (or reuse) a session with the job settings applied.

    ``cluster`` adds ``CLUSTER_CONF``; ``extra`` overrides anything.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    base = {**JOB_CONF, **(CLUSTER_CONF if cluster else {})}
    for key, value in {**base, **(extra or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder.

    Read from ``spark.checkpoint.dir`` or the context's checkpoint directory.
    When neither is set, a single-machine (``local``) session gets a fresh
    temporary folder, which every task of that machine can see; a cluster
    session raises, because a machine-local folder is not shared there.
    """
    conf_dir = spark.conf.get("spark.checkpoint.dir", None)
    if conf_dir:
        return conf_dir.rstrip("/")
    ctx_dir = spark.sparkContext.getCheckpointDir()
    if ctx_dir:
        return ctx_dir.rstrip("/")
    if spark.sparkContext.master.startswith("local"):
        local = tempfile.mkdtemp(prefix="shopsight-")
        spark.sparkContext.setCheckpointDir(local)
        return spark.sparkContext.getCheckpointDir().rstrip("/")
    raise RuntimeError(
        "spark.checkpoint.dir is not set; point it at a shared folder "
        "(for example an HDFS or object-store path) before running stored jobs")


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Make ``DataFrame.checkpoint()`` use the shared folder; return it."""
    root = shared_dir(spark)
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(f"{root}/rdd-checkpoints")
    return root


def run_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder for one run of a stored job, below the shared folder."""
    return f"{shared_dir(spark)}/shopsight/{name}-{uuid.uuid4().hex[:12]}"
