"""Session settings and the shared folder that holds written tables, models and checkpoints."""

from __future__ import annotations

import gc
import hashlib
import tempfile

from pyspark.sql import SparkSession


def build_session(master: str = "local[*]", app: str = "fleetwear", shuffle_partitions: int = 8,
                  extra: dict | None = None) -> SparkSession:
    """A session with the settings the jobs assume: UTC, AQE with skew handling, no web UI."""
    builder = (
        SparkSession.builder.master(master).appName(app)
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config("spark.ui.enabled", "false")
    )
    for key, value in (extra or {}).items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def shared_dir(spark: SparkSession) -> str:
    """The root folder of everything the jobs write: the one the session names in spark.checkpoint.dir.

    The root is the same in every session with the same setting, so models, logs and stream checkpoints
    are found again after a restart. Only a local master with no folder set gets a fresh temporary one,
    which lasts for that session; a cluster without the setting is an error rather than a silent
    machine-local path.
    """
    sc = spark.sparkContext
    current = sc._jsc.sc().getCheckpointDir()
    configured = sc.getConf().get("spark.checkpoint.dir", None) or spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        if not current.isDefined():
            sc.setCheckpointDir(configured)
        return configured.rstrip("/")
    if not current.isDefined():
        if not sc.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="fleetwear-"))
        current = sc._jsc.sc().getCheckpointDir()
    return current.get().rstrip("/")


def free_shuffles(spark: SparkSession) -> None:
    """Lets Spark delete the shuffle files of finished queries, perhaps except the last one.

    It does so only once the JVM has dropped their objects, which a large heap may never do by itself.
    """
    gc.collect()  # Python objects keep those of the JVM alive
    spark.sparkContext._jvm.System.gc()


def dataset_tag(data_dir: str) -> str:
    """A short stable name for an input folder, used to keep outputs of different inputs apart."""
    return hashlib.sha1(data_dir.rstrip("/").encode()).hexdigest()[:12]


def work_path(spark: SparkSession, data_dir: str, *parts: str) -> str:
    """A path below the shared folder for outputs derived from ``data_dir``."""
    return "/".join([shared_dir(spark), "fleetwear", dataset_tag(data_dir), *parts])
