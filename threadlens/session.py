"""Session helpers and shared storage locations."""

from __future__ import annotations

import hashlib

from pyspark.sql import SparkSession

# Settings every job relies on: calendar helpers are written against UTC,
# adaptive execution re-plans shuffles (partition coalescing, skew
# splitting) from runtime statistics, and streaming state (the distinct
# (label, post) pairs of the running counts grow with the data) lives in
# RocksDB on local disk rather than on the JVM heap.
SESSION_DEFAULTS = {
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "256m",
    "spark.sql.ansi.enabled": "true",
    # Checkpoints cut lineage inside a job; Spark removes its own checkpoint
    # files once the frames using them are gone, so repeated runs do not
    # pile copies up on the shared folder.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
}


def build_session(master: str | None = None, app_name: str = "threadlens",
                  shuffle_partitions: int | None = None,
                  extra: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a session with the settings the jobs expect."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = dict(SESSION_DEFAULTS)
    conf["spark.ui.enabled"] = "false"
    conf["spark.ui.showConsoleProgress"] = "false"
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    return spark


def shared_dir(spark: SparkSession) -> str:
    """The shared folder the cluster names for checkpoints and job state.

    Reads ``spark.checkpoint.dir`` (or the directory set on the context);
    a local session may do without and uses its warehouse folder.
    """
    path = spark.conf.get("spark.checkpoint.dir", None)
    if not path:
        path = spark.sparkContext.getCheckpointDir()
    if not path:
        if not spark.sparkContext.master.startswith("local"):
            raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
        path = spark.conf.get("spark.sql.warehouse.dir")
    return path.rstrip("/")


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Point ``DataFrame.checkpoint`` at the shared folder when unset."""
    current = spark.sparkContext.getCheckpointDir()
    if current:
        return current
    path = shared_dir(spark) + "/rdd-checkpoints"
    spark.sparkContext.setCheckpointDir(path)
    return path


def job_dir(spark: SparkSession, job: str, source: str) -> str:
    """A stable folder for one job's tables and progress, keyed by input."""
    digest = hashlib.sha1(source.encode("utf-8")).hexdigest()[:12]
    return f"{shared_dir(spark)}/threadlens/{job}/{digest}"
