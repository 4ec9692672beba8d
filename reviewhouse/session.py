"""Session helpers: building a session and locating shared scratch space.

Jobs that must cut lineage (surrogate keys, iterative graph algorithms) or
stage intermediate tables write under the checkpoint folder the cluster names
in ``spark.checkpoint.dir``.  Only a local-mode session without that setting
uses a folder in Spark's warehouse directory, because there every executor
shares the driver's disk.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession

DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Streaming state (one entry per review id for deduplication) lives in
    # RocksDB on local disk rather than on the JVM heap.
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    # Only takes effect when this call starts the JVM (local mode).
    "spark.driver.memory": "4g",
}


def build_session(master: str = "local[8]", app_name: str = "reviewhouse",
                  shuffle_partitions: int = 8, conf: dict | None = None) -> SparkSession:
    """Create (or reuse) a session with the settings the jobs assume.

    The session time zone is UTC: every date the jobs derive is a UTC
    calendar date.  Adaptive execution is on, so join strategies are chosen
    from measured shuffle sizes and skewed join partitions are split.
    """
    builder = SparkSession.builder.master(master).appName(app_name)
    settings = dict(DEFAULT_CONF)
    settings["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    settings.update(conf or {})
    for key, value in settings.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def checkpoint_root(spark: SparkSession) -> str:
    """Return the shared checkpoint folder, registering it with the context.

    Order of preference: the folder already registered with the context,
    then ``spark.checkpoint.dir``.  A local-mode session with neither uses a
    folder in the warehouse directory; a cluster session without one is an error, since a
    machine-local folder would not be visible to other executors.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = sc.getConf().get("spark.checkpoint.dir", None)
    if not configured:
        try:
            configured = spark.conf.get("spark.checkpoint.dir")
        except Exception:
            configured = None
    if not configured:
        if not _is_local(spark):
            raise RuntimeError("set spark.checkpoint.dir to a folder shared by all executors")
        configured = spark.conf.get("spark.sql.warehouse.dir").rstrip("/") + "/_checkpoints"
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir() or configured


def scratch_path(spark: SparkSession, name: str) -> str:
    """A new, unique folder path under the checkpoint root for one run's tables."""
    root = checkpoint_root(spark)
    if root.startswith("file:"):
        root = root[len("file:"):]
    return os.path.join(root, f"{name}-{uuid.uuid4().hex[:12]}")


def own_folder(spark: SparkSession, name: str) -> str:
    """A new folder under the checkpoint root, removed when the application ends."""
    path = scratch_path(spark, name)
    location = spark._jvm.org.apache.hadoop.fs.Path(path)
    files = location.getFileSystem(spark._jsc.hadoopConfiguration())
    files.mkdirs(location)
    files.deleteOnExit(location)
    return path


def staged(df: DataFrame, name: str) -> DataFrame:
    """``df``, computed once into a table under the checkpoint root and read
    back from there.

    This cuts the lineage: a lost executor costs the tasks it was running, not
    the steps before.  Unlike a checkpoint, the table has its true size for the
    optimizer, whose estimates would otherwise grow with every round of a loop.
    """
    path = own_folder(df.sparkSession, name)
    df.write.mode("append").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
