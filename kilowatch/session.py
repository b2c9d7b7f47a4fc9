"""Session settings and shared storage locations.

All times in this library are UTC. Calendar functions (dates, hour labels)
follow the session time zone, so every entry point pins it to UTC.

Jobs that write tables or stream checkpoints need a folder every executor can
reach. On a cluster that is the folder named by ``spark.checkpoint.dir``; a
private temporary folder is only created when the session has none, as in
tests and local runs.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession


ROCKSDB_PROVIDER = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def build_session(
    master: str | None = None,
    app_name: str = "kilowatch",
    shuffle_partitions: int | None = None,
    rocksdb_state: bool = False,
) -> SparkSession:
    """Create or return a session configured for this library.

    ``rocksdb_state`` keeps streaming state (window totals, record keys for
    de-duplication, running totals) in RocksDB on local disk instead of the
    JVM heap; use it on a cluster, where that state outgrows memory.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    builder = (
        builder.config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
    )
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    if rocksdb_state:
        builder = builder.config("spark.sql.streaming.stateStore.providerClass", ROCKSDB_PROVIDER)
    spark = builder.getOrCreate()
    use_utc(spark)
    return spark


def use_utc(spark: SparkSession) -> None:
    """Make calendar functions read and label times in UTC."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")


def shared_root(spark: SparkSession) -> str:
    """Return the shared folder for written tables and checkpoints.

    Uses the session's ``spark.checkpoint.dir`` (or a checkpoint folder set on
    the context). Only when neither is set, a new private folder is made and
    registered as the checkpoint folder. That works on a single machine alone; on a
    cluster, whose executors couldn't see the folder, the setting is required.
    """
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        return configured.rstrip("/")
    current = spark.sparkContext.getCheckpointDir()
    if current:
        return current.rstrip("/")
    if not spark.sparkContext.master.startswith("local"):
        raise ValueError("spark.checkpoint.dir must name a folder that the driver and all executors share")
    local = tempfile.mkdtemp(prefix="kilowatch-")
    spark.sparkContext.setCheckpointDir(local)
    return spark.sparkContext.getCheckpointDir().rstrip("/")


def new_work_dir(spark: SparkSession, name: str) -> str:
    """Return a fresh, unused folder path under the shared root for one run."""
    return f"{shared_root(spark)}/{name}-{uuid.uuid4().hex[:12]}"
