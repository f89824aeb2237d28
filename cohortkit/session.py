"""Spark session settings and the shared folder that jobs write to."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings every job relies on. Dates are business dates and timestamps are UTC instants, so the
# session clock is pinned to UTC. AQE re-plans joins and partition counts from runtime sizes and
# splits skewed shuffle partitions (a single card code such as the shared walk-in account can hold
# a large share of the till rows).
DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "128m",
    "spark.sql.files.maxPartitionBytes": "128m",
    "spark.sql.parquet.filterPushdown": "true",
    "spark.ui.enabled": "false",
    # Streaming state (per day, customer or pair) lives in RocksDB on the executors' local disks,
    # off the JVM heap, and is checkpointed incrementally as change logs.
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def build_session(master: str | None = None, app_name: str = "cohortkit",
                  shuffle_partitions: int | None = None, extra: dict | None = None) -> SparkSession:
    """Create (or reuse) a session with the settings above.

    ``shuffle_partitions`` should be sized so that one shuffle partition holds roughly 128 MB at the
    target data volume; AQE coalesces small partitions at runtime, so erring high is cheap.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = dict(DEFAULT_CONF)
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide folder named by ``spark.checkpoint.dir``.

    Jobs that must cut lineage, keep streaming state or write result files put them under this
    folder, which the cluster shares between all executors. It is read from the session. Only a
    local-mode session that names none gets a private folder of its own (set once, on first use);
    on a cluster a missing setting is an error, because a node-local folder would not survive the
    loss of that node.
    """
    sc = spark.sparkContext
    value = sc.getConf().get("spark.checkpoint.dir", None) or spark.conf.get("spark.checkpoint.dir", None)
    if not value:
        value = sc.getCheckpointDir()
    if not value:
        if not (sc.master or "").startswith("local"):
            raise RuntimeError("spark.checkpoint.dir is not set; name a folder on shared storage")
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="cohortkit-"))
        value = sc.getCheckpointDir()
    elif sc.getCheckpointDir() is None:
        sc.setCheckpointDir(value)
    return value.rstrip("/")


def run_folder(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job`` under the shared folder."""
    return f"{shared_dir(spark)}/cohortkit/{job}/{uuid.uuid4().hex}"
