"""Session and storage-location helpers.

Jobs that must write a table (the long panel, quarantine tables, streaming
state and sinks) write below one shared root: the folder the session names in
``spark.checkpoint.dir``.  On a cluster this is a shared file system, so a job
that loses executors can re-read what was written instead of recomputing it.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession


# Streaming state kept in RocksDB on local disk of each executor (checkpointed
# to the shared folder), so per-key state of a long-running feed stays off the
# JVM heap.
ROCKSDB_STATE_STORE = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


# Target size of one task's input, for file splits and for the partitions
# adaptive execution coalesces shuffles into.
PARTITION_BYTES = 128 * 1024 * 1024


def shuffle_partitions_for(shuffled_bytes: int, partition_bytes: int = PARTITION_BYTES) -> int:
    """Shuffle partitions for a job that shuffles about ``shuffled_bytes``.

    One partition per ``partition_bytes``, at least 200.  Adaptive execution
    then merges the small ones, so erring high costs little while erring low
    makes tasks spill.  For example, a job shuffling 20 TB gets 163,840.
    """
    return max(200, -(-shuffled_bytes // partition_bytes))


def build_session(master: str | None = None, app_name: str = "tallyspark",
                  shuffle_partitions: int | None = None,
                  extra: dict[str, str] | None = None,
                  partition_bytes: int = PARTITION_BYTES) -> SparkSession:
    """A session with adaptive execution and skew-join splitting on, the web UI off
    and streaming state in RocksDB.

    File splits and coalesced shuffle partitions aim at ``partition_bytes``
    per task.  ``shuffle_partitions`` is the number a shuffle starts with
    before adaptive execution merges small partitions; size it with
    ``shuffle_partitions_for`` from the data a job shuffles.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = {
        "spark.ui.enabled": "false",
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": str(partition_bytes),
        "spark.sql.files.maxPartitionBytes": str(partition_bytes),
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.session.timeZone": "UTC",
        "spark.sql.streaming.stateStore.providerClass": ROCKSDB_STATE_STORE,
    }
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def storage_root(spark: SparkSession) -> str:
    """The shared folder for written tables: the session's checkpoint folder.

    When the session names none, the SQL warehouse folder is used and made the
    checkpoint folder as well, so ``DataFrame.checkpoint`` works too.  On a
    cluster that folder must not be one machine's own disk.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        root = spark.conf.get("spark.sql.warehouse.dir").rstrip("/") + "/_tallyspark"
        if root.startswith(("file:", "/")) and not spark.sparkContext.master.startswith("local"):
            raise ValueError("set spark.checkpoint.dir to a folder that all machines share")
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def fresh_location(spark: SparkSession, name: str) -> str:
    """A new, unused folder below the storage root for one run of a job."""
    return f"{storage_root(spark)}/tallyspark/{name}-{uuid.uuid4().hex[:12]}"


def materialize(frame: DataFrame) -> DataFrame:
    """Compute a small shared intermediate once and cut its lineage.

    For tables bounded by the number of states, years, models or fences that
    feed several branches of one plan: without this, every branch recomputes
    the table from the inputs, and a plan using the national series five times
    scans the published grid five times.  The checkpoint is written to the
    shared checkpoint folder, so it also survives the loss of executors.
    """
    storage_root(frame.sparkSession)
    return frame.checkpoint(eager=True)
