"""Spark session settings the jobs are tuned for."""

from __future__ import annotations

from pyspark.sql import SparkSession

# Settings every job relies on: adaptive execution (runtime re-planning,
# partition coalescing and skew-join splitting), exact ANSI arithmetic, and a
# fixed session zone so no conversion happens on zone-less timestamps.
JOB_SETTINGS = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.ansi.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.sources.partitionOverwriteMode": "static",
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
}


def configure(spark: SparkSession) -> SparkSession:
    """Apply the runtime settings to an existing session."""
    for k, v in JOB_SETTINGS.items():
        spark.conf.set(k, v)
    return spark


def local_session(cores: int = 8, shuffle_partitions: int = 8, app: str = "tillflow") -> SparkSession:
    """A local session for development and tests (UI off)."""
    builder = (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app)
        .config("spark.ui.enabled", "false")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.driver.memory", "8g")
    )
    for k, v in JOB_SETTINGS.items():
        builder = builder.config(k, v)
    return builder.getOrCreate()


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder (``spark.checkpoint.dir``).

    A local session without the setting gets a temporary folder of its own;
    on a cluster the setting is required.
    """
    import tempfile

    sc = spark.sparkContext
    base = sc.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if base:
        if not sc.getCheckpointDir():
            sc.setCheckpointDir(base)
        return sc.getCheckpointDir() or base
    if not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="tillflow-"))
    return sc.getCheckpointDir()


def shared_root(spark: SparkSession, label: str = "tillflow") -> str:
    """A fresh folder for one run's tables, under the cluster's checkpoint folder.

    The folder named by ``spark.checkpoint.dir`` is shared by every executor,
    so tables written there survive the loss of any machine.  A local session
    without that setting gets a temporary folder of its own; on a cluster the
    setting is required.
    """
    import uuid

    base = ensure_checkpoint_dir(spark)
    return f"{base.rstrip('/')}/{label}-{uuid.uuid4().hex[:10]}"


# Target size of one shuffle partition and of one input split on a cluster.
PARTITION_BYTES = 256 * 1024 * 1024
# Largest table Spark may broadcast on its own estimate; explicit broadcasts
# are size-checked by row count in the operators.
BROADCAST_BYTES = 64 * 1024 * 1024


def cluster_settings(input_bytes: int, executor_cores: int) -> dict[str, str]:
    """Settings for a run over ``input_bytes`` of raw logs on a cluster.

    Shuffle partitions are sized so each holds about ``PARTITION_BYTES`` of
    the largest shuffle (the change-log history), but never fewer than two per
    core; AQE then coalesces small partitions and splits skewed ones.
    """
    partitions = max(2 * executor_cores, -(-input_bytes // PARTITION_BYTES))
    return {
        "spark.sql.shuffle.partitions": str(partitions),
        "spark.sql.files.maxPartitionBytes": str(PARTITION_BYTES),
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": str(PARTITION_BYTES),
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": str(4 * PARTITION_BYTES),
        "spark.sql.autoBroadcastJoinThreshold": str(BROADCAST_BYTES),
        "spark.sql.adaptive.autoBroadcastJoinThreshold": str(BROADCAST_BYTES),
    }
