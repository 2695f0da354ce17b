"""Session helpers: where jobs keep their stored tables and streaming progress.

Jobs write their tables and checkpoints below the shared folder that the cluster names in
``spark.checkpoint.dir``. The folder is read from the running session; where it is unset, they go below the
session's warehouse folder. A job never uses a machine-local temporary folder, because on a cluster every
executor must see the same files.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder of the session: ``spark.checkpoint.dir``, or one in its warehouse folder."""
    root = spark.conf.get(CHECKPOINT_DIR_KEY, None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        root = spark.conf.get("spark.sql.warehouse.dir").rstrip("/") + "/_checkpoints"
    return root.rstrip("/")


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Make sure ``DataFrame.checkpoint()`` writes below ``spark.checkpoint.dir``; returns that folder."""
    root = checkpoint_root(spark)
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(root + "/rdd")
    return root


def work_dir(spark: SparkSession, label: str) -> str:
    """A fresh folder below the shared checkpoint folder for one run of one job."""
    return f"{checkpoint_root(spark)}/railpulse/{label}-{uuid.uuid4().hex[:12]}"


MIB = 1024 * 1024


def scale_settings(input_bytes: int, total_cores: int, partition_bytes: int = 128 * MIB) -> dict[str, str]:
    """Spark SQL settings sized for reading ``input_bytes`` of feeds on ``total_cores`` task slots.

    Input splits and shuffle partitions target ``partition_bytes`` so each task's data fits comfortably in
    executor memory; AQE coalesces small shuffle partitions, splits skewed ones (a hub station or a
    constantly republished timetable) and broadcasts join sides that turn out small at run time. Apply with
    ``SparkSession.builder.config(map=scale_settings(...))`` or ``spark.conf.set`` per key.
    """
    shuffle = max(2 * total_cores, min(input_bytes // partition_bytes, 200_000))
    return {
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": str(partition_bytes),
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "4",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": str(2 * partition_bytes),
        "spark.sql.adaptive.autoBroadcastJoinThreshold": str(64 * MIB),
        "spark.sql.shuffle.partitions": str(int(shuffle)),
        "spark.sql.files.maxPartitionBytes": str(partition_bytes),
        "spark.sql.session.timeZone": "UTC",
    }
