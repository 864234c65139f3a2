"""Session settings and the shared folder used for checkpoints and outputs."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

# Settings the jobs are written for. Adaptive execution re-plans joins at run
# time: it turns a join into a broadcast only when the measured size of one
# side is under the threshold, and splits skewed shuffle partitions.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.autoBroadcastJoinThreshold": "32MB",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.ansi.enabled": "true",
    # Checkpoints cut lineage for ordered numbering; drop them once unused.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Large inputs: scan splits and post-shuffle partitions of a size that fits
    # executor memory; adaptive execution merges small shuffle partitions up to
    # the advisory size and splits skewed ones.
    "spark.sql.files.maxPartitionBytes": "256MB",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "256MB",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "512MB",
}


def configure(builder: SparkSession.Builder, shuffle_partitions: int | None = None) -> SparkSession.Builder:
    """Apply ``RECOMMENDED_CONF`` (and a shuffle partition count) to a builder."""
    for key, value in RECOMMENDED_CONF.items():
        builder = builder.config(key, value)
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    return builder


def shared_folder(spark: SparkSession) -> str:
    """The cluster's shared folder for checkpoints (``spark.checkpoint.dir``).

    The folder must be visible to every executor, so it is never invented
    here; a session without it is a configuration error.
    """
    folder = spark.sparkContext.getCheckpointDir()
    if not folder:
        folder = spark.conf.get("spark.checkpoint.dir", None)
        if folder:
            spark.sparkContext.setCheckpointDir(folder)
    if not folder:
        raise RuntimeError("spark.checkpoint.dir is not set; jobs need a shared folder")
    return folder.rstrip("/")


def new_output_folder(spark: SparkSession, job: str) -> str:
    """A fresh folder under the shared folder for one run of a job's outputs."""
    return f"{shared_folder(spark)}/outputs/{job}-{uuid.uuid4().hex}"


def pin(df):
    """Checkpoint ``df`` to the shared folder (reliable, survives executor
    loss) and return the checkpointed frame; its lineage starts there."""
    shared_folder(df.sparkSession)
    return df.checkpoint(eager=True)
