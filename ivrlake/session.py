"""Session settings the jobs depend on."""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession

UTC = "UTC"
FIRST_TASKS_CONF = "spark.sql.adaptive.coalescePartitions.initialPartitionNum"
#: Parquet bytes of one input table for each task of a shuffle; rows take 10 to 50 times as much in memory.
INPUT_BYTES_PER_TASK = 1 << 20
JOINED_TASK_CONF = "spark.sql.adaptive.advisoryPartitionSizeInBytes"
#: Up to this size, adaptive execution joins tasks; sorting one then needs no disk.
JOINED_TASK_BYTES = 16 << 20

#: Rows of a checkpoint that one task reads, and the fewest tasks that read one.
ROWS_PER_TASK, FEWEST_TASKS = 10_000, 4
ARROW_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"
#: Bytes of texts handed to an Arrow function at once; the usual size takes several times as much in each task.
ARROW_BYTES = 4 << 20


def ensure_utc(spark: SparkSession) -> None:
    """Pin the session time zone to UTC.

    Date ids and hour arithmetic follow the session zone; call times are UTC,
    so every job runs with a UTC session.
    """
    if spark.conf.get("spark.sql.session.timeZone", None) != UTC:
        spark.conf.set("spark.sql.session.timeZone", UTC)


def shuffle_tasks(spark: SparkSession) -> int:
    """Tasks that shuffles are dealt out to, before adaptive execution joins small ones."""
    usual = spark.conf.get("spark.sql.shuffle.partitions")
    return max(int(usual), int(spark.conf.get(FIRST_TASKS_CONF, None) or usual))


def fit_shuffles(spark: SparkSession, input_bytes: int) -> None:
    """Deal shuffles out to more tasks for a large input, so that a task's rows fit in memory.

    The number never sinks: adaptive execution joins the tasks of small shuffles again, here
    up to a smaller size than usual, unless the session sets one.
    """
    wanted = -(-input_bytes // INPUT_BYTES_PER_TASK)
    if wanted > shuffle_tasks(spark):
        spark.conf.set(FIRST_TASKS_CONF, str(wanted))
        if spark.conf.get(JOINED_TASK_CONF, None) is None:
            spark.conf.set(JOINED_TASK_CONF, str(JOINED_TASK_BYTES))


def small_batches(spark: SparkSession) -> None:
    """Hand long texts to Arrow functions in small batches, unless the session sets a size."""
    if spark.conf.get(ARROW_BYTES_CONF, None) is None:
        spark.conf.set(ARROW_BYTES_CONF, str(ARROW_BYTES))


def join_in_place(spark: SparkSession) -> None:
    """Let joins and groupings use tables as they are dealt out, if by some of the keys.

    By default Spark shuffles both sides of a join again unless they are dealt out by all of
    its keys, even when equal keys already lie together.
    """
    spark.conf.set("spark.sql.requireAllClusterKeysForCoPartition", "false")


def checkpoint_dir(spark: SparkSession) -> str:
    """Return the shared checkpoint folder, choosing one only when none is set.

    The cluster names its shared folder in ``spark.checkpoint.dir``. When it is
    unset, a local session uses a folder under the warehouse directory; a cluster
    raises an error, since its machines may not share that folder.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get(
        "spark.checkpoint.dir", None
    )
    if not configured:
        if not sc.master.startswith("local"):
            raise ValueError("set spark.checkpoint.dir to a folder that all machines of the cluster share")
        warehouse = spark.conf.get("spark.sql.warehouse.dir")
        configured = warehouse.rstrip("/") + "/_checkpoints"
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir() or configured


def checkpointed(df: DataFrame) -> DataFrame:
    """Checkpoint ``df`` and read it with no more tasks than its rows need.

    A result that has shrunk to few rows otherwise keeps a task for each partition of the last
    shuffle, and so does every step after it.
    """
    kept = df.checkpoint()
    return kept.coalesce(max(FEWEST_TASKS, -(-kept.count() // ROWS_PER_TASK)))


def scratch_path(spark: SparkSession, label: str) -> str:
    """A fresh, unique folder name under the shared checkpoint folder."""
    base = checkpoint_dir(spark)
    return os.path.join(base, f"{label}-{uuid.uuid4().hex}")
