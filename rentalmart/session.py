"""Session-level settings the jobs rely on."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


def shared_root(spark: SparkSession) -> str:
    """Folder shared by all executors, as named by ``spark.checkpoint.dir``.

    Jobs that must write intermediate or published tables place them under this
    folder, so that the files survive the loss of any executor. A session without
    this setting uses its warehouse. On a cluster that must not be a folder of one machine: ``ValueError``.
    """
    path = spark.conf.get("spark.checkpoint.dir", None)
    if not path:
        try:
            path = spark.sparkContext.getCheckpointDir()
        except Exception:
            path = None
    if not path:
        path = spark.conf.get("spark.sql.warehouse.dir")
        if path.startswith("file:") and not spark.sparkContext.master.startswith("local"):
            raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
    return path.rstrip("/")


def new_run_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder under the shared root for one run of the job ``name``."""
    return f"{shared_root(spark)}/rentalmart/{name}-{uuid.uuid4().hex[:12]}"


BUCKETS_PER_TASK = 32


def key_buckets(spark: SparkSession) -> int:
    """Number of hash buckets used to assign dense surrogate keys.

    Buckets are dealt out to tasks by a hash; as there are many more buckets than tasks, each task gets about as many.
    """
    value = spark.conf.get("spark.rentalmart.keyBuckets", None)
    if value:
        return max(1, int(value))
    return BUCKETS_PER_TASK * max(1, int(spark.conf.get("spark.sql.shuffle.partitions", "200")))


ROWS_PER_TASK = 500_000


def tasks_for(spark: SparkSession, rows: int, per_task: int = ROWS_PER_TASK) -> int:
    """Number of tasks for a shuffle of so many rows, so that a task gets no more rows as the table grows."""
    return max(spark.sparkContext.defaultParallelism, -(-rows // per_task))


def remove_own_folder(spark: SparkSession, path: str) -> None:
    """Delete ``path`` and what it holds; only for a folder the caller made in this run."""
    jvm = spark.sparkContext._jvm
    target = jvm.org.apache.hadoop.fs.Path(path)
    target.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(target, True)
