"""A mirrored table kept current from a stream of change records.

The state is the mirrored table with, per key, the sequence number of the
change that produced it, plus tombstones for deleted keys. Each micro-batch
merges its records into the state keeping the highest ``seq`` per key, so a
late record with a lower ``seq`` never undoes a newer one, a deleted key stays
deleted until a higher ``seq`` arrives, and replaying a batch changes nothing.
Each batch writes the whole state as a new version; readers take the newest.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from rentalmart.sources.mirror import latest_changes

SNAPSHOT_SEQ = -(2 ** 63)


class ChangeState:
    """Versions of the merged state under ``root``: ``v=<batch>`` folders and a version log."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def current_version(self) -> int | None:
        try:
            row = self.spark.read.schema("version long").json(f"{self.root}/versions").agg(F.max("version")).first()
        except Exception as exc:
            if "PATH_NOT_FOUND" in str(exc) or "does not exist" in str(exc):
                return None
            raise
        return None if row is None or row[0] is None else int(row[0])

    def read(self) -> DataFrame:
        return self.spark.read.parquet(f"{self.root}/v={self.current_version()}")

    def write(self, state: DataFrame, version: int) -> None:
        state.write.mode("overwrite").parquet(f"{self.root}/v={version}")
        self.spark.createDataFrame([(version,)], "version long").coalesce(1) \
            .write.mode("append").json(f"{self.root}/versions")


def start_state(snapshot: DataFrame, root: str) -> ChangeState:
    """Begin the state from a snapshot whose rows predate every change record."""
    state = ChangeState(snapshot.sparkSession, root)
    if state.current_version() is None:
        seeded = snapshot.select(F.lit("insert").alias("op"), F.lit(SNAPSHOT_SEQ).cast("long").alias("seq"), "*")
        state.write(seeded, -1)
    return state


def merge(state: DataFrame, changes: DataFrame, key: Sequence[str]) -> DataFrame:
    """Highest seq per key over the state and the new records, tombstones kept."""
    return latest_changes(state.unionByName(changes.select(*state.columns)), key)


def mirrored(state: DataFrame) -> DataFrame:
    """The mirrored table: the state without tombstones and bookkeeping columns."""
    return state.where(F.col("op") != "delete").drop("op", "seq")


def change_batch_handler(root: str, key: Sequence[str]):
    def handle(batch: DataFrame, batch_id: int) -> None:
        state = ChangeState(batch.sparkSession, root)
        current = state.current_version()
        if current is not None and current >= batch_id:
            return
        state.write(merge(state.read(), batch, key), batch_id)

    return handle


def stream_changes(spark: SparkSession, landing: str, schema: T.StructType, snapshot: DataFrame,
                   key: Sequence[str], state_dir: str, checkpoint: str,
                   files_per_batch: int | None = None, available_now: bool = True) -> StreamingQuery:
    """Start merging change records that land as Parquet files in ``landing``.

    ``schema`` is that of the records: ``op``, ``seq`` and the table's columns.
    """
    start_state(snapshot, state_dir)
    reader = spark.readStream.schema(schema)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    writer = (reader.parquet(landing).writeStream.foreachBatch(change_batch_handler(state_dir, key))
              .option("checkpointLocation", checkpoint))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()
