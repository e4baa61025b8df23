"""Requests per store and hour, counted as they arrive on a stream.

Each micro-batch appends one small table to the state folder. It holds

* the batch's requests counted by store and hour;
* returns of rentals that the rental table doesn't have, counted by rental and hour;
* the store of each rental that a checkout of the batch names, and that checkout's id.

Readers add up the counts of all batches and look up the store of the second kind in the third. So a return may
arrive before its checkout, and no count depends on the order of arrival.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from rentalmart.operators.requests import KINDS
from rentalmart.session import remove_own_folder
from rentalmart.sources.tables import Sources
from rentalmart.streaming.landing import requests_once, start
from rentalmart.streaming.requests import MOST_BROADCAST_ROWS
from rentalmart.streaming.state import BatchTables

COUNTS = {"checkouts": "checkout", "returns": "return", "signups": "signup"}
LOAD_SCHEMA = T.StructType([
    T.StructField("store_id", T.LongType()), T.StructField("hour", T.TimestampNTZType()),
    *[T.StructField(name, T.LongType()) for name in COUNTS],
    T.StructField("rental_id", T.LongType()),  # only where the store depends on a checkout, or a checkout gives it
    T.StructField("named_by", T.LongType())])  # request_id of the checkout that gives the store


def _batch_load(requests: DataFrame, src: Sources) -> DataFrame:
    """What one batch adds to the state; ``requests`` is a written table."""
    copies = src.inventory.select("inventory_id", F.col("store_id").alias("copy_store")).dropDuplicates(["inventory_id"])
    signups = requests.where("kind = 'signup'").select("kind", "hour", "store_id", F.lit(None).cast("long").alias("rental_id"))
    checkouts = requests.where("kind = 'checkout'").join(copies, "inventory_id", "left")
    returns = requests.where("kind = 'return'").select("kind", "hour", "rental_id")
    # The few rentals that come back are picked first, where the rental table is, which is read once and not shuffled.
    ids = returns.select("rental_id").distinct()
    rented = (src.rental.select("rental_id", "inventory_id", F.lit(True).alias("is_known"))
              .join(F.broadcast(ids) if requests.count() <= MOST_BROADCAST_ROWS else ids, "rental_id", "left_semi")
              .dropDuplicates(["rental_id"]))
    returns = returns.join(rented.join(copies, "inventory_id", "left"), "rental_id", "left")
    placed = (signups
              .unionByName(checkouts.select("kind", "hour", F.col("copy_store").alias("store_id"),
                                            F.lit(None).cast("long").alias("rental_id")))
              .unionByName(returns.select("kind", "hour", F.col("copy_store").alias("store_id"),
                                          F.when(F.col("is_known").isNull(), F.col("rental_id")).alias("rental_id"))))
    counted = placed.groupBy("store_id", "hour", "rental_id").agg(
        *[F.count_if(F.col("kind") == kind).alias(name) for name, kind in COUNTS.items()])
    named = checkouts.where("rental_id is not null").groupBy("rental_id").agg(
        F.min_by("copy_store", "request_id").alias("store_id"), F.min("request_id").alias("named_by"))
    return counted.unionByName(named, allowMissingColumns=True).select(LOAD_SCHEMA.fieldNames())


def desk_load(spark: SparkSession, state_dir: str) -> DataFrame:
    """Requests so far: ``store_id``, ``hour``, ``checkouts``, ``returns`` and ``signups``.

    A return belongs to the store of the copy that its rental has in the rental table or, if it isn't there, in the
    first checkout with its id. Without such a copy ``store_id`` is null.
    """
    rows = BatchTables(spark, state_dir).read("load", LOAD_SCHEMA)
    counted = rows.where("named_by is null")
    named = rows.where("named_by is not null").groupBy("rental_id").agg(F.min_by("store_id", "named_by").alias("store"))
    placed = counted.where("rental_id is null").unionByName(
        counted.where("rental_id is not null").join(named, "rental_id", "left")
        .withColumn("store_id", F.col("store")).drop("store"))
    return placed.groupBy("store_id", "hour").agg(*[F.sum(name).alias(name) for name in COUNTS])


def load_batch_handler(src: Sources, state_dir: str):
    """foreachBatch function that counts one micro-batch of desk requests."""
    hour = F.make_timestamp_ntz(*[part("requested_at") for part in (F.year, F.month, F.day, F.hour)], F.lit(0), F.lit(0))

    def handle(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        tables = BatchTables(spark, state_dir)
        work = f"{state_dir}/work/batch={batch_id}-{uuid.uuid4().hex[:8]}"
        batch.select("request_id", "kind", "rental_id", "inventory_id", "store_id", hour.alias("hour")).write.parquet(work)
        if not tables.committed("load", batch_id):
            # Planned outside the stream's session, where even a small batch gets as many tasks as the ids seen.
            tables.write(_batch_load(src.spark.read.parquet(work), src), "load", batch_id)
        remove_own_folder(spark, work)

    return handle


def stream_desk_load(spark: SparkSession, landing: str, src: Sources, state_dir: str, checkpoint: str,
                     files_per_batch: int | None = None, available_now: bool = True) -> StreamingQuery:
    """Start counting the desk requests that land as Parquet files in ``landing``; read them with :func:`desk_load`.

    ``src`` provides the rental and inventory tables. Requests of other kinds than checkout, return and signup don't count.
    """
    requests = requests_once(spark, landing, files_per_batch).where(F.col("kind").isin(*KINDS))
    return start(requests, load_batch_handler(src, state_dir), checkpoint, available_now)
