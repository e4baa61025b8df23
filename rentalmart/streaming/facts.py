"""Fact rows for rentals arriving on a stream, against the last published mart.

Between two refreshes, new rentals land as Parquet files. Each micro-batch
turns them into fact rows keyed against the dimensions of the mart version
that is current when the batch runs, and appends them under that version:

* a rental already published in that version, or already appended for it,
  is skipped, as is a repeat within the batch;
* the day of a rental that the version's date dimension lacks is appended as
  a date row, with a key above every date key of the version so far (days are
  the one dimension that new rentals themselves create);
* a rental whose copy, film row or customer place is not in the version is
  written to ``pending`` with the version; the next full refresh, which reads
  the source tables, picks it up;
* fact keys continue above the version's largest fact key, in
  order of rental, film row and category.

A reader of version ``v`` takes its published tables plus the appended
``facts`` and ``dates`` rows whose ``version`` is ``v``. Batches write their
tables under their batch id and a one-row ``marks`` table last (see
:mod:`rentalmart.streaming.state`), so a replayed batch does nothing.

The largest keys of each version are found once. To skip published rentals, a
batch reads one column of the fact table and joins it with its own ids, which
adaptive execution broadcasts when the batch is small. The appended tables
grow only until the next refresh starts a new version.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from rentalmart.functions.keys import assign_keys
from rentalmart.operators import mart as M
from rentalmart.plans.publish import MartStore
from rentalmart.session import remove_own_folder
from rentalmart.sources.schemas import FACT_FILE_SCHEMA, MART_SCHEMAS, SOURCE_SCHEMAS
from rentalmart.sources.tables import Sources
from rentalmart.streaming.state import BatchTables

MARK_SCHEMA = T.StructType([T.StructField("version", T.StringType()),
                            T.StructField("last_fact_key", T.LongType()),
                            T.StructField("last_date_key", T.LongType())])
FACT_OUT_SCHEMA = T.StructType(list(FACT_FILE_SCHEMA.fields) + [T.StructField("version", T.StringType())])
DATE_OUT_SCHEMA = T.StructType(list(MART_SCHEMAS["dim_date"].fields) + [T.StructField("version", T.StringType())])
PENDING_SCHEMA = T.StructType(list(SOURCE_SCHEMAS["rental"].fields) + [T.StructField("version", T.StringType())])


def _of_version(df: DataFrame, version: str, batch_id: int) -> DataFrame:
    """Rows of earlier batches for ``version``; a half-written folder of this batch is ignored."""
    return df.where((F.col("version") == version) & (F.col("batch") != batch_id)).drop("batch")


def appended_facts(spark: SparkSession, state_dir: str) -> DataFrame:
    """Every fact row appended so far, with the mart version it was keyed against."""
    return BatchTables(spark, state_dir).read("facts", FACT_OUT_SCHEMA).drop("batch")


def appended_dates(spark: SparkSession, state_dir: str) -> DataFrame:
    return BatchTables(spark, state_dir).read("dates", DATE_OUT_SCHEMA).drop("batch")


def pending_rentals(spark: SparkSession, state_dir: str) -> DataFrame:
    return BatchTables(spark, state_dir).read("pending", PENDING_SCHEMA).drop("batch")


class _VersionTops:
    """Largest fact key and date key of each published version, computed once per version."""

    def __init__(self, store: MartStore):
        self.store = store
        self.seen: dict[str, tuple[int, int]] = {}

    def get(self, version: str) -> tuple[int, int]:
        if version not in self.seen:
            facts = self.store.spark.read.parquet(self.store.version_path(version, "fact_rental"))
            if "rental_id" not in facts.columns:
                raise ValueError(f"the facts of version {version} lack rental_id; publish the mart again")
            row = facts.agg(F.max("fact_key")).first()
            day = self.store.read(version).dim_date.agg(F.max("date_key")).first()
            self.seen[version] = (row[0] or 0, day[0] or 0)
        return self.seen[version]


def fact_batch_handler(src: Sources, store: MartStore, state_dir: str):
    """foreachBatch function turning one micro-batch of rental rows into fact rows."""
    tops = _VersionTops(store)

    def handle(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        tables = BatchTables(spark, state_dir)
        if tables.committed("marks", batch_id):
            return
        version = store.current_version()
        if version is None:
            raise FileNotFoundError(f"no published mart under {store.root}")
        mart = store.read(version)
        top_fact, top_day = tops.get(version)
        marks = _of_version(tables.read("marks", MARK_SCHEMA), version, batch_id)
        last = marks.agg(F.max("last_fact_key"), F.max("last_date_key")).first()
        top_fact, top_day = max(top_fact, last[0] or 0), max(top_day, last[1] or 0)

        rentals = batch.select(*SOURCE_SCHEMAS["rental"].fieldNames()).dropDuplicates(["rental_id"])
        ids = rentals.select("rental_id")
        seen = _of_version(tables.read("facts", FACT_OUT_SCHEMA), version, batch_id).select("rental_id")
        published = spark.read.parquet(store.version_path(version, "fact_rental")).select("rental_id")
        seen = published.unionByName(seen)
        done = seen.join(ids, "rental_id", "left_semi").distinct()
        fresh = rentals.join(done, "rental_id", "left_anti")

        earlier_days = _of_version(tables.read("dates", DATE_OUT_SCHEMA), version, batch_id)
        known_days = mart.dim_date.unionByName(earlier_days.select(*MART_SCHEMAS["dim_date"].fieldNames()))
        new_days = (M.day_rows(src.replace(rental=fresh))
                    .join(known_days, ["year", "month", "day"], "left_anti"))
        added_days = assign_keys(new_days, "date_key", ["year", "month", "day"], start=top_day + 1)
        tables.write(added_days.withColumn("version", F.lit(version)), "dates", batch_id)
        written_days = spark.read.parquet(tables.path("dates", batch_id)).drop("version")
        days = known_days.unionByName(written_days.select(*MART_SCHEMAS["dim_date"].fieldNames()))

        rows = M.fact_rows(src.replace(rental=fresh), mart.dim_place, mart.dim_store, mart.dim_film, days)
        stage = f"{state_dir}/work/batch={batch_id}-{uuid.uuid4().hex[:8]}"
        facts = assign_keys(rows, "fact_key", M.FACT_IDENTITY, start=top_fact + 1, stage=stage)
        tables.write(facts.select(*FACT_FILE_SCHEMA.fieldNames()).withColumn("version", F.lit(version)),
                     "facts", batch_id)
        remove_own_folder(spark, stage)
        written = spark.read.parquet(tables.path("facts", batch_id))
        pending = (fresh.where(F.col("rental_date").isNotNull())
                   .join(written.select("rental_id"), "rental_id", "left_anti"))
        tables.write(pending.withColumn("version", F.lit(version)), "pending", batch_id)

        last_fact = written.agg(F.max("fact_key")).first()[0] or top_fact
        last_day = written_days.agg(F.max("date_key")).first()[0] or top_day
        mark = spark.createDataFrame([(version, last_fact, last_day)], MARK_SCHEMA)
        tables.write(mark, "marks", batch_id)

    return handle


def stream_facts(spark: SparkSession, landing: str, src: Sources, store: MartStore, state_dir: str,
                 checkpoint: str, files_per_batch: int | None = None,
                 available_now: bool = True) -> StreamingQuery:
    """Start appending fact rows for rental rows that land as Parquet files in ``landing``.

    ``src`` provides the copy, film and customer tables that link a rental to
    the dimensions of the mart published in ``store``; ``state_dir`` holds the
    appended tables; ``checkpoint`` is the stream's checkpoint folder.
    """
    reader = spark.readStream.schema(SOURCE_SCHEMAS["rental"])
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    writer = (reader.parquet(landing).writeStream
              .foreachBatch(fact_batch_handler(src, store, state_dir))
              .option("checkpointLocation", checkpoint))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()
