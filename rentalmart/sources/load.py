"""Loading raw source exports: declared types, delivery repeats and rows without a usable key.

Per table, rows that copy an earlier row in every column are delivery repeats
and are kept once. Among the remaining rows, a row has a bad key when its first
column is null or, in tables whose first column identifies a row, when that
value also occurs with different other values: every such row is quarantined,
since none of them can be trusted over the others.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rentalmart.sources.schemas import KEYED_TABLES, SOURCE_SCHEMAS
from rentalmart.sources.tables import Sources

LOAD_TABLES = ("country", "city", "category", "address", "patron", "film", "film_category",
               "actor", "film_actor", "inventory", "rental", "desk_request")


def classify(df: DataFrame, table: str) -> DataFrame:
    """Distinct rows of ``df`` with ``_copies`` (times delivered) and ``_bad_key``."""
    cols = df.columns
    first = cols[0]
    rows = df.groupBy(*cols).agg(F.count(F.lit(1)).alias("_copies"))
    bad = F.col(first).isNull()
    if table in KEYED_TABLES:
        # The per-key count is an aggregate joined back, not a window, so a
        # value repeated very often is still spread over many tasks.
        versions = rows.groupBy(first).agg(F.count(F.lit(1)).alias("_versions"))
        rows = rows.join(versions, first, "left")
        bad = bad | (F.col("_versions") > 1)
    return rows.withColumn("_bad_key", bad).select(*cols, "_copies", "_bad_key")


def load_sources(src: Sources, out_dir: str, tables=LOAD_TABLES) -> DataFrame:
    """Write kept and quarantined rows of each table; return per-table counts.

    Writes ``out_dir/kept/<table>`` (one copy of each good row, columns and
    types unchanged) and ``out_dir/quarantine/<table>`` (rows with a bad key).
    Returns (table_name, rows_read, repeats, bad_key, rows_kept).
    """
    spark = src.spark
    stats = []
    for table in tables:
        path = f"{out_dir}/classified/{table}"
        classify(src.table(table), table).write.parquet(path)
        rows = spark.read.parquet(path)
        cols = SOURCE_SCHEMAS[table].fieldNames()
        rows.where(~F.col("_bad_key")).select(*cols).write.parquet(f"{out_dir}/kept/{table}")
        rows.where(F.col("_bad_key")).select(*cols).write.parquet(f"{out_dir}/quarantine/{table}")
        stats.append(rows.agg(
            F.sum("_copies").alias("rows_read"), F.count(F.lit(1)).alias("distinct_rows"),
            F.count(F.when(F.col("_bad_key"), 1)).alias("bad_key"),
        ).select(F.lit(table).alias("table_name"),
                 F.coalesce(F.col("rows_read"), F.lit(0)).cast("long").alias("rows_read"),
                 (F.coalesce(F.col("rows_read"), F.lit(0)) - F.col("distinct_rows")).cast("long").alias("repeats"),
                 F.col("bad_key").cast("long").alias("bad_key"),
                 (F.col("distinct_rows") - F.col("bad_key")).cast("long").alias("rows_kept")))
    return reduce(DataFrame.unionByName, stats)
