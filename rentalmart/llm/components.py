"""Connected components of a graph given as a table of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rentalmart.session import new_run_dir, remove_own_folder


def _turned(edges: DataFrame) -> DataFrame:
    return edges.select(F.col("v").alias("u"), F.col("u").alias("v"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Link the larger neighbours of every node to the smallest one around it."""
    both = edges.union(_turned(edges))
    least = both.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
    return both.filter("v > u").join(least, "u").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    """Link the smaller neighbours of every node, and the node, to the smallest."""
    least = edges.groupBy("u").agg(F.min("v").alias("m"))
    others = edges.join(least, "u").filter("v > m").select(F.col("v").alias("u"), F.col("m").alias("v"))
    return others.union(least.select("u", F.col("m").alias("v"))).distinct()


def connected_components(edges: DataFrame, folder: str | None = None) -> DataFrame:
    """Smallest node of its component for every node that isn't that itself: columns ``u`` and ``v``.

    ``edges`` has two columns of longs. Alternates between stars around larger
    and smaller neighbours until nothing changes, which takes few rounds also
    for long chains. Each round is written under ``folder``, a new one (default:
    one under ``spark.checkpoint.dir``), where the last round stays.
    """
    spark = edges.sparkSession
    folder = folder or new_run_dir(spark, "components")
    one, other = edges.columns
    now = edges.select(F.greatest(one, other).alias("u"), F.least(one, other).alias("v")).filter("u > v").distinct()
    before, turn = None, 0
    while True:
        _small_star(_large_star(now)).write.parquet(f"{folder}/{turn}")
        now = spark.read.parquet(f"{folder}/{turn}")
        if turn:
            remove_own_folder(spark, f"{folder}/{turn - 1}")
        state = now.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38)"))).first()
        if state == before:
            return now
        before, turn = state, turn + 1
