"""Mirroring source tables to the analytic side.

A mirror is a folder holding one Parquet copy per table and a manifest listing
the mirrored tables. Tables can be added later without rewriting the others.
Change records (insert, update, delete with a sequence number) are applied per
key, the highest sequence number winning, including deletes.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rentalmart.sources.tables import Sources

DEFAULT_TABLES = ("inventory", "rental", "film")
MANIFEST_SCHEMA = "table_name string, row_count bigint, snapshot string"


class Mirror:
    """Snapshot copies of a set of source tables under ``root``."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def manifest(self) -> DataFrame:
        """(table_name, row_count, snapshot): one row per mirrored table."""
        try:
            return self.spark.read.schema(MANIFEST_SCHEMA).json(f"{self.root}/_manifest")
        except Exception as exc:
            if "PATH_NOT_FOUND" in str(exc) or "does not exist" in str(exc):
                return self.spark.createDataFrame([], MANIFEST_SCHEMA)
            raise

    def tables(self) -> list[str]:
        return sorted(r.table_name for r in self.manifest().select("table_name").distinct().collect())

    def add(self, src: Sources, tables: Iterable[str], snapshot: str = "snapshot") -> DataFrame:
        """Copy each of ``tables`` that is not mirrored yet; return the manifest.

        Tables already in the mirror are left untouched.
        """
        have = set(self.tables())
        for table in tables:
            if table in have:
                continue
            path = f"{self.root}/{table}"
            src.table(table).write.parquet(path)
            counted = self.spark.read.parquet(path).agg(F.count(F.lit(1)).alias("row_count"))
            counted.select(F.lit(table).alias("table_name"), "row_count",
                           F.lit(snapshot).alias("snapshot")).coalesce(1) \
                .write.mode("append").json(f"{self.root}/_manifest")
            have.add(table)
        return self.manifest()

    def read(self, table: str) -> DataFrame:
        return self.spark.read.parquet(f"{self.root}/{table}")


def latest_changes(changes: DataFrame, key: Sequence[str], seq: str = "seq") -> DataFrame:
    """The change with the highest ``seq`` per key (ties: any one of them)."""
    others = [c for c in changes.columns if c not in key]
    best = F.max_by(F.struct(*others), F.col(seq))
    return changes.groupBy(*key).agg(best.alias("_c")).select(*key, "_c.*")


def apply_changes(snapshot: DataFrame, changes: DataFrame, key: Sequence[str],
                  op: str = "op", seq: str = "seq") -> DataFrame:
    """The snapshot with ``changes`` applied: per key the highest ``seq`` wins.

    A winning ``delete`` removes the key; an ``insert`` or ``update`` sets all
    columns to the record's values. Keys without changes keep their rows.
    """
    cols = snapshot.columns
    win = latest_changes(changes, key, seq)
    untouched = snapshot.join(win.select(*key), list(key), "left_anti")
    upserts = win.where(F.col(op) != "delete").select(*cols)
    return untouched.unionByName(upserts)


def export_changes(mirror: DataFrame, export: DataFrame, key: Sequence[str]) -> DataFrame:
    """(key..., change) for keys that are new (insert), changed (update) or gone (delete).

    Compares a full export with the mirror, exactly and null-safely, column by
    column; each key counts once in both.
    """
    key = list(key)
    e = export.dropDuplicates(key).withColumn("_in_export", F.lit(True))
    m = mirror.dropDuplicates(key).withColumn("_in_mirror", F.lit(True))
    cols = [c for c in export.columns if c not in key]
    same = F.lit(True)
    for c in cols:
        same = same & F.col(f"e.{c}").eqNullSafe(F.col(f"m.{c}"))
    joined = e.alias("e").join(m.alias("m"), key, "full_outer")
    change = (F.when(F.col("m._in_mirror").isNull(), F.lit("insert"))
              .when(F.col("e._in_export").isNull(), F.lit("delete"))
              .when(~same, F.lit("update")))
    return joined.select(*key, change.alias("change")).where(F.col("change").isNotNull())


def sync_with_export(mirror: DataFrame, export: DataFrame, key: Sequence[str]) -> tuple[DataFrame, DataFrame]:
    """(new mirror, changes): new and changed rows of ``export`` replace those of the mirror, keys it lacks go.

    Unchanged rows are equal in both, so the new mirror is one row per key of the export.
    """
    return export.dropDuplicates(list(key)).select(*mirror.columns), export_changes(mirror, export, key)
